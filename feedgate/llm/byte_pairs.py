"""Byte-pair encoding by dynamic programming over prefixes, and its decoding.

Byte-pair encoding repeats the earliest learned merge until none applies.  The same ids
follow from a local rule: two neighbouring tokens are *compatible* when encoding their joined
text gives exactly these two, and a text's encoding is its only split into vocabulary tokens
whose neighbours are all compatible.  So every prefix has one possible last token: the one
that is compatible with the last token of the prefix before it.  A suffix automaton of the
vocabulary names, at each byte, the tokens that end there; the last token of every prefix is
stored, and following them back from the end gives the ids.  The time is linear in the text.

Before that, a text is cut at special tokens and into pieces (words with the space before
them, numbers, signs, white space), as the vocabulary's own tokenizer does.

Defined results: a null or empty text has no ids; null ids decode to null; bytes that
are no UTF-8 decode to U+FFFD.
"""

from __future__ import annotations

import functools
import json
import os
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Contractions, words, numbers and signs with the space before them, and white space up to the next such space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Signs outside these old blocks may be letters in one version of Unicode and unassigned in another.
_NEWER = regex.compile(r"[^\x00-ԯ -⁤　-〩ぁ-ゔァ-ヾ一-龥가-힣]")
_FIRST = frozenset(" abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_UNSPLIT = regex.compile(r" (?:\p{White_Space}|$)")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)


class SuffixAutomaton:
    """Recognises all substrings of a vocabulary; each state knows the tokens that end its text.

    ``step`` maps ``state << 8 | byte`` to the next state, ``link`` a state to that of its
    longest suffix elsewhere, ``size`` to the length of its longest text.
    """

    def __init__(self, tokens: dict[bytes, int]):
        self.step: dict[int, int] = {}
        self.link, self.size, self._bytes = [-1], [0], [b""]
        for token in tokens:
            last = 0
            for byte in token:
                last = self._extend(last, byte)
        own: list[list[tuple[int, int]]] = [[] for _ in self.size]
        for token, number in tokens.items():
            state = 0
            for byte in token:
                state = self.step[state << 8 | byte]
            own[state].append((len(token), number))
        #: Per state, (length, id) of every token that its texts can end with, longest first.
        self.ending: list[tuple[tuple[int, int], ...]] = [()] * len(own)
        for state in sorted(range(1, len(own)), key=self.size.__getitem__):
            self.ending[state] = (*sorted(own[state], reverse=True), *self.ending[self.link[state]])
        del self._bytes

    def _add(self, size: int, link: int, leaving: bytes) -> int:
        self.size.append(size), self.link.append(link), self._bytes.append(leaving)
        return len(self.size) - 1

    def _extend(self, last: int, byte: int) -> int:
        """The state of ``last``'s text followed by ``byte``."""
        step, size, link = self.step, self.size, self.link
        known = step.get(last << 8 | byte)
        if known is not None:
            return known if size[known] == size[last] + 1 else self._split(last, byte, known)
        new, state = self._add(size[last] + 1, 0, b""), last
        while state >= 0 and state << 8 | byte not in step:
            step[state << 8 | byte] = new
            self._bytes[state] += bytes([byte])
            state = link[state]
        if state >= 0:
            known = step[state << 8 | byte]
            link[new] = known if size[known] == size[state] + 1 else self._split(state, byte, known)
        return new

    def _split(self, state: int, byte: int, known: int) -> int:
        """A state of its own for the shorter texts of ``known`` that end in ``state``'s text and ``byte``."""
        step, link = self.step, self.link
        shorter = self._add(self.size[state] + 1, link[known], self._bytes[known])
        for leaving in self._bytes[known]:
            step[shorter << 8 | leaving] = step[known << 8 | leaving]
        link[known] = shorter
        while state >= 0 and step.get(state << 8 | byte) == known:
            step[state << 8 | byte] = shorter
            state = link[state]
        return shorter


class BytePairs:
    """Encodes and decodes texts with the vocabulary of a tokenizer file.

    Ids of words and compatible pairs are kept for their next use, up to ``most_words`` each.
    """

    def __init__(self, path: str, most_words: int = 150_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            read = json.load(file)
        added = {t["content"]: t["id"] for t in read["added_tokens"]}
        # Byte-level vocabularies show printable bytes as themselves and the others from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {b: b for b in shown} | {256 + k: b for k, b in enumerate(sorted({*range(256)} - {*shown}))}
        raw = {text: text.translate(signs).encode("latin-1") for text in read["model"]["vocab"] if text not in added}
        vocabulary = {raw[text]: number for text, number in read["model"]["vocab"].items() if text in raw}
        self._texts = {number: token for token, number in vocabulary.items()} | {n: t.encode() for t, n in added.items()}
        self._lengths = {number: len(token) for number, token in self._texts.items()}
        merges = [(vocabulary[raw[a]], vocabulary[raw[b]]) for a, b in read["model"]["merges"]]
        self._rank = {pair: rank for rank, pair in enumerate(merges)}
        #: How a token was merged: (rank, left part, right part).
        self._made = {vocabulary[self._texts[a] + self._texts[b]]: (rank, a, b) for rank, (a, b) in enumerate(merges)}
        self._automaton = SuffixAutomaton(vocabulary)
        self._splitter = Tokenizer.from_file(path).pre_tokenizer
        self._added = added
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._fits: dict[int, bool] = {}
        self._most = most_words
        self._known: dict[str, bytes] = {}
        #: The text last looked at, the last token of its prefixes, and the automaton's state and match after each.
        self._latest = b"", [-1], [(0, 0)]

    def compatible(self, left: int, right: int) -> bool:
        """Whether encoding the joined text of two tokens gives these two.

        Undoes both tokens' merges from the latest back: at each moment one token on
        either side touches the border.  The pair fails if those two would have merged
        before either was merged into the longer one.  Of equal merges the left comes first.
        """
        grown_left, grown_right = (len(self._rank), 1), (len(self._rank), 1)
        while True:
            across = self._rank.get((left, right))
            if across is not None and (across, 1) < grown_left and (across, 0) < grown_right:
                return False
            undone_left, undone_right = self._made.get(left), self._made.get(right)
            if undone_left is None and undone_right is None:
                return True
            if undone_right is None or (undone_left is not None and undone_left[0] > undone_right[0]):
                grown_left, left = (undone_left[0], 0), undone_left[2]
            else:
                grown_right, right = (undone_right[0], 1), undone_right[1]

    def last_tokens(self, text: bytes) -> list[int]:
        """The id of the last token of every prefix of ``text``; -1 for the empty prefix.

        Prefixes shared with the text before are not computed again.
        """
        step, link, size, ending = (getattr(self._automaton, n) for n in ("step", "link", "size", "ending"))
        fits, (earlier, last, states) = self._fits, self._latest
        end = 0
        for byte, other in zip(text, earlier):
            if byte != other:
                break
            end += 1
        del last[end + 1 :], states[end + 1 :]
        state, matched = states[end]
        for byte in text[end:]:
            end += 1
            while (following := step.get(state << 8 | byte)) is None:
                state = link[state]
                matched = size[state]
            state, matched = following, matched + 1
            for length, number in ending[state]:
                if length > matched:
                    continue
                before = last[end - length]
                if before < 0:
                    if length == end:
                        break
                    continue
                pair = before << 32 | number
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self.compatible(before, number)
                if fit:
                    break
            last.append(number)
            states.append((state, matched))
        self._latest = text, last, states
        return last

    def _ids(self, piece: bytes) -> bytes:
        last, lengths, ids = self.last_tokens(piece), self._lengths, []
        end = len(piece)
        while end:
            number = last[end]
            ids.append(number)
            end -= lengths[number]
        ids.reverse()
        return struct.pack(f"<{len(ids)}I", *ids)

    def _split(self, text: str) -> list[str]:
        """The pieces that are encoded each for itself."""
        if _NEWER.search(text):
            return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]
        return PIECES.findall(text)

    def _words(self, text: str) -> list[str]:
        """Parts that fall apart into pieces whatever stands around them, special tokens among them."""
        if self._special is not None and self._special.search(text):
            return [w for k, part in enumerate(self._special.split(text)) for w in ([part] if k % 2 else self._words(part))]
        if "\0" in text or _UNSPLIT.search(text):
            return self._split(text)
        # A single space belongs to the word after it.
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > 5_000_000:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        found: set[str] = set()
        for text in texts:
            found.update(self._words(text))
        if len(self._fits) > self._most:
            self._fits.clear()
        if len(self._known) > self._most:
            # Words that come again are mostly common ones.
            self._known = {word: self._known[word] for word in found.intersection(self._known)}
        known = self._known
        pieces: set[str] = set()
        split: dict[str, list[str]] = {}
        for word in found.difference(known):
            if word in self._added:
                known[word] = self._added[word].to_bytes(4, "little")
            elif word[1:].isalpha() and word[0] in _FIRST:
                pieces.add(word)
            else:
                split[word] = self._split(word)
                pieces.update(split[word])
        del found
        # In order, so that neighbours share long prefixes.
        for piece in sorted(pieces.difference(known)):
            known[piece] = self._ids(piece.encode())
        self._latest = b"", [-1], [(0, 0)]
        for word, parts in split.items():
            if len(parts) != 1:
                known[word] = b"".join([known[p] for p in parts])
        long = [word for words in (pieces, split) for word in words if len(word) > 64]
        del pieces, split
        for text in texts:
            yield b"".join(map(known.__getitem__, self._words(text)))
        for word in long:
            known.pop(word, None)

    def decode(self, ids: bytes) -> str:
        texts = self._texts
        return b"".join([texts[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """One encoder per Python worker, kept over its tasks."""
    return BytePairs(path)


def _by_slices(column: pa.Array, convert: Callable[[list], Iterable], kind: pa.DataType, rows: int = 1000) -> pa.Array:
    """``convert`` over a column, some rows at a time, so that few of its values are Python objects at once."""
    parts = [pa.array(convert(column.slice(at, rows).to_pylist()), kind) for at in range(0, len(column), rows)]
    whole = pa.concat_arrays(parts) if parts else pa.array([], kind)
    del parts
    pa.default_memory_pool().release_unused()
    return whole


def encoded(text: Column | str, path: str | None = None) -> Column:
    """The ids of a text column as little-endian unsigned 32-bit integers."""
    path = path or default_tokenizer()

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return _by_slices(texts, byte_pairs(path).encode, pa.binary())

    # Computed once, however often the ids are used.
    return ids.asNondeterministic()(text)


def decoded(ids: Column | str, path: str | None = None) -> Column:
    """The text of a column of ids, special tokens written out."""
    path = path or default_tokenizer()

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        decode = byte_pairs(path).decode
        return _by_slices(column, lambda ids: [None if i is None else decode(i) for i in ids], pa.string())

    return texts(ids)


def encoded_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: the number and the digest of its ids, and the digest of the text they decode to.

    Other columns are ignored; a null text counts as empty; repeated rows stay.
    """
    ids = docs.select("doc_id", encoded("text", path).alias("ids"))
    return ids.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded("ids", path).cast("binary"), 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digests of all documents' ids and of the texts decoded from them."""
    return encoded_digests(read_table(spark, base, "documents"))
