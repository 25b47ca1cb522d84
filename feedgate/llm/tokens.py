"""Token ids of whole texts, with each distinct word tokenized once per worker."""

from __future__ import annotations

import functools
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core

WORD_TOKENIZER = "word_bpe_49k.json"
#: The tokenizer's own split of a text: contractions, runs of letters, digits, runs of other signs.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Byte-level vocabularies show printable bytes as themselves and the others from U+0100 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SIGNS = {b: b for b in _SHOWN} | {b: 256 + k for k, b in enumerate(sorted({*range(256)} - {*_SHOWN}))}


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class WordTokenizer:
    """A tokenizer that never joins text across white space, run word by word.

    Equal to encoding each text whole with ``add_special_tokens=False``.  The ids of
    words and of their pieces are kept for their next use, up to ``most_words``.
    """

    def __init__(self, path: str, most_words: int = 700_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model, self._most = self._tokenizer.model, most_words
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; a null text has none."""
        out, held, size = [], [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > 1_000_000:
                out += self._batch(held)
                held, size = [], 0
        return out + self._batch(held) if held else out

    def release(self) -> None:
        """Forgets all words and frees unused memory, for whatever this process runs next."""
        self._words.clear(), self._pieces.clear()
        pa.default_memory_pool().release_unused()

    def _batch(self, texts: list[str]) -> list[bytes]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        found = list(map(self._words.get, distinct))
        if None in found:
            found = [self._word(w) if ids is None else ids for w, ids in zip(distinct, found)]
        # Every word's ids are copied from one array of the distinct words' ids.
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = coded.indices.to_numpy()
        counts, ends = sizes[word], np.concatenate([[0], np.cumsum(sizes[word])])
        source = np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[source].tobytes()
        cuts = (4 * ends[split.offsets.to_numpy()]).tolist()
        if len(self._words) + len(self._pieces) > self._most:
            self._words.clear(), self._pieces.clear()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _word(self, word: str) -> bytes:
        # Special tokens are matched before the text is normalised, and a sigma's lower case depends on its place.
        if "<|" in word or "\u03a3" in word or not unicodedata.is_normalized("NFC", word):
            ids = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        else:
            ids = b"".join([self._pieces.get(p) or self._piece(p) for p in _PIECES.findall(word.lower())])
        self._words[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        shown = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(_SIGNS)
        ids = b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(shown)])
        self._pieces[piece] = ids
        return ids


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept over its tasks."""
    return WordTokenizer(path)
