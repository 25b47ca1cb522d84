"""Language identification by a bidirectional recurrent network over bytes.

The network is trained on labelled documents of the corpus itself, labels every byte
position of a text with a language and pools the positions' probabilities over the
whole text.

Defined results: a text that is null or has no letter is undetermined (``und``, score
0); repeated rows are labelled once per row; without any labelled document everything
is undetermined; an empty table gives no rows; other columns are kept.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.gru import WINDOW, ByteGru
from feedgate.sources.tables import read_table

UNDETERMINED = "und"
#: Labelled documents per language, about, that the network learns from.
TRAINING_DOCS = 600
#: Windows at random places of each of them.
TRAINING_WINDOWS = 12
#: Windows read side by side.
BATCH = 1024

_LATIN = re.compile("[A-Za-z]")


def has_letter(text: str | None) -> bool:
    return bool(text) and (_LATIN.search(text) is not None or any(map(str.isalpha, text)))


def held_out() -> F.Column:
    """A fixed quarter of the documents, by id, that is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_windows(docs: DataFrame) -> DataFrame:
    """Byte windows of a bounded sample of documents of each language."""
    sizes = docs.groupBy("lang").count()
    share = F.lit(TRAINING_DOCS) / F.col("count")
    sample = docs.join(F.broadcast(sizes), "lang").filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                if has_letter(text):
                    raw = text.encode().ljust(WINDOW)
                    rng = np.random.default_rng(zlib.crc32(raw))
                    found += [(lang, raw[k : k + WINDOW]) for k in rng.integers(0, len(raw) - WINDOW + 1, TRAINING_WINDOWS).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.binary()))], ["lang", "bytes"])

    return sample.select("lang", "text").mapInArrow(cut, "lang string, bytes binary")


def train(docs: DataFrame) -> tuple[ByteGru, list[str]]:
    """A network and its languages, learnt from documents with ``doc_id``, ``text`` and ``lang``."""
    rows = sorted(training_windows(docs.filter("lang IS NOT NULL")).collect())
    languages = sorted({r["lang"] for r in rows})
    network = ByteGru(max(1, len(languages)))
    if rows:
        windows = np.stack([np.frombuffer(r["bytes"], np.uint8) for r in rows], axis=1)
        network.fit(windows, np.array([languages.index(r["lang"]) for r in rows]))
    return network, languages


def probabilities(network: ByteGru, texts: list[str]) -> np.ndarray:
    """Each text's mean probabilities over all its byte positions, a row per text.

    A text's last window ends with the text; positions that the window before it has
    labelled already are left out there.  Texts under a window's length are padded.
    """
    columns, first, owner, total = [], [], [], np.zeros((len(texts), network.classes))

    def flush() -> None:
        pooled = network.pooled(np.ascontiguousarray(np.concatenate(columns).T), np.concatenate(first))
        for total_, row in zip(total.T, pooled):
            total_ += np.bincount(np.concatenate(owner), row, len(texts))

    held = 0
    for i, text in enumerate(texts):
        raw = np.frombuffer(text.encode().ljust(WINDOW), np.uint8)
        full = len(raw) // WINDOW * WINDOW
        for at in range(0, full, WINDOW * BATCH):
            part = raw[at : min(full, at + WINDOW * BATCH)].reshape(-1, WINDOW)
            columns.append(part), first.append(np.zeros(len(part), int)), owner.append(np.full(len(part), i))
            held += len(part)
            if held >= BATCH:
                flush()
                columns, first, owner, held = [], [], [], 0
        if full < len(raw):
            columns.append(raw[None, -WINDOW:]), first.append(np.array([WINDOW - len(raw) + full])), owner.append(np.array([i]))
            held += 1
    if held:
        flush()
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def with_language(docs: DataFrame, network: ByteGru, languages: list[str]) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the pooled probability, from the whole text alone."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        for at in range(0, len(texts), 200):
            part = texts.slice(at, 200).to_pylist()
            rows = [i for i, text in enumerate(part) if languages and has_letter(text)]
            if rows:
                found = probabilities(network, [part[i] for i in rows])
                names[[at + i for i in rows]] = np.array(languages, object)[found.argmax(axis=1)]
                scores[[at + i for i in rows]] = found.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return docs.withColumn("_language", predict("text")).withColumns(
        {"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}
    ).drop("_language")


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents")
    network, languages = train(docs.filter(~held_out()))
    return with_language(docs.select("doc_id", "text"), network, languages).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
