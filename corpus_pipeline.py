"""From raw documents to packed training sequences, as a chain of stages.

Each stage gets what the stage before it kept, and is written before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm import language, mixing, near_duplicates, packing, personal_data
from feedgate.llm.storage import saved
from feedgate.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are in a language, and labels them with the one predicted.

    Where no label tells a language, documents with a letter are kept as they are.
    """
    network, languages = language.train(docs)
    if not languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.with_language(docs, network, languages).filter(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies; documents without an id are kept."""
    found = near_duplicates.near_duplicates(docs)
    copies = found.filter("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return kept.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).union(kept.filter("doc_id IS NULL"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    found = personal_data.redacted(docs, saved(personal_data.personal_data(docs), "personal-data"))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats small sources until every source has its target weight, and puts all in mixed order."""
    mixed = mixing.schedule(docs)
    return mixed.repartitionByRange("slot", "doc_id").sortWithinPartitions("slot", "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_personal_data", redact_personal_data),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
