"""The stages' decisions take effect, and clean documents reach the end."""

import random

import corpus_pipeline


def test_stages_on_made_up_documents(spark, tmp_path):
    rng = random.Random(4)
    text = lambda: " ".join(rng.choice(["river", "stone", "light", "under", "seven", "green"]) + str(rng.randrange(99)) * (rng.random() < 0.1) for _ in range(120))
    rows = [(k, text(), "en", f"s{k % 3}", 0) for k in range(60)]
    rows += [(100 + k, rows[0][1] + " end" * k, "en", "s0", 0) for k in range(5)]
    rows += [(200, "12 34", "en", "s1", 0), (201, None, None, None, None), (202, text() + " mail a.b@example.org", "en", None, None), (203, text(), None, "s1", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.saved(stage(spark, kept, ""), name)
        assert kept.columns == docs.columns, name
    found = {r["doc_id"]: r for r in kept.collect()}
    assert set(found) == {*range(60), 202, 203}
    assert found[202]["text"].endswith("mail [EMAIL]")
    assert found[5]["text"] == rows[5][1]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(found)


def test_empty_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_without_labels_are_kept(spark):
    rows = [(1, "a river", None), (2, "12 34", None), (3, None, None), (4, "река", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(tuple(r) for r in kept) == [rows[0], rows[3]]
