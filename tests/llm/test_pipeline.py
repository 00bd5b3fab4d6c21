"""Stages of the corpus pipeline on rows with null and repeated ids.

All texts and credentials here are made up for the tests.
"""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def texts_left(frame):
    return sorted((r.doc_id or 0, r.text) for r in frame.collect())


def test_stages_keep_what_they_should(spark, tmp_path):
    story = " ".join(f"word{i}" for i in range(40))
    other = " ".join(f"thing{i}" for i in range(40))
    leak = " ".join(f"asked{i}" for i in range(12))
    rows = [(None, story), (None, other), (5, leak + " and more"), (5, "clean text of its own"), (7, "again and again we go"),
            (7, "again and again we go"), (8, "again and again we go"), (None, "token=abcdefgh12 here")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    spark.createDataFrame([("a", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    once = corpus_pipeline.deduplicated(spark, docs, str(tmp_path))
    assert once.columns == docs.columns
    kept = sorted({(i or 0, t) for i, t in rows} - {(8, "again and again we go")})
    assert texts_left(once) == kept
    clean = corpus_pipeline.decontaminated(spark, once, str(tmp_path))
    kept.remove((5, leak + " and more"))
    assert texts_left(clean) == kept
    safe = corpus_pipeline.without_secrets(spark, clean, str(tmp_path))
    assert (0, "[assign] here") in texts_left(safe) and all(r.n_chars == len(r.text) for r in safe.collect())
    assert all(r.lossless for r in corpus_pipeline.encoded(spark, safe, "").collect())


def test_language_model_without_documents(spark):
    from pyspark.sql import functions as F

    from tesela.llm import language_model
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert language_model.score_texts(docs.where("false").withColumn("training", F.lit(True)), "training").count() == 0
    rows = language_model.score_texts(docs.withColumn("training", F.lit(False)), "training").collect()
    assert [r.train_tokens for r in rows] == [0, 0] and all(r.score < 0 for r in rows)
