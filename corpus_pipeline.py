"""Prepares a text corpus for training, one operator after the other.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes it
as Parquet into the cluster's shared folder and hands it to the next stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.corpus import saved
from tesela.llm.language import UNDETERMINED, has_letter, identify, learn_languages
from tesela.llm.pieces import encode_pieces
from tesela.llm.secrets import redacted, scan_unseen, with_findings
from tesela.llm.simhash import near_duplicates
from tesela.llm.winnowing import benchmark_hits
from tesela.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters."""
    model = learn_languages(docs)
    if not model.languages:  # nothing to learn from, so only the letters tell
        return docs.where(has_letter(docs["text"]))
    return docs.where(identify(spark, model, docs["text"])["lang"] != UNDETERMINED)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which tells rows apart even if their doc_id is null or repeated; only copies of a whole row share it."""
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64(*docs.columns).alias("content")))


def deduplicated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, nulls first."""
    rows = with_row_key(docs)
    first = near_duplicates(rows, key="_row").where("_row = component").select("_row")
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = with_row_key(docs)
    hits = benchmark_hits(rows, read_table(spark, root, "benchmark"), doc_key="_row").where("n_hit > 0")
    return rows.join(hits.select("_row"), "_row", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    found = with_findings(docs, saved(scan_unseen(docs), "blob-ledger"), to="_secrets")
    clean = found.withColumn("text", redacted(F.col("text"), F.col("_secrets"))).select(*docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """SentencePiece ids of every document: doc_id, n_pieces, pieces and lossless."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", identified),
    ("near-duplicates", deduplicated),
    ("benchmark", decontaminated),
    ("secrets", without_secrets),
    ("pieces", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus-{name}")
    return docs
