"""Near-duplicate vectors: cosine similarity at or above a threshold within a label.

The vectors of a label are dealt into shards of bounded size.  Each shard gets
a navigable small-world graph, and every vector of the label is searched in
every shard, one task for each pair of shards.  Candidates are verified in
double precision.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.components import connected_components, spanning_links
from tesela.llm.corpus import saved
from tesela.llm.small_world import SmallWorld, unit
from tesela.sources.tables import read_table

SHARD = 8192


def similar_vectors(vectors: DataFrame, least: float, shard: int = SHARD) -> DataFrame:
    """Links among the rows of (id, label, vector), none null, as (id, n, link).

    Summed over an id's rows, n counts the other vectors linked to it; each
    link that is not null names a vector in the same component.  Vectors of
    one label and different lengths never link.  Vectors of length zero or
    with null, NaN or infinite components are left out.
    """
    usable = vectors.where(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + F.coalesce(x.cast("double"), F.lit(float("nan"))) ** 2)
        .between(1e-300, 1e300)).withColumn("length", F.size("vector"))
    group = ["label", "length"]
    sizes = usable.groupBy(*group).agg(F.ceil(F.count("*") / shard).alias("shards"))
    dealt = usable.join(sizes, group).withColumn("shard", F.pmod(F.xxhash64("id"), "shards").cast("int"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id").sample(frac=1, random_state=0)
        graph = SmallWorld(unit(np.stack(rows["vector"])))
        return pd.DataFrame({"label": rows["label"].iloc[:1], "length": rows["length"].iloc[:1], "shard": rows["shard"].iloc[:1],
                             "graph": [pickle.dumps((rows["id"].to_numpy(np.int64), graph))]})

    label = vectors.schema["label"].dataType.simpleString()
    graphs = saved(dealt.drop("shards").groupBy(*group, "shard").applyInPandas(
        build, f"label {label}, length int, shard int, graph binary"), "vector-graphs")
    others = graphs.select(*group, F.col("shard").alias("other"), F.col("graph").alias("queries"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, other, graph, queries in batch.itertuples(index=False):
                (ids, world), (own, asking) = pickle.loads(graph), pickle.loads(queries)
                i, j = world.within(asking.exact, least, own=shard == other)
                if not len(i):
                    continue
                asked, counts = np.unique(own[i], return_counts=True)
                a, b = spanning_links(own[i], ids[j])
                yield pd.DataFrame({"id": asked, "n": counts, "link": pd.array([None] * len(asked), "Int64")})
                yield pd.DataFrame({"id": a, "n": 0, "link": pd.array(b, "Int64")})

    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = graphs.join(others, group).repartition(tasks, *group, "shard", "other")
    return pairs.select("shard", "other", "graph", "queries").mapInPandas(search, "id long, n long, link long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                           label: str = "label") -> DataFrame:
    """For each row: key, n_links, component_id (the smallest key reachable) and kept (it is that key).

    Rows without a label or a usable vector link with nothing and are their
    own component.  A row without a key has none and is not kept.
    """
    rows = vectors.select(vectors[key].cast("long").alias("id"), vectors[label].alias("label"), vectors[vector].alias("vector"))
    found = saved(similar_vectors(rows.dropna(), least), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = connected_components(found.where("link is not null").select(F.col("id").alias("a"), F.col("link").alias("b")))
    least_id = roots.groupBy("root").agg(F.min("node").alias("component"))
    components = roots.join(least_id, "root").select(F.col("node").alias("id"), "component")
    component = F.coalesce("component", "id")
    return rows.select("id").join(counts, "id", "left").join(components, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all stored embeddings: vec_id, n_links, component_id and kept."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
