"""League table kept current from the match log stream.

Copies of a match are dropped by streaming de-duplication on ``match_id``
(state survives restarts in the checkpoint), team texts are resolved against
the fixed-size ``teams`` table, and points are a streaming aggregation per
team whose complete result is published after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.functions.text import canonical
from tesela.plans.league import DRAW_POINTS, WIN_POINTS
from tesela.session import materialize
from tesela.streaming.sources import table_stream
from tesela.streaming.versioned import VersionedTable


def team_points_stream(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Streaming points per team id from a match stream."""
    keys = F.broadcast(teams.select("team_id", canonical("name").alias("_key")))
    played = (matches.dropDuplicates(["match_id"])
              .where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()))
    home = keys.select(F.col("team_id").alias("home_id"), F.col("_key").alias("_hk"))
    away = keys.select(F.col("team_id").alias("away_id"), F.col("_key").alias("_ak"))
    resolved = (played.withColumn("_hk", canonical("home_team")).withColumn("_ak", canonical("away_team"))
                .join(home, "_hk").join(away, "_ak"))
    hg, ag = F.col("home_goals"), F.col("away_goals")
    sides = resolved.select(F.inline(F.array(
        F.struct(F.col("home_id").alias("team_id"),
                 F.when(hg > ag, WIN_POINTS).when(hg == ag, DRAW_POINTS).otherwise(0).cast("bigint").alias("pts")),
        F.struct(F.col("away_id").alias("team_id"),
                 F.when(ag > hg, WIN_POINTS).when(hg == ag, DRAW_POINTS).otherwise(0).cast("bigint").alias("pts")))))
    return sides.groupBy("team_id").agg(F.sum("pts").alias("points"))


def publish_table(points: DataFrame, teams: DataFrame) -> DataFrame:
    return (F.broadcast(teams.select("team_id", "name")).join(points, "team_id", "left")
            .select("team_id", "name", F.coalesce("points", F.lit(0).cast("bigint")).alias("points")))


def published_table(spark: SparkSession, out: str) -> DataFrame:
    """The table published after the latest batch; without rows before the first."""
    latest = VersionedTable(spark, out).latest()
    return latest if latest is not None else spark.createDataFrame([], "team_id BIGINT, name STRING, points BIGINT")


def run_standings_stream(spark: SparkSession, source: str, teams: DataFrame, checkpoint: str, out: str,
                         files_per_batch: int | None = None) -> None:
    """Process every match file available now, publishing the table to ``out``
    after each batch; a later call resumes from ``checkpoint``."""
    points = team_points_stream(table_stream(spark, source, "matches", files_per_batch), teams)

    published = VersionedTable(spark, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A join skips the points of partitions without teams, and state that is not read to its end is not kept.
        published.write(publish_table(materialize(batch), teams), batch_id)

    q = (points.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def league_standings_stream(spark: SparkSession, root: str, checkpoint: str | None = None,
                            out: str | None = None) -> DataFrame:
    """Standings from the match log read as a stream, ordered like the batch table."""
    from tesela.session import scratch_path
    from tesela.sources.tables import read_table
    checkpoint = checkpoint or scratch_path(spark, "standings_ckpt")
    out = out or scratch_path(spark, "standings_stream")
    teams = read_table(spark, root, "teams")
    run_standings_stream(spark, root, teams, checkpoint, out)
    return (published_table(spark, out)
            .orderBy(F.desc("points"), F.col("team_id").cast("string").desc()))
