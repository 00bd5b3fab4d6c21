"""Per-user task stacks maintained from the command stream.

Each micro-batch is merged into the stored stacks with ``foreachBatch``.  The
state is kept in buckets of users, and a batch reads and rewrites only the
buckets of its own users.  Next to the tasks on a user's stack it holds the
highest ``seq`` applied, so a command with a higher one is known to be new.

Only commands with a lower ``seq`` need the command log, which is cut into
spans of ``seq``: those that are logged are copies sent again and are dropped.
What remains of them came late, and their users are rebuilt from the log, so
commands always apply in ``seq`` order.  For all other users the tasks on the
stack are themselves a valid log of pushes; replaying these and then the new
commands gives the new stack.

Every batch writes its parts under its batch id and reads those of earlier
batches only, so a batch that runs again after a failure applies nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.operators.relational import once_per_key
from tesela.plans.tasks import stack_survivors
from tesela.session import materialize, scratch_path
from tesela.streaming.sources import table_stream
from tesela.streaming.versioned import PartedTable

BUCKETS = 16          # of users; more suit a state of many gigabytes
LOG_SPAN = 1_000_000  # values of seq in one part of the log
MARK = 0              # position of the row that holds the highest seq applied
COMMAND = ["seq", "user_id", "op", "task"]


def stored_stacks(spark: SparkSession, state: str) -> PartedTable:
    return PartedTable(spark, f"{state}/stacks", "user_id bigint, position int, task string, seq bigint, bucket int", "bucket")


def stored_log(spark: SparkSession, state: str) -> PartedTable:
    return PartedTable(spark, f"{state}/log", "seq bigint, user_id bigint, op string, task string, span int", "span")


def _parts(rows: DataFrame, part: str) -> list[int]:
    """The parts that ``rows`` belong to, a few numbers however many rows there are."""
    return [r[0] for r in rows.select(part).distinct().collect()]


def merge_commands(stacks: PartedTable, log: PartedTable, batch: DataFrame, version: int, buckets: int = BUCKETS) -> None:
    """Apply a batch of commands to the stored stacks and log, as ``version`` of both.

    ``buckets`` must be the same for all batches of one state folder.  Commands
    without a user or ``seq`` are left out.
    """
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")
    commands = once_per_key(batch.dropna(subset=["seq", "user_id"]), "seq", COMMAND).withColumns(
        {"bucket": bucket, "span": F.floor(F.col("seq") / LOG_SPAN).cast("int")})
    # Read by several steps below, which must agree on what the batch holds.
    commands = materialize(commands)
    stored = stacks.read(_parts(commands, "bucket"), before=version)
    marks = stored.where(F.col("position") == MARK)
    applied = commands.join(marks.select("user_id", F.col("seq").alias("applied")), "user_id", "left")
    new = applied.where(F.col("applied").isNull() | (F.col("seq") > F.col("applied"))).drop("applied")
    lower = applied.where(F.col("seq") <= F.col("applied")).drop("applied")
    late = None
    if spans := _parts(lower, "span"):
        late = materialize(lower.join(log.read(spans, before=version).select("seq"), "seq", "left_anti"))
        new = new.unionByName(late)
    users = new.select("user_id").distinct()

    tasks = stored.where(F.col("position") != MARK)
    replayed = tasks.join(users, "user_id", "left_semi").withColumn("op", F.lit("push")).select(COMMAND).unionByName(
        new.select(COMMAND))
    if late is not None and not late.isEmpty():
        rebuilt = late.select("user_id").distinct()
        history = log.read(before=version).select(COMMAND).unionByName(new.select(COMMAND))
        replayed = replayed.join(rebuilt, "user_id", "left_anti").unionByName(history.join(rebuilt, "user_id", "left_semi"))
    highest = (marks.select("user_id", "seq").unionByName(new.select("user_id", "seq"))
               .groupBy("user_id").agg(F.max("seq").alias("seq"))
               .select("user_id", F.lit(MARK).alias("position"), F.lit(None).cast("string").alias("task"), "seq"))
    # Every touched bucket has a mark, so none is left out for having no tasks.
    state = (tasks.join(users, "user_id", "left_anti").drop("bucket")
             .unionByName(stack_survivors(replayed)).unionByName(highest))
    log.write(log.read(_parts(new, "span"), before=version).unionByName(new.select(*COMMAND, "span")), version)
    stacks.write(state.withColumn("bucket", bucket), version)


def run_task_stream(spark: SparkSession, source: str, checkpoint: str, state: str,
                    files_per_batch: int | None = None, buckets: int = BUCKETS) -> None:
    stacks, log = stored_stacks(spark, state), stored_log(spark, state)
    q = (table_stream(spark, source, "task_ops", files_per_batch).writeStream
         .foreachBatch(lambda batch, batch_id: merge_commands(stacks, log, batch, batch_id, buckets))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_stacks(spark: SparkSession, state: str) -> DataFrame:
    """Pending tasks of every user: user_id, position (1 for the top) and task."""
    return stored_stacks(spark, state).read().where(F.col("position") != MARK).select("user_id", "position", "task")


def pending_tasks_stream(spark: SparkSession, root: str, checkpoint: str | None = None,
                         state: str | None = None) -> DataFrame:
    """Pending tasks per user after streaming the whole command log."""
    checkpoint = checkpoint or scratch_path(spark, "tasks_ckpt")
    state = state or scratch_path(spark, "tasks_state")
    run_task_stream(spark, root, checkpoint, state)
    return current_stacks(spark, state)
