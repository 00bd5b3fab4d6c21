"""Task-list app jobs: per-user task stacks rebuilt from the push/pop log.

The log is replayed without a sequential loop.  Per user, with commands in
``seq`` order, let ``S`` be the running sum of +1 per push and -1 per pop.
A push survives to the end exactly when no later ``S`` falls below its own
(a pop on an empty stack then cannot hide it either).  The stack height after
a command is ``S - min(0, running min of S)``, which places every survivor.
The running values are chunked prefix scans (two passes), so a very busy user is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.operators.relational import once_per_key
from tesela.operators.scan import prefix_scan, prefix_scans, with_chunks
from tesela.sources.tables import read_table


def stack_survivors(ops: DataFrame, key: str = "user_id", seq: str = "seq", op: str = "op",
                    item: str = "task") -> DataFrame:
    """Items still on each key's stack after replaying push/pop commands.

    ``ops`` holds one row per command (``seq`` unique per key).  Returns
    ``key, position, item, seq`` with position 1 for the top of the stack.
    """
    step = F.when(F.col(op) == "push", F.lit(1)).otherwise(F.lit(-1)).cast("bigint")
    ops = with_chunks(ops.withColumn("_d", step), seq)
    s = prefix_scan(ops, "_d", "sum", seq, "_s", by=[key], chunk=F.col("_chunk"))
    s = prefix_scans(s, [("_s", "min", "_pmin", True, False), ("_s", "min", "_later_min", False, True)],
                     seq, by=[key], chunk=F.col("_chunk"))
    s = s.withColumn("_height", F.col("_s") - F.least(F.lit(0).cast("bigint"), F.col("_pmin")))
    final = s.groupBy(key).agg(F.max_by("_height", seq).alias("_top"))
    survivors = s.where((F.col(op) == "push")
                        & (F.col("_later_min").isNull() | (F.col("_later_min") >= F.col("_s"))))
    return (survivors.join(final, key)
            .select(key, (F.col("_top") - F.col("_height") + 1).cast("int").alias("position"), item, seq))


def _commands(spark: SparkSession, root: str) -> DataFrame:
    """One row per command (re-delivered copies share ``seq``)."""
    return once_per_key(read_table(spark, root, "task_ops"), "seq", ["user_id", "op", "task"])


def pending_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Each user's pending tasks, newest first (position 1 is the top)."""
    return stack_survivors(_commands(spark, root)).select("user_id", "position", "task")


PENDING_TASKS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, user_id, op, task FROM task_ops),
s AS (SELECT *, sum(CASE WHEN op = 'push' THEN 1 ELSE -1 END) OVER (PARTITION BY user_id ORDER BY seq) AS s FROM c),
m AS (SELECT *, min(s) OVER (PARTITION BY user_id ORDER BY seq) AS pmin,
             min(s) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min
      FROM s),
h AS (SELECT *, s - least(0, pmin) AS height,
             last_value(s - least(0, pmin)) OVER (PARTITION BY user_id ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS top FROM m)
SELECT user_id, (top - height + 1)::INTEGER AS position, task FROM h
WHERE op = 'push' AND (later_min IS NULL OR later_min >= s)
"""


def user_task_report(spark: SparkSession, root: str) -> DataFrame:
    """Every student with their pending tasks, top first (empty array when none)."""
    pending = stack_survivors(_commands(spark, root))
    lists = pending.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "task"))), lambda t: t["task"])
        .alias("tasks"))
    students = read_table(spark, root, "students").select("student_id", "name", "email")
    return (students.join(lists, students.student_id == lists.user_id, "left")
            .select("student_id", "name", "email",
                    F.coalesce("tasks", F.array().cast("array<string>")).alias("tasks")))


USER_TASK_REPORT_SQL = f"""
WITH p AS ({PENDING_TASKS_SQL}),
l AS (SELECT user_id, list(task ORDER BY position) AS tasks FROM p GROUP BY user_id)
SELECT s.student_id, s.name, s.email, coalesce(l.tasks, []::VARCHAR[]) AS tasks
FROM students s LEFT JOIN l ON l.user_id = s.student_id
"""


def matched_pops(ops: DataFrame, carry: list[str], key: str = "user_id", seq: str = "seq", op: str = "op") -> DataFrame:
    """Every pop that removed something, with the push it removed.

    ``ops`` holds one row per command (``seq`` unique).  Returns key, seq and
    ``carry`` of the pop, and a struct ``push`` with those of its push.

    A pop that leaves a stack at height h - 1 removes what the last push to
    height h put there.  So pushes are carried forward per height: each pop is
    paired inside its chunk of the log where possible, and only what is still
    open at a chunk's end goes on to the next.
    """
    step = F.when(F.col(op) == "push", F.lit(1)).otherwise(F.lit(-1)).cast("bigint")
    chunk = F.col("_chunk")
    s = with_chunks(ops.withColumn("_d", step), seq)
    s = prefix_scan(s, "_d", "sum", seq, "_s", by=[key], chunk=chunk)
    s = prefix_scan(s, "_s", "min", seq, "_least", by=[key], chunk=chunk, inclusive=False)
    before = F.col("_s") - F.col("_d") - F.least(F.lit(0).cast("bigint"), F.coalesce("_least", F.lit(0)))
    is_push = F.col(op) == "push"
    s = s.withColumn("_height", F.when(is_push, before + 1).otherwise(before)).where("_height > 0")
    s = s.withColumn("_push", F.when(is_push, F.struct(seq, *carry)))
    paired = prefix_scan(s, "_push", "last", seq, "push", by=[key, "_height"], chunk=chunk)
    return paired.where(~is_push).select(key, seq, *carry, "push")


def completed_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Every task a user completed: each pop with the push it removed, and both times."""
    ops = once_per_key(read_table(spark, root, "task_ops"), "seq", ["user_id", "op", "task", "ts"])
    return matched_pops(ops, ["ts", "task"]).select(
        "user_id", F.col("push.seq").alias("push_seq"), F.col("seq").alias("pop_seq"), F.col("push.task").alias("task"),
        F.col("push.ts").alias("pushed_at"), F.col("ts").alias("completed_at"))


COMPLETED_TASKS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, user_id, op, task, ts FROM task_ops),
s AS (SELECT *, CASE WHEN op = 'push' THEN 1 ELSE -1 END AS d,
             sum(CASE WHEN op = 'push' THEN 1 ELSE -1 END) OVER (PARTITION BY user_id ORDER BY seq) AS s FROM c),
m AS (SELECT *, s - d - least(0, coalesce(min(s) OVER (PARTITION BY user_id ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS before FROM s),
h AS (SELECT *, CASE WHEN op = 'push' THEN before + 1 ELSE before END AS height FROM m),
p AS (SELECT *, lag(seq) OVER w AS push_seq, lag(task) OVER w AS pushed, lag(ts) OVER w AS pushed_at FROM h WHERE height > 0
      WINDOW w AS (PARTITION BY user_id, height ORDER BY seq))
SELECT user_id, push_seq, seq AS pop_seq, pushed AS task, pushed_at, ts AS completed_at FROM p WHERE op <> 'push'
"""


def pending_task_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every student's pending tasks, one row for each with its position, top first.

    Students without pending tasks have one row without a position.  Unlike
    :func:`user_task_report` no row grows with a user's stack.
    """
    students = read_table(spark, root, "students").select("student_id", "name", "email")
    pending = stack_survivors(_commands(spark, root)).select(F.col("user_id").alias("student_id"), "position", "task")
    return students.join(pending, "student_id", "left")


PENDING_TASK_ROWS_SQL = f"""
WITH p AS ({PENDING_TASKS_SQL})
SELECT s.student_id, s.name, s.email, p.position, p.task FROM students s LEFT JOIN p ON p.user_id = s.student_id
"""


def entity_key_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every stored key: ``usuario:<id>`` per student, ``tareas:<id>`` per
    user with a non-empty task list."""
    users = read_table(spark, root, "students").select(
        F.concat(F.lit("usuario:"), F.col("student_id").cast("string")).alias("entity_key"))
    lists = (stack_survivors(_commands(spark, root)).select("user_id").distinct()
             .select(F.concat(F.lit("tareas:"), F.col("user_id").cast("string")).alias("entity_key")))
    return users.unionByName(lists).distinct()


ENTITY_KEY_LISTING_SQL = f"""
WITH p AS ({PENDING_TASKS_SQL})
SELECT DISTINCT 'usuario:' || student_id::VARCHAR AS entity_key FROM students
UNION
SELECT DISTINCT 'tareas:' || user_id::VARCHAR FROM p
"""
