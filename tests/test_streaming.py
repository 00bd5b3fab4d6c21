"""Streaming jobs fed file by file, stopped part-way and resumed from their
checkpoint, end with the same result as the batch jobs over the whole log."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from oracle import compare_rows
from tesela.plans import catalogue, league, tasks
from tesela.sources.tables import read_table
from tesela.streaming import catalogue as catalogue_stream
from tesela.streaming import league as league_stream
from tesela.streaming import orders as orders_stream
from tesela.streaming import tasks as tasks_stream

PARTS = 4


def split_log(src_root: str, name: str, dest: str, parts: int = PARTS) -> list[str]:
    """Cut a table into ``parts`` files in row order, the last one repeating a
    few rows of the first (copies sent again much later)."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    folder = os.path.join(dest, name)
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    pieces = [table.slice(i * step, step) for i in range(parts)]
    pieces[-1] = pa.concat_tables([pieces[-1], pieces[0].slice(0, 5)])
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(dest, f"{name}-part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def release(paths, folder, upto):
    """Make the first ``upto`` staged files visible to the stream, in order."""
    for i, p in enumerate(paths[:upto]):
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)
            os.utime(target, (1_000_000 + i, 1_000_000 + i))


def rows_of(df):
    return df.columns, [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("scale", ["odd"])
def test_league_stream_resumes(spark, scratch, scale):
    root = data_dir(scale)
    paths = split_log(root, "matches", scratch)
    folder = os.path.join(scratch, "matches")
    teams = read_table(spark, root, "teams")
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    release(paths, folder, 2)
    league_stream.run_standings_stream(spark, scratch, teams, ckpt, out, files_per_batch=1)
    release(paths, folder, PARTS)
    league_stream.run_standings_stream(spark, scratch, teams, ckpt, out, files_per_batch=1)
    want = league.league_standings(spark, root, out=f"{scratch}/batch")
    assert not compare_rows(*rows_of(league_stream.published_table(spark, out)), *rows_of(want))


def test_league_stream_with_fewer_teams_than_partitions(spark, scratch):
    teams = spark.createDataFrame([(1, "Norte"), (2, "Sur")], "team_id bigint, name string")
    log = [(m, "Norte", 2, "Sur", m % 3) for m in range(6)]
    for part in (log[:3], log[2:]):
        (spark.createDataFrame(part, "match_id bigint, home_team string, home_goals int, away_team string, away_goals int")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/matches"))
        league_stream.run_standings_stream(spark, scratch, teams, f"{scratch}/ckpt", f"{scratch}/out")
    assert {tuple(r) for r in league_stream.published_table(spark, f"{scratch}/out").collect()} == {(1, "Norte", 14), (2, "Sur", 2)}


def test_task_stream_resumes(spark, scratch):
    root = data_dir("odd")
    paths = split_log(root, "task_ops", scratch)
    folder = os.path.join(scratch, "task_ops")
    ckpt, state = f"{scratch}/ckpt", f"{scratch}/state"
    release(paths, folder, 1)
    tasks_stream.run_task_stream(spark, scratch, ckpt, state, files_per_batch=1)
    release(paths, folder, PARTS)
    tasks_stream.run_task_stream(spark, scratch, ckpt, state, files_per_batch=1)
    got = tasks_stream.current_stacks(spark, state)
    assert not compare_rows(*rows_of(got), *rows_of(tasks.pending_tasks(spark, root)))


def replayed(commands):
    stacks = {}
    for _, user, op, task in sorted(set(commands)):
        stack = stacks.setdefault(user, [])
        if op == "push":
            stack.insert(0, task)
        elif stack:
            stack.pop(0)
    return {(user, i, task) for user, stack in stacks.items() for i, task in enumerate(stack, 1)}


def test_task_stacks_take_late_and_repeated_commands(spark, scratch):
    draw = random.Random(1)
    commands = [(i, draw.choice([1, 1, 2, 3]), draw.choice(["push", "push", "pop"]), f"task {i}") for i in range(60)]
    late = [c for c in commands if c[0] in (7, 8, 21)]
    on_time = [c for c in commands if c not in late]
    batches = [on_time[:30], on_time[30:40] + on_time[:3] + late[:2], late + on_time[40:]]
    stacks, log = tasks_stream.stored_stacks(spark, scratch), tasks_stream.stored_log(spark, scratch)
    for i, batch in enumerate(batches):
        rows = spark.createDataFrame(batch, "seq long, user_id long, op string, task string")
        for _ in range(1 + (i == 1)):  # a batch may run again
            tasks_stream.merge_commands(stacks, log, rows, i)
        got = [tuple(r) for r in tasks_stream.current_stacks(spark, scratch).collect()]
        assert len(got) == len(set(got)) and set(got) == replayed(sum(batches[:i + 1], []))


def test_a_batch_rewrites_only_the_buckets_of_its_users(spark, scratch):
    stacks, log = tasks_stream.stored_stacks(spark, scratch), tasks_stream.stored_log(spark, scratch)
    schema = "seq long, user_id long, op string, task string"
    first = spark.createDataFrame([(i, i, "push", "a") for i in range(200)], schema)
    tasks_stream.merge_commands(stacks, log, first, 0)
    before = stacks._folders(None)
    tasks_stream.merge_commands(stacks, log, spark.createDataFrame([(200, 5, "pop", None)], schema), 1)
    after = stacks._folders(None)
    assert len(before) == tasks_stream.BUCKETS and sum(before[part] != after[part] for part in before) == 1
    assert tasks_stream.current_stacks(spark, scratch).count() == 199


def test_month_totals_stream_resumes(spark, scratch):
    root = data_dir("sf0.001")
    paths = split_log(root, "purchase_orders", scratch)
    folder = os.path.join(scratch, "purchase_orders")
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    release(paths, folder, 3)
    orders_stream.run_month_totals_stream(spark, scratch, ckpt, out, files_per_batch=1)
    release(paths, folder, PARTS)
    orders_stream.run_month_totals_stream(spark, scratch, ckpt, out, files_per_batch=1)
    from oracle import compare
    assert not compare(orders_stream.published_table(spark, out), root, orders_stream.ORDER_MONTH_TOTALS_STREAM_SQL)


def test_catalogue_stream_resumes(spark, scratch):
    root = data_dir("odd")
    paths = split_log(root, "product_changes", scratch)
    folder = os.path.join(scratch, "product_changes")
    ckpt, state = f"{scratch}/ckpt", f"{scratch}/state"
    start = read_table(spark, root, "products").select(*catalogue.PRODUCT_COLUMNS)
    release(paths, folder, 2)
    catalogue_stream.run_catalogue_stream(spark, scratch, start, ckpt, state, files_per_batch=1)
    release(paths, folder, PARTS)
    catalogue_stream.run_catalogue_stream(spark, scratch, start, ckpt, state, files_per_batch=1)
    got = catalogue_stream.current_catalogue(spark, state, start)
    want = catalogue.merge_changes(start, catalogue.distinct_changes(read_table(spark, root, "product_changes")))
    cols = ["product_id", "name", "category", "price", "stock", "brand", "active"]
    assert not compare_rows(*rows_of(got.select(cols)), *rows_of(want.select(cols)))
