"""The task-stack rebuild equals a sequential push/pop replay."""

import random

from replay import replay_stacks
from tesela.plans.tasks import stack_survivors


def test_stack_matches_replay(spark):
    rng = random.Random(7)
    cmds, seq = [], 0
    for _ in range(1500):
        seq += 1
        user = rng.choice([1, 1, 1, 2, 3, 4])
        if rng.random() < 0.55:
            cmds.append({"seq": seq, "user_id": user, "op": "push", "task": f"tarea {rng.randint(0, 20)}"})
        else:
            cmds.append({"seq": seq, "user_id": user, "op": "pop", "task": None})
    df = spark.createDataFrame(cmds, "seq long, user_id long, op string, task string")
    got = {}
    for r in stack_survivors(df).collect():
        got.setdefault(r["user_id"], {})[r["position"]] = r["task"]
    want = replay_stacks(cmds)
    assert {u: [p[i] for i in sorted(p)] for u, p in got.items()} == want


def test_pop_on_empty_stack_does_nothing(spark):
    cmds = [(1, 9, "pop", None), (2, 9, "pop", None), (3, 9, "push", "a"), (4, 9, "pop", None),
            (5, 9, "pop", None), (6, 9, "push", "b"), (7, 9, "push", "b")]
    df = spark.createDataFrame(cmds, "seq long, user_id long, op string, task string")
    rows = sorted((r["position"], r["task"]) for r in stack_survivors(df).collect())
    assert rows == [(1, "b"), (2, "b")]
