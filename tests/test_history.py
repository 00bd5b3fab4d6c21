"""Versions and effects of catalogue changes against a sequential replay."""

import datetime as dt
import random

import pytest

from replay import FIELDS, replay_catalogue
from tesela.plans import history
from tesela.sources.schemas import SCHEMAS


def random_feed(seed):
    """Made-up products and changes; many changes share a time, and some products do not exist."""
    draw = random.Random(seed)
    maybe = lambda value: value if draw.random() < 0.6 else None
    fields = lambda: {"name": maybe(draw.choice("abc")), "category": maybe(draw.choice("xy")), "brand": maybe("b"),
                      "price": maybe(draw.choice([0.0, 1.1, 2.42, 3.3])), "stock": maybe(draw.randint(0, 3)), "active": maybe(draw.random() < 0.5)}
    products = [{"product_id": i, "tags": None, "added_on": None, **fields()} for i in range(6)]
    changes = []
    for i in range(400):
        op = draw.choice(["set", "set", "inc", "mul", "mul", "delete"] if i % 5 else ["set"])
        change = {"change_id": i, "product_id": draw.randint(0, 8), "op": op,
                  "changed_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=draw.randint(0, 150)), **dict.fromkeys(FIELDS), "amount": None}
        change |= fields() if op == "set" else {}
        if op in ("inc", "mul"):
            change["amount"] = maybe(draw.choice([0.0, 1.0, 2.0] if op == "inc" else [0.0, 1.0, 1.1, 2.2]))
        changes.append(change)
    return products, changes + changes[:20]


def frames(spark, products, changes):
    rows = lambda name, found: spark.createDataFrame(
        [tuple(r[c.split()[0]] for c in SCHEMAS[name].split(", ")) for r in found], SCHEMAS[name])
    return rows("products", products), rows("product_changes", changes)


def replay_versions(products, changes):
    """Apply one change at a time and note every version."""
    found, open_ = [], {}

    def start(product, version, at, state):
        open_[product] = [product, version, at, None, *(state[f] for f in ("name", "category", "brand", "price", "stock", "active"))]
        found.append(open_[product])

    counts = {p["product_id"]: 1 for p in products}
    for p in products:
        start(p["product_id"], 1, None, p)
    state, done = {p["product_id"]: p for p in products}, set()
    for change in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        product = change["product_id"]
        if change["change_id"] in done or (product not in state and change["op"] != "set"):
            continue
        done.add(change["change_id"])
        after, _ = replay_catalogue([state[product]] if product in state else [], [change])
        if product in open_:
            open_.pop(product)[3] = change["changed_at"]
        state.pop(product, None)
        if product in after:
            state[product] = after[product]
            counts[product] = counts.get(product, 0) + 1
            start(product, counts[product], change["changed_at"], after[product])
    return sorted(map(tuple, found), key=lambda r: r[:2])


@pytest.mark.parametrize("seed", range(3))
def test_versions_equal_a_replay(spark, tmp_path, seed):
    products, changes = random_feed(seed)
    for name, frame in zip(("products", "product_changes"), frames(spark, products, changes)):
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    found = history.catalogue_product_history(spark, str(tmp_path)).orderBy("product_id", "version").collect()
    assert [tuple(r) for r in found] == replay_versions(products, changes)


@pytest.mark.parametrize("seed", range(3))
def test_effects_equal_a_replay(spark, seed):
    products, changes = random_feed(seed + 10)
    found = history.change_effects(*frames(spark, products, changes)).drop("product_id").orderBy("change_id").collect()
    want = sorted(replay_catalogue(products, changes)[1], key=lambda e: e["change_id"])
    assert [r.asDict() for r in found] == want
