"""The change-feed merge and the per-change effects equal a sequential replay."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from replay import replay_catalogue
from tesela.plans.catalogue import distinct_changes, merge_changes, upsert_documents
from tesela.plans.history import change_effects
from tesela.sources.json_files import load_json_arrays
from tesela.sources.schemas import SCHEMAS

PRODUCT_DDL = SCHEMAS["products"]
CHANGE_DDL = SCHEMAS["product_changes"]


def _clean(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def check(spark, products, changes):
    p_df = spark.createDataFrame(products, PRODUCT_DDL)
    c_df = distinct_changes(spark.createDataFrame(changes, CHANGE_DDL))
    state, effects = replay_catalogue([p for p in products], [c for c in changes])
    got = {r["product_id"]: r.asDict() for r in merge_changes(p_df, c_df).collect()}
    assert set(got) == set(state)
    for pid, doc in state.items():
        for f in ("name", "category", "brand", "stock", "active", "tags", "added_on"):
            assert got[pid][f] == doc.get(f), (pid, f)
        a, b = got[pid]["price"], doc.get("price")
        assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9)), (pid, a, b)
    eff = {r["change_id"]: r for r in change_effects(p_df, c_df).collect()}
    for e in effects:
        r = eff[e["change_id"]]
        assert (r["matched"], r["modified"], r["upserted"]) == (e["matched"], e["modified"], e["upserted"]), e


def random_feed(seed):
    rng = random.Random(seed)
    products = [{"product_id": i, "name": f"Teclado {i}", "category": "perifericos", "price": rng.choice([None, 10.0, 25.5]),
                 "stock": rng.choice([None, 0, 5]), "brand": rng.choice(["Norvik", "Zentra"]), "tags": ["a"],
                 "added_on": "2024-1-5", "active": rng.random() < 0.5} for i in range(1, 8)]
    t0 = dt.datetime(2024, 1, 1)
    changes = []
    for cid in range(1, 400):
        op = rng.choice(["set", "set", "inc", "mul", "delete"])
        ch = {"change_id": cid, "product_id": rng.randint(1, 10), "op": op,
              # some changes arrive late: event time far behind arrival
              "changed_at": t0 + dt.timedelta(minutes=rng.randint(0, 3000)),
              "name": None, "category": None, "brand": None, "price": None, "stock": None, "active": None,
              "amount": None}
        if op == "set":
            for f, choices in (("name", ["Teclado 1", "Ratón"]), ("price", [10.0, 25.5, 0.0]),
                               ("stock", [0, 5, 7]), ("active", [True, False]), ("brand", ["Norvik"])):
                if rng.random() < 0.4:
                    ch[f] = rng.choice(choices)
        elif op == "inc":
            ch["amount"] = float(rng.choice([0, 1, 3]))
        elif op == "mul":
            ch["amount"] = rng.choice([1.0, 0.9, 1.1, 0.0])
        changes.append(ch)
    changes += [dict(c) for c in rng.sample(changes, 20)]  # re-sent copies
    return products, changes


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_feeds_match_replay(spark, seed):
    check(spark, *random_feed(seed))


def test_odd_tables_match_replay(spark):
    root = data_dir("odd")
    products = [{k: (_clean(v) if k != "tags" else v) for k, v in r.asDict().items()}
                for r in spark.read.parquet(f"{root}/products.parquet").collect()]
    changes = [{k: _clean(v) for k, v in r.asDict().items()}
               for r in spark.read.parquet(f"{root}/product_changes.parquet").collect()]
    check(spark, products, changes)


def test_upsert_gives_some_fields_to_new_documents_only(spark):
    stored = spark.createDataFrame([(1, "pen", "old"), (2, "ink", None)], "product_id long, name string, tag string")
    batch = spark.createDataFrame([(2, "blue ink"), (3, "cap"), (1, None)], "product_id long, name string")
    found = upsert_documents(stored, batch, {"tag": F.lit("new")})
    assert sorted(map(tuple, found.collect())) == [(1, "pen", "old"), (2, "blue ink", None), (3, "cap", "new")]


def test_json_load_reports_skipped_files(spark, tmp_path):
    # Made-up files: one good, one cut short on purpose.
    (tmp_path / "good.json").write_text('[{"product_id": 1, "name": null}]')
    (tmp_path / "cut.json").write_text('[{"product_id": 2, "na')
    paths = [str(tmp_path / name) for name in ("good.json", "cut.json", "absent.json")]
    docs, report = load_json_arrays(spark, paths, "product_id long, name string")
    assert [tuple(r) for r in docs.collect()] == [(1, None)]
    assert sorted((r["path"].rsplit("/", 1)[-1], r["problem"]) for r in report.collect()) == [
        ("absent.json", "missing"), ("cut.json", "malformed")]
