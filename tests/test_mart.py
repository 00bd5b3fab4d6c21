"""The sales table over several loads, product recommendations and quantiles."""

import random
from datetime import date

import pytest
from tesela.operators.aggregates import quantiles

LINES = ("order_id bigint, shopper_id bigint, product string, total double, order_date date, unit_price double, "
         "discount double, quantity double, region string")


def test_quantiles_of_close_and_odd_values(spark):
    import numpy as np
    draw = np.random.default_rng(3)
    close = 1000 + draw.random(30_000) / 1e6
    many = draw.integers(0, 5, 30_000).astype(float)
    df = spark.createDataFrame([(float(a), float(b), None) for a, b in zip(close, many)], "close double, few double, none double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]
    found = {r[0]: list(r)[1:] for r in quantiles(df, ["close", "few", "none"], qs, accuracy=100).collect()}
    assert found["close"] == pytest.approx(np.quantile(close, qs).tolist(), abs=1e-12)
    assert found["few"] == np.quantile(many, qs).tolist()
    assert found["none"] == [None] * len(qs)
