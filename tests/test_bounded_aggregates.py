"""Bounded-memory aggregates agree with their brute-force versions.

``exact_percentile`` must equal Spark's exact ``percentile``; the fold fill
values must equal the plan that copies every training row into its fold.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fjordlens.operators.quantiles import exact_percentile
from fjordlens.plans import model
from tests.helpers import close


def random_values(seed: int, n: int):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        r = rng.random()
        if r < 0.1:
            out.append(None)
        elif r < 0.4:
            out.append(0.0)  # a heavily repeated value
        else:
            out.append(round(rng.gauss(0, 10), rng.choice([0, 1, 6])))
    return out


@pytest.mark.parametrize("p", [0.0, 0.25, 0.5, 0.9, 1.0])
def test_exact_percentile_equals_spark_percentile(spark, p):
    sizes = {0: 1, 1: 2, 2: 7, 3: 150, 4: 2000}
    rows = [(g, v) for g, n in sizes.items() for v in random_values(g, n)] + [(5, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    # A small accuracy makes the larger groups take the bracketed path.
    got = {r[0]: r[1] for r in exact_percentile(df, ["g"], "v", p, "x", accuracy=50).collect()}
    want = {r[0]: r[1] for r in df.groupBy("g").agg(F.percentile("v", p).alias("x")).collect()}
    assert set(got) == {g for g, x in want.items() if x is not None}
    for g, x in got.items():
        assert close(x, want[g], 1e-12), (g, x, want[g])
    whole = exact_percentile(df, [], "v", p, "x", accuracy=50).collect()[0][0]
    assert close(whole, df.agg(F.percentile("v", p)).collect()[0][0], 1e-12)


def brute_force_fill_values(labelled, folds, features):
    rows = model.with_seq(labelled)
    f = F.broadcast(folds.select("test_year", "test_month", F.col("seq").alias("_fold_seq")))
    train = rows.join(f, rows["seq"] < f["_fold_seq"])
    long = model.unpivot(train, ["test_year", "test_month"], features)
    agg = long.groupBy("test_year", "test_month", "feature").agg(
        F.percentile("value", 0.5).alias("med"), F.count("*").alias("n"))
    filled = long.join(agg, ["test_year", "test_month", "feature"]).withColumn(
        "x", F.coalesce("value", F.coalesce("med", F.lit(0.0))))
    out = filled.groupBy("test_year", "test_month", "feature").agg(
        F.first(F.coalesce("med", F.lit(0.0))).alias("fill_value"), F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("sd"))
    return out.select("test_year", "test_month", "feature", "fill_value", "mean",
                      F.when(F.col("sd") > 0, F.col("sd")).otherwise(1.0).alias("scale"))


@pytest.mark.parametrize("buckets", [4, 64])
def test_fold_fill_values_equal_brute_force(spark, buckets):
    rng = random.Random(7)
    a, b, c = random_values(1, 400), random_values(2, 400), random_values(3, 400)
    rows = []
    for i in range(400):
        year, month = 2020 + (i % 24) // 12, (i % 24) % 12 + 1
        # Feature c is all NULL in the first year, so early folds must fill it with 0.
        rows.append((i, year, month, a[i], b[i], c[i] if year > 2020 else None, rng.random()))
    labelled = spark.createDataFrame(rows, "instrument_id int, year int, month int, fa double, fb double, "
                                           "fc double, next_month_excess_return double")
    features = ["fa", "fb", "fc"]
    folds = model.fold_plan(labelled, min_train=3, min_test=1)
    got = {tuple(r[:3]): r[3:] for r in model.fold_fill_values(labelled, folds, features, buckets=buckets).collect()}
    want = {tuple(r[:3]): r[3:] for r in brute_force_fill_values(labelled, folds, features).collect()}
    assert got.keys() == want.keys() and len(got) == 21 * 3
    for key, values in want.items():
        assert all(close(x, y, 1e-9) for x, y in zip(got[key], values)), (key, got[key], values)


def test_counts_before_each_fold(spark):
    counts = spark.createDataFrame([("x", 0, 1, 5), ("x", 0, 3, 2), ("x", 1, 2, 7), ("y", 0, 4, 9)],
                                   "feature string, _b int, seq int, _c long")
    folds = spark.createDataFrame([(2024, 3, 3), (2024, 4, 4)], "test_year int, test_month int, _fold_seq int")
    found = model.counts_before(counts, folds, ["feature", "_b"]).select("test_month", "feature", "_b", "_c").collect()
    assert sorted(map(tuple, found)) == [(3, "x", 0, 5), (3, "x", 1, 7), (4, "x", 0, 7), (4, "x", 1, 7)]
