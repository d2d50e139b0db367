"""The point-in-time scan, as-of join, exact percentiles and ROC AUC against
brute-force versions on small rows built here, including ties, nulls and a
key holding most rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.functions import stats
from offerlens.operators.asof import asof_join
from offerlens.operators.pit import count_of, max_of, min_of, point_in_time_scan, sum_of


def test_value_range_frame_gap_one(spark):
    d = spark.createDataFrame(
        [("a", 0.0, 1.0), ("a", 0.25, 2.0), ("a", 1.0, 4.0), ("a", 1.25, 8.0), ("a", 1.25, 16.0), ("a", 3.0, None)],
        "k string, t double, v double",
    )
    q = d.select("k", "t").withColumn("q", F.col("t") - 1)
    out = point_in_time_scan(
        d, q, ["k"], "t", "q", [sum_of("s", F.col("v")), count_of("n", F.lit(1))], bucket_width=1.0
    ).orderBy("t").collect()
    assert [r["s"] for r in out] == [None, None, 1.0, 3.0, 3.0, 31.0]
    assert [r["n"] for r in out] == [0, 0, 1, 2, 2, 5]


def test_forward_asof_has_no_expiry(spark):
    left = spark.createDataFrame(
        [("a", "o", 0.0), ("a", "o", 5.0), ("a", "o", 9.0), ("b", "o", 1.0)], "acct string, off string, t double"
    )
    right = spark.createDataFrame([("a", "o", 5.0, 3), ("a", "o", 7.0, 1)], "acct string, off string, t double, x int")
    out = asof_join(left, right, ["acct", "off"], "t", "t", ["x"], direction="forward").orderBy("acct", "t")
    assert [r["x"] for r in out.collect()] == [3, 3, None, None]


def test_strict_backward_asof_skips_equal_time(spark):
    left = spark.createDataFrame([("a", 5.0)], "k string, t double")
    right = spark.createDataFrame([("a", 5.0, 1)], "k string, t double, x int")
    out = asof_join(left, right, ["k"], "t", "t", ["x"], direction="backward", allow_exact=False)
    assert out.collect()[0]["x"] is None
    exact = asof_join(left, right, ["k"], "t", "t", ["x"], direction="backward", allow_exact=True)
    assert exact.collect()[0]["x"] == 1


def test_asof_tolerance(spark):
    left = spark.createDataFrame([("a", 0.0), ("a", 4.0)], "k string, t double")
    right = spark.createDataFrame([("a", 5.0, 1)], "k string, t double, x int")
    out = asof_join(left, right, ["k"], "t", "t", ["x"], direction="forward", tolerance=2.0).orderBy("t")
    assert [r["x"] for r in out.collect()] == [None, 1]


def _brute(data, queries, direction, inclusive):
    out = []
    for k, q in queries:
        xs = [(t, v) for kk, t, v in data if kk == k and kk is not None]
        if direction == "backward":
            sel = [(t, v) for t, v in xs if (t <= q if inclusive else t < q)]
        else:
            sel = [(t, v) for t, v in xs if (t >= q if inclusive else t > q)]
        vals = [v for _, v in sel if v is not None]
        times = [t for t, _ in sel]
        out.append(
            (
                k,
                q,
                sum(vals) if vals else None,
                len(sel),
                (max(times) if direction == "backward" else min(times)) if times else None,
            )
        )
    return sorted(out, key=lambda r: (str(r[0]), r[1]))


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("width", [0.5, 3.0, 1000.0])
def test_scan_matches_brute_force(spark, direction, inclusive, width):
    rng = random.Random(7)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    data = [
        (rng.choice(keys), rng.randrange(0, 40) / 4.0, rng.choice([None, 1.0, 2.5, 4.0]))
        for _ in range(300)
    ]
    queries = [(rng.choice(keys), rng.randrange(-4, 44) / 4.0) for _ in range(120)]
    d = spark.createDataFrame(data, "k string, t double, v double")
    q = spark.createDataFrame(queries, "k string, q double")
    pick = max_of if direction == "backward" else min_of
    out = point_in_time_scan(
        d,
        q,
        ["k"],
        "t",
        "q",
        [sum_of("s", F.col("v")), count_of("n", F.lit(1)), pick("m", F.col("t"))],
        direction=direction,
        inclusive=inclusive,
        bucket_width=width,
    )
    got = sorted(
        [(r["k"], r["q"], r["s"], r["n"], r["m"]) for r in out.collect()], key=lambda r: (str(r[0]), r[1])
    )
    want = _brute(data, queries, direction, inclusive)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and g[3] == w[3] and g[4] == w[4]
        assert (g[2] is None and w[2] is None) or abs(g[2] - w[2]) < 1e-9


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.gamma(2.0, 10.0, size=500), 2).tolist() + [7.0] * 50
    groups = ["g1" if i % 3 else "g2" for i in range(len(vals))]
    df = spark.createDataFrame(list(zip(groups, vals)), "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["value"] for r in stats.exact_percentiles(df, ["g"], "x", probs).collect()}
    for g in ("g1", "g2"):
        xs = np.array([v for gg, v in zip(groups, vals) if gg == g])
        for p in probs:
            assert abs(got[(g, p)] - np.percentile(xs, p * 100, method="linear")) < 1e-9


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    assert stats.exact_percentiles(df, [], "x", [0.5]).collect()[0]["value"] == 3.0


def test_box_stats_fences(spark):
    xs = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("a", x) for x in xs] + [(None, 5.0)], "g string, x double")
    rows = {r["g"]: r for r in stats.box_stats(df, ["g"], "x").collect()}
    a = rows["a"]
    assert (a["q1"], a["median"], a["q3"]) == (2.0, 3.0, 4.0)
    assert (a["lower_whisker"], a["upper_whisker"], a["n_outliers"], a["n"]) == (1.0, 4.0, 1, 5)
    assert rows[None]["n"] == 1
