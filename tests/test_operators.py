"""Distributed operators against brute-force versions on small tables built here.

The tables include a hot group holding about a third of the rows, ties,
repeated values and nulls.
"""

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from floorcast.operators.distribution import correlation_matrix
from floorcast.operators.ordering import row_ordinal
from floorcast.operators.ranks import discrete_quantiles, interpolated_quantiles
from floorcast.operators.running import running_totals


def _rows(seed=3, n=3000):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None])
        v = None if rng.random() < 0.05 else float(rng.choice([rng.randint(0, 50), rng.random() * 10]))
        out.append((i, g, v))
    return out


def test_running_totals_match_sequential(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, v double").where("v IS NOT NULL")
    got = {r["id"]: (r["pos"], r["s"]) for r in running_totals(
        df, ["g"], [F.col("v").asc(), F.col("id").asc()], {"pos": F.lit(1).cast("long"), "s": F.col("v")},
        partitions=8).collect()}
    groups = {}
    for i, g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append((v, i))
    for g, vals in groups.items():
        total = 0.0
        for pos, (v, i) in enumerate(sorted(vals), start=1):
            total += v
            assert got[i][0] == pos
            assert math.isclose(got[i][1], total, rel_tol=1e-9)


import pytest


@pytest.mark.parametrize("bracket_min_rows", [None, 0], ids=["full_sort", "sketch_bracketed"])
def test_quantiles_match_brute_force(spark, bracket_min_rows):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "id long, g string, v double")
    groups = {}
    for _, g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    disc = {r["g"]: r["v"] for r in discrete_quantiles(df, "v", Fraction(95, 100), ["g"],
                                                        bracket_min_rows=bracket_min_rows).collect()}
    probs = [Fraction(1, 4), Fraction(1, 2), Fraction(95, 100)]
    interp = {(r["g"], r["p_index"]): r["q"] for r in interpolated_quantiles(
        df, "v", probs, ["g"], bracket_min_rows=bracket_min_rows).collect()}
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        k = next(i for i in range(n) if (i + 1) * 100 >= 95 * n)
        assert disc[g] == vals[k]
        for j, p in enumerate(probs):
            h = (n - 1) * float(p)
            lo = math.floor(h)
            want = vals[lo] + (h - lo) * (vals[min(lo + 1, n - 1)] - vals[lo])
            assert math.isclose(interp[(g, j)], want, rel_tol=1e-12, abs_tol=1e-12)


def test_bracketed_threshold_on_auctions(spark, small_root):
    from floorcast.operators.trimming import with_cpm
    from floorcast.sources.tables import auctions
    priced = with_cpm(auctions(spark, small_root)).select("cpm")
    full = discrete_quantiles(priced, "cpm", Fraction(95, 100), bracket_min_rows=10 ** 12).first()
    narrow = discrete_quantiles(priced, "cpm", Fraction(95, 100), bracket_min_rows=0).first()
    assert full["cpm"] == narrow["cpm"] and full["n"] == narrow["n"]


def test_row_ordinal_with_hot_day_and_repeats(spark):
    # A third of the rows share one day; some rows repeat exactly; one day is null.
    rows = [(i // 2 if i % 5 == 0 else i, "2019-06-01" if i % 3 == 0 else (None if i % 11 == 0 else f"2019-06-{i % 20 + 2:02d}"))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "row_key long, d string").select("row_key", F.to_date("d").alias("date"))
    got = sorted((r["num_id"], r["date"] is not None, r["date"], r["row_key"])
                 for r in row_ordinal(df, partitions=8).collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    keys = [(g[1], g[2], g[3]) for g in got]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2]))


def test_correlation_edges(spark):
    rows = [(float(i), 2.0 * i + 1, 7.0, None if i else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "x double, y double, c double, one double")
    r = {(row["a"], row["b"]): row["r"] for row in correlation_matrix(df, ["x", "y", "c", "one"]).collect()}
    assert len(r) == 16
    assert math.isclose(r[("x", "y")], 1.0) and math.isclose(r[("y", "x")], 1.0)
    assert math.isclose(r[("x", "x")], 1.0)
    assert r[("x", "c")] is None and r[("c", "c")] is None
    assert r[("x", "one")] is None and r[("one", "one")] is None


def test_row_ordinal_splits_one_hot_key(spark):
    # A third of the rows are copies of one (date, key) pair.
    rows = [(7, "2019-06-01")] * 1000 + [(i, "2019-06-02") for i in range(2000)]
    df = spark.createDataFrame(rows, "row_key long, d string").select("row_key", F.to_date("d").alias("date"))
    numbered = row_ordinal(df, partitions=8)
    got = sorted(r["num_id"] for r in numbered.collect())
    assert got == list(range(1, 3001))
    per_part = [n for n in numbered.where("row_key = 7").withColumn("p", F.spark_partition_id())
                .groupBy("p").count().select("count").toPandas()["count"]]
    assert len(per_part) > 1
