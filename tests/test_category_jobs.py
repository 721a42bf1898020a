"""Category and encoding jobs against their result SQL."""

import pytest


def test_share_rounding_is_decimal(spark):
    from floorcast.operators.categories import category_share
    # 1,000 / 1,004 / 1,006 rows out of 100,000, plus 97,990 of a fourth value.
    rows = [(1,)] * 1000 + [(2,)] * 1004 + [(3,)] * 1006 + [(4,)] * 96990
    got = {r["a"]: r["pct"] for r in category_share(spark.createDataFrame(rows, "a int"), "a").collect()}
    assert got[1] == 1.0 and got[2] == 1.0 and got[3] == 1.01


def test_frequency_encode_and_decode_ties(spark):
    from floorcast.operators.categories import frequency_decode_table, frequency_encode, value_counts
    df = spark.createDataFrame([(7,), (7,), (8,), (8,), (9,), (None,)], "x int")
    enc = frequency_encode(df, "x", value_counts(df, "x"))
    assert sorted((r["x"] is None, r["x_freq"]) for r in enc.collect()) == [
        (False, 1), (False, 2), (False, 2), (False, 2), (False, 2), (True, 1)]
    dec = {r["n"]: (r["decoded_value"], r["n_candidates"]) for r in frequency_decode_table(df, ["x"]).collect()}
    assert dec == {2: (8, 2), 1: (9, 1)}


def test_bucket_rare_with_frequent_null(spark):
    from floorcast.operators.categories import bucket_rare
    df = spark.createDataFrame([(5,), (6,), (None,), (0,)], "a int")
    frequent = spark.createDataFrame([(5,), (None,)], "a int")
    got = sorted(((r["a"] is None, r["a"]), r["b"]) for r in bucket_rare(df, "a", frequent, "b").collect()
                 if True)
    assert [x[1] for x in got] == [0, 5, 0, None]
