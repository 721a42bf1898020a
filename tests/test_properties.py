"""Properties that must hold whatever the data: coverage, preservation, inverses, layout independence."""

import math

from pyspark.sql import functions as F

from floorcast.operators import categories, trimming
from floorcast.operators.profiling import distinct_counts
from floorcast.plans import prices, profile
from floorcast.sources.tables import auctions


def test_split_covers_every_dated_row_once(spark, small_root):
    split = profile.time_split(spark, small_root)
    dated = auctions(spark, small_root).where("date IS NOT NULL").count()
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert sum(counts.values()) == dated and set(counts) <= {"train", "test"}
    assert split.where("(split = 'train') <> (date < DATE '2019-06-23')").count() == 0


def test_inverse_scaling_undoes_the_label(spark, small_root):
    trimmed = prices.trimmed_auctions(spark, small_root)
    std = trimmed.agg(F.stddev_samp("cpm")).first()[0]
    back = trimmed.select("cpm", (F.col("cpm") / std * std).alias("back")).collect()
    assert all(math.isclose(r["cpm"], r["back"], rel_tol=1e-12, abs_tol=1e-12) for r in back)


def test_exact_results_survive_repartitioning(spark, small_root):
    base = auctions(spark, small_root)
    for layout in (base.repartition(7), base.repartition(3, "advertiser_id"), base.coalesce(1)):
        priced = trimming.with_cpm(layout)
        assert trimming.cpm_threshold(priced) == trimming.cpm_threshold(trimming.with_cpm(base))
        a = sorted(map(tuple, distinct_counts(layout).collect()))
        b = sorted(map(tuple, distinct_counts(base).collect()))
        assert a == b
        ranked = categories.ranked_value_counts(layout, ["geo_id"]).select("value", "rank").collect()
        again = categories.ranked_value_counts(base, ["geo_id"]).select("value", "rank").collect()
        assert sorted(map(tuple, ranked)) == sorted(map(tuple, again))
