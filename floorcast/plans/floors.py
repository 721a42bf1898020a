"""Pricing jobs: floors that would have earned most, price history and estimates, and lasting price changes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcast.config import DEFAULT
from floorcast.operators.running import running_totals
from floorcast.operators.trimming import cpm_threshold, with_cpm
from floorcast.sources.tables import auctions
from floorcast.sql import PRICED_ROWS_SQL, TRIMMED_ROWS_SQL

# Revenue, in feed units, of one impression at a CPM of 1.
PER_IMPRESSION = 1 / (DEFAULT.revenue_scale * DEFAULT.per_mille)

# Earnings that differ by less than this share are ties.
ROUNDING = 1e-9


def best_floors(bids: DataFrame) -> DataFrame:
    """Per ad unit, the floor at which its ``bids`` (ad_unit_id, cpm, measurable_impressions) earn most.

    A bid at or above the floor earns the floor, so only observed prices can be best.
    What each of them would earn follows from the impressions at or above it: a
    running sum over the sorted prices, which is spread over tasks however many bids
    one ad unit has.
    """
    prices = bids.groupBy("ad_unit_id", "cpm").agg(F.count(F.lit(1)).alias("n"),
                                                   F.sum("measurable_impressions").alias("impressions"))
    floors = (running_totals(prices, ["ad_unit_id"], [F.desc("cpm")], {"sold": F.col("impressions")})
              .withColumn("earned", F.col("cpm") * F.col("sold") * PER_IMPRESSION))
    best = floors.groupBy("ad_unit_id").agg(F.sum("n").alias("n_bids"), F.max("earned").alias("most"))
    return (floors.join(best, "ad_unit_id").where(F.col("earned") >= F.col("most") * (1 - ROUNDING))
            .groupBy("ad_unit_id", "n_bids").agg(F.min("cpm").alias("floor_cpm"), F.min_by("earned", "cpm").alias("earned")))


def best_floor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each ad slot's best floor in the train period, and what it would have earned in the test period."""
    priced = with_cpm(auctions(spark, root))
    threshold = F.lit(cpm_threshold(priced)).cast("double")
    bids = priced.where((F.col("cpm") > 0) & (F.col("measurable_impressions") > 0))
    floors = best_floors(bids.where((F.col("cpm") <= threshold) & (F.col("date") < F.lit(DEFAULT.cutoff))))
    sells = F.col("cpm") >= F.col("floor_cpm")
    replay = (bids.where(F.col("date") >= F.lit(DEFAULT.cutoff)).join(floors, "ad_unit_id")
              .groupBy("ad_unit_id").agg(
                  F.count(F.lit(1)).alias("n_test"), F.count_if(sells).alias("n_test_sold"),
                  F.sum(F.when(sells, F.col("floor_cpm") * F.col("measurable_impressions") * PER_IMPRESSION)).alias("test_earned"),
                  F.sum("total_revenue").alias("test_revenue")))
    return floors.join(replay, "ad_unit_id", "left").select(
        "ad_unit_id", "n_bids", "floor_cpm", "earned",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_test", "n_test_sold", "test_earned", "test_revenue")])


# Tries every observed price as the floor.
BEST_FLOOR_PRICES_SQL = "WITH" + TRIMMED_ROWS_SQL + """,
bids AS (SELECT * FROM trimmed WHERE cpm > 0 AND measurable_impressions > 0 AND date < DATE '2019-06-23'),
test AS (SELECT * FROM priced WHERE cpm > 0 AND measurable_impressions > 0 AND date >= DATE '2019-06-23'),
tried AS (SELECT f.ad_unit_id, f.cpm, sum(f.cpm * b.measurable_impressions / 100000) AS earned, count(*) AS n
          FROM (SELECT DISTINCT ad_unit_id, cpm FROM bids) f JOIN bids b ON b.ad_unit_id = f.ad_unit_id AND b.cpm >= f.cpm
          GROUP BY ALL),
best AS (SELECT ad_unit_id, min(cpm) AS floor_cpm, arg_min(earned, cpm) AS earned
         FROM tried JOIN (SELECT ad_unit_id, max(earned) AS most FROM tried GROUP BY ad_unit_id) USING (ad_unit_id)
         WHERE earned >= most * (1 - 1e-9) GROUP BY ad_unit_id)
SELECT ad_unit_id, (SELECT count(*) FROM bids b WHERE b.ad_unit_id = best.ad_unit_id) AS n_bids, floor_cpm, earned,
       count(t.row_key) AS n_test, count(t.row_key) FILTER (WHERE t.cpm >= floor_cpm) AS n_test_sold,
       coalesce(sum(floor_cpm * t.measurable_impressions / 100000) FILTER (WHERE t.cpm >= floor_cpm), 0) AS test_earned,
       coalesce(sum(t.total_revenue), 0) AS test_revenue
FROM best LEFT JOIN test t USING (ad_unit_id) GROUP BY ALL"""


HISTORY_DAYS = 28


def _price(n: str, revenue: str, impressions: str) -> Column:
    """CPM of a set of rows from its sums; 0 without impressions, null without rows."""
    return (F.when(F.col(n) == 0, F.lit(None).cast("double")).when(F.col(impressions) == 0, F.lit(0.0))
            .otherwise(F.col(revenue) * DEFAULT.revenue_scale / F.col(impressions) * DEFAULT.per_mille))


def known_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each ad slot's price over the 28 days before a day, as known when that day began and in hindsight.

    Rows are first added up by ad unit, report day and day of loading; only these
    few totals are then handed to each of the 28 days that look back on them.
    """
    rows = auctions(spark, root).where(F.col("date").isNotNull())
    totals = rows.groupBy("ad_unit_id", "date", F.to_date("loaded_at").alias("loaded_on")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("measurable_impressions"), F.lit(0)).alias("impressions"))
    seen_from = F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", HISTORY_DAYS)))
    known = F.col("loaded_on") < F.col("day")

    def sums(prefix: str, counted: Column) -> list[Column]:
        return [F.sum(F.when(counted, F.col(c)).otherwise(0)).alias(f"{prefix}_{c}") for c in ("n", "revenue", "impressions")]
    past = (totals.select("ad_unit_id", seen_from.alias("day"), "loaded_on", "n", "revenue", "impressions")
            .groupBy("ad_unit_id", "day").agg(*sums("known", known), *sums("past", F.lit(True))))
    days = totals.select("ad_unit_id", F.col("date").alias("day")).distinct()
    return days.join(past, ["ad_unit_id", "day"], "left").select(
        "ad_unit_id", F.col("day").alias("date"),
        F.coalesce("known_n", F.lit(0)).alias("n_known"), _price("known_n", "known_revenue", "known_impressions").alias("known_cpm"),
        F.coalesce("past_n", F.lit(0)).alias("n_past"), _price("past_n", "past_revenue", "past_impressions").alias("hindsight_cpm"))


def _price_sql(known: str) -> str:
    rows = f"count(r.row_key) FILTER (WHERE {known})"
    impressions = f"coalesce(sum(r.measurable_impressions) FILTER (WHERE {known}), 0)"
    return (f"{rows}, CASE WHEN {rows} = 0 THEN NULL WHEN {impressions} = 0 THEN 0 ELSE "
            f"coalesce(sum(r.total_revenue) FILTER (WHERE {known}), 0) * 100 / {impressions} * 1000 END")


KNOWN_PRICE_HISTORY_SQL = f"""
WITH days AS (SELECT DISTINCT ad_unit_id, date FROM auction_results WHERE date IS NOT NULL)
SELECT d.ad_unit_id, d.date, {_price_sql("r.loaded_at < d.date")}, {_price_sql("true")}
FROM days d LEFT JOIN auction_results r ON r.ad_unit_id = d.ad_unit_id AND r.date BETWEEN d.date - 28 AND d.date - 1
GROUP BY d.ad_unit_id, d.date"""


# Rows that a mean of the level above counts for.
PRIOR_ROWS = 20


def order_price_estimates(spark: SparkSession, root: str) -> DataFrame:
    """CPM of every advertiser order, drawn towards the advertiser's and the overall mean the fewer rows it has.

    One pass adds up rows and prices per order; advertisers and the overall mean are sums of those.
    """
    priced = with_cpm(auctions(spark, root))
    train = F.coalesce((F.col("cpm") <= F.lit(cpm_threshold(priced)).cast("double"))
                       & (F.col("date") < F.lit(DEFAULT.cutoff)), F.lit(False))
    orders = priced.groupBy("advertiser_id", "order_id").agg(
        F.count_if(train).alias("n_order"), F.coalesce(F.sum(F.when(train, F.col("cpm"))), F.lit(0.0)).alias("order_sum"))
    advertisers = orders.groupBy("advertiser_id").agg(F.sum("n_order").alias("n_advertiser"),
                                                      F.sum("order_sum").alias("advertiser_sum"))
    overall = F.lit(advertisers.agg(F.try_divide(F.sum("advertiser_sum"), F.sum("n_advertiser"))).first()[0]).cast("double")
    advertisers = advertisers.select(
        F.col("advertiser_id").alias("_advertiser"), "n_advertiser",
        ((F.col("advertiser_sum") + PRIOR_ROWS * overall) / (F.col("n_advertiser") + PRIOR_ROWS)).alias("advertiser_cpm"))
    return (orders.join(advertisers, F.col("advertiser_id").eqNullSafe(F.col("_advertiser")))
            .select("advertiser_id", "order_id", "n_order", "n_advertiser", "advertiser_cpm",
                    ((F.col("order_sum") + PRIOR_ROWS * F.col("advertiser_cpm")) / (F.col("n_order") + PRIOR_ROWS)).alias("order_cpm")))


ORDER_PRICE_ESTIMATES_SQL = "WITH" + TRIMMED_ROWS_SQL + """,
train AS (SELECT * FROM trimmed WHERE date < DATE '2019-06-23'),
pairs AS (SELECT DISTINCT advertiser_id, order_id FROM auction_results),
a AS (SELECT p.advertiser_id, count(t.row_key) AS n,
             (count(t.row_key) * coalesce(avg(t.cpm), 0) + 20 * (SELECT avg(cpm) FROM train)) / (count(t.row_key) + 20) AS cpm
      FROM (SELECT DISTINCT advertiser_id FROM pairs) p LEFT JOIN train t ON t.advertiser_id IS NOT DISTINCT FROM p.advertiser_id
      GROUP BY p.advertiser_id),
o AS (SELECT p.advertiser_id, p.order_id, count(t.row_key) AS n, coalesce(avg(t.cpm), 0) AS m
      FROM pairs p LEFT JOIN train t ON t.advertiser_id IS NOT DISTINCT FROM p.advertiser_id
                                        AND t.order_id IS NOT DISTINCT FROM p.order_id
      GROUP BY p.advertiser_id, p.order_id)
SELECT o.advertiser_id, o.order_id, o.n, a.n, a.cpm, (o.n * o.m + 20 * a.cpm) / (o.n + 20)
FROM o JOIN a ON a.advertiser_id IS NOT DISTINCT FROM o.advertiser_id"""


def daily_medians(priced: DataFrame) -> DataFrame:
    """``ad_unit_id, date, median``: the smallest CPM with at least half of the unit's values of the day at or below it."""
    day = ["ad_unit_id", "date"]
    counts = priced.where(F.col("date").isNotNull() & F.col("cpm").isNotNull()).groupBy(*day, "cpm").agg(
        F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, day, [F.asc("cpm")], {"rank": F.col("n")})
    totals = ranked.groupBy(*day).agg(F.sum("n").alias("total"))
    return ranked.join(totals, day).where(2 * F.col("rank") >= F.col("total")).groupBy(*day).agg(F.min("cpm").alias("median"))


# Fewest days between two shifts, and how many times the noise a cut must save.
LEAST_DAYS, CUT_WEIGHT = 7, 3.0


def level_cuts(values: np.ndarray) -> list[int]:
    """Where to cut a series so that squared distances from the means of its runs, plus a price per cut, are least.

    Of equally good ways the one with the fewest, then the earliest cuts.  The best
    way to cut what follows each position is found from the end of the series backwards.
    """
    n = len(values)
    x = values - values.mean()
    noise = np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0.0
    if n < 2 * LEAST_DAYS or noise == 0:
        return []
    price = CUT_WEIGHT * noise * math.log(n)
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    tie = ROUNDING * (squares[-1] + price)
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n], cuts[n] = -price, -1  # the last run ends without a cut
    for start in range(n - LEAST_DAYS, -1, -1):
        ends = np.arange(start + LEAST_DAYS, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + price + cost[ends]
        good = ends[total <= total.min() + tie]
        end = good[np.argmin(cuts[good])]
        cost[start], cuts[start], following[start] = total[end - start - LEAST_DAYS], cuts[end] + 1, end
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


SHIFTS_SCHEMA = "ad_unit_id int, shift_date date, cpm_before double, cpm_after double, n_before bigint, n_after bigint"


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date")
    values = series["median"].to_numpy()
    cuts = level_cuts(values)
    runs = np.split(values, cuts)
    return pd.DataFrame([(series["ad_unit_id"].iloc[0], series["date"].iloc[cut], a.mean(), b.mean(), len(a), len(b))
                         for cut, a, b in zip(cuts, runs, runs[1:])],
                        columns=["ad_unit_id", "shift_date", "cpm_before", "cpm_after", "n_before", "n_after"])


def cpm_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The days on which an ad slot's daily median CPM moved for good.

    A series has one value per day, so each ad unit's fits a task whatever its number of rows.
    """
    return daily_medians(with_cpm(auctions(spark, root))).groupBy("ad_unit_id").applyInPandas(_shifts, SHIFTS_SCHEMA)


DAILY_MEDIANS_SQL = "WITH" + PRICED_ROWS_SQL + """
SELECT ad_unit_id, date, quantile_disc(cpm, 0.5) FROM priced WHERE date IS NOT NULL AND cpm IS NOT NULL GROUP BY ALL"""
