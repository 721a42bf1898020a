"""Mix sources to target weights by weighted random order (Efraimidis-Spirakis).

Each source gets a word budget from its weight.  A budget of several times the
source's size takes whole epochs first; the fraction left over is filled with
documents in the order of exponential keys divided by their quality weight, so
better documents tend to come first.  Prefix sums run in two levels: within a
narrow slot of key values, then over the slots of a source, so a source that
holds most rows is spread over many tasks.

Defined results for unusual input: null or empty texts have size 0 and are never
taken; a null source is a source of its own, last in order; equal keys are
ordered by id and size; rows that share an id are taken alike; documents may lack an id; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorcast.llm.text import as_given, spare_name, staged, unit_hash, with_ids, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SLOT_ROWS = 1000


def quality_weight(text: str) -> F.Column:
    """Share of letters and spaces in the text, between 0.05 and 1: markup, tables and junk rank lower."""
    plain = F.length(F.regexp_replace(F.col(text), r"[^\p{L} ]+", ""))
    return F.coalesce(F.greatest(F.lit(0.05), plain / F.greatest(F.length(text), F.lit(1))), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word target per source: the total shared by weight, capped at ``max_epochs`` times the source.

    ``sizes`` has one row per source (source, source_size).  What a cap cuts off
    is shared by weight among the others until none is above its cap: every
    target is ``min(cap, level * weight)``, and the level that spends the whole
    total is the largest of the levels got by capping the sources one by one,
    scarcest first.
    """
    every = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))
    capped = weighed.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    scarcest = every.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(scarcest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    from_here = F.sum("weight").over(scarcest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = capped.withColumn("level", (F.sum("source_size").over(every) - before) / from_here)
    return (levels.withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes from each document; see :func:`taken_words`.  Documents may lack an id."""
    return as_given(taken_words(with_ids(docs), **options))


def taken_words(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                seed: int = 17) -> DataFrame:
    """How many words the mix takes from each document.

    Returns doc_id, size, source, source_size, target, taken.  A source's taken
    words add up to its target, rounded; the last document of a partial epoch
    may be taken in part.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               quality_weight("text").alias("quality")), "mixing")
    # Null-safe join key: a null source is a source like any other.
    keyed = sized.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    # How many rows have about which quality, in steps of 1/20.
    rows = {r["about"]: r["n"] for r in sized.groupBy((F.round(F.col("quality") * 20) / 20).alias("about"))
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = sum(rows.values()) // SLOT_ROWS + 1
    order = -F.log(unit_hash("doc_id", F.lit(seed))) / F.col("quality")
    # The share of all rows that come earlier, so slots are alike in size however low the quality of a source.
    earlier_share = sum((n / sum(rows.values()) * (1 - F.exp(-about * F.col("order"))) for about, n in rows.items()), F.lit(0.0))
    placed = keyed.withColumn("order", order).withColumn("slot", F.floor(earlier_share * slots))
    by_slot = placed.groupBy("source_key", "source", "slot").agg(F.sum("size").alias("words"))
    targets = source_targets(by_slot.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    targets = targets.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    earlier = Window.partitionBy("source_key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (by_slot.drop("source").withColumn("ahead", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
             .drop("words").join(targets, "source_key"))
    in_slot = (Window.partitionBy("source_key", "slot").orderBy("order", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    part = F.round(F.col("target")).cast("long") - F.col("epochs") * F.col("source_size")
    start = F.col("ahead") + F.col("reached") - F.col("size")
    return (placed.withColumn("reached", F.sum("size").over(in_slot))
            .join(ahead, ["source_key", "slot"])
            .withColumn("epochs", epochs)
            .withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), part - start)))
            .select("doc_id", "size", "source", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.col("extra")).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with their own columns, once per epoch that takes them.

    A document that the mix takes in part appears whole.
    """
    row_id, copies, copy = (spare_name(docs, n) for n in ("mixed_id", "mixed_copies", "mixed_copy"))
    docs = with_ids(docs)
    shares = (taken_words(docs, **options).where("taken > 0")
              .groupBy(F.col("doc_id").alias(row_id))
              .agg(F.max(F.ceil(F.col("taken") / F.col("size")).cast("int")).alias(copies)))
    return as_given(docs.join(shares, F.col("doc_id") == F.col(row_id))
                    .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
                    .select(*docs.columns))
