"""Mixing sources to target weights, with built-in DataFrame functions only.

Targets come from capped water-filling: every source is given its weight's
share of the total, sources are clamped at `max_epochs` times their size, and
the excess is dealt out again by weight until no target is above its cap.
A source whose target is 2.4 times its size is then taken twice as a whole,
plus a seeded selection of documents that makes up the remaining 0.4.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir

# What separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\v\f\r"

# The rules of up to so many sources are broadcast; those of more are joined by source.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.size(F.split(trimmed, f"[{WHITE_SPACE}]+"))
    return F.when(F.length(trimmed) > 0, words).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_epochs: float) -> DataFrame:
    """Target size per source, from its total size.

    `sizes` has one row per source: `source`, `source_size`. Sources take the
    weights in order of their names by code point, null last, starting again
    after the last weight. The result adds `weight` and `target`; targets add
    up to the total size of all sources.

    With a common level L, every target is min(cap, L * weight). Let the sources
    be in order of cap / weight. If those before the n-th are capped and the rest
    share what is left by weight, the level is what is left over the rest's
    weights. It rises while the n-th would still exceed its cap and falls after
    that, so L is its maximum. This orders one row per source, never documents.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ranked = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int"))
    ).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        ranked.withColumn("level", left / shares)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def mix(
    docs: DataFrame,
    weights: list[float],
    *,
    max_epochs: float = 3.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    result: str = "mix",
) -> DataFrame:
    """Add how often the mix takes each document, as a struct column.

    The struct holds `size` (words), `source_size`, `target` and `copies`.
    A source's selection takes documents in the order of a seeded hash of key
    and text while they fit, so its size misses the target by half a document
    at most, and another run selects the same ones. Rows equal in key and text
    are taken or left together.

    A null text has size 0; null is a source of its own, the last. Documents
    of size 0 are taken like others. A column named `result` is replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    hash_range = F.shiftrightunsigned(order, 48)
    sizes = docs.select(
        F.col(source).alias("source"), order.alias("order"), hash_range.alias("range"), word_count(F.col(text)).alias("size")
    ).checkpoint()
    by_range = sizes.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(
        by_range.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs
    )
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Rounding must not turn 3 whole epochs into 2 and almost one more.
    targets = targets.withColumn("whole", F.floor(epochs + 1e-9)).withColumn(
        "extra", F.greatest(F.lit(0.0), epochs - F.col("whole")) * F.col("source_size")
    )

    # The hash range in which a source's extra words are reached, then the place within it.
    upto = Window.partitionBy("source").orderBy("range")
    reached = (
        by_range.withColumn("upto", F.sum("range_size").over(upto))
        .withColumn("before", F.col("upto") - F.col("range_size"))
        .join(targets.select(F.col("source").alias("of"), "extra"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("extra") > 0) & (F.col("upto") > F.col("extra")) & (F.col("before") <= F.col("extra")))
        .select("of", F.col("range").alias("last_range"), "before", "extra")
    )
    within = Window.partitionBy("of").orderBy("order")
    ends = (
        sizes.join(reached, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last_range")))
        .groupBy("of", "last_range", "before", "extra", "order")
        .agg(F.sum("size").alias("size"))
        .withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
        .groupBy("of", "last_range")
        .agg(F.min(F.when(F.col("middle") > F.col("extra"), F.col("order"))).alias("first_left"))
    )
    rules = (
        targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
        .select(
            F.struct("source", "source_size", "target", "whole", "last_range", "first_left").alias(result)
        )
        .checkpoint()
    )
    if rules.count() <= BROADCAST_SOURCES:
        rules = F.broadcast(rules)
    mixed = docs.drop(result).join(rules, F.col(source).eqNullSafe(F.col(f"{result}.source")), "left")
    chosen = (hash_range < F.col(f"{result}.last_range")) | (
        (hash_range == F.col(f"{result}.last_range"))
        & F.coalesce(order < F.col(f"{result}.first_left"), F.lit(True))
    )
    copies = F.col(f"{result}.whole") + F.coalesce(chosen, F.lit(False)).cast("long")
    return mixed.withColumn(
        result,
        F.struct(
            word_count(F.col(text)).alias("size"),
            F.col(f"{result}.source_size").alias("source_size"),
            F.col(f"{result}.target").alias("target"),
            copies.alias("copies"),
        ),
    )


def repeat(docs: DataFrame, copies: Column) -> DataFrame:
    """Each row `copies` times (none for 0), with the columns of `docs`."""
    copy = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    return docs.withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).drop(copy)
