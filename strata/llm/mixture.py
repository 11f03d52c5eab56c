"""Mix sources to target weights along a time-varying curriculum.

Every source gets a share of the whole corpus by its weight, but never more than
``MOST_PASSES`` times its own words; what it can't use goes to the others.  A
source is read in a shuffled order, pass after pass, until its target is used up,
so one document at most is taken in part.  How fast a source is read changes
during training: its rate runs linearly from a start to an end value.  The
integral of that rate is the demand so far; inverting it gives the training
position (0 to 1) at which each document comes up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import WORD

#: Weights of the sources in the order of their names, repeated as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: Reading rate of the same sources at the start and the end of training.
RATES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
MOST_PASSES = 3
#: Each source is cut into so many slices of its shuffled order; running totals are
#: built from slice totals, so no task handles a whole source.
SLICES = 4096


def _cycled(values, rank):
    """The value for a 1-based rank, starting over at the end of ``values``."""
    return F.element_at(F.array(*map(F.lit, values)), ((rank - 1) % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Target words per source from (source, source_size).

    With sources in the order of the share at which they reach their limit, ``level`` is
    what a unit of weight would get if all before a row were at their limit.  It rises
    up to the first source that stays below and falls afterwards, so its maximum is the
    final level.  The table has one row per source.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy(most_passes * F.col("source_size") / F.col("weight"), "rank")
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    limit = most_passes * F.col("source_size")
    used_before = F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("weight", _cycled(weights, F.col("rank")))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(used_before, F.lit(0))) / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight")))
        .select("source", "rank", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame, weights=WEIGHTS, rates=RATES, most_passes: int = MOST_PASSES, seed: int = 0
) -> DataFrame:
    """``docs`` with what the mix takes of each, sorted by first training position.

    Adds ``size`` (words), ``source_size``, ``target`` (of the source), ``taken`` (words,
    repeats counted) and ``positions`` (one from 0 to 1 per pass that takes the document,
    first pass first).  Columns of these names in ``docs`` are replaced.  Every row stays;
    rows that the mix leaves out, and null or blank texts, have ``taken`` 0 and no positions,
    and come last.  Null is a source like any other.  Repeated rows count each on its own.
    """
    new = ["size", "source_size", "target", "taken", "positions"]
    kept = {f"kept_{i}": c for i, c in enumerate(docs.columns) if c.lower() not in new}
    sized = docs.select(
        *[F.col(f"`{c}`").alias(k) for k, c in kept.items()],
        F.col("doc_id"),
        F.col("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("order"),
    ).withColumn("slice", F.pmod("order", F.lit(SLICES)))

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, most_passes)
    plan = offsets.alias("o").join(targets.alias("t"), F.expr("o.source <=> t.source")).select(
        F.col("o.source").alias("of"), F.col("slice").alias("part"), "before", "rank", "source_size", "target"
    )

    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size")
    start = F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - F.col("passes") * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("start")))
    first_rate = _cycled([a for a, _ in rates], F.col("rank"))
    last_rate = _cycled([b for _, b in rates], F.col("rank"))

    def position(used):
        """Where the integral of the rate reaches the used share of the target."""
        share = used / F.col("target")
        a, b = F.col("first_rate"), F.col("last_rate")
        return (a + b) * share / (a + F.sqrt(a * a + (b * b - a * a) * share))

    takes = F.col("passes") + F.when(F.col("last") > 0, 1).otherwise(0)
    return (
        sized.join(plan, F.expr("source <=> of AND slice = part"))
        .withColumn("start", start)
        .withColumn("passes", passes)
        .withColumn("rest", rest)
        .withColumn("last", last)
        .withColumn("first_rate", first_rate)
        .withColumn("last_rate", last_rate)
        .withColumn("taken", F.col("passes") * F.col("size") + F.col("last"))
        .withColumn("takes", F.when(F.col("size") > 0, takes).otherwise(0).cast("int"))
        .withColumn(
            "positions",
            F.when(
                F.col("takes") > 0,
                F.transform(
                    F.sequence(F.lit(0), F.col("takes") - 1),
                    lambda p: position(p * F.col("source_size") + F.col("start")),
                ),
            ).otherwise(F.array().cast("array<double>")),
        )
        .orderBy(F.coalesce(F.get("positions", F.lit(0)), 2 + F.col("order") / 2.0**64))
        .select(*[F.col(k).alias(c) for k, c in kept.items()], *new)
    )
