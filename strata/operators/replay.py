"""Replay recorded ingest runs and measure current state after each one.

Run k takes up the files listed by runs 1..k.  A change row first counts at
``k0``, the first run listing its file.  The live/dead status of each key can
only change at the k0 values of its own rows, so keys emit +1/-1 deltas there;
users emit deltas when their live key count crosses zero.  Prefix sums over the
(small) run sequence give the Silver size and live users after every run,
without rebuilding state once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.changes import is_delete
from strata.operators.cdc import version_order, require_fields


def ordered_runs(runs: DataFrame) -> DataFrame:
    """Distinct successful ingest runs numbered by start time (``k`` from 1)."""
    ok = runs.where((F.col("job_name") == "bronze_ingest") & (F.col("status") == "SUCCESS")).dropDuplicates()
    order = Window.orderBy("started_at", "run_id", F.col("finished_at").asc_nulls_last())
    return ok.withColumn("k", F.row_number().over(order))


def file_first_run(runs_k: DataFrame) -> DataFrame:
    """Each listed file with the first run index that took it up."""
    return (
        runs_k.select("k", F.explode("files").alias("batch_file"))
        .groupBy("batch_file")
        .agg(F.min("k").alias("k0"))
    )


def replay_sizes(feed_bronze: DataFrame, runs: DataFrame) -> DataFrame:
    """Per recorded run: files taken up, Bronze rows, Silver rows and live users so far.

    ``feed_bronze`` is the change feed converted to Bronze rows (``batch_file``
    kept); ``runs`` is the run log.
    """
    runs_k = ordered_runs(runs)
    first = file_first_run(runs_k)
    tagged = feed_bronze.join(first, "batch_file")

    files_at = first.groupBy("k0").agg(F.count(F.lit(1)).alias("d_files"))
    rows_at = tagged.groupBy("k0").agg(F.count(F.lit(1)).alias("d_rows"))

    valid = require_fields(tagged)
    per_cut = valid.groupBy("pk", "k0").agg(
        F.max_by(F.struct("user_id", "op"), version_order()).alias("v"), F.max(version_order()).alias("key")
    )
    upto = Window.partitionBy("pk").orderBy("k0").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    order = Window.partitionBy("pk").orderBy("k0")
    status = per_cut.select(
        "pk", "k0", F.max_by("v", "key").over(upto).alias("best")
    ).select("pk", "k0", F.col("best.user_id").alias("user_id"), (~is_delete("best.op")).cast("int").alias("live"))
    key_delta = status.withColumn(
        "delta", F.col("live") - F.coalesce(F.lag("live").over(order), F.lit(0))
    ).where(F.col("delta") != 0)

    keys_at = key_delta.groupBy("k0").agg(F.sum("delta").alias("d_keys"))
    user_step = key_delta.groupBy("user_id", "k0").agg(F.sum("delta").alias("d"))
    user_order = Window.partitionBy("user_id").orderBy("k0")
    user_running = Window.partitionBy("user_id").orderBy("k0").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    user_live = user_step.withColumn("n", F.sum("d").over(user_running)).withColumn(
        "alive", (F.col("n") > 0).cast("int")
    )
    user_delta = user_live.withColumn(
        "ud", F.col("alive") - F.coalesce(F.lag("alive").over(user_order), F.lit(0))
    ).where(F.col("ud") != 0)
    users_at = user_delta.groupBy("k0").agg(F.sum("ud").alias("d_users"))

    steps = runs_k.select("run_id", "started_at", F.col("k").alias("k0"))
    for part in (files_at, rows_at, keys_at, users_at):
        steps = steps.join(part, "k0", "left")
    running = Window.orderBy("k0").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = steps.select(
        "run_id",
        "started_at",
        *[
            F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))).over(running), F.lit(0)).cast("bigint").alias(name)
            for c, name in (
                ("d_files", "files"),
                ("d_rows", "bronze_rows"),
                ("d_keys", "silver_rows"),
                ("d_users", "live_users"),
            )
        ],
    )
    return out
