"""Deletes that older updates reached only afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.changes import is_delete
from strata.operators.cdc import require_fields


def late_delete_holds(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Deletes after which an older update of the same key landed, and whether they held.

    ``bronze`` carries ``arrived_at``.  A delete is one change time of a key, landed when its
    first copy did.  It holds if ``silver``, merged from the same changes as they landed, has no row of
    the key or one newer than the delete.
    Updates that share a change time and a landing time are counted before the join.
    """
    changes = require_fields(bronze).where(F.col("updated_at").isNotNull())
    deletes = (
        changes.where(is_delete("op"))
        .groupBy("pk", F.col("updated_at").alias("deleted_at"))
        .agg(F.min("arrived_at").alias("delete_landed_at"), F.first("user_id").alias("user_id"), F.first("event_type").alias("event_type"))
    )
    updates = changes.where(F.col("op") == "U").groupBy("pk", "updated_at", "arrived_at").agg(F.count(F.lit(1)).alias("n"))
    late = (
        deletes.join(updates, "pk")
        .where((F.col("updated_at") < F.col("deleted_at")) & (F.col("arrived_at") > F.col("delete_landed_at")))
        .groupBy("pk", "deleted_at", "user_id", "event_type", "delete_landed_at")
        .agg(F.sum("n").alias("late_updates"), F.max("arrived_at").alias("last_update_landed_at"))
    )
    state = silver.select("pk", F.struct("updated_at").alias("kept"))
    held = F.col("kept").isNull() | F.coalesce(F.col("kept.updated_at") > F.col("deleted_at"), F.lit(False))
    return late.join(state, "pk", "left").select(
        "pk", "deleted_at", "user_id", "event_type", "delete_landed_at", "late_updates", "last_update_landed_at", held.alias("held")
    )
