"""Row-level validation of raw change records.

Each failing rule adds a reason, in a fixed order, so a quarantined row says
everything that is wrong with it.  Values are checked as sent: case and
surrounding spaces are not corrected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.changes import KNOWN_OPS
from strata.functions.times import parse_utc_time

# Validation reasons, in reporting order.
NULL_USER_ID = "null_user_id"
NULL_EVENT_TYPE = "null_event_type"
BAD_TIMESTAMP = "bad_timestamp"
BAD_UPDATED_AT = "bad_updated_at"
BAD_OP = "bad_op"


def rule_flags() -> dict[str, Column]:
    """Boolean column per rule, True when the row fails it."""
    return {
        NULL_USER_ID: F.col("user_id").isNull(),
        NULL_EVENT_TYPE: F.col("event_type").isNull(),
        BAD_TIMESTAMP: parse_utc_time("timestamp").isNull(),
        BAD_UPDATED_AT: F.col("updated_at").isNotNull() & parse_utc_time("updated_at").isNull(),
        BAD_OP: F.col("op").isNotNull() & ~F.col("op").isin(*KNOWN_OPS),
    }


def failure_reasons() -> Column:
    """Array of the reasons a row fails, in rule order; empty when it passes."""
    flagged = [F.when(flag, F.lit(name)) for name, flag in rule_flags().items()]
    return F.filter(F.array(*flagged), lambda r: r.isNotNull())


def split_valid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with ``reasons``), from one evaluation of the rules."""
    tagged = feed.withColumn("reasons", failure_reasons())
    passing = tagged.where(F.size("reasons") == 0).drop("reasons")
    failing = tagged.where(F.size("reasons") > 0)
    return passing, failing
