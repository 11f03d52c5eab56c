"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation.
"""

from strata.functions.changes import op_rank, version_key
from strata.functions.hashing import event_key, payload_hash, sha256_hex
from strata.functions.times import (
    days_between,
    parse_utc_time,
    utc_date,
    utc_hour,
    utc_text,
    utc_weekday,
    week_start,
)

__all__ = [
    "days_between",
    "event_key",
    "op_rank",
    "parse_utc_time",
    "payload_hash",
    "sha256_hex",
    "utc_date",
    "utc_hour",
    "utc_text",
    "utc_weekday",
    "version_key",
    "week_start",
]
