"""Ordering of change versions.

Latest wins: the greatest change time, then a delete before an update before an
insert before any unknown code, then the greatest payload fingerprint.  The key
is a struct so a single ``max_by`` or ``max`` picks the winner; Spark orders a
NULL struct field below every value, so versions without a change time lose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "I", "U", "D"
KNOWN_OPS = (INSERT, UPDATE, DELETE)


def op_rank(op: Column | str) -> Column:
    """3 for 'D', 2 for 'U', 1 for 'I', 0 for anything else (exact text)."""
    o = F.col(op) if isinstance(op, str) else op
    return (
        F.when(o == DELETE, F.lit(3))
        .when(o == UPDATE, F.lit(2))
        .when(o == INSERT, F.lit(1))
        .otherwise(F.lit(0))
    )


def version_key(
    updated_at: Column | str = "updated_at",
    op: Column | str = "op",
    feature_hash: Column | str = "feature_hash",
) -> Column:
    """Struct whose maximum is the winning version of a key."""
    u = F.col(updated_at) if isinstance(updated_at, str) else updated_at
    h = F.col(feature_hash) if isinstance(feature_hash, str) else feature_hash
    return F.struct(u.alias("updated_at"), op_rank(op).alias("op_rank"), h.alias("feature_hash"))


def is_delete(op: Column | str = "op") -> Column:
    """True only for the exact delete code; NULL-safe."""
    o = F.col(op) if isinstance(op, str) else op
    return F.coalesce(o == DELETE, F.lit(False))
