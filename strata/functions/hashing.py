"""Deterministic SHA-256 keys and payload fingerprints.

``event_key`` (the ``pk``) identifies one real event across all its versions;
``payload_hash`` (the ``feature_hash``) fingerprints one exact change record.
Both are lower-case hex SHA-256 over parts joined by ``||``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, TimestampType

from strata.functions.times import utc_text

SEPARATOR = "||"
# Stand-in for NULL inside a payload fingerprint, so (a, NULL, b) and
# (a, b, NULL) hash differently.
NULL_TOKEN = "\\N"
# First byte of a packed hash, and of any other text.
_IS_HASH, _IS_TEXT = bytearray([1]), bytearray([0])


def sha256_hex(parts: Iterable[Column], null_token: str | None = None) -> Column:
    """SHA-256 hex of the parts joined by ``||``.

    Without ``null_token`` NULL parts are skipped; with it they are replaced.
    """
    cols = list(parts)
    if null_token is not None:
        cols = [F.coalesce(c, F.lit(null_token)) for c in cols]
    return F.sha2(F.concat_ws(SEPARATOR, *cols), 256)


def canonical_text(c: Column, data_type: DataType) -> Column:
    """Stable text of a value for fingerprints.

    Doubles use two decimals (so 1e7 reads ``10000000.00`` everywhere), booleans
    ``true``/``false`` and timestamps the UTC key format.
    """
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(c.isNotNull(), F.format_string("%.2f", c))
    if isinstance(data_type, BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(data_type, TimestampType):
        return utc_text(c)
    return c.cast("string")


def payload_hash(columns: Iterable[tuple[str, DataType]]) -> Column:
    """Fingerprint of an exact record: its columns in order, NULL as ``\\N``."""
    parts = [canonical_text(F.col(name), dtype) for name, dtype in columns]
    return sha256_hex(parts, null_token=NULL_TOKEN)


def packed_hash(c: Column | str) -> Column:
    """A SHA-256 hex text as bytes, at half its size, for rows that are shuffled.

    ``unpacked_hash`` gives the same text back.  Hashes keep their order; any other text is kept as it
    is and comes before all hashes, NULL before both.
    """
    text = F.col(c) if isinstance(c, str) else c
    as_hash = F.when((F.length(text) == 64) & (F.lower(text) == text), F.concat(F.lit(_IS_HASH), F.unhex(text)))  # else NULL
    return F.coalesce(as_hash, F.concat(F.lit(_IS_TEXT), text.cast("binary")))


def unpacked_hash(c: Column | str) -> Column:
    """The text that ``packed_hash`` was made from."""
    packed = F.col(c) if isinstance(c, str) else c
    rest = F.substring(packed, 2, 1 << 30)
    return F.when(packed >= F.lit(_IS_HASH), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def event_key(user_id: Column, event_type: Column, event_time: Column) -> Column:
    """Key shared by all versions of one event: user, type and event instant.

    NULL parts are skipped, so a record without a parsable time still gets a
    key; validation decides later whether such rows are kept.
    """
    return sha256_hex([user_id, event_type, utc_text(event_time)])
