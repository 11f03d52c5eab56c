"""Time parsing, calendar helpers and hashing on hand-picked values."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from strata.functions.hashing import NULL_TOKEN, event_key, packed_hash, sha256_hex, unpacked_hash
from strata.functions.times import parse_utc_time, utc_date, utc_hour, utc_text, utc_weekday, week_start

UTC = dt.timezone.utc

ACCEPTED = {
    "2024-03-01T00:53:08.992942Z": dt.datetime(2024, 3, 1, 0, 53, 8, 992942, tzinfo=UTC),
    "2024-03-01T00:10:58.853Z": dt.datetime(2024, 3, 1, 0, 10, 58, 853000, tzinfo=UTC),
    "2024-03-01T01:24:40+01:00": dt.datetime(2024, 3, 1, 0, 24, 40, tzinfo=UTC),
    "2024-02-29T19:37:45-07:00": dt.datetime(2024, 3, 1, 2, 37, 45, tzinfo=UTC),
    "2024-03-01 00:42:05": dt.datetime(2024, 3, 1, 0, 42, 5, tzinfo=UTC),
    "2024-03-01 01:41:31.753074": dt.datetime(2024, 3, 1, 1, 41, 31, 753074, tzinfo=UTC),
}
# Junk of the kinds producers send; made up for the test.
REJECTED = ["N/A", "yesterday", "1709300000", "2024/03/05 10:00", "", "2024-02-30T25:61:00Z",
            "2024-02-30T10:00:00Z", "2024-03-01T00:00:00", "2024-03-01", " 2024-03-01T00:00:00Z"]


def _instant(value):
    return None if value is None else value.replace(tzinfo=UTC) if value.tzinfo is None else value


def test_accepted_time_forms(spark):
    df = spark.createDataFrame([(k,) for k in ACCEPTED], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_utc_time("s").alias("t")).collect()}
    for text, expected in ACCEPTED.items():
        assert _instant(got[text]).astimezone(UTC) == expected, text


def test_rejected_time_forms_are_null(spark):
    df = spark.createDataFrame([(k,) for k in REJECTED] + [(None,)], "s string")
    assert df.select(parse_utc_time("s").alias("t")).where(F.col("t").isNotNull()).count() == 0


def test_calendar_helpers_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2024-03-03T23:30:00Z",)], "s string").select(parse_utc_time("s").alias("t"))
        row = df.select(
            utc_date("t").alias("d"), utc_hour("t").alias("h"), utc_weekday("t").alias("w"),
            utc_text("t").alias("x"), week_start(utc_date("t")).alias("m"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["d"] == dt.date(2024, 3, 3)
    assert row["h"] == 23
    assert row["w"] == 7  # Sunday
    assert row["x"] == "2024-03-03 23:30:00.000000"
    assert row["m"] == dt.date(2024, 2, 26)


def test_null_token_separates_positions(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    plain = {r[0] for r in df.select(sha256_hex([F.col("x"), F.col("y"), F.col("z")])).collect()}
    tokened = {r[0] for r in df.select(sha256_hex([F.col("x"), F.col("y"), F.col("z")], NULL_TOKEN)).collect()}
    assert len(plain) == 1
    assert len(tokened) == 2


def test_event_key_matches_hashlib(spark):
    df = spark.createDataFrame([("u1", "click", "2024-03-01T10:00:00.5Z")], "u string, e string, s string")
    key = df.select(event_key(F.col("u"), F.col("e"), parse_utc_time("s"))).first()[0]
    expected = hashlib.sha256(b"u1||click||2024-03-01 10:00:00.500000").hexdigest()
    assert key == expected


@pytest.mark.parametrize("amount,text", [(1e7, "10000000.00"), (36.620000000000005, "36.62"), (-5.0, "-5.00")])
def test_amount_text_in_fingerprint(spark, amount, text):
    from strata.functions.hashing import canonical_text
    from pyspark.sql.types import DoubleType

    df = spark.createDataFrame([(amount,)], "a double")
    assert df.select(canonical_text(F.col("a"), DoubleType())).first()[0] == text


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_utc_text_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2024-11-03T05:30:00Z", "2024-11-03T06:30:00.120000Z", "2024-03-10T07:00:00Z", "1969-12-31T23:59:59.5Z", "2024-03-10T07:00:00Z\n"]
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(utc_text(parse_utc_time("t")).alias("u"))
        assert [r.u for r in rows.collect()] == [
            "2024-11-03 05:30:00.000000",
            "2024-11-03 06:30:00.120000",
            "2024-03-10 07:00:00.000000",
            "1969-12-31 23:59:59.500000",
            None,
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_packed_hashes_are_half_as_long_and_keep_order_and_text(spark):
    hashes = [hashlib.sha256(bytes([i])).hexdigest() for i in range(20)]
    others = ["", "ab", "x" * 64, hashes[0].upper(), hashes[0][:32], "\x01" + "a" * 32, "Ä"]
    rows = spark.createDataFrame([(t,) for t in [None, *others, *hashes]], "t string")
    found = rows.select("t", packed_hash("t").alias("p"), unpacked_hash(packed_hash("t")).alias("again")).collect()
    assert all(r.again == r.t for r in found)
    packed = {r.t: bytes(r.p) for r in found if r.t is not None}
    assert all(len(packed[h]) == 33 for h in hashes)
    assert sorted(packed, key=packed.get) == sorted(others, key=str.encode) + sorted(hashes)
