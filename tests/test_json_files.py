"""Raw JSON file parsing, type checks and quarantine on hand-written files."""

from pyspark.sql import functions as F

from strata.sources import json_files
from tests.helpers import ts

# Landed files made up for the test, covering each way a file can be valid or corrupt.
FILES = {
    "array.json": '[\n {"user_id": "u1", "event_type": "click", "timestamp": "2024-03-01T10:00:00Z", "page": "/caf\\u00e9"},\n'
                  ' {"event_type": "purchase", "user_id": "u2", "amount": 12.5, "model_input_flag": true, "context": {"ip": "x"}}\n]',
    "object.json": '  {"user_id": "u3", "event_type": "view", "page": "/café", "op": null}\n',
    "empty.json": "[]",
    "truncated.json": '[{"user_id": "u4", "event_type": "click"},',
    "lines.json": '{"user_id": "u5"}\n{"user_id": "u6"}\n',
    "bad_amount.json": '[{"user_id": "u7", "amount": "12.5"}]',
    "bad_time.json": '{"user_id": "u8", "timestamp": 1709300000}',
    "scalars.json": "[1, 2]",
}


# Texts made up for the test that begin with one valid value, or are one in a lax reading only.
NEARLY_VALID = ['[{"user_id":"u1"}],0] junk', '[{"a":1}],[2]', '{"a":1}junk', '{"a":1},"b":2', "[{'a':1}]", '[{"a":NaN}]', '[{"a":1,"a":2}]', "[null]", ""]


def test_text_behind_a_value_makes_a_file_corrupt(spark):
    rows = [(str(i), ts("2024-03-10T00:00:00Z"), text) for i, text in enumerate(NEARLY_VALID)]
    files = spark.createDataFrame(rows, "file_name string, arrived_at timestamp, content string")
    assert {r.reason for r in json_files.classify_files(files).collect()} == {"not_json"}


def test_files_may_be_larger_than_one_variant(spark):
    record = F.concat(F.lit('{"user_id": "'), F.repeat(F.lit("u"), F.col("id").cast("int") + 1000), F.lit('"}'))
    text = F.concat(F.lit("["), F.array_join(F.array_repeat(record, 40_000), ","), F.lit("]"))
    files = spark.range(1).select(F.lit("large").alias("file_name"), F.lit(None).cast("timestamp").alias("arrived_at"), text.alias("content"))
    assert json_files.read_json_events(files).agg(F.count("user_id"), F.max("record_no")).first() == (40_000, 39_999)


def test_recovery_of_readable_records(spark):
    texts = {
        "cut off": '[{"user_id": "a", "context": {"x": "}"}}, {"user_id": "b"},\n {"user_id": "c", "conte',
        "lines": '{"user_id": "d"}\n{"amount": "12"}\n{"user_id": "e\\u00e9"}\n',
        "junk": 'x {"user_id": "f"}',
        "behind": '[{"user_id": "g"}] {"user_id": "h"}',
        "twice": '[[{"user_id": "i"}]]',
    }
    rows = [(name, None, text) for name, text in texts.items()] + [("null", None, None)]
    files = spark.createDataFrame(rows, "file_name string, arrived_at timestamp, content string")
    found = {(r.file_name, r.record_no): r.user_id for r in json_files.recover_records(files).collect()}
    assert found == {("cut off", 0): "a", ("cut off", 1): "b", ("lines", 0): "d", ("lines", 2): "eé", ("behind", 0): "g"}


def files_df(spark):
    rows = [(name, ts("2024-03-10T00:00:00Z"), text) for name, text in FILES.items()]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, content string")


def test_records_of_valid_files(spark):
    rows = json_files.read_json_events(files_df(spark)).orderBy("file_name", "record_no").collect()
    assert [(r["file_name"], r["record_no"]) for r in rows] == [("array.json", 0), ("array.json", 1), ("object.json", 0)]
    assert rows[0]["page"] == rows[2]["page"] == "/café"
    assert rows[1]["amount"] == 12.5 and rows[1]["model_input_flag"] is True and rows[1]["timestamp"] is None
    assert rows[2]["op"] is None


def test_corrupt_files_and_reasons(spark):
    corrupt = {r["file_name"]: r for r in json_files.corrupt_files(files_df(spark)).collect()}
    assert {k: v["reason"] for k, v in corrupt.items()} == {
        "truncated.json": "not_json",
        "lines.json": "not_json",
        "scalars.json": "not_json",
        "bad_amount.json": "bad_type",
        "bad_time.json": "bad_type",
    }
    assert corrupt["lines.json"]["content"] == FILES["lines.json"]
    assert corrupt["lines.json"]["content_length"] == len(FILES["lines.json"])


def test_field_profile(spark):
    prof = {r["field"]: r for r in json_files.field_profile(files_df(spark)).collect()}
    assert prof["user_id"]["records"] == 5  # array (2), object, bad_amount, bad_time
    assert prof["amount"]["json_types"] == ["number", "string"]
    assert prof["op"]["null_records"] == 1 and prof["op"]["json_types"] == []
    assert prof["context"]["json_types"] == ["object"]
    assert prof["timestamp"]["json_types"] == ["number", "string"]


def test_folder_of_landed_files(spark, tmp_path):
    for name in ("array.json", "truncated.json", "object.json"):
        (tmp_path / "dt=2024-03-10").mkdir(exist_ok=True)
        (tmp_path / "dt=2024-03-10" / name).write_text(FILES[name], encoding="utf-8")
    files = json_files.landed_files(spark, str(tmp_path))
    assert files.count() == 3
    records = json_files.read_json_events(files)
    assert records.count() == 3
    assert [r["reason"] for r in json_files.corrupt_files(files).collect()] == ["not_json"]


def _python_view(content):
    """What a plain JSON parser says about one landed file: (reason, records)."""
    import json

    try:
        value = json.loads(content)
    except ValueError:
        return "not_json", []
    records = value if isinstance(value, list) else [value]
    if not isinstance(value, (list, dict)) or not all(isinstance(r, dict) for r in records):
        return "not_json", []
    strings = ("user_id", "event_type", "timestamp", "page", "device", "op", "updated_at", "source")
    for r in records:
        for k in strings:
            if r.get(k) is not None and not isinstance(r[k], str):
                return "bad_type", records
        amount = r.get("amount")
        if amount is not None and (isinstance(amount, bool) or not isinstance(amount, (int, float))):
            return "bad_type", records
        flag = r.get("model_input_flag")
        if flag is not None and not isinstance(flag, bool):
            return "bad_type", records
    return None, records


def test_landing_files_match_python_json(spark, data_root):
    import os
    from collections import Counter

    from strata.sources import tables

    files = tables.landing_files(spark, os.path.join(data_root, "sf0.1"))
    expected = {r["file_name"]: _python_view(r["content"]) for r in files.collect()}
    corrupt = {r["file_name"]: r["reason"] for r in json_files.corrupt_files(files).collect()}
    assert corrupt == {f: reason for f, (reason, _) in expected.items() if reason}
    got = Counter((r["file_name"], r["record_no"], r["user_id"], r["amount"], r["page"])
                  for r in json_files.read_json_events(files).collect())
    want = Counter((f, i, rec.get("user_id"), None if rec.get("amount") is None else float(rec["amount"]), rec.get("page"))
                   for f, (reason, recs) in expected.items() if not reason for i, rec in enumerate(recs))
    assert got == want
    profile = {r["field"]: (r["records"], r["null_records"]) for r in json_files.field_profile(files).collect()}
    fields = Counter()
    nulls = Counter()
    for reason, recs in expected.values():
        if reason == "not_json":
            continue
        for rec in recs:
            for k, v in rec.items():
                fields[k] += 1
                nulls[k] += v is None
    assert profile == {k: (fields[k], nulls[k]) for k in fields}


def test_text_after_the_value_makes_a_file_corrupt(spark):
    texts = {'[{"user_id":"u1"}]]': "not_json", '{"user_id":"u1"}] junk': "not_json", '{"user_id":"u1"},{}': "not_json", ' [{"user_id":"u1"}] ': None, "": "not_json"}
    files = spark.createDataFrame([(t, None, t) for t in texts], "file_name string, arrived_at timestamp, content string")
    assert {r.file_name: r.reason for r in json_files.classify_files(files).collect()} == texts
