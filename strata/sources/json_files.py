"""Raw JSON change files: parse, type-check and quarantine.

A landed file is valid when its whole text, white space aside, is one JSON
array of objects or one JSON object.  Each object is one change record.  Spark
parses the text into a VARIANT, so the JSON type of every field is known and a
record with, say, ``"amount": "12.5"`` marks its whole file as corrupt rather
than being coerced.  Files are processed one row each, in parallel across the
cluster; nothing is collected to the driver.

The text is also parsed inside a longer array: a plain parse would silently keep
only the first value of a file that holds several, or one and then junk.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.schemas import RAW_PAYLOAD

NOT_JSON = "not_json"
BAD_TYPE = "bad_type"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: array, boolean, null, number, object, string."""
    s = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.rlike(_NUMBER_TYPE), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def _records(files: DataFrame, content: str) -> DataFrame:
    """One row per top-level JSON value container, with the file's records array.

    Adds ``records`` (array<variant>, NULL when the text is not one array of
    objects or one object).
    """
    # The parser stops at the bracket that closes the first value.  With the text's own hash behind it,
    # anything but one whole value gives another number of elements, none, or another last one.
    text, mark = F.col(content), F.sha1(content)
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", _STRICT)
    one_value = (F.size(elements) == 2) & (F.get(elements, 1) == mark)
    # Each record is a VARIANT of its own, so the size limit of one holds for a record, not for the file.
    records = F.when(text.rlike(r"^\s*\{"), F.array(F.try_parse_json(text))).otherwise(F.from_json(text, "array<variant>", _STRICT))
    records = F.when(one_value, records)
    all_objects = F.forall(records, lambda r: json_type(r) == "object")
    return files.withColumn("records", F.when(all_objects, records))


def _field(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$['{name}']", "variant")


_EXPECTED_JSON_TYPE = {
    "amount": "number",
    "model_input_flag": "boolean",
}


def _record_ok(record: Column) -> Column:
    checks = []
    for field in RAW_PAYLOAD.fields:
        t = json_type(_field(record, field.name))
        expected = _EXPECTED_JSON_TYPE.get(field.name, "string")
        checks.append(t.isNull() | (t == "null") | (t == expected))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return ok


def classify_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``records`` and ``reason`` (NULL for a valid file) to landed files."""
    with_records = _records(files, content)
    types_ok = F.forall(F.col("records"), _record_ok)
    reason = F.when(F.col("records").isNull(), F.lit(NOT_JSON)).when(~types_ok, F.lit(BAD_TYPE))
    return with_records.withColumn("reason", reason)


def corrupt_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Files that cannot be loaded, with reason and their full, unchanged text."""
    return corrupt_of_classified(classify_files(files, content), content)


def corrupt_of_classified(classified: DataFrame, content: str = "content") -> DataFrame:
    """The corrupt files of an already classified frame (see ``classify_files``)."""
    return (
        classified
        .where(F.col("reason").isNotNull())
        .select(
            "file_name",
            "arrived_at",
            "reason",
            F.length(content).cast("bigint").alias("content_length"),
            F.col(content).alias("content"),
        )
    )


def read_json_events(files: DataFrame, content: str = "content") -> DataFrame:
    """Parse valid files into one typed row per change record.

    ``record_no`` counts from 0 in array order; absent fields and JSON nulls are
    NULL; fields outside the change record are ignored.
    """
    return records_of_classified(classify_files(files, content))


def records_of_classified(classified: DataFrame) -> DataFrame:
    """The typed records of the valid files of an already classified frame."""
    valid = classified.where(F.col("reason").isNull())
    return _typed(valid.select("file_name", "arrived_at", F.posexplode("records").alias("record_no", "record")))


def _typed(numbered: DataFrame) -> DataFrame:
    fields = [
        F.try_variant_get(F.col("record"), f"$['{f.name}']", f.dataType.simpleString()).alias(f.name)
        for f in RAW_PAYLOAD.fields
    ]
    return numbered.select("file_name", F.col("record_no").cast("int").alias("record_no"), "arrived_at", *fields)


def objects_in(text: str) -> Iterator[str]:
    """The complete JSON objects that a text starts with, also where it breaks off or goes wrong later.

    White space, commas and one opening bracket may stand before and between them.
    """

    def refuse(name: str):
        raise ValueError(f"{name} is no JSON")

    decoder = json.JSONDecoder(parse_constant=refuse)
    at = re.match(r"[ \t\r\n,]*\[?", text).end()
    while True:
        at = re.compile(r"[ \t\r\n,]*").match(text, at).end()
        if not text.startswith("{", at):
            return
        try:
            _, end = decoder.raw_decode(text, at)
        except (ValueError, RecursionError):
            return
        yield text[at:end]
        at = end


def recover_records(corrupt: DataFrame) -> DataFrame:
    """The readable records of quarantined files, numbered from 0 by file.

    Columns are those of ``read_json_events``.  An object with a field of the wrong type keeps its
    number but gives no row; so does one that repeats a key.  What stands behind the first text that is
    no complete object is left alone.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):  # one file at a time
                found = list(objects_in(batch.column("content")[row].as_py() or ""))
                of = pa.array([row] * len(found), pa.int64())
                columns = [batch.column("file_name").take(of), batch.column("arrived_at").take(of), pa.array(range(len(found)), pa.int32()), pa.array(found, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["file_name", "arrived_at", "record_no", "object"])

    texts = corrupt.select("file_name", "arrived_at", "content")
    objects = texts.mapInArrow(scan, "file_name string, arrived_at timestamp, record_no int, object string")
    parsed = objects.withColumn("record", F.try_parse_json("object"))
    return _typed(parsed.where((json_type(F.col("record")) == "object") & _record_ok(F.col("record"))))


def field_profile(files: DataFrame, content: str = "content") -> DataFrame:
    """Schema inference over raw records: every top-level field seen.

    Records come from files that are one JSON array of objects or one object;
    records of files with wrongly typed fields count too, truncated or JSON
    Lines files contribute nothing.  Per field: how many records have it, how
    many hold null, and the sorted distinct JSON types of its non-null values.
    """
    parsed = _records(files, content).where(F.col("records").isNotNull())
    records = parsed.select(F.explode("records").alias("record"))
    fields = records.select(
        F.explode(F.try_variant_get(F.col("record"), "$", "map<string,variant>")).alias(
            "field", "value"
        )
    ).select("field", json_type(F.col("value")).alias("json_type"))
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("json_type") == "null").alias("null_records"),
        F.array_sort(
            F.collect_set(F.when(F.col("json_type") != "null", F.col("json_type")))
        ).alias("json_types"),
    )


def landed_files(spark, path: str, pattern: str = "*.json", recursive: bool = True) -> DataFrame:
    """A folder of landed JSON files as (file_name, arrived_at, content) rows.

    Each file becomes one row with its full text; ``arrived_at`` is the file's
    modification time.  The result feeds ``read_json_events``,
    ``corrupt_files`` and ``field_profile`` like a table of landed files.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
    )
    return files.select(
        F.col("path").alias("file_name"),
        F.col("modificationTime").alias("arrived_at"),
        F.col("content").cast("string").alias("content"),
    )


def capture_corrupt_records(files: DataFrame, content: str = "content") -> tuple[DataFrame, DataFrame]:
    """Split landed files into (records of valid files, corrupt files with their text)."""
    return read_json_events(files, content), corrupt_files(files, content)
