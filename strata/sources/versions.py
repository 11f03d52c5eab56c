"""Layers that change in whole versions.

Every write goes to a new folder.  Only when it is complete does one record, a single file, name it
in the layer's log; from then on readers see the new version.  A write that stops earlier leaves the
version before it current, and its folder is never read.  Earlier versions stay readable until their
folders are given up.

A layer may be cut into parts by the values of some columns.  The log says which folder holds which
part, so a change rewrites only the parts it touches, and readers open only the parts they want.
Each commit carries a label; a job that is started again finds its label and doesn't write twice.

One job at a time may write to a layer.  The driver holds a few values for every part, never rows.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from strata.sources.layers import COMPRESSION, empty_frame, read_layer_or_empty, rebalanced

#: The name under which a layer without parts keeps all of its rows.
WHOLE = "all"
UNDO = "undo "


@dataclass(frozen=True)
class Stored:
    """Rows of one part in one folder; ``values`` are those of the part's columns."""

    part: str
    values: tuple
    folder: str
    rows: int
    files: int
    bytes: int


Wanted = Callable[[tuple], bool]


def _below_data(folder: str) -> str:
    """A data folder's name within its layer; the start of a path can be written in several ways."""
    return folder.rsplit("/data/", 1)[1]


class VersionedLayer:
    """A folder of Parquet data with a log of its versions, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, parts: Sequence[str] = ()):
        self.spark, self.path, self.schema, self.parts = spark, path.rstrip("/"), schema, tuple(parts)
        self._log_path = f"{self.path}/versions"
        values = StructType([StructField(n, schema[n].dataType) for n in self.parts] or [StructField("none", StringType())])
        self._log_schema = StructType(
            [StructField("version", LongType()), StructField("label", StringType())]
            + [StructField("added", BooleanType()), StructField("part", StringType()), StructField("values", values)]
            + [StructField("folder", StringType())]
            + [StructField(n, LongType()) for n in ("rows", "files", "bytes")]
        )
        log = self.log()
        self._labels = {r.label: r.version for r in log.groupBy("label").agg(F.max("version").alias("version")).collect()}
        self._written: dict[str, list[str]] = {}
        self.version = max(self._labels.values(), default=0)
        self._live = self._stored(self.version)

    # --- reading ----------------------------------------------------------------------

    def log(self) -> DataFrame:
        """What each version added to or put in place of each part; no folder where a part was emptied."""
        return read_layer_or_empty(self.spark, self._log_path, self._log_schema)

    def has(self, label: str) -> bool:
        """Whether a commit has this label and wasn't undone since."""
        opposite = label.removeprefix(UNDO) if label.startswith(UNDO) else self.undo(label)
        return self._labels.get(label, 0) > self._labels.get(opposite, 0)

    @staticmethod
    def undo(label: str) -> str:
        """The label of a commit that takes back what another one wrote."""
        return UNDO + label

    def _stored(self, version: int) -> dict[str, list[Stored]]:
        """The folders that make up a version, by part."""
        log = self.log().where(F.col("version") <= version)
        since = log.where("NOT added").groupBy("part").agg(F.max("version").alias("since")).withColumnRenamed("part", "of")
        current = log.join(since, F.col("part") == F.col("of"), "left").where("version >= coalesce(since, 0) AND folder IS NOT NULL")
        found: dict[str, list[Stored]] = {}
        for r in current.select("part", "values", "folder", "rows", "files", "bytes").collect():
            found.setdefault(r.part, []).append(Stored(r.part, tuple(r["values"])[: len(self.parts)], *r[2:]))
        return found

    def stored(self, version: int | None = None, wanted: Wanted | None = None) -> list[Stored]:
        """The folders of a version (the current one by default) whose part's values are ``wanted``."""
        live = self._live if version in (None, self.version) else self._stored(version)
        return [s for folders in live.values() for s in folders if wanted is None or wanted(s.values)]

    def read(self, version: int | None = None, wanted: Wanted | None = None) -> DataFrame:
        """The rows of a version, from the parts whose values are ``wanted`` only."""
        return self.load([s.folder for s in self.stored(version, wanted)])

    def read_commit(self, *labels: str) -> DataFrame:
        """The rows that the latest commit of each label wrote."""
        unknown = {self._labels.get(label, 0): label for label in labels if label not in self._written}
        if unknown:
            rows = self.log().where(F.col("version").isin(list(unknown)) & F.col("folder").isNotNull())
            self._written |= {label: [] for label in unknown.values()}
            for r in rows.select("version", "folder").collect():
                self._written[unknown[r.version]].append(r.folder)
        return self.load([folder for label in labels for folder in self._written.get(label, ())])

    def load(self, folders: list[str]) -> DataFrame:
        """The rows of some stored folders."""
        if not folders:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def changed_since(self, version: int) -> set[tuple]:
        """Values of the parts that later versions changed."""
        later = self.log().where(F.col("version") > version).select("values").distinct().collect()
        return {tuple(r["values"])[: len(self.parts)] for r in later}

    # --- writing ----------------------------------------------------------------------

    def append(self, df: DataFrame, label: str) -> None:
        """Add rows, unless a commit of this label did already."""
        if not self.has(label):
            self._commit((label, True, self._write(df), {}))

    def append_each(self, df: DataFrame, by: str, labels: dict[str, str], arranged: bool = False) -> None:
        """Add the rows of many commits in one write; each commit still makes a version of its own.

        ``by`` names the column that tells the commits' rows apart.  ``labels`` has the label for each
        of its values, in the order of the versions.  Labels that were committed already are left out.
        """
        left = {value: label for value, label in labels.items() if not self.has(label)}
        if left:
            done = [value for value in labels if value not in left]
            stored = self._write_each(df.where(~F.col(by).isin(done)) if done else df, by, arranged)
            self._commit(*((label, True, stored.get(value, []), {}) for value, label in left.items()))

    def replace(self, df: DataFrame, touched: Iterable[tuple], label: str) -> None:
        """Put ``df`` in place of the parts with the ``touched`` values and of all that it has rows for.

        Touched parts without rows in ``df`` disappear.
        """
        self._replace(df, touched, label)

    def _replace(self, df: DataFrame, touched: Iterable[tuple], label: str, arranged: bool = False) -> None:
        if not self.has(label):
            wanted = set(touched)
            emptied = {s.part: s.values for s in self.stored() if s.values in wanted}
            self._commit((label, False, self._write(df, arranged), emptied))

    def overwrite(self, df: DataFrame, label: str) -> None:
        """Put ``df`` in place of the whole layer."""
        self.replace(df, [s.values for s in self.stored()], label)

    def _write(self, df: DataFrame, arranged: bool = False) -> list[Stored]:
        return self._write_each(df, None, arranged)[None]

    def _write_each(self, df: DataFrame, by: str | None, arranged: bool) -> dict[str | None, list[Stored]]:
        """Write rows to folders of their own for each part, and for each value of ``by`` if given."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows = df.select(*(F.col(f.name).cast(f.dataType) for f in self.schema.fields))
        # Hashes as folder names: text can hold any character, and empty text isn't NULL.
        names = {"commit": F.md5(by)} if by else {}
        if self.parts:
            names["part"] = F.md5(F.to_json(F.struct(*self.parts)))
        rows = rows.withColumns(names) if names else rows
        dealt = rows if arranged or not names else rebalanced(rows, *names)
        dealt.write.option("compression", COMPRESSION).partitionBy(*names).parquet(folder)
        columns = [*self.parts, *([by] if by else [])]
        written = self.spark.read.schema(StructType([self.schema[n] for n in columns])).parquet(folder)
        file = F.struct("_metadata.file_path", "_metadata.file_size")
        per_file = written.groupBy(*columns, file.alias("file")).agg(F.count(F.lit(1)).alias("rows")).collect()
        found: dict[tuple, list] = {}
        for r in per_file:
            of = r[by] if by else None
            found.setdefault((of, tuple(r)[: len(self.parts)]), []).append((r.file.file_path, r.file.file_size, r.rows))
        if not names:
            return {None: [Stored(WHOLE, (), folder, *self._sizes(found.get((None, ()), [])))]}
        stored: dict[str | None, list[Stored]] = {} if by else {None: []}
        for (of, values), files in found.items():
            inside = files[0][0].rsplit("/", 1)[0]
            part = inside.rsplit("/part=", 1)[1] if self.parts else WHOLE
            stored.setdefault(of, []).append(Stored(part, values, inside, *self._sizes(files)))
        return stored

    @staticmethod
    def _sizes(files: list[tuple[str, int, int]]) -> tuple[int, int, int]:
        return sum(f[2] for f in files), len(files), sum(f[1] for f in files)

    def _commit(self, *commits: tuple[str, bool, list[Stored], dict[str, tuple]]) -> None:
        """Record commits, each as the next version: label, whether it adds, what it stored, parts it may have emptied."""
        nothing = (None,) * max(1, len(self.parts))
        rows, gone = [], []
        for version, (label, added, stored, emptied) in enumerate(commits, self.version + 1):
            gone.append({part: values for part, values in emptied.items() if part not in {s.part for s in stored}})
            changed = [(version, label, added, s.part, s.values or nothing, s.folder, s.rows, s.files, s.bytes) for s in stored]
            changed += [(version, label, False, part, values or nothing, None, 0, 0, 0) for part, values in gone[-1].items()]
            # Where nothing changed, the label still counts as done.
            rows += changed or [(version, label, True, None, nothing, None, 0, 0, 0)]
        # One task writes one file, which appears as a whole.
        columns = dict(zip(self._log_schema.names, zip(*rows)))
        columns["values"] = [dict(zip(self._log_schema["values"].dataType.names, v)) for v in columns["values"]]
        record = pa.table({n: list(c) for n, c in columns.items()}, to_arrow_schema(self._log_schema))
        self.spark.createDataFrame(record, self._log_schema).coalesce(1).write.mode("append").parquet(self._log_path)
        for (label, added, stored, _), emptied in zip(commits, gone):
            self.version += 1
            self._labels[label] = self.version
            self._written[label] = [s.folder for s in stored]
            for part in [*emptied, *(() if added else {s.part for s in stored})]:
                self._live.pop(part, None)
            for s in stored:
                self._live.setdefault(s.part, []).append(s)

    def delete_where(self, condition: Column, label: str) -> int:
        """Remove the rows that meet ``condition``; returns how many.  Without any, no version is made.

        Only the folders that hold such rows are written again, or dropped if they hold nothing else.
        """
        live = {_below_data(s.folder): s for s in self.stored()}
        folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        hits = {r.folder: r.n for r in self.read().where(condition).groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).alias("n")).collect()}
        hits = {live[_below_data(name)]: n for name, n in hits.items()}
        if not hits:
            return 0
        mixed = [s.folder for s, n in hits.items() if n < s.rows]
        # Files hold the rows of one part each, so what stays needs no new arrangement.
        kept = self._write(self.load(mixed).where(~F.coalesce(condition, F.lit(False))), arranged=True) if mixed else []
        parts = {s.part: s.values for s in hits}
        beside = [s for s in live.values() if s.part in parts and s not in hits]
        self._commit((label, False, beside + kept, parts))
        return sum(hits.values())

    # --- upkeep -----------------------------------------------------------------------

    def compact(self, label: str, file_bytes: int = 256 << 20, spread_by: str | None = None) -> int:
        """Rewrite the parts that have more files than their size calls for; returns how many these are.

        Rows stay as they are.  A part gets one file, or one for each ``file_bytes``, over which rows are
        dealt by a hash of ``spread_by`` (all columns by default).
        """
        sizes: dict[tuple, tuple[int, int]] = {}
        for s in self.stored():
            files, size = sizes.get(s.values, (0, 0))
            sizes[s.values] = files + s.files, size + s.bytes
        needed = {values: max(1, -(-size // file_bytes)) for values, (_, size) in sizes.items()}
        crowded = {values: n for values, n in needed.items() if sizes[values][0] > n}
        if not crowded or self.has(label):
            return 0
        # Every new file is a task of its own: the first for each part, and how many it gets.
        first = itertools.accumulate(crowded.values(), initial=0)
        files = [(*values, at, n) for (values, n), at in zip(crowded.items(), first)]
        kinds = StructType([StructField(f"of_{n}", self.schema[n].dataType) for n in self.parts])
        files = self.spark.createDataFrame(files, kinds.add("first_file", LongType()).add("files", LongType()))
        same = [F.col(n).eqNullSafe(F.col(f"of_{n}")) for n in self.parts] or [F.lit(True)]
        rows = self.read(wanted=crowded.__contains__).join(F.broadcast(files), same)  # a row for each part
        file = F.col("first_file") + F.pmod(F.xxhash64(*([spread_by] if spread_by else self.schema.names)), F.col("files"))
        packed = rows.repartitionById(sum(crowded.values()), file.cast("int"))
        self._replace(packed, crowded, label, arranged=True)
        return len(crowded)

    def give_up_history(self) -> int:
        """Empty all folders with rows that the current version doesn't use; returns how many.

        These are the data of earlier versions, which can't be read in full any more, and of writes that
        were stopped.
        """
        if not self.version:
            return 0
        found = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(f"{self.path}/data")
        folders = found.select(F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")).distinct().collect()
        live = {_below_data(s.folder) for s in self.stored()}
        old = [r.folder for r in folders if _below_data(r.folder) not in live]
        nothing = empty_frame(self.spark, self.schema)
        with ThreadPoolExecutor(16) as pool:  # many small writes
            list(pool.map(nothing.write.mode("overwrite").parquet, old))
        return len(old)
