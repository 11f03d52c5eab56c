"""Remove passages that repeat across documents, by windows of three lines.

One or two lines are a window too if they have many words: some texts put a whole
paragraph on a line.  Overlapping windows are hashed and counted over the whole corpus.  A window's first occurrence stays; the lines that later occurrences cover
are removed.  Only column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import WORD, free_name

WINDOW_LINES = 3
#: Fewer lines than that are a passage if they have more words than this.
PASSAGE_WORDS = 50


def _bound(value, body):
    """``body`` of a value that is worked out once, however often the body names it, also within lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _is_blank(line):
    return F.trim(line) == ""


def _covered(windows):
    """Numbers of the lines in any of the windows (``since``, ``upto``), in order."""
    return F.array_sort(F.array_distinct(F.flatten(F.transform(windows, lambda w: F.sequence(w.since, w.upto)))))


def _text_without(covered):
    """The text without the full lines of these numbers; blank lines stay."""

    def left(lines, gone):
        """The lines up to each one that goes, and those after the last."""
        before = lambda k: F.coalesce(F.get(gone, k - 1) + 1, F.lit(0))
        parts = F.transform(gone, lambda at, k: F.slice(lines, before(k) + 1, at - before(k)))
        rest = before(F.size(gone))
        return F.concat(F.flatten(parts), F.slice(lines, rest + 1, F.size(lines) - rest))

    def places(lines):
        """Where the covered lines are among all lines."""
        full = F.filter(F.transform(lines, lambda line, i: F.when(~_is_blank(line), i)), lambda i: i.isNotNull())
        return _bound(full, lambda full: F.transform(covered, lambda number: F.get(full, number)))

    without = _bound(F.split("text", "\n"), lambda lines: _bound(places(lines), lambda gone: left(lines, gone)))
    return F.when(F.size(covered) > 0, F.array_join(without, "\n")).otherwise(F.col("text"))


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, version, since, upto, a, b): a row per window; lines are numbered from 0.

    Lines that are blank don't count.  a and b are two 64-bit hashes of the lines' hashes.
    """
    full = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    hashed = docs.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.transform(full, lambda line: F.xxhash64(F.trim(line))).alias("lines"),
        F.transform(full, lambda line: F.regexp_count(line, F.lit(WORD))).alias("words"),
    ).where(F.size("lines") > 0)

    def window(i, count):
        parts = [F.get(F.col("lines"), i + k) for k in range(count)]
        made = F.struct(
            i.alias("since"),
            (i + count - 1).alias("upto"),
            F.xxhash64(*parts).alias("a"),
            F.xxhash64(F.lit(count), *reversed(parts)).alias("b"),
        )
        inside = i + count <= F.size("lines")
        if count < size:
            inside &= sum(F.get(F.col("words"), i + k) for k in range(count)) > PASSAGE_WORDS
        return F.when(inside, made)

    at = F.sequence(F.lit(0), F.size("lines") - 1)
    spans = F.flatten(F.transform(at, lambda i: F.array(*[window(i, count) for count in range(1, size + 1)])))
    found = F.filter(spans, lambda w: w.isNotNull())
    return hashed.select("doc_id", "version", F.explode(found).alias("w")).select("doc_id", "version", "w.*")


def drop_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``docs`` without lines that repeat an earlier passage.

    A passage is ``size`` whole lines or more, or fewer with over ``PASSAGE_WORDS`` words in all.

    Earlier means a smaller doc_id, or the same document further up; null doc_ids come first.
    Lines are compared without surrounding spaces, and blank lines are passed over: they
    stay where they are.  Adds ``n_lines`` (not blank) and ``n_lines_removed``; columns of these
    names are replaced.  Null texts stay null.
    Rows that repeat both doc_id and text count as one document and are treated alike.
    A document that loses all its lines stays, with the text that is left (often empty).

    A window that a large part of the corpus shares is counted before the shuffle, and the
    join that marks its places can be split by adaptive execution, as its other side has
    one row per window.
    """
    new = ["n_lines", "n_lines_removed"]
    kept = [c for c in docs.columns if c.lower() not in new]
    windows = _windows(docs.select("doc_id", "text"), size)
    place = F.struct("doc_id", "version", "since")
    repeated = (
        windows.groupBy("a", "b")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last")
        .select("a", "b", "first")
    )
    of, version, gone, found, of_id, of_version = (
        free_name(docs, f"line_{name}") for name in ("of", "version", "gone", "covered", "covered_id", "covered_version")
    )
    covered = (
        windows.join(repeated, ["a", "b"])
        .where(place != F.col("first"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("since", "upto")).alias(found))
        .select(F.col("doc_id").alias(of_id), F.col("version").alias(of_version), found)
    )

    keys = docs.withColumns({of: F.col("doc_id"), version: F.xxhash64("text")})
    return (
        keys.join(covered, F.expr(f"{of} <=> {of_id} AND {version} = {of_version}"), "left")
        .withColumn(gone, F.coalesce(_covered(F.col(found)), F.array().cast("array<int>")))
        .select(
            *[_text_without(F.col(gone)).alias(c) if c.lower() == "text" else F.col(c) for c in kept],
            F.coalesce(F.size(F.filter(F.split("text", "\n"), lambda line: ~_is_blank(line))), F.lit(0)).alias("n_lines"),
            F.size(gone).alias("n_lines_removed"),
        )
    )
