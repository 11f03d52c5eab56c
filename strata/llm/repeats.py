"""Remove long byte strings that occur earlier in the corpus, by merged Burrows-Wheeler transforms.

Every string of ``LENGTH`` bytes holds an anchor: the ``GRAM`` bytes in it whose hash is
smallest.  Equal strings have equal anchors, so the places that share an anchor can be
judged apart from all others, and the corpus never has to be sorted as a whole.

Most anchors occur once, or always within the same surroundings, and need no search.
For the rest, the distinct surroundings are put into shards.  The suffixes of each shard
are sorted and transformed on their own.  The transforms are then merged without sorting
all suffixes again: starting with the shards one after the other, each pass deals the
interleaving out by the few characters before the suffixes, after which it is right for as
many characters more.  Where neighbours still agree after ``LENGTH`` characters lies a repeated string.

An anchor in very many different surroundings, such as a common short line, would be too much
for one task.  The strings around it are hashed and counted by Spark instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import pieces, raw_bytes, store

LENGTH = 100
GRAM = 32
#: Surroundings in a task and in a merge, about, and bytes in a shard.  Those of one anchor stay together;
#: anchors with more than a task's aren't merged.
GROUP_PLACES = 8_000
MERGE_PLACES = 1_000
SHARD_BYTES = 1 << 16
#: Surroundings that share no string of about so many bytes less than ``LENGTH`` aren't merged.
STEP = 9

_BEFORE = LENGTH - GRAM
#: Grams that together cover an anchor's surroundings, from its place.
_COVER = np.array([*range(-_BEFORE, LENGTH - GRAM, GRAM), LENGTH - GRAM])
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX[3]
    return x ^ (x >> np.uint64(29))


def _grams(text: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place."""
    count = len(text) - GRAM + 1
    total = np.full(count, GRAM, np.uint64)
    for k in range(0, GRAM, 8):
        total = _spread(total + np.ndarray(count, "<u8", text, k, (1,)) * _MIX[k // 8 % 3])
    return total


def _sliding(x: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``size`` neighbours."""
    done = 1
    while 2 * done <= size:
        x = pick(x[:-done], x[done:])
        done *= 2
    return pick(x[: len(x) - size + done], x[size - done :]) if size > done else x


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors with their reach, their hashes, and hashes of their surroundings.

    The surroundings are all strings of ``LENGTH`` bytes in which the anchor is the one.  A place is a
    number of which the lowest two bytes say how far they reach before it and from it on.
    """
    if len(text) < LENGTH:
        none = np.empty(0, np.int64)
        return none, none, none
    grams = _grams(text)
    size = _BEFORE + 1
    least = _sliding(grams, size, np.minimum)
    edge = np.zeros(size - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), size, np.maximum) == grams)
    # Strings with the same least hash follow each other, and their anchors come in the same order.
    first = np.r_[0, np.flatnonzero(least[1:] != least[:-1]) + 1]
    last = np.r_[first[1:], len(least)] - 1
    own = np.cumsum(np.r_[False, grams[at[1:]] != grams[at[:-1]]])
    low, high = np.maximum(at - _BEFORE, first[own]), np.minimum(at, last[own]) + LENGTH
    reach = (at - low << 8) + high - at
    around = reach.astype(np.uint64) * _MIX[0]
    for offset in _COVER:
        around = _spread(around + grams[np.clip(at + offset, low, high - GRAM)])
    return (at << 16) + reach, grams[at].view(np.int64), around.view(np.int64)


def _reach(place: int) -> tuple[int, int, int]:
    """Where an anchor is, and where its surroundings begin and end."""
    at = place >> 16
    return at, at - (place >> 8 & 255), at + (place & 255)


def _transform(text: np.ndarray) -> np.ndarray:
    """Suffixes of a shard in order.  0 ends a string; such ends are in order of their strings."""
    rank = text.astype(np.int64)
    ends = np.flatnonzero(text == 0)
    rank += len(ends)
    rank[ends] = np.arange(len(ends))
    # As many characters at once as a number holds; what follows an end doesn't matter, as ends differ.
    bits = int(len(ends) + 256).bit_length()
    done = 62 // bits
    later = np.r_[rank, np.zeros(done, np.int64)]
    key = sum(later[k : k + len(text)] << (bits * (done - 1 - k)) for k in range(done))
    while True:
        order = np.argsort(key, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = np.diff(key[order]) != 0
        rank[order] = np.cumsum(new) - 1
        if done >= len(text) or new.all():
            return order
        key = rank * len(text)
        key[:-done] += rank[done:]
        done *= 2


def _doubled(back: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps back over twice as many characters, and numbers for these, in order; 0 where a string starts within."""
    both = before[back].astype(np.uint32) << 16 | before
    both[(before == 0) | (before[back] == 0)] = 0
    found, numbers = np.unique(np.r_[np.uint32(0), both], return_inverse=True)
    return back[back], numbers[1:].astype(np.uint16 if len(found) <= 1 << 16 else np.uint32)


def merged_classes(strings: list[bytes], length: int, shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(class, string, offset) of all substrings of ``length`` bytes that occur more than once.

    The strings are UTF-8, or at least have no byte 255.
    """
    shards: list[list[int]] = [[]]
    size = 0
    for i, s in enumerate(strings):
        if size > shard_bytes:
            shards.append([])
            size = 0
        shards[-1].append(i)
        size += len(s)
    before, back, owner, offset, ends, begin = [], [], [], [], [], 0
    for members in shards:
        text = np.concatenate([np.r_[np.frombuffer(strings[i], np.uint8) + np.uint8(1), np.uint8(0)] for i in members])
        lengths = np.array([len(strings[i]) + 1 for i in members])
        starts = np.cumsum(lengths) - lengths
        order = _transform(text)
        previous = text[order - 1]
        previous[np.isin(order, starts)] = 0
        step = np.empty(len(text), np.int32)
        step[np.argsort(previous, kind="stable")] = np.arange(begin, begin + len(text))
        before.append(previous)
        back.append(step)
        owner.append(np.repeat(members, lengths)[order])
        offset.append((np.arange(len(text)) - np.repeat(starts, lengths))[order])
        ends.append(np.arange(begin, begin + len(members), dtype=np.int32))
        begin += len(text)
    # The rows of all transforms: the character before the suffix, and the row of the suffix that starts with it.
    before, back, head = np.concatenate(before), np.concatenate(back), np.concatenate(ends)
    # The interleaving of the rows.  The ends of strings come first in each shard, and so they do here.
    rows = np.concatenate([head, np.delete(np.arange(begin, dtype=np.int32), head)])
    block = np.zeros(begin, np.int32)  # equal for rows whose suffixes agree so far
    one = back, before
    two = _doubled(*one)
    for back, before in [one] * (length % 2) + [two] * (length // 2 % 2) + [_doubled(*two)] * (length // 4):
        previous = before[rows]
        order = np.argsort(previous, kind="stable")[np.count_nonzero(previous == 0) :]  # no suffix starts before a string
        character, old = previous[order], block[order]
        new = np.ones(len(order), bool)
        new[1:] = (character[1:] != character[:-1]) | (old[1:] != old[:-1])
        # A suffix that agrees with no other stays alone when characters are put before both, and so do
        # the ends of strings: only the others are looked at again.
        many = ~(new & np.r_[new[1:], True][: len(new)])
        rows, block = back[rows[order[many]]], np.cumsum(new, dtype=np.int32)[many]
    return block, np.concatenate(owner)[rows], np.concatenate(offset)[rows]


def _anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        found = [anchors(t) for t in raw_bytes(batch.column("text"))]
        of = pa.array(np.repeat(np.arange(batch.num_rows), [len(f[0]) for f in found]))
        at, gram, around = (np.concatenate([f[k] for f in found]) for k in range(3))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(of), batch.column("version").take(of), pa.array(at), pa.array(gram), pa.array(around)],
            ["doc_id", "version", "at", "gram", "around"],
        )


def _surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per place of a document, with the bytes around it."""
    for batch in pieces(batches, "text"):
        out: list[tuple] = []
        rows = zip(raw_bytes(batch.column("text")), batch.column("doc_id").to_pylist(), batch.column("version").to_pylist(), batch.column("places").to_pylist())
        for text, doc_id, version, places in rows:
            for p in places:
                at, low, high = _reach(p["at"])
                out.append((doc_id, version, low, at - low, p["gram"], text[low:high]))
        names = ["doc_id", "version", "low", "anchor", "gram", "bytes"]
        kinds = [batch.schema.field("doc_id").type, pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*out), kinds)], names)


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per string of ``LENGTH`` bytes around the places, with its start and a hash."""
    for batch in pieces(batches, "text"):
        for row, (text, places) in enumerate(zip(raw_bytes(batch.column("text")), batch.column("places").to_pylist())):
            grams = _grams(text)
            spans = [np.arange(low, high - LENGTH + 1) for _, low, high in (_reach(p["at"]) for p in places)]
            start = np.concatenate(spans)
            string = np.zeros(len(start), np.uint64)
            for offset in (*range(0, LENGTH - GRAM, GRAM), LENGTH - GRAM):
                string = _spread(string + grams[start + offset])
            of = pa.array(np.full(len(start), row))
            gram = np.repeat(np.array([p["gram"] for p in places], np.int64), [len(x) for x in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), batch.column("version").take(of), pa.array(start.astype(np.int32)), pa.array(gram), pa.array(string.view(np.int64))],
                ["doc_id", "version", "since", "gram", "string"],
            )


def _may_repeat(strings: list[bytes], anchor: np.ndarray) -> np.ndarray:
    """Which surroundings share more than ``LENGTH`` - ``STEP`` bytes around the anchor with others.

    A string of ``LENGTH`` bytes that holds the anchor starts up to ``STEP`` bytes before one of a few
    fixed distances from it, and then covers all of the stretch that is compared for that distance.
    """
    keep = np.zeros(len(strings), bool)
    for ahead in range(0, _BEFORE + 1, STEP):
        low, high = anchor - ahead, anchor - ahead + LENGTH - STEP + 1
        whole = [a >= 0 and b <= len(s) for s, a, b in zip(strings, low, high)]
        parts = pd.Series([s[a:b] if w else None for s, a, b, w in zip(strings, low, high, whole)], dtype=object)
        keep |= (parts.duplicated(keep=False) & parts.notna()).to_numpy()
    return keep


def _merge_all(group: pd.DataFrame) -> pd.DataFrame:
    group = group[_may_repeat(list(group["bytes"]), group["anchor"].to_numpy())].sort_values("gram")
    changes = np.flatnonzero(np.diff(group["gram"].to_numpy())) + 1
    cuts = [0, *(changes[np.diff(changes // MERGE_PLACES, prepend=0) > 0]), len(group)]
    found = [_merge(group.iloc[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]
    return pd.concat(found) if found else pd.DataFrame({"doc_id": [], "version": [], "since": [], "upto": []})


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    """Stretches of the given places that occur earlier at another of them."""
    group = group.sort_values(["doc_id", "version", "low"], na_position="first").reset_index(drop=True)
    classes, string, offset = merged_classes(list(group["bytes"]), LENGTH)
    start = group["low"].to_numpy()[string] + offset
    document = group.groupby(["doc_id", "version"], dropna=False, sort=False).ngroup().to_numpy()[string]
    by = np.lexsort((start, document, classes))
    classes, string, document, start = classes[by], string[by], document[by], start[by]
    opens = np.r_[True, np.diff(classes) != 0][: len(classes)]
    head = np.flatnonzero(opens)[np.cumsum(opens) - 1] if len(opens) else np.empty(0, int)
    later = (document != document[head]) | (start != start[head])  # surroundings overlap: a place can be there twice
    string, document, start = string[later], document[later], start[later]
    by = np.lexsort((start, document))
    string, document, start = string[by], document[by], start[by]
    new = np.r_[True, (np.diff(document) != 0) | (np.diff(start) > 1)][: len(start)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(start)][: len(first)] - 1
    rows = group.iloc[string[first]]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "version": rows["version"].to_numpy(), "since": start[first], "upto": start[last] + LENGTH})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    Removed is each byte that a string of ``LENGTH`` bytes covers which also starts earlier: in a
    document with a smaller doc_id, or further up in the same one.  Strings are judged on the texts
    as they came, as UTF-8 bytes, and never cross documents; what is left may end inside a
    character.  Null is an empty text.  doc_id has to be a whole number; null comes first.  Rows that
    repeat doc_id and text are one document and are treated alike.
    """
    kind = dict(docs.dtypes)["doc_id"]
    keyed = docs.select("doc_id", F.crc32("text").alias("version"), "text")
    key = f"doc_id {kind}, version bigint"
    rows = keyed.mapInArrow(_anchor_rows, f"{key}, at bigint, gram bigint, around bigint")
    same_gram = Window.partitionBy("gram")
    place = F.struct("doc_id", "version", "at")
    judged = (
        rows.withColumn("various", F.min("around").over(same_gram) != F.max("around").over(same_gram))
        .withColumn("first", F.min(place).over(Window.partitionBy("gram", "around")) == place)
        .where("various OR NOT first")
    )
    judged = store(judged, "anchors")

    low, high = (F.expr(x).cast("int") for x in ("(at >> 16) - (at >> 8 & 255)", "(at >> 16) + (at & 255)"))
    copies = judged.where("NOT first").select("doc_id", "version", low.alias("since"), high.alias("upto"))
    unclear = judged.where("first")
    groups = -(-unclear.count() // GROUP_PLACES) or 1
    common = store(unclear.groupBy("gram").count().where(F.col("count") > GROUP_PLACES).select("gram"), "common-anchors")

    def texts_at(anchors: DataFrame) -> DataFrame:
        places = anchors.groupBy("doc_id", "version").agg(F.collect_list(F.struct("at", "gram")).alias("places"))
        texts = keyed.join(places.toDF("of", "of_version", "places"), F.expr("doc_id <=> of AND version = of_version"))
        return texts.select("doc_id", "version", "text", "places")

    found = (
        texts_at(unclear.join(common, "gram", "left_anti"))
        .mapInArrow(_surroundings, f"{key}, low int, anchor int, gram bigint, bytes binary")
        .withColumn("group", F.pmod("gram", F.lit(groups)))
        .groupBy("group")
        .applyInPandas(_merge_all, f"{key}, since int, upto int")
    )
    if not common.isEmpty():
        strings = texts_at(unclear.join(common, "gram", "left_semi")).mapInArrow(_strings, f"{key}, since int, gram bigint, string bigint")
        strings = store(strings, "strings")
        start = F.struct("doc_id", "version", "since")
        repeated = strings.groupBy("gram", "string").agg(F.min(start).alias("first"), F.max(start).alias("last")).where("first != last")
        later = strings.join(repeated, ["gram", "string"]).where(start != F.col("first"))
        found = found.union(later.select("doc_id", "version", "since", (F.col("since") + LENGTH).alias("upto")))
    spans = copies.union(found).groupBy("doc_id", "version").agg(F.collect_list(F.struct("since", "upto")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            kept, counts = [], []
            for text, spans in zip(raw_bytes(batch.column("text")), batch.column("spans").to_pylist()):
                left, end, removed, runs = [], 0, 0, 0
                for since, upto in sorted((s["since"], min(s["upto"], len(text))) for s in spans or ()):
                    if since > end or not runs:
                        left.append(text[end:since])
                        runs += 1
                        end = since
                    removed += max(0, upto - end)
                    end = max(end, upto)
                left.append(text[end:])
                kept.append(b"".join(left))
                counts.append((len(text), removed, runs))
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = keyed.join(spans.toDF("of", "of_version", "spans"), F.expr("doc_id <=> of AND version = of_version"), "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
