"""Find licence notices in texts, by an exact set-similarity search for known notices.

A notice counts as found in every block of words that holds at least its threshold's share of
the notice's distinct words.  A block is any stretch of consecutive words that is as long as a
notice may get when so many words are added; notices wrapped over several lines are found too.

The words of all notices are ordered by how often the whole corpus uses them, rarest first.
Few blocks then need a closer look, and none that meets a threshold is missed:

* prefix: to share ``need`` of its words, a block must hold one of the notice's rarest ones, all
  but ``need - 1`` of them;
* length: a text with fewer than ``need`` words has no such block;
* position: ``need`` of the notice's words must stand less than a block away from that word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.common import pieces, raw_bytes
from strata.llm.decontaminate import words_of


@dataclass(frozen=True)
class Notice:
    """Words that stand for a licence; a verbatim notice must stand in the text word by word."""

    label: str
    text: str
    threshold: float = 0.9
    verbatim: bool = False


#: Short phrases that name a licence.
PHRASES = [
    Notice("mit", "under the mit license", 1.0, True),
    Notice("apache-2", "apache license version 2", 1.0, True),
    Notice("cc-by-nc", "cc by nc", 1.0, True),
]

#: The sentences by which works are put under common licences, and the openings of licence texts.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    Notice("apache-2", "licensed under the apache license version 2 0"),
    Notice("gpl-2", "licensed under the gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    Notice("agpl", "under the terms of the gnu affero general public license as published by the free software foundation"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("cc-by", "creative commons attribution 4 0 international", 1.0),
    Notice("cc-by-sa", "creative commons attribution sharealike 4 0 international", 1.0),
    Notice("cc-by-nd", "creative commons attribution noderivatives 4 0 international", 1.0),
    Notice("cc-by-nc", "creative commons attribution noncommercial 4 0 international", 1.0),
    Notice("cc-by-nc-sa", "creative commons attribution noncommercial sharealike 4 0 international", 1.0),
    Notice("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives 4 0 international", 1.0),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
    Notice("all-rights-reserved", "all rights reserved no part of this publication may be reproduced"),
]

MATCH = "struct<label:string,first_word:bigint,last_word:bigint,containment:double,verbatim:boolean>"
RESULT = f"n_words bigint, matches array<{MATCH}>"


def _tokens(notice: Notice) -> list[bytes]:
    return words_of(notice.text.encode())


def word_counts(docs: DataFrame, notices: Sequence[Notice]) -> dict[bytes, int]:
    """How often the texts use each word of the notices; as many rows as these have distinct words."""
    wanted = {w: i for i, w in enumerate(sorted({w for n in notices for w in _tokens(n)}))}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            for text in raw_bytes(batch.column("text")):
                words = words_of(text)
                ids = np.fromiter(map(wanted.get, words, repeat(len(wanted))), np.int32, len(words))
                total += np.bincount(ids, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(wanted)), pa.int32()), pa.array(total[:-1])], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word: r.n for r in rows}
    return {w: counts.get(i, 0) for w, i in wanted.items()}


class Index:
    """Notices by their rarest words."""

    def __init__(self, notices: Sequence[Notice], counts: dict[bytes, int]):
        ordered = sorted({w for n in notices for w in _tokens(n)}, key=lambda w: (counts.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(ordered)}
        self.notices = []
        self.prefix_of = np.full(len(ordered) + 1, False)
        for notice in notices:
            phrase = np.array([self.rank[w] for w in _tokens(notice)])
            if not len(phrase):
                continue
            ranks = np.unique(phrase)
            need = math.ceil(len(ranks) * notice.threshold - 1e-9)
            place = np.full(len(ordered) + 1, -1)
            place[ranks] = np.arange(len(ranks))
            width = len(phrase) if notice.verbatim else math.ceil(len(phrase) / notice.threshold - 1e-9)
            self.notices.append((notice, phrase, place, len(ranks), need, width))
            self.prefix_of[ranks[: len(ranks) - need + 1]] = True

    def search(self, words: list[bytes]) -> list[tuple]:
        """(label, first word, last word, containment, verbatim) of all notices in a text."""
        absent = len(self.rank)
        ids = np.fromiter(map(self.rank.get, words, repeat(absent)), np.int32, len(words))
        found: list[tuple] = []
        if not self.prefix_of[ids].any():
            return found
        for notice, phrase, place, size, need, width in self.notices:
            if len(words) < need:
                continue
            order = place[ids]
            at = np.flatnonzero(order >= 0)  # words of the notice
            seed = at[order[at] <= size - need]
            near = np.searchsorted(at, seed + width) - np.searchsorted(at, seed - width + 1)
            seed = seed[near >= need]
            if not len(seed):
                continue
            if notice.verbatim:
                rarest = int(np.argmin(place[phrase]))
                start = seed[order[seed] == place[phrase[rarest]]] - rarest
                start = start[(start >= 0) & (start + len(phrase) <= len(ids))]
                start = start[(ids[start[:, None] + np.arange(len(phrase))] == phrase).all(1)]
                found += [(notice.label, s, s + len(phrase) - 1, 1.0, True) for s in start.tolist()]
            else:
                found += _blocks(notice, order, at, seed, size, need, width)
        return found


def _blocks(notice: Notice, order: np.ndarray, at: np.ndarray, seed: np.ndarray, size: int, need: int, width: int) -> list[tuple]:
    """The stretches of a text covered by blocks that hold ``need`` of the notice's words."""
    close = np.searchsorted(seed, at - width, "right") < np.searchsorted(seed, at + width)
    at = at[close]
    # A word counts for the blocks that start up to ``width`` before it, but behind the same word's last place.
    by = np.lexsort((at, order[at]))
    word, place = order[at][by], at[by]
    last = np.r_[-1, np.where(np.diff(word) == 0, place[:-1], -1)][: len(place)]
    opens, shuts = np.maximum(np.maximum(place - width, last), -1) + 1, place + 1
    edges, where = np.unique(np.concatenate([opens, shuts]), return_inverse=True)
    change = np.bincount(where, np.repeat([1, -1], len(place)), len(edges))
    held = np.cumsum(change).astype(int)  # words held by blocks that start from each edge to the next
    good = held >= need
    found = []
    first = np.flatnonzero(good & ~np.r_[False, good[:-1]])
    for a in first.tolist():
        b = a
        while good[b]:
            b += 1
        inside = at[(at >= edges[a]) & (at < edges[b] - 1 + width)]
        found.append((notice.label, int(inside[0]), int(inside[-1]), float(held[a:b].max() / size), False))
    return found


def find_notices(docs: DataFrame, notices: Sequence[Notice] = (*PHRASES, *NOTICES), result: str = "licenses") -> DataFrame:
    """``docs`` with the licence notices in each text.

    ``result`` is a struct: ``n_words`` of the text and ``matches``, one for each place of a verbatim
    phrase and for each stretch of overlapping blocks that hold enough of a notice, with its label,
    its first and last word (from 0) and the greatest share of the notice's distinct words in a block.
    Words are letters, digits and non-ASCII characters, lower-cased in A-Z.  Null and empty texts have
    none.  Rows are handled one by one, so repeated rows and null keys are fine.  ``docs`` may not
    have a column called ``result`` yet; this raises ValueError.
    """
    if result.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"docs already have a column {result}; name another for the result")
    index = Index(notices, word_counts(docs, notices))
    names = ("label", "first_word", "last_word", "containment", "verbatim")
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())
    kind = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct(list(zip(names, kinds)))))])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            values = []
            for words in map(words_of, raw_bytes(batch.column("text"))):
                values.append({"n_words": len(words), "matches": [dict(zip(names, m)) for m in index.search(words)]})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, kind)], [*batch.schema.names, result])

    return docs.mapInArrow(search, StructType([*docs.schema.fields]).add(result, StructType.fromDDL(RESULT)))
