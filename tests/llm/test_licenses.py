"""Licence notices against a version that looks at every block of every text."""

import math
import random

import pytest

from strata.llm.decontaminate import words_of
from strata.llm.licenses import NOTICES, PHRASES, Index, Notice, find_notices


def every_block(words, notice):
    """Whether any block holds enough of the notice, and the most that one holds."""
    wanted = set(words_of(notice.text.encode()))
    width = math.ceil(len(words_of(notice.text.encode())) / notice.threshold - 1e-9)
    best = max((len(wanted & set(words[i : i + width])) for i in range(len(words))), default=0)
    return best / len(wanted) if best >= math.ceil(notice.threshold * len(wanted) - 1e-9) else 0.0


def test_blocks_equal_brute_force():
    random_ = random.Random(3)
    vocabulary = [b"w%d" % i for i in range(12)]
    hits = 0
    for _ in range(1500):
        counts = {w: random_.randrange(100) for w in vocabulary}
        notices = [
            Notice(f"n{i}", " ".join(random_.choice(vocabulary).decode() for _ in range(random_.randrange(1, 9))), t, v)
            for i, (t, v) in enumerate([(0.5, False), (0.7, False), (0.9, False), (1.0, False), (1.0, True)])
        ]
        words = [random_.choice(vocabulary + [b"other"] * 8) for _ in range(random_.randrange(40))]
        found = Index(notices, counts).search(words)
        for notice in notices[:4]:
            expected = every_block(words, notice)
            assert max((m[3] for m in found if m[0] == notice.label), default=0.0) == expected
            hits += expected > 0
        phrase = words_of(notices[4].text.encode())
        places = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        assert [m[1] for m in found if m[4]] == places
    assert hits > 500


def test_known_notices(spark):
    rows = [
        (1, "Text before.\nThis work is licensed under the GNU General\nPublic License, version 3."),
        (2, "Released under the MIT License. Again: under  the MIT-license"),
        (3, "Creative Commons Attribution-ShareAlike 4.0 International"),
        (4, "the license of the software is under the general public version 3"),
        (5, ""),
        (None, None),
        (5, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS licenses")
    with pytest.raises(ValueError):
        find_notices(docs)
    found = {}
    for row in find_notices(docs, result="found").collect():
        found.setdefault(row.doc_id, []).append([tuple(m) for m in row.found.matches])
    assert found[1] == [[("gpl-3", 5, 13, 1.0, False)]]
    assert found[2] == [[("mit", 1, 4, 1.0, True), ("mit", 6, 9, 1.0, True)]]
    assert [m[0] for m in found[3][0]] == ["cc-by-sa"]
    assert found[4] == [[]] and found[5] == [[], []] and found[None] == [[]]
    assert find_notices(docs.limit(0), result="found").count() == 0


def test_every_notice_finds_itself():
    index = Index([*PHRASES, *NOTICES], {})
    for notice in (*PHRASES, *NOTICES):
        assert notice.label in {m[0] for m in index.search(words_of(notice.text.encode()))}
