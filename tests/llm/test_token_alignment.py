"""Token groups and link counts against plain versions."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from strata.llm import token_alignment
from strata.llm.jobs import BYTE_BPE, PIECE_MODEL

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")
FILES = [os.path.join(FOLDER, name) for name in (BYTE_BPE, PIECE_MODEL)]


def plain_groups(a, b):
    """The (a positions, b positions) between places where a token of each ends."""
    groups, i, j, end_a, end_b = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if end_a <= end_b and i < len(a):
            end_a += a[i]
            groups[-1][0].append(i)
            i += 1
        else:
            end_b += b[j]
            groups[-1][1].append(j)
            j += 1
        if end_a == end_b and (i < len(a) or j < len(b)):
            groups.append(([], []))
    return groups


def test_groups_equal_brute_force():
    random_ = random.Random(8)
    for _ in range(500):
        total = random_.randrange(1, 60)
        sizes = []
        for _ in range(2):
            cuts = sorted({0, total, *(random_.randrange(total) for _ in range(random_.randrange(40)))})
            sizes.append(np.diff(cuts))
        group_a, group_b = token_alignment.groups_of(*sizes)
        expected = plain_groups(*(s.tolist() for s in sizes))
        assert group_a.tolist() == [g for g, (x, _) in enumerate(expected) for _ in x]
        assert group_b.tolist() == [g for g, (_, y) in enumerate(expected) for _ in y]


TEXTS = [
    "The cat sat on the mat.",
    "The cat sat on the mat.",
    "  two  spaces\tand\nlines \U0001f600 naïve 語学 <|endoftext|> <s> </s>",
    "",
    None,
    "=" * 700 + "a" * 301,
    " ",
]


@pytest.mark.parametrize("held", [0, 3, 1000])
def test_alignment_and_counts(spark, held):
    docs = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = token_alignment.align(docs, *FILES, "found").select("doc_id", "found.*")
    rows = {r.doc_id: r for r in token_alignment.count_links(found, token_alignment.piece_count(FILES[1]), held).collect()}

    from tokenizers import Tokenizer

    a_side = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    both = token_alignment.Tokenizers(*FILES)
    links, texts = [], []
    for text in TEXTS:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = both.b.encode(text) if text else []
        groups = plain_groups([len(both.a_bytes[i]) for i in a], [len(both.b_bytes[i]) for i in b]) if a else []
        links.append(Counter((a[i], b[j]) for x, y in groups for i in x for j in y))
        texts.append(";".join(",".join(str(a[i]) for i in x) + "|" + ",".join(str(b[j]) for j in y) for x, y in groups))
    counts = Counter(pair for doc in links for pair in doc)
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    for i, (doc, text) in enumerate(zip(links, texts)):
        row = rows[i if i else None]
        assert row.groups == text and row.n_links == doc.total() and row.n_groups == (text.count(";") + 1 if text else 0)
        assert row.count_sum == sum(counts[p] * n for p, n in doc.items())
        assert row.n_best == sum(n for p, n in doc.items() if counts[p] == best[p[0]])


def test_empty_table_and_clashing_name(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, alignment int")
    with pytest.raises(ValueError):
        token_alignment.align(docs, *FILES)
    found = token_alignment.align(docs, *FILES, "found").select("doc_id", "found.*")
    assert token_alignment.count_links(found, 32000).count() == 0
