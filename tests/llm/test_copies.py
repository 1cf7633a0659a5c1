"""Exact copies: groups as equal normalised texts give them, whatever prefixes they share."""

import hashlib
import random
import re
from collections import defaultdict

from bookflow.llm.copies import exact_copies


def by_definition(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(found, key=str)


def test_shared_prefixes_of_all_lengths(spark):
    draw = random.Random(3)
    base = "".join(draw.choice("abcé𝄞 ") for _ in range(40_000))
    texts = [base[:n] for n in (0, 1, 62, 63, 64, 65, 1000, 1087, 1088, 1089, 17_471, 17_472, 17_473, 40_000) for _ in range(3)]
    texts += [base[:n] + end for n in (30, 64, 1088, 39_000) for end in ("x", "y", "y", " ", "  ", "\n\t ", " ")]
    texts += ["same words\tin all"] * 300 + ["same  words in all"] * 300 + [None, "", None]
    rows = list(enumerate(texts, 5))
    draw.shuffle(rows)
    rows += [(None, "same words in all"), (None, "nobody's"), (None, "nobody's"), (7, "another text of 7"), (5, texts[0])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, group string, size int").repartition(6)
    found = exact_copies(docs)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == by_definition(rows)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
