"""The manifest against a tree built node by node, for sources of many sizes."""

import hashlib

import pytest
from pyspark.sql import functions as F

from bookflow.llm.manifest import leaf, manifest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """The root over ``leaves`` and for each the steps up to it: digests before and after its own."""
    paths, level, below = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for own in run:
                for i in below[own]:
                    paths[i].append(("".join(level[j] for j in run if j < own), "".join(level[j] for j in run if j > own)))
        below = [[i for own in run for i in below[own]] for run in runs]
        level = [digest(*[level[j] for j in run]) for run in runs]
    return level[0], paths


def by_definition(rows):
    """Rows are (doc_id, source, leaf, seen)."""
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        by_source.setdefault(row[1], []).append(row)
    trees = [tree([r[2] for r in members]) for members in by_source.values()]
    root, tops = tree([subroot for subroot, _ in trees])
    found = []
    for members, (subroot, paths), top in zip(by_source.values(), trees, tops):
        for (doc_id, _, own, seen), path in zip(members, paths):
            node = seen or own
            for before, after in path + top:
                node = digest(before, node, after)
            found.append((doc_id, own, subroot, root, digest(*[b + a for b, a in path + top]), node, node == root))
    return found


@pytest.mark.parametrize("sizes", [
    {"one": 1}, {"a": 16}, {"a": 17}, {"a": 4096}, {"a": 4097}, {None: 1, "": 1}, {"a": 70_000, "b": 1},
    {None: 3, "é": 5000, "z": 1, "Z": 257, "𝄞": 9000, "～": 40, **{f"s{i}": i for i in range(1, 20)}},
])
def test_equals_plain_tree(spark, sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for i in range(size):
            n += 1
            rows.append((n * 7919 % 1_000_003 if n % 50 else -n, source, digest(str(n)), digest("changed", str(n)) if n % 5 == 0 else None))
    rows += [rows[0], (None, *rows[0][1:])] * (len(rows) < 70_000 and len(sizes) > 1)
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, leaf string, seen string, start int").repartition(7)
    found = sorted((tuple(r) for r in manifest(table).collect()), key=str)
    assert found == sorted(by_definition(rows), key=str)


def test_leaf_and_empty_table(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(leaf(*map(F.col, "abcd"))).first()[0] == digest("2:12", "-", "2:é", "0:")
    assert manifest(spark.createDataFrame([], "doc_id long, source string, leaf string, seen string")).count() == 0
