"""Exact search against all products, with ties, copies and odd vectors."""

import random

from bookflow.llm.nearest import nearest


def by_definition(rows, queries, k):
    found = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in rows if v != q)
        found += [(q, rank + 1, v, -score) for rank, (score, v) in enumerate(scores[:k])]
    return sorted(found)


def test_all_products(spark):
    draw = random.Random(4)
    centres = [[draw.randint(-60, 60) for _ in range(8)] for _ in range(5)]
    rows = [(i, [x + draw.randint(-9, 9) for x in draw.choice(centres)]) for i in range(3000)]
    rows += [(i, centres[0]) for i in range(3000, 4500)]
    odd = [(9001, None), (None, [1] * 8), (9002, [1, None])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, vector array<long>, block string").repartition(4)
    queries = [r for r in rows if r[0] % 50 == 0]
    asked = spark.createDataFrame(queries, "vec_id long, vector array<long>")
    found = sorted(tuple(r) for r in nearest(vectors, asked, 7).collect())
    assert found == by_definition(rows, queries, 7)


def test_few_or_no_rows(spark):
    schema = "vec_id long, vector array<long>"
    two = spark.createDataFrame([(1, [1, 2]), (2, [3])], schema)
    assert sorted(tuple(r) for r in nearest(two, two, 5).collect()) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert nearest(two.limit(0), two.limit(0), 5).count() == 0
