"""Bucketed as-of lookups equal a brute-force nearest search, across bucket borders and hot keys."""

import random

import pytest

from bookflow.operators.asof import asof_lookup


@pytest.mark.parametrize("direction", ["next", "prev"])
def test_asof_matches_brute_force(spark, direction):
    rng = random.Random(3)
    # key 'a' is hot: most rows on both sides
    left = [(rng.choice("aaaab"), rng.randint(0, 500), i) for i in range(300)] + [("c", None, 999)]
    right = [(rng.choice("aaab"), rng.randint(0, 500), f"v{i}") for i in range(60)]
    ldf = spark.createDataFrame(left, "k string, s long, tag int")
    rdf = spark.createDataFrame(right, "k string, s long, v string")
    out = asof_lookup(ldf, rdf, ["k"], "s", "s", ["v"], "hit", direction, bucket_width=16).collect()
    assert sorted(r.tag for r in out) == sorted(t for _, _, t in left)
    for row in out:
        if row.s is None:
            assert row.hit is None
            continue
        cands = [r for r in right if r[0] == row.k and (r[1] > row.s if direction == "next" else r[1] < row.s)]
        if not cands:
            assert row.hit is None, row
        else:
            best = min(c[1] for c in cands) if direction == "next" else max(c[1] for c in cands)
            assert row.hit.pos == best, (row, best)
            assert row.hit.v in {c[2] for c in cands if c[1] == best}
