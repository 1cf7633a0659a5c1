"""Piece encoding: exact round trips, and the cheapest way by trying all."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookflow.llm.pieces import Encoder, Vocabulary, encode, piece_text, segmented

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(MODEL)


def cheapest(unit, costs):
    best = {0: 0.0}
    for end in range(1, len(unit) + 1):
        ways = [best[a] + costs[unit[a:end]][1] for a in range(end) if a in best and unit[a:end] in costs]
        if ways:
            best[end] = min(ways)
    return best.get(len(unit))


def test_cheapest_pieces(spark, vocabulary):
    units = [" the", " international", "antidisestablishment", " naïve", "x", " 12,345.67", "日本語テスト", "▁", " a▁b"]
    rows = spark.createDataFrame([(u,) for u in units], "unit string")
    found = {r["unit"]: r["ids"] for r in segmented(rows, vocabulary).collect()}
    by_id = {i: (piece, cost) for piece, (i, cost) in vocabulary.costs.items()}
    for unit in units:
        expected = cheapest(unit, vocabulary.costs)
        assert (unit in found) == (expected is not None)
        if unit in found:
            assert "".join(by_id[i][0] for i in found[unit]) == unit
            assert sum(by_id[i][1] for i in found[unit]) == pytest.approx(expected)


def test_pieces_do_not_depend_on_frequency(spark, vocabulary):
    draw = random.Random(5)
    units = {" " + "".join(draw.choices("aaabeéinrst0_-1", k=draw.randint(1, 14))) for _ in range(400)} | {" aaaaa", " 1111111", "--------"}
    found = segmented(spark.createDataFrame([(u,) for u in units], "unit string"), vocabulary).collect()
    alone = Encoder({}, vocabulary)
    assert {r["unit"]: r["ids"] for r in found} == {u: np.frombuffer(alone.cheapest(u), np.int32).tolist() for u in units}


def test_round_trip(spark):
    texts = ["plain words, and more words.", "", None, " ", "  two  spaces \n\n\t end ", "▁ mark▁", "é😀\x00\x0b　", "a" * 100_000, "w" * 40 + " x"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pieces int")
    rows = encode(docs, MODEL).withColumn("decoded", piece_text(F.col("pieces"), Vocabulary(MODEL))).collect()
    assert all(r["decoded"] == r["text"] for r in rows)
    assert len(rows) == len(texts) and all(r["restored"] for r in rows)
    assert encode(docs.limit(0), MODEL).count() == 0
