"""Secret scans: fixed patterns by definition, and finds beyond them. All credentials are made up for the test."""

import itertools
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from bookflow.llm.secrets import BEGIN, FEATURES, INSIDE, TokenScores, TokenTagger, base_spans, candidate_runs, fitted, secrets_in, span_list

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def by_definition(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in sorted(found))


def test_base_spans():
    draw = random.Random(1)
    parts = ["token", "API_KEY", "secret", "apikey", " ", "=", ":", '"', "é", "AKIA", "ABCDEFGH12345678", "0a1b2c3d4e5f6789", "x", "\n"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(12))
        assert span_list(base_spans(text.encode()), text.encode()) == by_definition(text)


def test_tags_find_secrets_without_a_keyword(spark):
    draw = random.Random(2)
    value = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    docs = [(f'set token = "{value(40)}" here and mail to someone.{i}@mail.example.com today',) for i in range(80)]
    docs += [(f'set it to = "{value(24)}" here',), (None,), ("",), ("plain words only " * 2000,), ("call +1 (555) 010-9999-123456",)]
    texts = spark.createDataFrame(docs, "text string")
    calls = [(f"call +1 (555) 010-9999-{123456 + i}",) for i in range(40)]
    known = spark.createDataFrame(docs[:80] + calls, "text string")
    rows = texts.select(secrets_in(F.col("text"), known).alias("f")).select("f.*").collect()
    assert all(r["n_assign"] == r["n_hex"] == 1 and r["spans"] == r["base"] for r in rows[:80])
    assert [r["spans"] for r in rows[80:]] == ["tagged:13:37", "", "", "", ""]


def test_tags_find_short_secrets_without_a_digit(spark):
    draw = random.Random(3)
    value = lambda: "".join(draw.choice("bcdfghjkmpqrstvwxz") for _ in range(9))
    known = spark.createDataFrame([(f'set token = "{value()}" here and mail to somebody tomorrow',) for _ in range(80)], "text string")
    texts = spark.createDataFrame([(f'set it to = "{value()}" here',), ("mail to somebody tomorrow",)], "text string")
    assert [r["f"]["spans"] for r in texts.select(secrets_in(F.col("text"), known).alias("f")).collect()] == ["tagged:13:22", ""]


def test_nothing_to_learn_from():
    assert not fitted([]).weights.any()


def random_tagger(seed, bias=0.0):
    draw = np.random.default_rng(seed)
    tagger = TokenTagger()
    tagger.weights = draw.normal(size=(FEATURES, 3)) + [bias, 0, 0]
    tagger.moves += draw.normal(size=(3, 3))
    return tagger


def test_scores_of_a_whole_text_equal_those_token_by_token():
    draw = random.Random(4)
    words = ["a", "the", "longer-word", "Abcdefgh1234", "é" * 5, "x" * 150, "=", '"', "\n", "password:", "12345678"]
    for seed in range(60):
        tagger = random_tagger(seed, bias=0.15 * (seed % 4))
        scores = TokenScores(tagger)
        scores.HELD = 5  # what is remembered is forgotten between texts
        for _ in range(20):
            text = "".join(draw.choice(words) + draw.choice([" ", " ", "", "  "]) for _ in range(draw.randint(0, 40))).encode()
            want = []
            for run in candidate_runs(text):
                for (start, end, _), tag in zip(run, tagger.tags(run)):
                    if tag == INSIDE:
                        want[-1] = (want[-1][0], end)
                    elif tag == BEGIN:
                        want.append((start, end))
            assert scores.secrets(text) == want


def test_best_tags_against_all_sequences():
    for seed in range(40):
        tagger = random_tagger(seed)
        scores = np.random.default_rng(seed).normal(size=(1 + seed % 6, 3)) * 2

        def total(tags):
            moves = sum(tagger.moves[pair] for pair in itertools.pairwise(tags))
            return moves + sum(row[tag] for row, tag in zip(scores, tags)) if tags[0] != INSIDE else -np.inf

        best = max(itertools.product(range(3), repeat=len(scores)), key=total)
        assert tuple(tagger.best(scores.copy())) == best


def test_many_finds_in_one_text():
    line = "é token = abcdefgh1234 "
    text = (line * 20_000).encode()
    start = time.perf_counter()
    spans = span_list(base_spans(text), text).split(",")
    assert time.perf_counter() - start < 5 and len(spans) == 20_000
    assert spans[-1] == f"assign:{19_999 * len(line) + 2}:{20_000 * len(line) - 1}"


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(secrets_in(F.col("text"), empty)).count() == 0
