"""Quality rules: measures against a plain count, thresholds that follow each source."""

import random
import re

from bookflow.llm.quality import judged, measured_text

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The measures by definition, window by window."""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
    )


def test_measures_match_plain_counts():
    draw = random.Random(5)
    for _ in range(300):
        size = draw.choice([0, 1, 7, 8, 9, 20, 80])
        text = "".join(draw.choice(["a", "b", "é#", "x\x1c", " "]) + draw.choice(" \n\t ") for _ in range(size))
        assert measured_text(text.encode()) == counted(text)


def test_thresholds_follow_the_source(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    rows = [(i, clean + f" n{i}", "en", "prose", "x") for i in range(300)]
    rows += [(i, clean.replace(" ", " | "), "en", "tables", "x") for i in range(300, 600)]
    rows += [(600, clean.replace(" ", " | "), "en", "prose", None), (601, None, None, None, None), (602, "", "en", "prose", "")]
    rows += [(603, "same old words again and again " * 20, "en", "prose", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    kept = {r["doc_id"] for r in judged(docs).filter("kept").select("row.doc_id").collect()}
    assert kept == set(range(600))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert judged(docs).count() == 0
