"""Near duplicates: classes as all pairs would link them."""

import random

from bookflow.llm.neardup import near_duplicates

WIDTH = 2


def shingled(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + WIDTH]) for i in range(max(1, len(words) - WIDTH + 1))} if words else set()


def classes(texts, percent=80):
    sets = {i: shingled(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return label


def test_classes(spark):
    draw = random.Random(11)
    texts = {}
    for family in range(25):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.choice([3, 12, 60, 200]))]
        for _ in range(draw.choice([1, 2, 3, 30])):
            words = [w if draw.random() > draw.choice([0, 0.02, 0.06]) else "new" + str(draw.random()) for w in base]
            texts[len(texts) * 3 + 1] = " ".join(words).upper() if draw.random() < 0.2 else " \n".join(words)
    texts |= {9001: None, 9002: "", 9003: " \t", 9004: "one", 9005: "ONE", 9006: "two", 9007: "one two", 9008: "x" * 200_000}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, "one", "x"), (9007, "one two", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string").repartition(5)
    found = near_duplicates(docs, WIDTH).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == classes(texts)
    assert {r["doc_id"]: r["n_shingles"] for r in found if r["doc_id"]} == {i: len(shingled(t)) for i, t in texts.items()}


def test_pairs_around_a_passage_that_all_share(spark):
    passage = " ".join(f"p{i}" for i in range(87))
    texts = {}
    for pair in range(300):
        both = " ".join(f"b{pair}x{i}" for i in range(5))
        for side in (0, 1):
            texts[2 * pair + side] = f"{passage} {both} " + " ".join(f"o{pair}x{side}x{i}" for i in range(9))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, WIDTH).collect()}
    assert found == classes(texts) == {i: i - i % 2 for i in texts}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
