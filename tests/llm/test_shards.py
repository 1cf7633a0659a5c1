"""Token shards: the training order is a permutation, and files give back every text."""

import os
import random
from collections import Counter

import numpy as np

from bookflow.llm.shards import LENGTH, Tokenizer, manifest, read_shards, slots, write_shards

with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
    RANKS = file.read()


def test_slots_are_a_permutation():
    for size in (1, 2, 3, 10, 1000, 65_537):
        assert sorted(slots(np.arange(size), size, 7)) == list(range(size))
    assert list(slots(np.arange(1000), 1000, 7)) != list(slots(np.arange(1000), 1000, 8))


def random_texts():
    draw = random.Random(9)
    return ["".join(draw.choice([" ", "\n", "a", "'s", "1", "!", "é", "\t "]) for _ in range(draw.randint(1, 12))) for _ in range(3000)]


def test_ids_as_plainly_encoded():
    tokenizer = Tokenizer(RANKS)
    for text in ("It's  a   test.\n\n  New\tline \n", " x\n", "don't 12ab !!  ", "é 日本  x", ""):
        assert tokenizer.encode(text).tolist() == tokenizer.coding.encode_ordinary(text)


def test_single_and_repeated_white_space():
    draw = random.Random(8)
    words = ["a", "word", "it's", "12ab", "é!", "日本", "\n", "x\ny", "", "\u00a0", "\u2003z", "(b)", "'ll"]
    tokenizer = Tokenizer(RANKS)
    for _ in range(4000):
        text = " ".join(draw.choice(words) for _ in range(draw.randint(0, 12)))
        assert tokenizer.encode(text).tolist() == tokenizer.coding.encode_ordinary(text)


def test_shards_hold_every_text(spark, scratch):
    texts = [f"text {i} " + "word " * (i % 900) for i in range(300)] + [None, "", "x" * 50_000, "text 1 word "]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, slot int").repartition(1).sortWithinPartitions("text")
    path = f"{scratch}/shards"
    total = write_shards(docs, RANKS, path)
    rows = sorted(tuple(r) for r in read_shards(spark, path).collect())
    assert [slot for slot, _ in rows] == list(range(total)) and all(len(tokens) == LENGTH for _, tokens in rows)
    order = slots(np.arange(total), total, 20_240_229)
    tokenizer = Tokenizer(RANKS)
    stream, found, text = [t for slot in order for t in rows[slot][1]], Counter(), []
    for token in stream:
        if token == tokenizer.end:
            found[tokenizer.coding.decode(text)] += 1
            text = []
        else:
            text.append(token)
    expected = Counter(t or "" for t in texts)
    assert found - expected == Counter({"": found[""] - expected[""]}) - Counter() and not expected - found
    assert read_shards(spark, path, start=total - 2).count() == 2
    assert manifest(spark, path).agg({"n_sequences": "sum"}).first()[0] == total


def test_no_texts(spark, scratch):
    assert write_shards(spark.createDataFrame([], "text string"), RANKS, f"{scratch}/none") == 0
    assert manifest(spark, f"{scratch}/none").collect() == read_shards(spark, f"{scratch}/none").collect() == []
