"""The corpus pipeline on odd rows: every stage keeps the table's shape and its decisions take effect."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row int"


def prose(seed, words=60):
    return " ".join(f"w{seed}x{i}" for i in range(words)).replace("0", "o").replace("1", "l")


def test_pipeline(spark):
    # made-up rows; the address is invented for the test
    rows = [(i, prose(i), "en", "a" if i % 3 else "b", 1, "x", i) for i in range(60)]
    rows += [(100, prose(5), "en", "a", 1, "x", 0), (101, prose(5) + " end", None, None, None, None, None)]
    rows += [(102, None, None, None, None, None, None), (103, "", "en", "a", 0, "", 0), (104, "short", "en", "a", 5, "", 0)]
    rows += [(105, prose(105) + " write to jo@mail.example.com", "en", None, 9, "x", 1), (None, prose(106), "en", "b", 1, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""))
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        if name != "encoding":
            assert docs.columns == columns
    assert set(kept["quality rules"]) == {*range(60), 100, 101, 105, None}
    assert sorted(kept["near copies"], key=str) == sorted([*range(60), 105, None], key=str)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert "example.com" not in texts.get(105, "") and docs.filter("NOT restored").count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""))
    assert docs.count() == 0
