"""Language identification: held-out accuracy, phrase counts and odd texts."""

import random

from pyspark.sql import functions as F

from bookflow.llm.common import table
from bookflow.llm.language import Model, document_languages, language_of


def phrases_by_definition(text, sample):
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_are_longest_matches():
    draw = random.Random(3)
    sample = "".join(draw.choice("abc ") for _ in range(400))
    model = Model({"one": sample})
    for _ in range(50):
        text = "".join(draw.choice("abcd ") for _ in range(draw.randint(1, 200)))
        assert model.phrases([text])[0][0, 0] == phrases_by_definition(text, sample)


def test_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001).filter("held_out")
    docs = table(spark, sf001, "documents").filter("length(text) > 100").select("doc_id", "lang")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts(spark):
    labelled = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, None, "de"), (3, "x", None)], "doc_id long, text string, lang string")
    texts = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the dog",), ("日本",), ("a" * 3_000_000,)], "text string")
    rows = [tuple(r[0]) for r in texts.select(language_of(F.col("text"), labelled)).collect()]
    assert rows == [("und", 0.0)] * 3 + [("en", 1.0)] * 3
    assert texts.select(language_of(F.col("text"), labelled.limit(0))).distinct().count() == 1
