"""Quality rules whose thresholds follow the data instead of fixed cutoffs.

Every document is measured over its whole text. A mergeable quantile sketch of
each measure is kept per language and source; sketches of small sources are
merged into one per language. A document is rejected when it fails a base rule
or when a measure lies far outside what its own language and source show.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from bookflow.llm.common import packed, stored, table

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
#: Bytes that don't start a character.
INNER = bytes(range(0x80, 0xC0))
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A source with fewer documents in a language is judged by the language's merged sketch.
MIN_GROUP = 200
#: A measure is far out when it exceeds the upper quantile by REACH times the distance from median to upper
#: quantile, and by SLACK at least.
UPPER, REACH = 0.75, 6.0
SLACK = {"symbol_rate": 0.1, "dup_line_rate": 0.35, "word_length": 4.0}


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a window of eight words found twice or more."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    for width in (1, 2, 4):  # numbers for pairs of windows half as long are exact, unlike hashes
        pairs = ids[:-width] * (len(words) + 1) + ids[width:]
        _, ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(pairs):
            return 0
    starts = np.flatnonzero(counts[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measured_text(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, SPACE + INNER)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measured_text(text or b"") for text in texts], columns=MEASURES)


def _rates() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.col(f"m.{part}") / F.nullif(F.col(f"m.{whole}"), F.lit(0)), F.lit(0.0))
    return {
        "symbol_rate": share("n_symbols", "word_chars"),
        "dup_line_rate": share("n_dup_lines", "n_lines"),
        "word_length": share("word_chars", "n_words"),
    }


def thresholds(measured: DataFrame, names: Iterable[str]) -> DataFrame:
    """Upper limit of each measure per language and source, from merged sketches."""
    by_source = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in names]
    )
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"{name}_all") for name in names])

    def limit(name: str) -> Column:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(name)).otherwise(F.col(f"{name}_all"))
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, UPPER))
        return (upper + F.greatest(REACH * (upper - middle), F.lit(SLACK[name]))).alias(f"{name}_limit")

    joined = by_source.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    return joined.select("s.lang", "s.source", *[limit(name) for name in names])


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` as struct ``row``, with its measures ``m``, ``base_failed`` and ``kept``.

    ``docs`` needs text, lang and source. A null text has no words and fails;
    null languages and sources form groups of their own; repeated rows are
    judged alike; an empty table gives no rows. The table is measured twice,
    once for the sketches and once for the verdicts, unless the caller has
    stored ``measured`` rows; only the small table of thresholds is joined.
    """
    return verdicts(packed(docs).withColumn("m", measures(F.col("row.text").cast("binary"))))


def verdicts(measured: DataFrame) -> DataFrame:
    rates = _rates()
    rows = measured.withColumns(rates)
    sketched = rows.select(F.col("row.lang").alias("lang"), F.col("row.source").alias("source"), *rates)
    limits = stored(thresholds(sketched, rates))  # of known size, so that only a small one is broadcast
    base_failed = (F.col("m.n_words") < MIN_WORDS) | (
        100 * F.col("m.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("m.n_words")
    )
    usual = F.lit(True)
    for name in rates:
        usual &= F.col(name) <= F.col(f"{name}_limit")
    same = F.col("row.lang").eqNullSafe(F.col("lang")) & F.col("row.source").eqNullSafe(F.col("source"))
    return (
        rows.join(limits, same, "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
        .select("row", "m", "base_failed", "kept", *rates)
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they came."""
    return judged(docs).filter("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = table(spark, tables_dir, "documents")
    measured = docs.select(
        F.struct("doc_id", "lang", "source").alias("row"), measures(F.col("text").cast("binary")).alias("m")
    )
    return verdicts(stored(measured)).select(
        "row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", "base_failed", "kept"
    )
