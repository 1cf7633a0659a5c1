"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text is built for every language. A text is cut
into the longest phrases that occur in a language's sample; the language that
needs the fewest phrases, normalised by the size of its sample, wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from bookflow.llm.common import table

#: Bounds of the labelled sample: languages (the most frequent), documents of each, characters of each document and of
#: each language.
LANGUAGES, SAMPLE_DOCS, SAMPLE_SLICE, SAMPLE_CHARS = 64, 64, 2000, 60_000
#: Texts are parsed in rows of this many characters, all rows of a batch side by side.
WIDTH = 256
BATCH_CHARS = 2_000_000
SYMBOLS = 64
PAD, GAP, RARE = 0, 1, 2  # filler, anything but a letter, a letter that the samples hardly show


def labelled_sample(labelled: DataFrame) -> dict[str, str]:
    """Up to SAMPLE_CHARS characters per language, from slices of documents picked by hash.

    ``labelled`` has doc_id, text and lang; rows without text or language are skipped.
    """
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").withColumn("h", F.xxhash64("doc_id"))
    spread = rows.groupBy("lang", F.pmod("h", F.lit(SAMPLE_DOCS)).alias("part")).agg(F.min("h").alias("h"), F.count("*").alias("n"))
    common = spread.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES)
    picks = spread.join(F.broadcast(common.select("lang")), "lang").select("lang", "h").distinct()
    start = F.pmod("h", F.greatest(F.length("text") - SAMPLE_SLICE, F.lit(0)) + 1).cast("int") + 1
    slices = rows.join(F.broadcast(picks), ["lang", "h"]).groupBy("lang", "h").agg(
        F.min(F.substring("text", start, F.lit(SAMPLE_SLICE))).alias("slice")
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(slices.collect()):
        texts.setdefault(row["lang"], []).append(row["slice"])
    return {lang: "\n".join(parts)[:SAMPLE_CHARS] for lang, parts in texts.items()}


def alphabet(samples: dict[str, str]) -> np.ndarray:
    """Symbol of every code point: the samples' most frequent letters have their own, in either case."""
    symbols = np.full(0x110000, GAP, np.uint8)
    symbols[[i for i in range(0x110000) if chr(i).isalpha()]] = RARE
    letters = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
    for symbol, (letter, _) in enumerate(letters.most_common(SYMBOLS - 3), RARE + 1):
        for form in {letter, letter.upper(), letter.title()}:
            if len(form) == 1:
                symbols[ord(form)] = symbol
    symbols[0] = PAD
    return symbols


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``."""
    moves: list[dict[int, int]] = [{}]
    suffix, longest, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        suffix.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = suffix[state]
        if state >= 0:
            target = moves[state][symbol]
            if longest[target] != longest[state] + 1:
                twin = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[state] + 1)
                suffix.append(suffix[target])
                suffix[target] = twin
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = twin
                    state = suffix[state]
                target = twin
            suffix[new] = target
        last = new
    return moves


def parser(text: list[int]) -> np.ndarray:
    """A flat table: entry [state + symbol] is twice the next state, plus one where a new phrase begins."""
    moves = suffix_automaton(text)
    fresh = np.ones(SYMBOLS, np.int32)
    for symbol, state in moves[0].items():
        fresh[symbol] = state * SYMBOLS * 2 + 1
    steps = np.tile(fresh, (len(moves), 1))
    for state, row in enumerate(moves[1:], 1):
        steps[state, list(row)] = [target * SYMBOLS * 2 for target in row.values()]
    steps[:, PAD] = 0
    return steps.ravel()


class Model:
    """Parsers of all languages, each about 20 MB for a sample of SAMPLE_CHARS characters."""

    def __init__(self, samples: dict[str, str]):
        self.symbols = alphabet(samples)
        self.langs = sorted(samples)
        coded = [self.coded(samples[lang]).tolist() for lang in self.langs]
        self.parsers = [parser(text) for text in coded]
        self.bits = np.log2([max(len(text), 2) for text in coded])

    def coded(self, text: str) -> np.ndarray:
        return self.symbols[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the number of phrases, and whether the text has a letter."""
        rows = [-(-len(text) // WIDTH) for text in texts]
        coded = self.coded("".join(text.ljust(n * WIDTH, "\0") for text, n in zip(texts, rows))).reshape(-1, WIDTH)
        owner = np.repeat(np.arange(len(texts)), rows)
        lettered = np.bincount(owner, (coded >= RARE).any(axis=1), len(texts)) > 0
        columns = np.ascontiguousarray(coded.T).astype(np.int64)
        counts = np.empty((len(texts), len(self.langs)))
        for k, steps in enumerate(self.parsers):
            state, begun = np.zeros(len(coded), np.int64), np.zeros(len(coded), np.int64)
            for column in columns:
                step = steps.take(state + column)
                begun += step & 1
                state = (step >> 1).astype(np.int64)
            counts[:, k] = np.bincount(owner, begun, len(texts))
        return counts, lettered

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The best language of each text and how far the second best is behind, from 0 to 1."""
        counts, lettered = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), bool)
        for owners, pieces in _batches(texts):
            found, letters = self.phrases(pieces)
            np.add.at(counts, owners, found)
            np.logical_or.at(lettered, owners, letters)
        if not self.langs:
            return [("und", 0.0)] * len(texts)
        cost = counts * self.bits
        best = cost.argmin(axis=1)
        ranked = np.sort(cost, axis=1)
        score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(self.langs) > 1 else np.ones(len(texts))
        return [(self.langs[b], float(s)) if ok else ("und", 0.0) for b, s, ok in zip(best, score, lettered)]


def _batches(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Whole texts in batches of bounded size; a longer text comes in several pieces."""
    owners: list[int] = []
    pieces: list[str] = []
    size = 0
    for owner, text in enumerate(texts):
        for at in range(0, len(text or ""), BATCH_CHARS):
            owners.append(owner)
            pieces.append(text[at : at + BATCH_CHARS])
            size += len(pieces[-1]) + WIDTH
            if size >= BATCH_CHARS:
                yield owners, pieces
                owners, pieces, size = [], [], 0
    if pieces:
        yield owners, pieces


def language_of(text: Column, labelled: DataFrame) -> Column:
    """Struct (lang, score) of each text, learnt from a bounded sample of ``labelled`` (doc_id, text, lang).

    A text that is null or has no letter gets 'und' and 0, as does every text if nothing is labelled.
    """
    context = labelled.sparkSession.sparkContext
    model = context.broadcast(Model(labelled_sample(labelled)))

    @pandas_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.value.predict(list(texts)), columns=["lang", "score"])

    return predicted(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    labelled = docs.filter(~held_out).select("doc_id", "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), labelled).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
