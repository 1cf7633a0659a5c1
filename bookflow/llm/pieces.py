"""SentencePiece encoding and decoding with a relational lattice.

The corpus' frequent units (a word with the space before it) are worked out
once, as tables: substrings of bounded length are joined to the pieces of the
vocabulary, and a fold along each unit keeps the cheapest way to every
position. Texts are then encoded unit by unit from that dictionary. A unit that
it lacks is folded where it occurs, by the same costs and the same choice among
equals, so that a word's pieces don't depend on how frequent it is. Characters
without a piece are spelt in bytes, so that every text comes back exactly.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from bookflow.llm.common import Remembered, stored, table

UNIT = r" ?[^ \t\r\n]+|[ \t\r\n]"
#: Longest unit in the dictionary, and most units in it.
LONGEST, UNITS = 32, 100_000
#: Cost of a character that is spelt in bytes; more than any way by pieces through a unit of the dictionary.
SPELT = 1000.0
#: Tasks that the lattices are dealt to; their units are few bytes, but much work.
LATTICE_TASKS = 64
#: Encoded words that a worker remembers, twice.
REMEMBERED = 100_000
#: Rows that are encoded at a time.
SLICE = 200


class Vocabulary:
    """Pieces with their costs; a space is written as a space, and pieces for single bytes are apart."""

    def __init__(self, model: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=model)
        self.costs: dict[str, tuple[int, float]] = {}
        self.bytes = [0] * 256
        self.spelt: list[bytes] = []
        scores = [processor.get_score(i) for i in range(processor.vocab_size())]
        ranks = min(scores) < -1000  # scores of merges are ranks; by Zipf's law a piece's frequency falls with its rank
        for i, score in enumerate(scores):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.spelt.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.spelt.append(b"")
            else:
                piece = piece.replace("▁", " ")
                self.costs[piece] = (i, math.log(2 - score) + math.log(math.log(len(scores))) if ranks else -score)
                self.spelt.append(piece.encode())

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(p, i, c) for p, (i, c) in self.costs.items()], "piece string, id int, cost double")


def segmented(units: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The cheapest pieces of each distinct ``unit``: unit, ids. Units that pieces can't spell are left out."""
    widest = max(map(len, vocabulary.costs))
    size = F.length("unit")
    starts = units.repartition(LATTICE_TASKS, "unit").select("unit", F.explode(F.sequence(F.lit(1), size)).alias("start"))
    ends = F.sequence(F.col("start"), F.least(size, F.col("start") + widest - 1))
    spans = starts.select("unit", "start", F.explode(ends).alias("end"))
    spans = spans.withColumn("piece", F.substring("unit", F.col("start"), F.col("end") - F.col("start") + 1))
    edges = spans.join(F.broadcast(vocabulary.table(units.sparkSession)), "piece")  # a vocabulary is of bounded size
    lattice = edges.groupBy("unit").agg(F.collect_list(F.struct("start", "end", "id", "cost")).alias("edges"))

    def extended(best: Column, end: Column) -> Column:
        """``best`` holds the cheapest way to each position so far, null where none leads to."""
        usable = F.filter("edges", lambda e: (e["end"] == end) & F.element_at(best, e["start"]).isNotNull())
        ways = F.transform(
            usable,
            lambda e: F.struct(
                (F.element_at(best, e["start"])["cost"] + e["cost"]).alias("cost"),
                e["start"].alias("start"),  # among equals the longest last piece wins
                F.concat(F.element_at(best, e["start"])["ids"], F.array(e["id"])).alias("ids"),
            ),
        )
        return F.concat(best, F.array(F.array_min(ways)))

    way = "array<struct<cost:double,start:int,ids:array<int>>>"
    start = F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("start"), F.array().cast("array<int>").alias("ids"))).cast(way)
    best = F.aggregate(F.sequence(F.lit(1), size), start, extended)
    return lattice.select("unit", F.element_at(best, -1)["ids"].alias("ids")).filter("ids IS NOT NULL")


def _most_frequent(counted: DataFrame, most: int) -> Column:
    """Condition on column n that holds for the most frequent rows, ``most`` at the very most; ties stay together."""
    total, least = 0, None
    by_count = counted.groupBy("n").agg(F.count("*").alias("rows")).orderBy(F.desc("n"))
    for row in by_count.limit(most + 1).collect():  # each has a row at least, so more can't be needed
        total += row["rows"]
        if total > most:
            break
        least = row["n"]
    return F.col("n") >= least if least is not None else F.lit(False)


def dictionary(texts: DataFrame, vocabulary: Vocabulary) -> dict[str, bytes]:
    """Ids, as bytes of 32-bit numbers, of the frequent units of column ``text``."""
    units = F.regexp_extract_all(F.concat(F.lit(" "), "text"), F.lit(UNIT), F.lit(0))
    counted = texts.select(F.explode(units).alias("unit")).groupBy("unit").agg(F.count("*").alias("n"))
    counted = stored(counted.filter(F.length("unit") <= LONGEST))
    rows = segmented(counted.filter(_most_frequent(counted, UNITS)).select("unit"), vocabulary).collect()  # UNITS at most
    return {row["unit"]: np.array(row["ids"], np.int32).tobytes() for row in rows}


class Encoder:
    """Encodes texts word by word: what follows a space is encoded with that space."""

    def __init__(self, known: dict[str, bytes], vocabulary: Vocabulary):
        self.known, self.costs, self.byte_ids = known, vocabulary.costs, vocabulary.bytes
        self.found: ahocorasick.Automaton | None = None  # finds all pieces in a unit; built where it is used
        self.words: Remembered | None = None

    def word(self, word: str) -> bytes:
        return b"".join([self.known.get(unit) or self.cheapest(unit) for unit in SPLIT.findall(" " + word)])

    def cheapest(self, unit: str) -> bytes:
        """The pieces that the lattice would give to ``unit``, which may be of any length."""
        if self.found is None:
            self.found = ahocorasick.Automaton()
            for piece, (_, cost) in self.costs.items():
                self.found.add_word(piece, (len(piece), cost))
            self.found.make_automaton()
        # by their last character, and of those that share it the longest first, so that it wins among equals
        edges = self.found.iter(unit)
        if not self.costs.keys() >= set(unit):
            spelt = [(at, (1, SPELT)) for at, letter in enumerate(unit) if letter not in self.costs]
            edges = sorted([*edges, *spelt], key=lambda edge: (edge[0], -edge[1][0]))
        best, came = [0.0] + [math.inf] * len(unit), [0] * (len(unit) + 1)
        for last, (length, cost) in edges:
            last += 1
            cost += best[last - length]
            if cost < best[last]:
                best[last], came[last] = cost, last - length
        ids: list[int] = []
        end = len(unit)
        while end:
            piece = unit[came[end] : end]
            known = self.costs.get(piece)
            if known:
                ids.append(known[0])
            else:
                ids.extend(self.byte_ids[b] for b in reversed(piece.encode("utf-8", "surrogatepass")))
            end = came[end]
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if self.words is None:
            self.words = Remembered(self.word, REMEMBERED)
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.split(" "))), np.int32)


SPLIT = re.compile(UNIT)


def spelling(ids: np.ndarray, spelt: list[bytes]) -> str:
    return b"".join([spelt[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def piece_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that was encoded to ``ids``."""
    spelt = vocabulary.spelt

    @pandas_udf(StringType())
    def decoded(rows: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else spelling(ids, spelt) for ids in rows], dtype=object)

    return decoded(ids)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``pieces``, the ids of column text, and ``restored``, whether decoding gives the text back.

    Columns of these names are replaced. A null text has null pieces; an empty
    one is a single space piece, as a space is put before every text, which is
    usual with such vocabularies. ``model`` is the path of a SentencePiece model
    that the driver can read. Rows pass through in small slices, so that long
    texts don't add up in memory.
    """
    docs = docs.drop("pieces", "restored")
    vocabulary = Vocabulary(model)
    known = dictionary(docs.select("text"), vocabulary)
    encoder, spelt = docs.sparkSession.sparkContext.broadcast(Encoder(known, vocabulary)), vocabulary.spelt

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                texts = part.column("text").to_pylist()
                ids = [None if text is None else encoder.value.encode(text) for text in texts]
                restored = [row is None or spelling(row, spelt) == text for row, text in zip(ids, texts)]
                columns = [*part.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(restored, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "pieces", "restored"])

    added = [StructField("pieces", ArrayType(IntegerType())), StructField("restored", BooleanType())]
    return docs.mapInArrow(encoded, StructType([*docs.schema.fields, *added]))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, in the vocabulary of the folder TOKENIZER_DIR."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "restored")
