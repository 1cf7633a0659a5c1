"""Training-order shards of token ids.

Texts become sequences of equal length. A keyed permutation gives every
sequence its slot in the training order, and each range of slots is one file of
records of equal size: a reader finds slot ``s`` by arithmetic and reads on from
there. A record is the token ids as 16-bit little-endian numbers and a newline.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookflow.llm.common import table
from bookflow.session import checkpoint_dir

LENGTH = 512
STRIDE = 2 * LENGTH + 1
SHARD_ROWS = 8192
KEY = 20_240_229

#: How the vocabulary splits texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The part that looks ahead. It makes the search slow and matters only for white space that SPACES finds.
LOOKAHEAD = r"|\s+(?!\S)"
#: White space next to white space or at the end.
SPACES = re.compile(r"\s(?:\s|$)")


class Tokenizer:
    def __init__(self, ranks: str):
        """``ranks``: the lines of a rank file. The number after the last rank ends a document."""
        merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.coding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.quick = tiktoken.Encoding("quick", pat_str=PATTERN.replace(LOOKAHEAD, ""), mergeable_ranks=merges, special_tokens={})
        self.end = len(merges)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``, as 16-bit numbers."""
        coding = self.coding if SPACES.search(text) else self.quick
        return coding.encode_to_numpy(text, disallowed_special=()).astype("<u2")


def slots(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of 0 to size - 1 by a keyed Feistel network; results beyond are put through it again."""
    half = np.uint64(max(1, -(-(max(size, 2) - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(6):
            x = right * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key * 8 + turn)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((x ^ (x >> np.uint64(32))) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


_tokenizers: dict[str, Tokenizer] = {}


def _tokenizer(ranks: str) -> Tokenizer:
    """The tokenizer of these ranks, made once in every worker."""
    name = hashlib.md5(ranks.encode()).hexdigest()
    if name not in _tokenizers:
        _tokenizers[name] = Tokenizer(ranks)
    return _tokenizers[name]


def _number(parts: Iterator[pd.DataFrame], ranks: str) -> int:
    """How many sequences :func:`_sequences` gives."""
    tokenizer = _tokenizer(ranks)
    return -(-sum(len(tokenizer.encode(text or "")) + 1 for part in parts for text in part["text"]) // LENGTH)


def _sequences(parts: Iterator[pd.DataFrame], ranks: str) -> Iterator[list[bytes]]:
    """Sequences of the texts of one partition, one after the other; the last is filled up with document ends."""
    tokenizer = _tokenizer(ranks)
    end, size = np.uint16(tokenizer.end).tobytes(), 2 * LENGTH
    rest = b""
    for part in parts:
        for at in range(0, len(part), 256):
            texts = [rest] + [tokenizer.encode(text or "").tobytes() + end for text in part["text"].iloc[at : at + 256]]
            tokens = b"".join(texts)
            whole = len(tokens) // size * size
            rest = tokens[whole:]
            yield [tokens[i : i + size] for i in range(0, whole, size)]
    if rest:
        yield [rest + end * ((size - len(rest)) // 2)]


def write_shards(texts: DataFrame, ranks: str, path: str, key: int = KEY) -> int:
    """Writes the sequences of column ``text`` below ``path`` and returns their number.

    Null and empty texts are just a document end. The table is tokenized twice,
    to number all sequences and then to write them, which moves and stores every
    token once; it has to come in the same partitions both times, as tables that
    are read from files do.
    """
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(ranks)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = _number(parts, shared.value)
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "n": [n]})

    texts = texts.select("text")
    counts = sorted(tuple(row) for row in texts.mapInPandas(count, "part int, n long").collect())  # a row per partition
    total = sum(n for _, n in counts)
    first = dict(zip([part for part, _ in counts], np.cumsum([0] + [n for _, n in counts]).tolist()))
    sizes = dict(counts)

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        at = first.get(part, 0)
        for records in _sequences(parts, shared.value):
            slot = slots(np.arange(at, at + len(records)), total, key)
            at += len(records)
            yield pd.DataFrame({"shard": slot // SHARD_ROWS, "slot": slot, "tokens": records})
        if at != first.get(part, 0) + sizes.get(part, 0):
            raise ValueError("the table came in other partitions than before")

    placed = texts.mapInPandas(place, "shard long, slot long, tokens binary")
    files = max(1, -(-total // SHARD_ROWS))
    (
        placed.repartition(files, "shard")
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("tokens").cast("string").alias("value"))
        .write.partitionBy("shard").text(path, lineSep="\n")
    )
    return total


def _shard_files(spark: SparkSession, path: str) -> DataFrame:
    """All shards as files, with their number."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files if "shard" in files.columns else files.withColumn("shard", F.lit(None).cast("long"))  # there are none


def read_shards(spark: SparkSession, path: str, start: int = 0) -> DataFrame:
    """Slot and token ids of all sequences from slot ``start`` on; shards before it are not read."""
    files = _shard_files(spark, path).filter(F.col("shard") >= start // SHARD_ROWS)

    def records(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard, content in zip(part["shard"], part["content"]):
                rows = np.frombuffer(content, np.uint8).reshape(-1, STRIDE)[:, :-1].copy().view("<u2").astype(np.int32)
                slot = int(shard) * SHARD_ROWS + np.arange(len(rows))
                keep = slot >= start
                yield pd.DataFrame({"slot": slot[keep], "tokens": list(rows[keep])})

    return files.select("shard", "content").mapInPandas(records, "slot long, tokens array<int>")


def manifest(spark: SparkSession, path: str) -> DataFrame:
    """Each shard's first slot, records, bytes and checksum."""
    return _shard_files(spark, path).select(
        F.col("shard").cast("long").alias("shard"),
        (F.col("shard") * SHARD_ROWS).cast("long").alias("first_slot"),
        F.floor(F.col("length") / STRIDE).alias("n_sequences"),
        F.col("length").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as shards in a new folder of the checkpoint folder and lists them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        ranks = file.read()
    path = f"{checkpoint_dir(spark).rstrip('/')}/shards-{uuid.uuid4().hex}"
    write_shards(table(spark, tables_dir, "documents"), ranks, path)
    return manifest(spark, path)
