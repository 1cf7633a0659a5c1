"""Near-duplicate documents by one-permutation MinHash.

Each text's set of word shingles is hashed once and dealt to bins; empty bins
borrow from full ones (optimal densification). Bands of bins put similar sets
into shared buckets. Equal sets are one node from the start. In every bucket
the other nodes are first compared with one centre, which joins most families
of copies. Where a bucket still holds several components, its nodes are matched
across them by their rarest shingles. Each pair is confirmed on its full sets
before it links anything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from bookflow.llm.common import packed, stored, table

#: Two sets of similarity 0.8 agree on a band with probability 0.8 ** 5, and on none of 32 with 3 in a million.
BANDS, ROWS = 32, 5
BINS = BANDS * ROWS

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BASE = 0x9E3779B97F4A7C15  # odd, hence with an inverse modulo 2 ** 64
INVERSE = pow(BASE, -1, 2**64)
EMPTY = np.uint64(2**64 - 1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, from running sums over the text's bytes."""
    letters = np.frombuffer(text.translate(LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], IS_SPACE[letters], [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(letters))[:-1])))
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(letters))[starts])


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """The sorted set of hashed shingles; a text with fewer words is one shingle, one without words has none."""
    words = word_hashes(text or b"")
    width = min(width, len(words))
    if not width:
        return words
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = mixed(total + words[i : len(words) - width + 1 + i])
    return np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least hash in each bin; an empty bin copies the first full one on a path that only its number decides."""
    bins = np.full(BINS, EMPTY)
    bins[(hashes % np.uint64(BINS))[::-1]] = hashes[::-1]
    full = bins != EMPTY
    left = np.flatnonzero(~full)
    attempt = 0
    while len(left):
        attempt += 1
        other = mixed(left.astype(np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)
        found = full[other]
        bins[left[found]] = bins[other[found]]
        left = left[~found]
    return bins


def bands(hashes: np.ndarray) -> np.ndarray:
    rows = signature(hashes).reshape(BANDS, ROWS)
    total = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        total = mixed(total * np.uint64(BASE) + column)
    return total.view(np.int64)


SIGNED = StructType(
    [StructField("n", LongType()), StructField("print", BinaryType()), StructField("bands", ArrayType(LongType()))]
)


def signatures(width: int):
    @pandas_udf(SIGNED)
    def signed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, width)
            print_ = hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
            rows.append((len(found), print_, bands(found) if len(found) else None))
        return pd.DataFrame(rows, columns=["n", "print", "bands"])

    return signed


def shingle_sets(width: int):
    @pandas_udf(ArrayType(LongType()))
    def sets(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text, width).view(np.int64) for text in texts], dtype=object)

    return sets


def confirmed(width: int, percent: int):
    """Pairs whose full sets are similar enough; neighbouring rows with the same centre hash it once."""

    def confirm(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centre, text, hashes = None, None, np.zeros(0, np.uint64)
        for part in parts:
            links = []
            for row in part.itertuples():
                if centre != row.centre or text != row.centre_text:
                    centre, text = row.centre, row.centre_text
                    hashes = shingles(text, width)
                other = shingles(row.text, width)
                both = len(np.intersect1d(hashes, other, assume_unique=True))
                if 100 * both >= percent * (len(hashes) + len(other) - both):
                    links.append((row.node, row.centre))
            yield pd.DataFrame(links, columns=["a", "b"])

    return confirm


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as (node, component), by alternating stars.

    ``links`` has long columns a and b. Each round hangs the neighbours of every
    node on its smallest neighbour, first the larger ones, then the smaller, by
    sums and joins that never hold a node's neighbours together.
    """
    flat = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
    links = stored(flat(links))
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = flat(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("b", "least").union(least.select("a", "least")).toDF("a", "b")
        links = stored(flat(small))
        before, now = now, state(links)
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Class of every document: doc_id, n_shingles, component_id (its smallest doc_id).

    Documents are linked when their sets of ``width``-word shingles (A-Z in
    lower case) have a Jaccard similarity of ``percent`` or more; classes are
    what links connect. Texts that are null or have no word are linked with
    nothing, nor are rows without a doc_id, whose component is null. Rows that
    repeat a doc_id are one document. An empty table gives no rows.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    signed = stored(docs.select("doc_id", signatures(width)("text").alias("s")).select("doc_id", "s.*"))
    nodes = stored(signed.filter("n > 0 AND doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    found = stored(linked(nodes, docs, width, percent))
    labels = stored(components(found))
    rest = compared(across(nodes, labels, docs, width, percent), docs, width, percent)
    labels = components(labels.toDF("a", "b").union(stored(rest)))
    classes = nodes.join(labels, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return (
        signed.select("doc_id", "n", "print")
        .join(classes, "print", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    )


def linked(nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) of nodes with the centres of their buckets.

    The centre is the member with the most company over all its buckets: the
    common source of a family of copies shares more bands with them than they
    share with each other.
    """
    dealt = nodes.select("node", F.explode("bands").alias("band"))
    crowded = dealt.groupBy("band").agg(F.count("*").alias("company")).filter("company > 1")
    shared = stored(dealt.join(crowded, "band"))
    company = shared.groupBy("node").agg(F.sum("company").alias("rank"))
    ranked = shared.join(company, "node")
    centres = ranked.groupBy("band").agg(F.max(F.struct("rank", (-F.col("node")).alias("node"))).alias("top"))
    pairs = shared.join(centres, "band").select("node", (-F.col("top.node")).alias("centre")).filter("node <> centre").distinct()
    return compared(pairs, docs, width, percent)


def across(nodes: DataFrame, labels: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (node, centre) that may be similar, among nodes that share a bucket with another component.

    With the shingles of every set in one order, rare ones first, the first
    that two similar sets have in common stands near the start of both: so
    many must follow it in each as they have in common. This leaves no similar
    pair out, and a passage that thousands share stands too far back to pair
    them. Shingles of one component only come first of all and pair nothing.
    """
    dealt = nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"), F.explode("bands").alias("band"))
    mixed_bands = dealt.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    apart = dealt.join(mixed_bands, "band").select("node", "component").distinct()
    sets = apart.join(docs.withColumnRenamed("doc_id", "node"), "node").select("node", "component", shingle_sets(width)("text").alias("set"))
    sets = stored(sets.withColumn("row", F.monotonically_increasing_id()))
    spread = sets.select("row", "node", "component", F.size("set").alias("n"), F.explode("set").alias("shingle"))
    common = spread.groupBy("shingle").agg(
        F.count("*").alias("company"), F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component").alias("main")
    ).filter("low < high")
    ordered = spread.join(common, "shingle").groupBy("row", "node", "component", "n").agg(
        F.sort_array(F.collect_list(F.struct("company", "shingle", "main"))).alias("shared")
    )
    left = F.col("n") - F.size("shared")  # shingles that come before the shared ones
    starts = ordered.select("node", "component", "n", left.alias("before"), F.posexplode("shared").alias("at", "s"))
    starts = starts.select("node", "component", "n", "s.shingle", (F.col("n") - F.col("before") - F.col("at")).alias("follow"), (F.col("component") != F.col("s.main")).alias("aside"))
    starts = stored(starts.filter(f"100 * follow >= {percent} * n"))
    small = starts.filter(f"{100 + percent} * follow >= {2 * percent} * n")
    large = starts.select("shingle", *[F.col(c).alias(f"large_{c}") for c in ("node", "component", "n", "follow", "aside")])
    fits = f"component <> large_component AND n <= large_n AND {percent} * large_n <= 100 * n AND {100 + percent} * least(follow, large_follow) >= {percent} * (n + large_n)"
    # Most rows of a shingle may be of its main component: these are never matched with each other.
    pairs = small.filter("aside").join(large, "shingle").union(small.filter("NOT aside").join(large.filter("large_aside"), "shingle"))
    return pairs.filter(fits).select(F.least("node", "large_node").alias("node"), F.greatest("node", "large_node").alias("centre")).distinct()


def compared(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) of those pairs (node, centre) whose full sets are similar enough."""
    members = pairs.join(docs.withColumnRenamed("doc_id", "node"), "node")
    both = members.join(docs.select(F.col("doc_id").alias("centre"), F.col("text").alias("centre_text")), "centre")
    return both.select("node", "centre", "text", "centre_text").mapInPandas(confirmed(width, percent), "a long, b long")


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each class the row with the smallest doc_id stays."""
    copies = stored(near_duplicates(docs).filter("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct())
    rows = packed(docs)
    return rows.join(copies, F.col("row.doc_id") == F.col("copy"), "left_anti").select("row.*")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents, by two-word shingles."""
    found = near_duplicates(table(spark, tables_dir, "documents"), width=2)
    return found.select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
