"""A Merkle tree over a data set, with a proof for every row.

Every row is a leaf. Runs of FANOUT nodes have a common parent, up to one root
per source; runs of these roots go on in the same way, up to one root for all.
The ordered leaves of a source are cut into parts, each with whole subtrees.

The levels above the parts are found by a butterfly exchange: in every round
each part receives the roots of all subtrees of its run, each from one of the
parts below it, and hashes their parent itself. All parts below a parent do the
same work, so each ends with its own path to the root and nothing is sent down.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookflow.llm.common import numbered, stored, table

FANOUT = 16
LOCAL_LEVELS = 3
PART = FANOUT**LOCAL_LEVELS  # leaves
DIGEST = 64  # hexadecimal digits


def leaf(*fields: Column) -> Column:
    """The digest of a row. Every field is written with its length, so that different rows are never written alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def joined_runs(nodes: Column) -> Column:
    """Every FANOUT digests of an array as one text."""

    def runs(all_nodes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_nodes), F.lit(FANOUT))
        return F.transform(starts, lambda start: F.array_join(F.slice(all_nodes, start, FANOUT), ""))

    return bound(nodes, runs)


def step(run: Column, own: Column) -> Column:
    """The proof's share of a run: the digests before the ``own``-th, counted from 0, and those after it."""
    after = F.substring(run, (own + 1) * DIGEST + 1, F.lit(FANOUT * DIGEST))
    return F.struct(F.substring(run, F.lit(1), own * DIGEST).alias("before"), after.alias("after"))


def subtrees(rows: DataFrame) -> DataFrame:
    """The ordered leaves of every part, with all runs of digests below its root."""
    order = ["source", "doc_id", "leaf"]
    leaves = numbered(rows.select(*order, "seen").repartitionByRange(*order).sortWithinPartitions(*order), "at")
    sources = leaves.groupBy(F.col("source").alias("of")).agg(F.min("at").alias("first"), F.count("*").alias("size"))
    leaves = leaves.join(sources, F.col("source").eqNullSafe(F.col("of")))
    start = F.col("at") - (F.col("at") - F.col("first")) % PART
    inner = F.sort_array(F.collect_list(F.struct("at", "doc_id", "leaf", "seen")))
    parts = leaves.groupBy(start.alias("start"), "first", "size").agg(inner.alias("rows"))
    nodes = F.col("rows.leaf")
    for level in range(LOCAL_LEVELS):
        climbs = F.col("size") > FANOUT**level  # else a single node is left of the source
        parts = parts.withColumn(f"runs{level}", F.when(climbs, joined_runs(nodes)))
        nodes = F.coalesce(F.transform(f"runs{level}", lambda run: F.sha2(run, 256)), nodes)
    return stored(parts.withColumn("root", F.element_at(nodes, 1)))


def with_ranges(parts: DataFrame) -> tuple[DataFrame, int, int]:
    """``parts``, numbered, with ``ranges``: the parts below its node on each level, as (a, b, climbs), b not included.

    ``climbs`` is false where the node has no parent yet. Also the numbers of levels within sources and above them.
    """
    parts = numbered(parts.repartitionByRange("start").sortWithinPartitions("start"), "part")
    sources = parts.groupBy("first").agg(F.min("part").alias("a"), (F.max("part") + 1).alias("b"))
    sources = numbered(sources.repartitionByRange("first").sortWithinPartitions("first"), "rank")
    count, total, largest = sources.agg(F.count("*"), F.max("b"), F.max(F.col("b") - F.col("a"))).first()
    within = above = 0
    while FANOUT**within < (largest or 0):
        within += 1
    while FANOUT**above < count:
        group = F.floor(F.col("rank") / FANOUT**above)
        node = F.struct(F.min("a").alias("a"), F.max("b").alias("b"), F.lit(True).alias("climbs"))
        bounds = sources.groupBy(group.alias("group")).agg(node.alias(f"above{above}"))
        sources = sources.join(bounds, group == F.col("group")).drop("group")
        above += 1
    everything = F.struct(F.lit(0).cast("long").alias("a"), F.lit(total).cast("long").alias("b"), F.lit(False).alias("climbs"))
    sources = sources.select("first", "a", "b", F.array(*[f"above{i}" for i in range(above)], everything).alias("above"))

    def inside(level: int) -> Column:
        a = F.col("part") - (F.col("part") - F.col("a")) % FANOUT**level
        climbs = F.col("b") - F.col("a") > FANOUT**level
        return F.struct(a.alias("a"), F.least(a + FANOUT**level, "b").alias("b"), climbs.alias("climbs"))

    ranges = F.concat(F.array(*[inside(level) for level in range(within)]), "above") if within else F.col("above")
    return parts.join(sources, "first").withColumn("ranges", ranges).drop("a", "b", "above"), within, above


def exchanged(parts: DataFrame, level: int) -> DataFrame:
    """One round: all parts of a run know its digests, add them to their path and hash the parent."""
    own, run = F.col("ranges")[level], F.col("ranges")[level + 1]
    # of the parts below a node, the one at place p % length sends to part p
    length = own["b"] - own["a"]
    first = run["a"] + F.pmod(F.col("part") - own["a"] - run["a"], length)
    to = F.when(own["climbs"] & (first < run["b"]), F.sequence(first, run["b"] - 1, length)).otherwise(F.array().cast("array<long>"))
    digest = F.struct(own["a"].alias("a"), F.col("root").alias("digest"))
    none = F.lit(None)
    messages = F.transform(to, lambda part: F.struct(part.alias("to"), digest.alias("digest"), none.cast(parts.schema).alias("state")))
    state = F.struct(F.col("part").alias("to"), none.cast("struct<a:long,digest:string>").alias("digest"), F.struct(*parts.columns).alias("state"))
    sent = parts.select(F.inline(F.concat(F.array(state), messages)))
    got = sent.groupBy("to").agg(F.first("state", ignorenulls=True).alias("state"), F.sort_array(F.collect_list("digest")).alias("run"))
    got = got.select("state.*", "run", F.array_join("run.digest", "").alias("text"))
    place = F.array_position("run.a", F.col("ranges")[level]["a"]).cast("int") - 1
    climbs = F.size("run") > 0
    return got.withColumns(
        {
            "path": F.when(climbs, F.concat("path", F.array(step(F.col("text"), place)))).otherwise(F.col("path")),
            "root": F.when(climbs, F.sha2("text", 256)).otherwise(F.col("root")),
        }
    ).select(*parts.columns)


def manifest(rows: DataFrame) -> DataFrame:
    """Digests and proofs for rows of (doc_id, source, leaf, seen).

    ``leaf`` is the digest that the tree is built from, ``seen`` the one of the
    same row as it is found later, null if it was not looked at. Returns
    doc_id, leaf, subroot (the root of its source), root, proof_sha256 (of the
    joined digests of its proof), folded_root (what ``seen``, or ``leaf``, and
    the proof lead to) and verified (whether that is the root).

    Sources are ordered by their bytes, null first, and rows by doc_id, null
    first, then by leaf. Repeated rows are leaves of their own. An empty table
    gives no rows.
    """
    parts = subtrees(rows)
    tops, within, above = with_ranges(parts.select("start", "first", "size", "root"))
    path = F.array().cast("array<struct<before:string,after:string>>")
    tops = tops.select("start", "part", "root", "ranges", F.lit(None).cast("string").alias("subroot"), path.alias("path"))
    for level in range(within + above):
        if level == within:
            tops = tops.withColumn("subroot", F.col("root"))
        tops = exchanged(tops, level)
    tops = stored(tops.select("start", F.coalesce("subroot", "root").alias("subroot"), F.col("root").alias("top"), "path"))

    def inner_step(level: int, place: Column) -> Column:
        own = F.floor(place / FANOUT**level).cast("int")
        run = F.get(f"runs{level}", F.floor(own / FANOUT).cast("int"))
        return F.when(run.isNotNull(), step(run, own % FANOUT))

    def proved(row: Column, place: Column) -> Column:
        inner = F.filter(F.array(*[inner_step(level, place) for level in range(LOCAL_LEVELS)]), lambda s: s.isNotNull())

        def followed(path: Column) -> Column:
            siblings = F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")
            seen = F.coalesce(row["seen"], row["leaf"])
            folded = F.aggregate(path, seen, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
            return F.struct(row["doc_id"], row["leaf"], F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))

        return bound(F.concat(inner, "path"), followed)

    found = parts.join(tops, "start").select("subroot", "top", F.inline(F.transform("rows", proved)))
    verified = F.col("folded_root") == F.col("top")
    root = F.col("top").alias("root")
    return found.select("doc_id", "leaf", "subroot", root, "proof_sha256", "folded_root", verified.alias("verified"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every fifth or so has lost its capital letters."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = leaf(*fields, F.translate("text", capitals, capitals.lower()))
    docs = table(spark, tables_dir, "documents")
    picked = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return manifest(docs.select("doc_id", "source", leaf(*fields, F.col("text")).alias("leaf"), F.when(picked, changed).alias("seen")))
