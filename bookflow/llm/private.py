"""Personal data: fixed patterns, and identifiers found by the words before them.

The finds of the fixed patterns are seeds. Words that often stand before seeds
become lexical patterns; patterns and the identifiers that they precede form a
graph on which scores are passed to and fro. Identifiers behind patterns of
high score are personal data too, whatever they look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookflow.llm.common import chunked, packed, span_text, stored, sums_before, table

#: After the end of a match a new one may begin at once; elsewhere only where the run of characters does. This finds
#: the same matches as the plain pattern, without trying every start in a long run.
_EMAIL_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
_NUMBER_START = r"(?:\G|(?<![0-9]))"
PATTERNS = {
    "email": _EMAIL_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _NUMBER_START + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": _NUMBER_START + r"[0-9](?:[\x20-]?+[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "other")
#: What an identifier may look like: six or more letters, digits and marks in one run, with a digit.
IDENTIFIER = r"(?<![A-Za-z0-9@._+-])(?=[A-Za-z0-9@._+-]{6})[A-Za-z@._+-]*+[0-9][A-Za-z0-9@._+-]*+"
#: The words before an identifier are looked for in so many characters.
REACH = 60
#: What stands for the start of a text, an earlier identifier and text out of reach.
START, TOKEN, CUT = "^ ^ ", "<id>", "... "
CONTEXT = r"(\S+\s+\S+)[\s\"'(]*$"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Rounds of scoring; a pattern is trusted when it precedes SUPPORT different seeds and scores TRUST or more.
ROUNDS, SUPPORT, TRUST = 3, 5, 0.8
#: Two characters that are never in a text: they are no characters in Unicode, and are replaced where they occur.
MARK, FILL = "￿", "�"

SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def _passes(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def located(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Adds a column for each pattern: its matches in column ``text`` as structs (start, end, match, before).

    ``before`` is the text since the last match. The steps are columns of their
    own, as Spark would work out an expression again for each element that a
    function over an array refers to it from.
    """
    df = df.withColumns({k: F.split(F.regexp_replace(text, p, f"{MARK}$0{MARK}"), MARK, -1) for k, p in patterns.items()})
    df = df.withColumns({f"{k}_sizes": chunked(F.transform(k, F.length)) for k in patterns})

    def matches(kind: str) -> Column:
        parts = F.arrays_zip(
            F.col(kind).alias("match"),
            sums_before(F.col(f"{kind}_sizes")).alias("start"),
            F.slice(F.concat(F.array(F.lit("")), kind), F.lit(1), F.size(kind)).alias("before"),
        )
        return F.transform(F.filter(parts, lambda _, i: i % 2 == 1), lambda p: p.withField("end", p["start"] + F.length(p["match"])))

    return df.withColumns({k: matches(k) for k in patterns}).drop(*[f"{k}_sizes" for k in patterns])


def finds() -> Column:
    """Sorted structs of span (start, rank, kind, end) and token from the columns of matches; those that fail their check are dropped."""
    found = [
        F.transform(
            F.filter(kind, lambda m: _passes(kind, m["match"])),
            lambda m: F.struct(_span(m["start"], rank, m["end"]).alias("span"), F.lower(m["match"]).alias("token")),
        )
        for rank, kind in enumerate(PATTERNS)
    ]
    return F.array_sort(F.concat(*found))


def _span(start: Column, rank: int, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(KINDS[rank]).alias("kind"), end.alias("end")).cast(SPAN)


def with_tokens(df: DataFrame) -> DataFrame:
    """Adds ``tokens``: finds as seeds and all other identifiers, each with the two words before it, in lower case.

    Of finds that overlap, the first counts. The words come from the whole
    text, in which earlier tokens are one word each, and so is its start.
    """
    item = lambda start, end, token, seed: F.struct(start.alias("start"), end.alias("end"), token.alias("token"), F.lit(seed).alias("seed"))
    first = lambda f: ~F.exists("base", lambda s: (s < f["span"]) & (f["span"]["start"] < s["end"]))
    unseen = lambda m: ~F.exists("base", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    seeds = F.transform(F.filter("finds", first), lambda f: item(f["span"]["start"], f["span"]["end"], f["token"], True))
    others = F.transform(F.filter("identifier", unseen), lambda m: item(m["start"], m["end"], F.lower(m["match"]), False))
    df = df.withColumn("items", F.array_sort(F.concat(seeds, others)))
    # Blocks of the text are found at once by their number; a substring of the whole text is counted from its start.
    df = df.withColumn("blocks", F.regexp_extract_all("clean", F.lit(f"(?s).{{1,{REACH}}}"), F.lit(0)))

    def gap(t: Column, i: Column) -> Column:
        size = t["start"] - F.coalesce(F.get("items", i - 1)["end"], F.lit(0))
        block = F.floor(t["start"] / REACH).cast("int")
        near = F.concat(F.coalesce(F.get("blocks", block - 1), F.lit("")), F.left(F.coalesce(F.get("blocks", block), F.lit("")), t["start"] % REACH))
        ahead = F.when(size > REACH, CUT).when(i == 0, START).otherwise(TOKEN)
        return F.concat(ahead, F.right(near, F.least(size, F.lit(REACH))))

    df = df.withColumn("gaps", F.transform("items", gap))
    words = lambda i: F.concat(F.coalesce(F.get("gaps", i - 1), F.lit("")), F.get("gaps", i))
    tokens = F.transform("items", lambda t, i: t.withField("context", F.lower(F.regexp_extract(words(i), CONTEXT, 1))))
    return df.withColumn("tokens", F.filter(tokens, lambda t: t["context"] != ""))


def trusted_patterns(uses: DataFrame) -> DataFrame:
    """Contexts that nearly always precede personal data, from rows of context, token and seed (boolean).

    A token's score is 1 for a seed, else the mean score of its contexts; a
    context's score is the mean over its different tokens.
    """
    edges = stored(uses.groupBy("context", "token").agg(F.max("seed").alias("seed")))
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for last in [False] * (ROUNDS - 1) + [True]:
        contexts = scored.groupBy("context").agg(F.avg("score").alias("context_score"), F.count_if("seed").alias("seeds"))
        if last:
            return stored(contexts.filter((F.col("seeds") >= SUPPORT) & (F.col("context_score") >= TRUST)).select("context"))
        passed = edges.join(contexts, "context").groupBy("token").agg(F.avg("context_score").alias("token_score"))
        scored = edges.join(passed, "token").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("token_score")))


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` as struct ``row`` with ``base`` spans and all ``spans``, sorted by start and kind.

    ``docs`` needs text. A null or empty text has no spans; repeated rows are
    treated alike; an empty table gives no rows. Only rows with a digit or an @
    can hold personal data: they are worked out once and stored, and only
    identifiers behind trusted patterns are joined back to them.
    """
    rows = packed(docs)
    hit = F.coalesce(F.col("row.text").rlike("[0-9@]"), F.lit(False))
    none = F.array().cast(f"array<{SPAN}>")
    plain = rows.filter(~hit).select("row", none.alias("base"), none.alias("spans"))
    text = F.translate("row.text", MARK, FILL)
    found = located(rows.filter(hit).withColumn("clean", text), "clean", PATTERNS | {"identifier": IDENTIFIER})
    found = found.withColumn("finds", finds()).withColumn("base", F.transform("finds", lambda f: f["span"]))
    rich = stored(
        with_tokens(found)
        .select("row", "base", "tokens")
        .withColumn("id", F.monotonically_increasing_id())
    )
    uses = rich.select("id", F.explode("tokens").alias("t")).select("id", "t.*")
    known = trusted_patterns(uses.select("context", "token", "seed"))
    more = (
        uses.filter("NOT seed").join(known, "context")
        .groupBy("id").agg(F.collect_set(_span(F.col("start"), len(PATTERNS), F.col("end"))).alias("more"))
    )
    every = F.array_sort(F.concat("base", F.coalesce("more", none)))
    return plain.unionByName(rich.join(stored(more), "id", "left").select("row", "base", every.alias("spans")))


def redacted(df: DataFrame, text: Column) -> DataFrame:
    """Adds ``clean``: ``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.concat(state["text"], gap, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], new).otherwise(state["text"]).alias("text"),
        )

    def chunk(state: Column, spans: Column) -> Column:
        done = F.aggregate(spans, F.struct(state["at"].alias("at"), F.lit("").alias("text")), step)
        return F.struct(done["at"].alias("at"), F.concat(state["parts"], F.array(done["text"])).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array(F.lit("")).alias("parts"))
    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    df = df.withColumn("chunks", chunked(F.col("spans")))
    return df.withColumn("clean", F.when(F.size("spans") > 0, F.aggregate("chunks", start, chunk, rest)).otherwise(text))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in text, and n_chars, if there is such a column, counted anew."""
    found = redacted(with_spans(docs), F.col("row.text"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = with_spans(table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    base = F.sha2(span_text(F.col("base")), 256)
    return found.select("row.doc_id", *counts, base.alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
