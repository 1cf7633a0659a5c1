"""Secret scans: fixed patterns, and a conditional random field for what they miss.

Tokens that are as long as the shortest value of the fixed patterns are tagged
as the beginning of a secret, its inside or neither, from their shape, the
words before and after them and the look of the whole file. Shorter tokens are
fixed as neither, so that the best tags of a text are found run by run.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bookflow.llm.common import table

#: Pattern, the group that counts and its least length.
PATTERNS = {
    "assign": (
        re.compile(
            rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
        ),
        2,
        8,
    ),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(rb"[0-9a-f]{32,}"), 0, 32),
}
KINDS = (*PATTERNS, "tagged")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"api")
TOKEN = re.compile(rb"""[^\s"'`,;<>(){}\[\]]+""")
LEAST_TOKEN = 8
INNER = bytes(range(0x80, 0xC0))

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
FEATURES = 4096
#: The field is fitted on at most this many documents, picked by hash among those of at most SAMPLE_BYTES in which the
#: fixed patterns may find something, or with a long token from a digit on.
SAMPLE_DOCS, SAMPLE_BYTES, EPOCHS, RATE, DECAY = 2000, 20_000, 6, 0.2, 1e-4

Span = tuple[int, int, int]  # start, rank of the kind, end, in bytes


def base_spans(text: bytes) -> list[Span]:
    """Matches of the fixed patterns, leftmost and non-overlapping for each kind; too short ones are dropped."""
    lower = text.lower()
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if kind == "assign" and not any(word in lower for word in KEYWORDS) or kind == "access" and b"AKIA" not in text:
            continue
        found += [(m.start(), rank, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def candidate_runs(text: bytes) -> Iterator[list[tuple[int, int, list[int]]]]:
    """Runs of neighbouring tokens that may be secrets: start, end and feature numbers of each."""
    tokens = [(m.start(), m.end()) for m in TOKEN.finditer(text)]
    file_feature = _file_look(text)
    run: list[tuple[int, int, list[int]]] = []
    for i, (start, end) in enumerate(tokens):
        if end - start < LEAST_TOKEN:
            if run:
                yield run
            run = []
            continue
        token = text[start:end]
        near = [text[a:b].lower() for a, b in (tokens[i - 1] if i else (0, 0), tokens[i + 1] if i + 1 < len(tokens) else (0, 0))]
        before = text[max(0, start - 3) : start].strip()
        run.append((start, end, _features(token, near, before, tokens, i, text, file_feature)))
    if run:
        yield run


def _file_look(text: bytes) -> str:
    """How much of the text is marks of code, in steps."""
    marks = len(text) - len(text.translate(None, b"={};_\"'"))
    return str(min(3, 40 * marks // (len(text) + 1)))


@lru_cache(100_000)
def _feature(name: str, value: bytes | str) -> int:
    return crc32(f"{name} {value!r}".encode() if isinstance(value, bytes) else f"{name} {value}".encode()) % FEATURES


#: The groups of characters that tell a token's shape, and bytes by their group; "0" stands for digits.
GROUPS = {"a": b"ghijklmnopqrstuvwxyz", "h": b"abcdef", "A": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "p": b".@:/()+", "_": b"-_="}
LETTERS = bytearray(b"." * 256)
for _letter, _chars in (GROUPS | {"0": b"0123456789"}).items():
    for _char in _chars:
        LETTERS[_char] = ord(_letter)
NOTHING = (0.0, 0.0, 0.0)


def _quoted(token: bytes) -> bytes:
    """The end of a token's name as a neighbour, after the opening quote."""
    low = token.lower()
    return low + b"'" if low.isalnum() else repr(low)[2:].encode()


@lru_cache(100_000)
def _shape(token: bytes) -> list[int]:
    kinds = "".join(
        letter for letter, chars in GROUPS.items() if len(token.translate(None, chars)) < len(token)
    )
    digits = len(token) - len(token.translate(None, b"0123456789"))
    names = [
        "any",
        f"kinds {kinds}",
        f"length {min(len(token) // 8, 8)}",
        f"digits {4 * digits // len(token)} {kinds}",
        f"variety {min(len(set(token)) // 4, 6)}",
    ]
    return [crc32(name.encode()) % FEATURES for name in names]


def _features(token: bytes, near: list[bytes], before: bytes, tokens: list, i: int, text: bytes, file_feature: str) -> list[int]:
    earlier = text[slice(*tokens[i - 2])].lower() if i > 1 else b""
    around = (("before", before), ("last", near[0]), ("last but one", earlier), ("next", near[1]))
    # Very long tokens are not remembered, as they would fill the memory.
    shape = _shape if len(token) <= 100 else _shape.__wrapped__
    known = [(_feature if len(value) <= 100 else _feature.__wrapped__)(name, value) for name, value in around]
    return [*shape(token), *known, _feature("file", file_feature)]


class TokenTagger:
    """A linear-chain conditional random field over the three tags."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, 3))
        self.moves = np.zeros((3, 3))
        self.moves[OUTSIDE, INSIDE] = -1e9  # an inside needs a beginning

    def scores(self, run: list[tuple[int, int, list[int]]]) -> np.ndarray:
        scores = self.weights[[features for _, _, features in run]].sum(axis=1)
        scores[0, INSIDE] = -1e9
        return scores

    def tags(self, run: list[tuple[int, int, list[int]]]) -> list[int]:
        return self.best(self.scores(run))

    def best(self, scores: np.ndarray) -> list[int]:
        """The best tags for the scores of a run's tokens, by Viterbi."""
        scores[0, INSIDE] = -1e9
        if len(scores) == 1:
            return [int(scores[0].argmax())]
        best, back = scores[0], []
        for row in scores[1:]:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        tags = [int(best.argmax())]
        for choice in reversed(back):
            tags.append(int(choice[tags[-1]]))
        return tags[::-1]

    def learn(self, run: list[tuple[int, int, list[int]]], tags: list[int], rate: float) -> None:
        """One step up the likelihood of ``tags``: observed less expected counts, by forward and backward sums."""
        scores = self.scores(run)
        ahead, behind = [scores[0]], [np.zeros(3)]
        for row in scores[1:]:
            ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + self.moves, axis=0) + row)
        for row in scores[:0:-1]:
            behind.append(np.logaddexp.reduce(self.moves + row + behind[-1], axis=1))
        behind.reverse()
        total = np.logaddexp.reduce(ahead[-1])
        for i, (_, _, features) in enumerate(run):
            change = -np.exp(ahead[i] + behind[i] - total)
            change[tags[i]] += 1
            np.add.at(self.weights, features, rate * change)
            if i:
                pair = -np.exp(ahead[i - 1][:, None] + self.moves + scores[i] + behind[i] - total)
                pair[tags[i - 1], tags[i]] += 1
                self.moves += rate * pair


def fitted(texts: list[bytes]) -> TokenTagger:
    """A tagger that has learnt from the fixed patterns' finds in ``texts``."""
    examples = []
    for text in texts:
        touches = touching(base_spans(text))
        for run in candidate_runs(text):
            tags: list[int] = []
            for start, end, _ in run:
                secret = touches(start, end)
                tags.append((INSIDE if tags and tags[-1] != OUTSIDE else BEGIN) if secret else OUTSIDE)
            examples.append((run, tags))
    tagger = TokenTagger()
    for epoch in range(EPOCHS):
        for run, tags in examples:
            tagger.learn(run, tags, RATE / (1 + epoch))
        tagger.weights *= 1 - DECAY
    return tagger


class TokenScores:
    """Scores of all candidates of a text at once.

    A score is a sum over the token, those around it and the look of the file.
    What a token adds, as itself and as a neighbour, is worked out once and
    remembered until HELD tokens or HELD_BYTES of them are known.
    """

    HELD, HELD_BYTES = 200_000, 1 << 24
    AROUND = ("last", "last but one", "next")
    BEGINNINGS = [crc32(f"{name} b'".encode()) for name in AROUND]

    def __init__(self, tagger: TokenTagger):
        self.tagger = tagger
        self.rows: dict[bytes, int] = {}
        self.table = np.zeros((1024, 1 + len(self.AROUND), 3))
        self.held = 0
        self.shapes: dict[tuple, tuple[float, ...]] = {}
        self.before: dict[bytes, np.ndarray] = {}
        away = self.tagger.moves[self.tagger.moves > -1e8].max() - self.tagger.moves[OUTSIDE, OUTSIDE]
        #: A token that is this much better off outside is so in the best tags of any run.
        self.safe = 2 * max(0.0, away) + 1e-6

    def learn(self, tokens: list[bytes]) -> None:
        """Gives a row of the table to each of these new tokens."""
        first = len(self.rows)
        self.rows.update(zip(tokens, range(first, first + len(tokens))))
        self.held += sum(map(len, tokens))
        while len(self.rows) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        rows = slice(first, first + len(tokens))
        self.table[rows, 0] = [self.shape(token) if len(token) >= LEAST_TOKEN else NOTHING for token in tokens]
        around = [[crc32(end, begin) % FEATURES for begin in self.BEGINNINGS] for end in map(_quoted, tokens)]
        self.table[rows, 1:] = self.tagger.weights[around]

    def shape(self, token: bytes) -> tuple[float, ...]:
        """The score of a token's shape, remembered for all tokens that have the same one."""
        letters = token.translate(LETTERS)
        key = (frozenset(letters), min(len(token) // 8, 8), 4 * letters.count(b"0") // len(token), min(len(set(token)) // 4, 6))
        found = self.shapes.get(key)
        if found is None:
            found = self.shapes[key] = tuple(self.tagger.weights[_shape.__wrapped__(token)].sum(axis=0))
        return found

    def preceded(self, before: bytes) -> np.ndarray:
        found = self.before.get(before)
        if found is None:
            found = self.before[before] = self.tagger.weights[_feature.__wrapped__("before", before.strip())]
        return found

    def secrets(self, text: bytes) -> list[tuple[int, int]]:
        """Tagged secrets: start and end."""
        if len(self.rows) > self.HELD or self.held > self.HELD_BYTES:
            self.rows, self.held = {}, 0
        if len(self.before) > self.HELD:
            self.before = {}
        places = np.array([m.span() for m in TOKEN.finditer(text)]).reshape(-1, 2)
        at = np.flatnonzero(places[:, 1] - places[:, 0] >= LEAST_TOKEN)
        if not len(at):
            return []
        tokens = [b"", b"", *TOKEN.findall(text), b""]
        new = set(tokens).difference(self.rows)
        if new:
            self.learn(list(new))
        rows = np.fromiter(map(self.rows.__getitem__, tokens), np.int64, len(tokens))
        table = self.table
        scores = table[rows[at + 2], 0] + table[rows[at + 1], 1] + table[rows[at], 2] + table[rows[at + 3], 3]
        scores += np.array([self.preceded(text[max(0, start - 3) : start]) for start in places[at, 0].tolist()])
        scores += self.tagger.weights[_feature("file", _file_look(text))]

        maybe = scores[:, BEGIN:].max(axis=1) - scores[:, OUTSIDE] > -self.safe
        if not maybe.any():
            return []
        found: list[tuple[int, int]] = []
        cuts = np.flatnonzero(np.diff(at) > 1) + 1
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
            if not maybe[first:last].any():
                continue
            for (start, end), tag in zip(places[at[first:last]].tolist(), self.tagger.best(scores[first:last])):
                if tag == INSIDE:
                    found[-1] = (found[-1][0], end)
                elif tag == BEGIN:
                    found.append((start, end))
        return found


def touching(spans: list[Span]) -> Callable[[int, int], bool]:
    """Whether a stretch of text shares a character with one of the sorted ``spans``."""
    starts, ends = [s[0] for s in spans], list(accumulate((s[2] for s in spans), max))

    def touches(start: int, end: int) -> bool:
        earlier = bisect_left(starts, end)
        return earlier > 0 and ends[earlier - 1] > start

    return touches


def scanned(text: bytes, scores: TokenScores) -> list[Span]:
    """Base spans, and tagged secrets that don't touch one."""
    base = base_spans(text)
    touches = touching(base)
    return sorted(base + [(start, len(PATTERNS), end) for start, end in scores.secrets(text) if not touches(start, end)])


def span_list(spans: list[Span], text: bytes) -> str:
    """``kind:start:end`` in characters, joined by commas."""
    at, last, characters = {}, 0, 0
    for place in sorted({place for start, _, end in spans for place in (start, end)}):
        characters += len(text[last:place].translate(None, INNER))
        at[place], last = characters, place
    return ",".join(f"{KINDS[rank]}:{at[start]}:{at[end]}" for start, rank, end in spans)


_scores: dict[str, TokenScores] = {}


def remembered(name: str, tagger: TokenTagger) -> TokenScores:
    """The scores that this worker has remembered for the tagger called ``name``; it holds those of one at a time."""
    if name not in _scores:
        _scores.clear()
        _scores[name] = TokenScores(tagger)
    return _scores[name]


def secrets_in(text: Column, sample: DataFrame) -> Column:
    """Struct of counts per base kind, ``base`` spans and all ``spans`` of each text; a null text counts as empty.

    The tagger is fitted on at most SAMPLE_DOCS texts of ``sample`` (column text), picked by hash.
    """
    short = sample.filter(F.octet_length("text") <= SAMPLE_BYTES).select(F.col("text").cast("binary").alias("text"))
    hinted = F.col("text").cast("string").rlike(r"[0-9]\S{11}|AKIA|(?i:password|passwd|secret|token|api_?key)")
    order = F.xxhash64("text")
    # the hashes alone tell where the sample ends, so that few texts have to be sorted
    last = short.filter(hinted).select(order.alias("at")).orderBy("at").limit(SAMPLE_DOCS).agg(F.max("at")).first()[0]
    texts = short.filter(order <= F.lit(last).cast("long")).filter(hinted).orderBy(order).limit(SAMPLE_DOCS)
    tagger = sample.sparkSession.sparkContext.broadcast(fitted([bytes(row["text"]) for row in texts.toLocalIterator()]))
    name = uuid.uuid4().hex
    counts = [StructField(f"n_{kind}", LongType()) for kind in PATTERNS]

    @pandas_udf(StructType([*counts, StructField("base", StringType()), StructField("spans", StringType())]))
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows, scores = [], remembered(name, tagger.value)
        for text in texts:
            text = text or b""
            spans = scanned(text, scores)
            base = [s for s in spans if s[1] < len(PATTERNS)]
            numbers = [sum(s[1] == rank for s in base) for rank in range(len(PATTERNS))]
            rows.append((*numbers, span_list(base, text), span_list(spans, text)))
        return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in PATTERNS), "base", "spans"])

    return scan(text.cast("binary"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secrets_in(F.col("text"), docs).alias("found"))
    return found.select(
        "doc_id", "found.n_assign", "found.n_access", "found.n_hex", F.sha2("found.base", 256).alias("base_sha256"), "found.spans"
    )
