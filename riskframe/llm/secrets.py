"""Find secrets in text: by their form, and by how hard a credential is to guess.

Three patterns find assigned secrets, access key ids and long hexadecimal
strings.  Values given for a password, key or the like are also measured: the
cheapest way to put a value together from common words, dates, repeats,
keyboard walks and single characters tells how many guesses it would take, so
`password: example` passes and a made-up password does not.  Common words are a
short list and those that the documents themselves use most.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import per_document, slices
from riskframe.llm.components import stored

#: Kinds of findings in the order in which those that start together are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
#: A value given for some credential.
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credentials?|auth|login|pin)["']?\x20*[:=]\x20*["']?([^\s"'<>|,;]{8,})""",
    re.IGNORECASE | re.ASCII,
)
#: What any of the patterns needs, for an engine that reads text in one quick pass.
HINT = r"(?i:(word|wd|phrase|code|pass|secret|token|key|credentials?|auth|login|pin)[\"']?\x20*[:=])|AKIA|[0-9a-f]{16}"
#: Powers of ten of guesses from which a credential counts as one that someone uses.
MIN_GUESSES = 10.0
ACCESS_LENGTH = 18
ASSIGNED_LENGTH = 12
#: Words of the documents that count as common: the most widespread ones, up to so many, that so many documents use.
MOST_WORDS = 200_000
FEWEST_DOCUMENTS = 3
LONGEST_WORD = 24
WORD = re.compile(rf"\b[^\W\d_]{{3,{LONGEST_WORD}}}\b")
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 100_000
#: Kinds of characters, and how many of each a guesser has to try.
ALPHABETS = ((re.compile(r"[0-9]"), 10), (re.compile(r"[a-z]"), 26), (re.compile(r"[A-Z]"), 26), (re.compile(r"[^0-9a-zA-Z]"), 33))

#: Words common in passwords and in examples of them, most common first.
COMMON_WORDS = (
    "password", "qwerty", "admin", "letmein", "welcome", "monkey", "dragon", "master", "login", "princess", "sunshine",
    "shadow", "football", "baseball", "superman", "batman", "trustno", "hello", "freedom", "whatever", "secret", "love",
    "summer", "winter", "spring", "autumn", "flower", "hunter", "killer", "soccer", "hockey", "ginger", "pepper",
    "cookie", "cheese", "banana", "orange", "purple", "silver", "golden", "diamond", "computer", "internet", "server",
    "system", "default", "example", "sample", "test", "user", "your", "here", "changeme", "change", "none", "null",
    "undefined", "string", "value", "token", "key", "api", "pass", "word", "placeholder", "insert", "redacted", "required",
    "optional", "true", "false", "the", "and", "for", "with", "that", "this", "not", "new", "old", "my",
)
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
#: Letters that common substitutes stand for.
PLAIN = str.maketrans("4@3106$57", "aaeiogsst")


class Finding(NamedTuple):
    """A secret at text[start:end]."""

    start: int
    kind: int
    end: int


def word_costs(words: list[str]) -> dict[str, float]:
    """Guesses for each word, as powers of ten, by its place in the short list or in `words`."""
    costs = {word: math.log10(rank + 1) for rank, word in enumerate(words, 1)}
    return costs | {word: math.log10(rank + 1) for rank, word in enumerate(COMMON_WORDS, 1)}


COMMON_COSTS = word_costs([])


def common_words(documents: DataFrame, text_col: str = "text", most: int = MOST_WORDS) -> list[str]:
    """At most `most` words that several documents use, the most widespread first.

    Values given for credentials are left out, so a secret in many copies of a
    document does not become a word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                for text, likely in zip(texts.to_pylist(), hinted(texts), strict=True):
                    counts.update(set(WORD.findall((CREDENTIAL.sub(" ", text) if likely else text or "").lower())))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    texts = documents.select(F.col(text_col).alias("text"))
    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts.where(F.col("n") >= FEWEST_DOCUMENTS), "words")
    # The words of one spread are taken together or not at all, which needs no sorting of all words.
    total, least = 0, None
    for row in sorted(counts.groupBy("n").agg(F.count("*").alias("words")).collect(), reverse=True):
        total += row.words
        if total > most:
            break
        least = row.n
    rows = counts.where(F.col("n") >= least).collect() if least else []
    return [row.word for row in sorted(rows, key=lambda row: (-row.n, row.word))]


def spans(value: str, costs: dict[str, float]) -> Iterator[tuple[int, int, float]]:
    """Spans of a value that a guesser would try as one, with their guesses as powers of ten."""
    lower = value.lower()
    plain = lower.translate(PLAIN)
    for start in range(len(value)):
        for end in range(start + 2, min(len(value), start + LONGEST_WORD) + 1):
            if (cost := costs.get(lower[start:end], costs.get(plain[start:end]))) is not None:
                as_is = value[start:end] in costs
                yield start, end, cost + (0 if as_is else 0.6)
        if date := DATE.match(value, start):
            yield start, date.end(), 2.1 if date.end() - start == 4 else 4.4
    start = 0
    while start < len(value):
        end = start + 1
        while end < len(value) and value[end] == value[start]:
            end += 1
        if end - start > 2:
            yield start, end, 1.5 + math.log10(end - start)
        start = end
    rows = [*KEYBOARD_ROWS, *(row[::-1] for row in KEYBOARD_ROWS)]
    start = 0
    while start + 2 < len(value):
        end = start
        if row := next((row for row in rows if lower[start : start + 3] in row), ""):
            end = start + 3
            while end < len(value) and lower[end - 1 : end + 1] in row:
                end += 1
            yield start, end, 1.6 + math.log10(end - start)
        start = max(start + 1, end - 1)


def guesses(value: str, costs: dict[str, float] = COMMON_COSTS) -> float:
    """The power of ten of the guesses that the cheapest division of `value` takes.

    A character outside any cheaper span costs as many guesses as there are
    characters of the kinds in `value`, and each span but the first a factor of
    two for where it begins.
    """
    single = math.log10(sum(size for kind, size in ALPHABETS if kind.search(value)) or 1)
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in spans(value, costs):
        ending.setdefault(end, []).append((start, cost))
    best = [0.0]
    for end in range(1, len(value) + 1):
        options = [best[end - 1] + single]
        options += [best[start] + cost + (0.3 if start else 0.0) for start, cost in ending.get(end, ())]
        best.append(min(options))
    return best[-1]


def find_secrets(text: str, min_guesses: float = MIN_GUESSES, costs: dict[str, float] = COMMON_COSTS) -> list[Finding]:
    """All findings in a text by start, then kind; those of one kind do not overlap."""
    found = [Finding(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [Finding(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [Finding(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    found += [Finding(m.start(1), 3, m.end(1)) for m in CREDENTIAL.finditer(text) if guesses(m[1], costs) >= min_guesses]
    return sorted(found)


def hinted(texts: pa.Array) -> list[bool]:
    """Whether each text can hold a secret at all."""
    return pc.match_substring_regex(texts, HINT).fill_null(False).to_pylist()


def listed(findings: list[Finding]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in findings)


def scan_secrets(
    documents: DataFrame, min_guesses: float = MIN_GUESSES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `doc_id, n_assign, n_access, n_hex, n_guess, base_sha256, spans` for each document.

    `spans` lists `kind:start:end` of every finding, in characters, and
    `base_sha256` digests the same list without the guess-cost findings.  A null
    text counts as empty and has none; repeated rows are scanned each.
    """
    costs = documents.sparkSession.sparkContext.broadcast(word_costs(common_words(documents, text_col)))

    def scan(texts: list[str]) -> list[tuple[int, int, int, int, str, str]]:
        rows = []
        for text, likely in zip(texts, hinted(pa.array(texts, pa.string())), strict=True):
            findings = find_secrets(text, min_guesses, costs.value) if likely else []
            kinds = [finding.kind for finding in findings]
            base = listed([finding for finding in findings if finding.kind < 3])
            rows.append((*map(kinds.count, range(4)), hashlib.sha256(base.encode()).hexdigest(), listed(findings)))
        return rows

    schema = "n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string"
    return per_document(documents, scan, schema, id_col, text_col)


def mask(
    text: str, min_guesses: float = MIN_GUESSES, label: str = "[secret]", costs: dict[str, float] = COMMON_COSTS
) -> str:
    """The text with each finding, or run of overlapping ones, replaced by `label`."""
    kept, at = [], 0
    for start, _, end in find_secrets(text, min_guesses, costs):
        if start >= at:
            kept += [text[at:start], label]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def mask_secrets(documents: DataFrame, min_guesses: float = MIN_GUESSES, text_col: str = "text") -> DataFrame:
    """Return all rows and columns with the secrets in `text_col` masked; null texts stay null."""
    costs = documents.sparkSession.sparkContext.broadcast(word_costs(common_words(documents, text_col)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                texts = part.column(text_col)
                masked = [
                    mask(text, min_guesses, costs=costs.value) if likely else text
                    for text, likely in zip(texts.to_pylist(), hinted(texts), strict=True)
                ]
                at = part.schema.get_field_index(text_col)
                yield part.set_column(at, part.schema.field(at), pa.array(masked, texts.type))

    return documents.mapInArrow(apply, documents.schema)
