"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words with single spaces.  The automaton
holds every window of consecutive words of the items, so one pass over a
document finds every occurrence; word numbers lead back to the original text.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat
from typing import Any, NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import stored

#: Words in a window; an item with fewer is one window.
WINDOW = 13
#: A document is contaminated when at least one in so many of its words is hit.
ONE_IN = 20
#: Characters of items that one automaton takes, which is about 200 MB in memory; more items are searched in several passes.
ITEM_CHARS = 1_000_000
#: Stands for all words that no item has.
UNKNOWN = "\0\0"
#: Keeps digits, letters and all bytes of other scripts; turns the rest of ASCII into spaces and A-Z into a-z.
NORMAL = bytes(
    byte if byte >= 128 or chr(byte).isdigit() or chr(byte).islower() else byte + 32 if chr(byte).isupper() else 32
    for byte in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: What a row's hits are kept in.
HITS = "struct<n_words: long, runs: array<long>, items: array<string>, spans: array<string>>"
ARROW_HITS = pa.struct(
    [("n_words", pa.int64()), ("runs", pa.list_(pa.int64())), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.string()))]
)

Items = tuple[tuple[str, str], ...]


class Hits(NamedTuple):
    """Words of a document, runs of them [first, last] that windows cover, and the items with those windows."""

    n_words: int
    runs: list[tuple[int, int]]
    items: set[str]


def words_of(text: str) -> list[bytes]:
    """The normalised words of a text."""
    return text.encode().translate(NORMAL).split()


class WindowSearch:
    """The automaton of all windows of some items, over words instead of letters.

    Each word of the items gets a code of two characters, from two ranges, so a match can't begin within a code.
    """

    def __init__(self, items: Items, window: int) -> None:
        texts = [(item, words_of(text)) for item, text in items]
        known = {word for _, words in texts for word in words}
        self.codes = {word: chr(1 + at // 256) + chr(0x2000 + at % 256) for at, word in enumerate(sorted(known))}
        owners: dict[str, tuple[int, set[str]]] = {}
        for item, words in texts:
            size = min(window, len(words))
            for first in range(len(words) - size + 1) if size else ():
                owners.setdefault(self.coded(words[first : first + size]), (size, set()))[1].add(item)
        self.automaton = ahocorasick.Automaton()
        for key, owner in owners.items():
            self.automaton.add_word(key, owner)
        if owners:
            self.automaton.make_automaton()

    def coded(self, words: list[bytes]) -> str:
        return "".join(map(self.codes.get, words, repeat(UNKNOWN)))

    def hits(self, text: str) -> Hits:
        """Search one document."""
        words = words_of(text)
        found = list(self.automaton.iter(self.coded(words))) if words and self.codes else []
        runs = joined_runs([(end // 2 - size + 1, end // 2) for end, (size, _) in found])
        return Hits(len(words), runs, set().union(*(names for _, (_, names) in found)))


@lru_cache(maxsize=1)
def loaded(items: bytes, window: int) -> WindowSearch:
    """The search that this Python worker uses, built once."""
    return WindowSearch(pickle.loads(items), window)


def joined_runs(parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The runs in order, those that overlap or touch made one."""
    runs: list[tuple[int, int]] = []
    for first, last in sorted(parts):
        if runs and first <= runs[-1][1] + 1:
            runs[-1] = runs[-1][0], max(runs[-1][1], last)
        else:
            runs.append((first, last))
    return runs


def original_spans(text: str, hits: Hits) -> list[tuple[int, int]]:
    """Where the hit runs stand in the text as it was given, in characters."""
    places = [match.span() for match in WORD.finditer(text)] if hits.runs else []
    return [(places[first][0], places[last][1]) for first, last in hits.runs]


def item_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", limit: int = ITEM_CHARS) -> Iterator[Items]:
    """Read the items in blocks of about `limit` characters; a null id is named by an empty string."""
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text"))
    items = items.where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // limit + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        yield tuple((row.item, row.text) for row in rows)


def search_items(
    documents: DataFrame, benchmark: DataFrame, window: int, text_col: str, with_spans: bool = True
) -> tuple[DataFrame, str]:
    """Search the documents for one block of items after another.

    Returns all rows and columns, and the name of a column added to them: a
    struct of `n_words, runs, items, spans` that each block adds its hits to.
    So every row keeps its own hits, whatever its id.  Between blocks the rows
    are written to the shared folder, so no task holds more than one automaton.
    """
    name = "hits"
    while name.lower() in (column.lower() for column in documents.columns):
        name += "_"
    found = documents.withColumn(name, F.lit(None).cast(HITS))
    for at, items in enumerate(item_blocks(benchmark)):
        if at:
            found = stored(found, "hits")
        shipped = documents.sparkSession.sparkContext.broadcast(pickle.dumps(items))
        found = found.withColumn(name, added_hits(shipped, window, with_spans)(text_col, name))
    return found, name


def added_hits(items: Broadcast[bytes], window: int, with_spans: bool) -> Callable[..., Column]:
    """A function of a text and the hits that its row has, which adds those of a block of items."""

    def add(search: WindowSearch, text: str, before: dict[str, Any] | None) -> dict[str, Any]:
        hits = search.hits(text)
        if before:
            if not hits.runs:
                return before
            runs = [(run >> 32, run & 0xFFFFFFFF) for run in before["runs"]]
            hits = Hits(hits.n_words, joined_runs([*runs, *hits.runs]), hits.items.union(before["items"]))
        return {
            "n_words": hits.n_words,
            "runs": [first << 32 | last for first, last in hits.runs],
            "items": sorted(hits.items) if with_spans else [],
            "spans": [f"{start}:{end}" for start, end in original_spans(text, hits)] if with_spans else [],
        }

    @F.arrow_udf(HITS)
    def added(texts: pa.Array, before: pa.Array) -> pa.Array:
        search = loaded(items.value, window)
        rows = zip(texts, before, strict=True)
        return pa.array([add(search, text.as_py() or "", old.as_py()) for text, old in rows], ARROW_HITS)

    return added


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `doc_id, n_words, n_hit, n_items, items_sha256, contaminated, spans` for each document.

    `n_hit` counts the words inside any occurrence of a window of `window` item
    words, `n_items` the items with such windows, and `spans` gives the hit
    passages of the original text as `start:end`.  Null and empty texts have no
    words and are clean.  Repeated rows are searched each.
    """
    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found, name = search_items(source, benchmark, window, "text")
    found = found.select("doc_id", f"{name}.*")
    n_hit = covered_words(F.col("runs"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
        F.concat_ws(",", "spans").alias("spans"),
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether enough of a document's words are hit."""
    return (n_hit > 0) & (n_hit * ONE_IN >= n_words)


def covered_words(runs: Column) -> Column:
    """Words in runs that do not overlap; each is its first word times 2**32 plus its last."""
    size = lambda run: run.bitwiseAND(F.lit((1 << 32) - 1)) - F.shiftright(run, 32) + 1
    return F.aggregate(runs, F.lit(0).cast("long"), lambda total, run: total + size(run))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text") -> DataFrame:
    """Return the rows, with all columns, that the benchmark's items together do not contaminate.

    Null texts are clean.
    """
    found, name = search_items(documents, benchmark, window, text_col, with_spans=False)
    clean = ~is_contaminated(covered_words(F.col(f"{name}.runs")), F.col(f"{name}.n_words"))
    return found.where(clean).drop(name)
