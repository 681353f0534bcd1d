"""Join documents whose word n-gram sets are similar, with adaptive prefixes.

In one global order of n-grams, rare ones first, two similar sets share a
number of n-grams near their beginnings.  A document with frequent n-grams
there takes a longer prefix and must share more of it before it is compared,
which pays where the prefix would otherwise bring many candidates.

Equal sets count as one.  Each set is first compared with one other that holds
many of the same n-grams; sets that these links already connect are not
compared again, so a large group of near copies costs little more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.batches import per_document, slices
from riskframe.llm.components import connected_components, small_or_shuffled, stored

#: Words in an n-gram, and the percentage of the union that similar sets share.
WORDS = 5
PERCENT = 80
#: An n-gram counts as frequent from so many documents among those with so many bytes, and from so many in all.
FREQUENT_IN_TASK = 4
COUNTED_BYTES = 16 << 20
FREQUENT = 20
#: Frequent n-grams that are sent to all tasks; the order of the rest does not need their numbers.
MOST_FREQUENT = 200_000
#: Other documents assumed for an n-gram that isn't frequent: common words meet by chance.
CHANCE = 0.1
#: Most prefix n-grams that a pair may have to share.
MOST_SHARED = 8
#: What an n-gram that two prefixes share costs beside reading it; most such pairs are never compared.
COMPARISON = 0.5
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def ngram_set(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word n-grams; a shorter text is one n-gram."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        mixed = (mixed ^ hashes[at : at + len(mixed)]) * MIX[0]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX[1]
    return np.unique(mixed.view(np.int64))


def set_key(ngrams: np.ndarray) -> int:
    """A hash of a whole set."""
    return xxhash.xxh3_64_intdigest(ngrams.tobytes()) - (1 << 63)


class Prefixes:
    """Chooses prefixes by the documents that hold each frequent n-gram."""

    def __init__(self, frequent: dict[int, int], percent: int) -> None:
        self.percent, self.comparison = percent, COMPARISON
        self.ngrams = np.array(sorted(frequent), np.int64)
        self.counts = np.array([frequent[ngram] for ngram in sorted(frequent)], np.int64)

    def choose(self, ngrams: np.ndarray) -> tuple[list[int], int, float]:
        """A set's prefix, the documents that hold its last n-gram, and the share of rare n-grams in the set."""
        if not len(ngrams):
            return [], 0, 1.0
        counts = np.ones(len(ngrams), np.int64)
        if len(self.ngrams):
            at = np.minimum(np.searchsorted(self.ngrams, ngrams), len(self.ngrams) - 1)
            counts = np.where(self.ngrams[at] == ngrams, self.counts[at], 1)
        order = np.lexsort((ngrams, counts))
        overlap = -(-self.percent * len(ngrams) // 100)
        others = np.cumsum(np.maximum(counts[order] - 1, CHANCE))
        shortest = len(ngrams) - overlap
        costs = [
            shortest + shared + others[shortest + shared - 1] * (1 + self.comparison / shared)
            for shared in range(1, min(MOST_SHARED, overlap) + 1)
        ]
        shared = int(np.argmin(costs)) + 1
        prefix = order[: shortest + shared]
        return ngrams[prefix].tolist(), int(counts[prefix[-1]]), float(np.mean(counts == 1))


def frequent_ngrams(documents: DataFrame, size: int) -> dict[int, int]:
    """Documents with each of the most frequent n-grams, counted over all documents.

    Each task passes on what several of its documents share.  The numbers only
    order n-grams and set prefix lengths; no link depends on them.
    """

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, limit=COUNTED_BYTES)):
            sets = [ngram_set(text.as_py() or "", size) for text in batch.column("text")]
            # Cells that n-grams share count at least as many documents as each of them has, so they rule most out.
            cells = np.zeros(1 << 22, np.uint16)
            for ngrams in sets:
                at = ngrams & (len(cells) - 1)
                cells[at] = np.minimum(cells[at], FREQUENT_IN_TASK - 1) + 1
            likely = [ngrams[cells[ngrams & (len(cells) - 1)] >= FREQUENT_IN_TASK] for ngrams in sets]
            ngrams, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *likely]), return_counts=True)
            kept = counts >= FREQUENT_IN_TASK
            yield pa.RecordBatch.from_arrays([pa.array(ngrams[kept]), pa.array(counts[kept])], names=["ngram", "n"])

    counted = documents.select("text").mapInArrow(often, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "ngram").limit(MOST_FREQUENT).collect()
    return {row.ngram: row.n for row in rows}


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The `a, b` pairs of keys whose sets share `percent` of their union."""
    first = sets.select(F.col("key").alias("a"), F.col("ngrams").alias("a_ngrams"))
    second = sets.select(F.col("key").alias("b"), F.col("ngrams").alias("b_ngrams"))
    shared = F.size(F.array_intersect("a_ngrams", "b_ngrams"))
    union = F.size("a_ngrams") + F.size("b_ngrams") - shared
    return pairs.join(first, "a").join(second, "b").where(100 * shared >= percent * union).select("a", "b")


def across_parts(entries: DataFrame) -> DataFrame:
    """The entries whose n-gram occurs in several parts."""
    mixed = entries.groupBy("ngram").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return entries.join(mixed.select("ngram"), "ngram")


def one_partner(entries: DataFrame, percent: int) -> DataFrame:
    """For each key at most one pair `a, b`, with a key that has many of its n-grams.

    Each n-gram offers the key with the fewest rare n-grams: a copy with few changes of its own is closest to all others
    of its group.
    """
    offers = entries.groupBy("ngram").agg(F.min(F.struct("rare", "key")).alias("offer"))
    offers = offers.select("ngram", F.col("offer.key").alias("other"))
    shared = entries.join(offers, "ngram").where("key != other").groupBy("key", "other")
    shared = shared.agg(F.count("*").alias("shared"), F.first("n").alias("n"), F.first("after").alias("after"))
    shared = shared.where(100 * (F.col("shared") + F.col("after")) >= percent * F.col("n"))
    best = shared.groupBy("key").agg(F.max_by("other", F.struct("shared", "other")).alias("other"))
    return best.select(F.greatest("key", "other").alias("a"), F.least("key", "other").alias("b")).distinct()


def candidates(entries: DataFrame, percent: int) -> DataFrame:
    """The `a, b` pairs of keys from different parts that share enough entries early enough to be similar.

    Two similar sets share a number of n-grams that their sizes give.  The first of these can't stand late in either set,
    as all others follow it; so a pair meets only on n-grams whose places leave room for the rest.  It must meet on as
    many as both prefixes were lengthened for.
    """
    sides = ("key", "n", "after", "part", "end", "most", "place")
    left = entries.select("ngram", *(F.col(name).alias(f"a_{name}") for name in sides))
    right = entries.select("ngram", *(F.col(name).alias(f"b_{name}") for name in sides))
    both = F.col("a_n") + F.col("b_n")
    overlap = F.ceil(percent * both / (100 + percent))
    asked = F.least(*(F.ceil(F.col(f"{side}_n") * percent / 100) - F.col(f"{side}_after") for side in "ab"))
    # The prefix that ends first, in the order of n-grams, has met all of the other set, so that set's bound holds for both.
    bound = F.when(F.col("a_end") <= F.col("b_end"), F.col("a_most")).otherwise(F.col("b_most"))
    fits = (F.col("a_part") != F.col("b_part")) & (F.col("a_n") * 100 >= F.col("b_n") * percent) & (bound >= overlap)
    fits &= (F.col("a_n") < F.col("b_n")) | ((F.col("a_n") == F.col("b_n")) & (F.col("a_key") < F.col("b_key")))
    for side in "ab":
        fits &= F.col(f"{side}_place") < F.col(f"{side}_n") - overlap + asked
    met = left.join(right, "ngram").where(fits).groupBy(F.col("a_key").alias("a"), F.col("b_key").alias("b"))
    return met.agg(F.count("*").alias("shared"), F.first(asked).alias("asked")).where("shared >= asked").select("a", "b")


def cluster_documents(
    documents: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id`: documents that links of similar sets connect.

    `component_id` is the smallest id of the component.  A document without
    words, or with a null text, has no n-grams and is alone.  Rows with one id
    and different texts are linked by their id.
    """
    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    chooser = source.sparkSession.sparkContext.broadcast(Prefixes(frequent_ngrams(source, words), percent))

    def describe(texts: list[str]) -> list[tuple[int, int, list[int], int, float]]:
        rows = []
        for text in texts:
            ngrams = ngram_set(text, words)
            rows.append((set_key(ngrams), len(ngrams), *chooser.value.choose(ngrams)))
        return rows

    keyed = stored(per_document(source, describe, "key long, n_shingles long, prefix array<long>, last long, rare double"), "keyed")
    first = stored(keyed.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id")), "first")

    entries = keyed.join(first, ["key", "doc_id"]).select(
        "key",
        F.col("n_shingles").alias("n"),
        (F.col("n_shingles") - F.size("prefix")).alias("after"),
        "rare",
        F.struct("last", F.element_at("prefix", -1).alias("ngram")).alias("end"),
        F.posexplode("prefix").alias("place", "ngram"),
        F.col("key").alias("part"),
    )
    entries = stored(across_parts(entries), "entries")

    def similar_pairs(pairs: DataFrame) -> DataFrame:
        """The pairs of keys with similar sets; only the sets that they name are read."""
        pairs = stored(pairs, "pairs")
        named = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(first, "key").select("doc_id")
        sets = per_document(
            source.join(small_or_shuffled(stored(named, "named")), "doc_id", "left_semi"),
            lambda texts: [(set_key(ngrams), ngrams.tolist()) for ngrams in (ngram_set(text, words) for text in texts)],
            "key long, ngrams array<long>",
        )
        return similar(pairs, stored(sets.drop("doc_id"), "sets"), percent)

    links = stored(similar_pairs(one_partner(entries, percent)), "similar")
    groups = connected_components(links).withColumnRenamed("node", "key").withColumnRenamed("component", "part")
    entries = entries.drop("part", "rare").join(groups, "key", "left").withColumn("part", F.coalesce("part", "key"))
    # A set shares with other parts at most these entries and what comes after its prefix.
    most = F.count("*").over(Window.partitionBy("key")) + F.col("after")
    entries = stored(across_parts(entries).withColumn("most", most), "mixed")
    links = links.union(similar_pairs(candidates(entries, percent)))

    # Keys stand for all documents with that set; each is tied to the first of them.
    ends = links.join(first.select(F.col("key").alias("a"), F.col("doc_id").alias("x")), "a")
    ends = ends.join(first.select(F.col("key").alias("b"), F.col("doc_id").alias("y")), "b")
    copies = keyed.drop("prefix", "last", "rare").join(first.withColumnRenamed("doc_id", "first_id"), "key", "left")
    copies = copies.withColumn("first_id", F.coalesce("first_id", "doc_id"))
    parts = connected_components(ends.select(F.col("x").alias("a"), F.col("y").alias("b")))
    parts = parts.select(F.col("node").alias("first_id"), "component")
    return copies.join(parts, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the first document, by id, of each group of similar ones, with all columns.

    Rows are told apart by id and text: of rows that share an id but not a text,
    each stays or goes for its own text, and of rows that share both, one stays.
    """
    name = "row_key"
    while name.lower() in (column.lower() for column in documents.columns):
        name += "_"
    keyed = documents.withColumn(name, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    clusters = cluster_documents(keyed, words, percent, name, text_col).groupBy("doc_id")
    clusters = clusters.agg(F.min("component_id").alias("component_id"), F.count("*").alias("copies"))
    marked = stored(clusters.where("doc_id != component_id or copies > 1").withColumnRenamed("doc_id", name), "marked")
    kept = keyed.join(small_or_shuffled(marked.select(name)), name, "left_anti")
    repeated = marked.where(F.col(name) == F.col("component_id")).select(name)
    if not repeated.isEmpty():
        copies = keyed.join(small_or_shuffled(repeated), name, "left_semi").dropDuplicates([name])
        kept = kept.unionByName(copies)
    return kept.select(documents.columns)
