"""Fingerprint documents by spot signatures: what follows their common words.

Each common word, the anchor, makes one signature with the next content words
after it.  Such chains are dense in running text and rare in menus and
notices, so near copies keep most of theirs.  A fingerprint is the whole set.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import slices
from riskframe.llm.decontamination import words_of

#: Common words of English, French, German and Spanish that anchor signatures.
ANCHORS = (
    "a an and are as at be by for from has in is it of on or that the this to was were with "
    "au aux avec ce de des du elle en est et il la le les ou par pas pour que qui sur un une "
    "als auf das dem den der die ein eine für ist mit nicht sich sie und von war zu "
    "al como con del el es las lo los más no para por se su una y"
).split()
#: Content words in a signature.
CHAIN = 2
ROWS_IN_RANGE = 1000
ANCHOR_HASHES = np.unique(np.array([xxhash.xxh3_64_intdigest(word.encode()) for word in ANCHORS], np.uint64))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def spot_signatures(text: str, chain: int = CHAIN) -> np.ndarray:
    """Sorted 32-bit hashes of a text's distinct signatures.

    A text with words but no complete signature has one, made of all its words.
    """
    words = words_of(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    at = np.minimum(np.searchsorted(ANCHOR_HASHES, hashes), len(ANCHOR_HASHES) - 1)
    anchors = ANCHOR_HASHES[at] == hashes
    content = hashes[~anchors]
    # The number of content words before an anchor is the place of the first one after it.
    follows = np.cumsum(~anchors)[anchors]
    complete = follows + chain <= len(content)
    signatures, follows = hashes[anchors][complete], follows[complete]
    for step in range(chain):
        signatures = (signatures ^ content[follows + step]) * FACTOR
        signatures ^= signatures >> np.uint64(32)
    if words and not len(signatures):
        signatures = np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    return np.unique((signatures & np.uint64(0xFFFFFFFF)).astype("<u4"))


def written(signatures: np.ndarray) -> str:
    """A fingerprint as text."""
    return base64.b64encode(signatures.tobytes()).decode()


def likeness(first: np.ndarray, second: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints; two empty ones are alike.

    If their lengths alone keep it below `least`, it is 0 without a comparison.
    """
    shorter, longer = sorted((len(first), len(second)))
    if not longer:
        return 1.0
    if shorter < least * longer:
        return 0.0
    shared = len(np.intersect1d(first, second, assume_unique=True))
    return shared / (shorter + longer - shared)


class Row(NamedTuple):
    """A document in its range; `borrowed` if it only follows the range's last one."""

    doc_id: int
    borrowed: bool
    text: str
    signatures: np.ndarray


def in_ranges(documents: DataFrame) -> DataFrame:
    """Deal `doc_id, text` out by ranges of ids, each with the document that follows it by descending id.

    The highest id follows the lowest.  The driver sees one id for each range.
    """
    n = documents.count() // ROWS_IN_RANGE + 1
    cuts = documents.approxQuantile("doc_id", [at / n for at in range(1, n)], 0.2 / n) if n > 1 else []
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    ranged = documents.withColumn("range", F.lit(0.0))
    if cuts:
        ranged = documents.withColumn("id_number", F.col("doc_id").cast("double"))
        ranged = Bucketizer(splits=splits, inputCol="id_number", outputCol="range").transform(ranged).drop("id_number")
    heads = sorted((row.range, row.head) for row in ranged.groupBy("range").agg(F.max("doc_id").alias("head")).collect())
    followers = [(head, heads[(at + 1) % len(heads)][0]) for at, (_, head) in enumerate(heads)]
    lent = documents.sparkSession.createDataFrame(followers, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lent_to double")
    placed = ranged.join(F.broadcast(lent), "doc_id", "left")
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("borrowed"))
    borrowed = F.struct(F.col("lent_to").alias("range"), F.lit(True).alias("borrowed"))
    places = F.when(F.col("lent_to").isNull(), F.array(own)).otherwise(F.array(own, borrowed))
    placed = placed.select("doc_id", "text", F.inline(places))
    return placed.repartition("range").sortWithinPartitions("range", "borrowed", F.desc("doc_id"), "text")


def fingerprint_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document and an edited form of it, and compare them.

    The edited form ends in the beginning of the next document by descending
    id instead of its own last third.  Returns `doc_id, n_chars, edited_text,
    fingerprint, edited_fingerprint, near_edited, near_next`.  Ids are numbers;
    rows that share one follow each other by text.  Null texts count as empty.
    """
    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def compare(row: Row, following: Row) -> tuple[int, int, str, str, str, float, float]:
        size = len(row.text)
        edited = row.text[: size - size // 3] + following.text[: size // 3]
        signatures = spot_signatures(edited)
        near = likeness(row.signatures, signatures), likeness(row.signatures, following.signatures)
        return row.doc_id, size, edited, written(row.signatures), written(signatures), *near

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[Row] = []
        for batch in batches:
            for part in slices(batch):
                rows = zip(*(part.column(name).to_pylist() for name in ("doc_id", "borrowed", "text")), strict=True)
                waiting += [Row(doc_id, borrowed, text or "", spot_signatures(text or "")) for doc_id, borrowed, text in rows]
                done = [compare(row, following) for row, following in pairwise(waiting) if not row.borrowed]
                waiting = waiting[-1:]
                if done:
                    yield pa.RecordBatch.from_pylist([dict(zip(fields.names, row, strict=True)) for row in done], fields)

    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    fields = pa.schema(
        [("doc_id", pa.int32() if id_type == "int" else pa.int64()), ("n_chars", pa.int64())]
        + [(name, pa.string()) for name in ("edited_text", "fingerprint", "edited_fingerprint")]
        + [(name, pa.float64()) for name in ("near_edited", "near_next")]
    )
    if source.isEmpty():
        return source.sparkSession.createDataFrame([], schema)
    return in_ranges(source).mapInArrow(apply, schema)
