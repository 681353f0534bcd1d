"""Remove long passages that occur more than once anywhere in the documents.

Every stretch of `length` bytes has an anchor, the smallest hashed gram in it,
and equal stretches have equal anchors at equal places.  Documents are brought
together by anchors that occur more than once, with the text around them; there
a suffix sort finds the starts whose next `length` bytes occur again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import slices
from riskframe.llm.components import stored
from riskframe.llm.suffix_sort import BASE, INVERSE, powers

LENGTH = 400
GRAM = 128
#: Text handled at once in the search for anchors.
STRETCH = 1 << 22
#: Bytes of passages sorted at once, and passages of one anchor from which their windows are counted by hash instead.
SORTED_BYTES = 2 << 20
MANY_PASSAGES = 2000


class Anchor(NamedTuple):
    """A gram's hash and place, and the first and last start of the stretches that it stands for."""

    gram: int
    place: int
    first: int
    last: int


def anchors(text: bytes, length: int = LENGTH) -> list[Anchor]:
    """The anchors of all stretches of a text, in order."""
    found: list[Anchor] = []
    for begin in range(0, max(0, len(text) - length + 1), STRETCH):
        part = np.frombuffer(text, np.uint8, min(STRETCH + length - 1, len(text) - begin), begin)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * powers(BASE, len(part)), dtype=np.uint64)])
        size = min(GRAM, length)
        grams = (sums[size:] - sums[:-size]) * powers(INVERSE, len(part) - size + 1)
        grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        grams ^= grams >> np.uint64(32)
        # The smallest of each window by hash, then place: the best of one block's end and the next one's beginning.
        window = length - size + 1
        ranked = (grams & ~np.uint64((1 << 24) - 1)) | np.arange(len(grams), dtype=np.uint64)
        blocks = np.full((-(-len(ranked) // window), window), np.uint64((1 << 64) - 1))
        blocks.reshape(-1)[: len(ranked)] = ranked
        ends = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        begins = np.minimum.accumulate(blocks, axis=1).reshape(-1)
        starts = len(ranked) - window + 1
        places = (np.minimum(ends[:starts], begins[window - 1 : window - 1 + starts]) & np.uint64((1 << 24) - 1)).astype(np.int64)
        firsts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        lasts = np.append(firsts[1:], starts) - 1
        columns = grams[places[firsts]].view(np.int64), places[firsts] + begin, firsts + begin, lasts + begin
        found += map(Anchor, *(column.tolist() for column in columns))
    return found


def find_repeats(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return `doc_id, text_hash, spans`: runs of starts in UTF-8 bytes, as first and last, whose next `length` bytes
    also begin elsewhere.

    Documents without any are left out.
    """
    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    source = source.withColumn("text_hash", F.xxhash64("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            rows = [np.unique([anchor.gram for anchor in anchors(text.encode(), length)], return_counts=True) for text in part.column("text").to_pylist()]
            ids = part.select(["doc_id", "text_hash"]).take(pa.array(np.repeat(np.arange(len(rows)), [len(grams) for grams, _ in rows])))
            grams, counts = (pa.array(np.concatenate(column)) for column in zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([*ids.columns, grams, counts], names=["doc_id", "text_hash", "gram", "n"])

    grams = stored(source.mapInArrow(list_grams, f"doc_id {id_type}, text_hash long, gram long, n long"), "grams")
    common = grams.groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1").select("gram")
    marks = grams.join(common, "gram").groupBy("doc_id", "text_hash").agg(F.collect_set("gram").alias("grams"))

    def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, limit=1 << 20)):
            rows = []
            for doc_id, text_hash, text, marked in zip(*(part.column(name).to_pylist() for name in names), strict=True):
                text, marked = text.encode(), set(marked)
                places: dict[tuple[int, int, bytes], list[int]] = {}
                for gram, place, first, last in anchors(text, length):
                    if gram in marked:
                        places.setdefault((gram, place - first, text[first : last + length]), []).append(first)
                rows += [(doc_id, text_hash, *key, firsts) for key, firsts in places.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(passage_fields.names, row, strict=True)) for row in rows], passage_fields)

    names = ("doc_id", "text_hash", "text", "grams")
    passage_fields = pa.schema(
        [("doc_id", pa.int32() if id_type == "int" else pa.int64() if id_type == "bigint" else pa.string())]
        + [("text_hash", pa.int64()), ("gram", pa.int64()), ("before", pa.int32()), ("passage", pa.binary()), ("firsts", pa.list_(pa.int32()))]
    )
    schema = f"doc_id {id_type}, text_hash long, gram long, before int, passage binary, firsts array<int>"
    passages = source.join(marks, ["doc_id", "text_hash"]).select(*names).mapInArrow(cut_passages, schema)
    passages = stored(passages.withColumn("key", F.xxhash64("gram", "before", "passage")), "passages")

    # Equal passages are one; all their starts are repeated.
    different = passages.groupBy("key", "gram", "before", "passage").agg(F.sum(F.size("firsts")).alias("copies"))
    different = stored(different, "different")
    many = F.broadcast(different.groupBy("gram").count().where(F.col("count") > MANY_PASSAGES).select("gram"))
    few = different.join(many, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram")
    found = few.mapInArrow(_Sorter(length), "key long, first int, last int")
    found = found.union(repeated_by_hash(different.join(many, "gram", "left_semi"), length))
    runs = found.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    spans = passages.drop("passage").join(runs, "key").select("doc_id", "text_hash", F.explode("firsts").alias("at"), "runs")
    shifted = F.transform("runs", lambda run: F.struct((run["first"] + F.col("at")).alias("first"), (run["last"] + F.col("at")).alias("last")))
    return spans.groupBy("doc_id", "text_hash").agg(F.array_sort(F.flatten(F.collect_set(shifted))).alias("spans"))


class _Sorter:
    """Finds repeated starts in passages that arrive ordered by anchor."""

    def __init__(self, length: int) -> None:
        self.length = length

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("gram", "key", "before", "passage", "copies")
        waiting: list[tuple[int, int, int, bytes, int]] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in names), strict=True):
                if size > SORTED_BYTES and row[0] != waiting[-1][0]:
                    yield self.search(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[3])
        if waiting:
            yield self.search(waiting)

    def search(self, rows: list[tuple[int, int, int, bytes, int]]) -> pa.RecordBatch:
        """Runs of repeated starts, counted from each passage's first, as `key, first, last`."""
        from riskframe.llm.suffix_sort import HashedText

        sizes = np.array([len(row[3]) for row in rows])
        begins = np.cumsum(sizes) - sizes
        starts = sizes - self.length + 1
        owner = np.repeat(np.arange(len(rows)), starts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
        gram = np.unique([row[0] for row in rows], return_inverse=True)[1]
        # Only starts at one distance from one anchor can begin equal stretches.
        run = gram[owner] * np.int64(2 * self.length) + np.array([row[2] for row in rows])[owner] - offset + self.length
        order = np.argsort(run, kind="stable")
        suffixes, run = (begins[owner] + offset)[order], run[order]
        paired = np.zeros(len(run), bool)
        paired[1:] = run[1:] == run[:-1]
        paired[:-1] |= paired[1:]
        text = HashedText(b"".join(row[3] for row in rows))
        hit = np.zeros(len(text.text) + 1, bool)
        hit[text.repeated(suffixes[paired], run[paired], self.length)] = True
        for at in np.flatnonzero([row[4] > 1 for row in rows]):
            hit[begins[at] : begins[at] + starts[at]] = True
        edges = np.flatnonzero(np.diff(np.append(False, hit)))
        # A passage's last starts are never hit, so runs end within it.
        first, last = edges[::2], edges[1::2] - 1
        passage = np.searchsorted(begins, first, side="right") - 1
        keys = np.array([row[1] for row in rows])[passage] if len(first) else np.zeros(0, np.int64)
        columns = keys, (first - begins[passage]).astype(np.int32), (last - begins[passage]).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["key", "first", "last"])


def repeated_by_hash(passages: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many different passages: 128-bit hashes of single stretches, counted by Spark."""

    def list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, passage, copies in zip(*(batch.column(name).to_pylist() for name in ("key", "passage", "copies")), strict=True):
                starts = range(len(passage) - length + 1)
                hashes = [xxhash.xxh3_128_digest(passage[at : at + length]) for at in starts]
                columns = [pa.array([key] * len(starts)), pa.array(starts, pa.int32()), pa.array(hashes), pa.array([copies] * len(starts))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "first", "stretch", "copies"])

    stretches = passages.mapInArrow(list_stretches, "key long, first int, stretch binary, copies long")
    again = stretches.groupBy("stretch").agg(F.sum("copies").alias("n")).where("n > 1").select("stretch")
    return stretches.join(again, "stretch").select("key", "first", F.col("first").alias("last"))


def cut(text: bytes, spans: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """What is left of a text without the stretches that begin in `spans`, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    removed_to = -1
    for first, last in sorted(spans):
        if first > removed_to:
            runs += 1
            kept.append(text[at:first])
        removed_to = max(removed_to, last + length)
        at = removed_to
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else.

    Returns `doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept` for each
    row; `kept` is the rest of the UTF-8 text.  Null texts count as empty, and
    shorter ones have nothing to remove.  Rows that repeat count as documents.
    """
    source = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = find_repeats(source, length)
    joined = source.withColumn("text_hash", F.xxhash64("text")).join(spans, ["doc_id", "text_hash"], "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            rows = []
            for text, found in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
                text = text.encode()
                kept, runs = cut(text, [(span["first"], span["last"]) for span in found or []], length)
                rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(column) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return joined.select("doc_id", "text", "spans").mapInArrow(remove, schema)
