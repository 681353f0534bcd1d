"""Run a function over documents in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once; one longer document is handled alone.
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most `limit` bytes of text each."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if row > start and total + size > limit:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def per_document(
    documents: DataFrame,
    function: Callable[[list[str]], list[tuple[Any, ...]]],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id` and the columns of `schema` that `function` makes of each text.

    The function gets a list of texts, nulls as empty ones, and returns one
    tuple for each.
    """
    source = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = function([text or "" for text in part.column("text").to_pylist()])
                columns = [list(values) for values in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True))],
                    names=["doc_id", *names],
                )

    fields = [field.split() for field in schema.split(",")]
    names = [name for name, _ in fields]
    kinds = [ARROW_TYPES[kind] for _, kind in fields]
    return source.mapInArrow(apply, f"doc_id {id_type}, {schema}")


def keep_rows(documents: DataFrame, keep: Callable[[list[str]], list[bool]], text_col: str = "text") -> DataFrame:
    """Return the rows, with all their columns, for whose texts `keep` says yes; it sees nulls as empty texts.

    Only the texts go to Python, and only the answers come back.
    """

    @F.arrow_udf("boolean")
    def kept(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]))
        return pa.array([answer for part in parts for answer in keep([text or "" for text in part.column("text").to_pylist()])], pa.bool_())

    return documents.where(kept(text_col))


#: Arrow types of the column types that `per_document` can return.
ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}
