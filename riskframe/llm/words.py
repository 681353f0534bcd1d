"""Shared parts of the text classifiers: bounded training samples and numbers kept for each word."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words whose numbers a Python worker keeps; it starts anew beyond them.
KEPT_WORDS = 150_000


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo `divisor`: a lasting way to hold documents out."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % divisor


def first_by_label(labelled: DataFrame, per_label: Mapping[str, int] | int) -> DataFrame:
    """Return `doc_id, label` of at most `per_label` documents of each label, in a lasting order that ids give.

    With a number for each label, every task keeps only the first of its own documents.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    labelled = labelled.select("doc_id", F.col("label").cast("string").alias("label")).where("label is not null")
    if isinstance(per_label, int):
        # The first ranges of the hash that hold enough rows; only these rows are sorted, however many a label has.
        part = F.shiftright(order[0], 52)
        earlier = Window.partitionBy("label").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        counts = labelled.groupBy("label", part.alias("part")).agg(F.count("*").alias("n"))
        counts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        last = counts.where(F.col("before") < per_label).groupBy("label").agg(F.max("part").alias("last"))
        labelled = labelled.join(F.broadcast(last), "label").where(part <= F.col("last")).select("doc_id", "label")
        place = F.row_number().over(Window.partitionBy("label").orderBy(*order))
        return labelled.withColumn("place", place).where(F.col("place") <= per_label).drop("place")
    firsts = [labelled.where(F.col("label") == label).orderBy(*order).limit(most) for label, most in per_label.items()]
    return reduce(DataFrame.union, firsts)


def sample_by_label(
    labelled: DataFrame, documents: DataFrame, per_label: Mapping[str, int] | int, max_chars: int
) -> list[tuple[str, str]]:
    """Read (label, text) of at most `per_label` documents of each label, the same ones on every run.

    `per_label` may give a number for each label; others are then left out.  `labelled` has `doc_id` and `label`; documents of over `max_chars`
    characters are left out, so the sample's size is bounded.
    """
    texts = documents.where((F.length("text") <= max_chars) & (F.length("text") > 0)).select("doc_id", "text")
    rows = texts.join(F.broadcast(first_by_label(labelled, per_label)), "doc_id").collect()
    return sorted((row.label, row.text) for row in rows)


class WordTable:
    """A row of numbers for each word, worked out when a text first holds it.

    Words are what white space divides in lower-cased text.  `rows_of` gives
    the rows of several words at once.
    """

    def __init__(self, width: int, rows_of: Callable[[list[str]], np.ndarray]) -> None:
        self.width, self.rows_of = width, rows_of
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.rows = np.zeros((4096, self.width), np.float32)

    def add(self, words: list[str]) -> None:
        first = len(self.places)
        self.places.update(zip(words, range(first, first + len(words)), strict=True))
        while len(self.places) > len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[first : len(self.places)] = self.rows_of(words)

    def values(self, text: str) -> np.ndarray:
        """The rows of all words of a text, in order."""
        if len(self.places) > KEPT_WORDS:
            self.clear()
        words = text.lower().split()
        places = list(map(self.places.get, words))
        if None in places:
            self.add([word for word in dict.fromkeys(words) if word not in self.places])
            places = list(map(self.places.__getitem__, words))
        return self.rows[np.array(places, np.int64)]
