"""Repeatable train/test assignment from a hash of a row key.

`randomSplit` depends on partitioning and row order and cannot place copies of a
record on the same side.  A hash of the key can: the side of a row is a pure
function of its key, so the split is a plain filter that Catalyst can push
below other operators and that gives the same answer on any cluster layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.columns import as_column


def hash_bucket(key: Column | str, salt: str = "split", buckets: int = 100) -> Column:
    """Bucket in [0, buckets) from the first 8 hex digits of md5(salt || ':' || key).

    The 8 hex digits are read as an unsigned 32-bit integer.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), as_column(key).cast("string")))
    unsigned = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return unsigned % F.lit(buckets)


def train_flag(key: Column | str, train_percent: int = 75, salt: str = "split") -> Column:
    """True for training rows: hash bucket of the key below `train_percent` of 100."""
    if not 0 <= train_percent <= 100:
        raise ValueError(f"train_percent must lie in [0, 100], got {train_percent}")
    return hash_bucket(key, salt, 100) < F.lit(train_percent)


def row_text(columns: Sequence[str]) -> Column:
    """A whole row as one text that only an equal row has; stands in for a key where there is none.

    Each value comes with its length, and null as a dash, so null, an empty
    text and values moved to the next column all differ.
    """
    texts = [F.col(name).cast("string") for name in columns]
    return F.concat_ws(",", *[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
