"""Train/test splits and class rebalancing.

The split is a hash of the row key, so it is a filter rather than a sort or a
sample: it is repeatable, independent of partitioning, keeps copies of a
record together and lets Catalyst push it down.  Rebalancing replicates rows
with a generator inside the scan stage; only two class counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.split import train_flag


def with_split(
    df: DataFrame, key: str, train_percent: int = 75, salt: str = "split", flag: str = "is_train"
) -> DataFrame:
    """Add a boolean `flag` column, true for training rows."""
    return df.withColumn(flag, train_flag(key, train_percent, salt))


def train_test_split(
    df: DataFrame, key: str, train_percent: int = 75, salt: str = "split"
) -> tuple[DataFrame, DataFrame]:
    """Training and test rows as two filters of the same hash."""
    flag = train_flag(key, train_percent, salt)
    return df.where(flag), df.where(~flag)


@dataclass(frozen=True)
class ClassBalance:
    """Counts of the two label values and the replication factor they imply."""

    negative: str
    positive: str
    n_negative: int
    n_positive: int

    @property
    def minority(self) -> str | None:
        """The rarer label, the positive one on a tie; None when a class is empty."""
        if self.n_negative == 0 or self.n_positive == 0:
            return None
        return self.negative if self.n_negative < self.n_positive else self.positive

    @property
    def ratio(self) -> int | None:
        """floor(majority / minority), at least 1; None when a class is empty."""
        if self.minority is None:
            return None
        big, small = max(self.n_negative, self.n_positive), min(self.n_negative, self.n_positive)
        return max(1, big // small)

    def factor(self, label_value: str) -> int:
        """How many times a row with this label appears after rebalancing."""
        if self.minority is None or label_value != self.minority:
            return 1
        return self.ratio or 1


def class_balance(df: DataFrame, label: str, positive: str = "Yes", negative: str = "No") -> ClassBalance:
    """Count both label values in one aggregate; two numbers reach the driver."""
    row = df.agg(
        F.count_if(F.col(label) == F.lit(negative)).alias("n_neg"),
        F.count_if(F.col(label) == F.lit(positive)).alias("n_pos"),
    ).first()
    return ClassBalance(negative, positive, int(row["n_neg"]), int(row["n_pos"]))


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack tables with the same columns, matched by name, keeping duplicates."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def replicate_rows(df: DataFrame, times: Column | int) -> DataFrame:
    """Emit each row `times` times (a column or a constant); 0 or less drops it.

    `array_repeat` plus `explode` runs in the same stage as the scan, and the
    plan does not grow with the factor.
    """
    k = F.lit(times) if isinstance(times, int) else times
    marker = "__copy"
    return df.withColumn(marker, F.explode(F.array_repeat(F.lit(True), k))).drop(marker)


def replicate_minority(df: DataFrame, label: str, balance: ClassBalance) -> DataFrame:
    """Only the minority rows, each repeated by the floored class ratio."""
    if balance.minority is None:
        return df.limit(0)
    minority = df.where(F.col(label) == F.lit(balance.minority))
    return replicate_rows(minority, balance.ratio or 1)


def oversample(df: DataFrame, label: str, balance: ClassBalance) -> DataFrame:
    """Majority rows once, minority rows `balance.ratio` times, in one pass.

    With only one label present the rows come back unchanged.  Unlike a union
    of two filtered copies, this reads the input once.
    """
    if balance.minority is None or (balance.ratio or 1) == 1:
        return df
    k = F.when(F.col(label) == F.lit(balance.minority), F.lit(balance.ratio)).otherwise(F.lit(1))
    return replicate_rows(df, k)


def rebalance_weight(label: str, balance: ClassBalance) -> Column:
    """Row weight equivalent to `oversample`: the replication factor as a double."""
    if balance.minority is None:
        return F.lit(1.0)
    return F.when(F.col(label) == F.lit(balance.minority), F.lit(float(balance.ratio or 1))).otherwise(F.lit(1.0))


def rebalance(
    df: DataFrame, label: str, positive: str = "Yes", negative: str = "No"
) -> tuple[DataFrame, ClassBalance]:
    """Count the classes of `df` and oversample its minority."""
    balance = class_balance(df, label, positive, negative)
    return oversample(df, label, balance), balance
