"""Match cases with controls that resemble them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import unpivot_row

#: About how many rows of a stratum are numbered together.
RANGE_ROWS = 250_000


def match_controls(
    people: DataFrame, key: str, is_case: str, strata: Sequence[str], per_case: int = 4, salt: str = "match", range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Give each case up to `per_case` controls of its stratum: `case_id, control_id, control_no`.

    Cases and controls of a stratum are numbered in the order of a hash of their
    key, and the controls are dealt to the cases in turn, so no control is used
    twice and the cases of a stratum differ by one control at most.  Rows with a
    null in `is_case` or a stratum column are left out.  Keys must be unique.

    Numbers are given within ranges of the hash, to which the counts of earlier
    ranges are added.  The largest stratum decides how many ranges there are, so
    one with most of the rows is spread over many tasks.
    """
    names = [f"stratum_{at}" for at in range(len(strata))]
    rows = people.select(
        F.col(key).alias("id"),
        F.col(is_case).alias("is_case"),
        *(F.col(column).alias(name) for column, name in zip(strata, names, strict=True)),
    ).dropna()
    largest = rows.groupBy(*names, "is_case").count().agg(F.max("count")).first()[0] or 0
    digits = next(n for n in range(32) if largest <= range_rows * 16**n)
    order = F.md5(F.concat(F.lit(f"{salt}:"), F.col("id").cast("string")))
    rows = rows.withColumn("order", order).withColumn("range", F.substring("order", 1, digits))
    place = [*names, "is_case", "range"]

    counts = rows.groupBy(*place).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*names, "is_case").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cases = F.sum(F.when(F.col("is_case"), F.col("n")).otherwise(0)).over(Window.partitionBy(*names))
    offsets = counts.select(*place, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), cases.alias("cases"))

    within = F.row_number().over(Window.partitionBy(*place).orderBy("order")) - 1
    numbered = rows.withColumn("within", within).join(offsets.where("cases > 0"), place)
    numbered = numbered.withColumn("number", F.col("before") + F.col("within"))

    # A case and its controls meet in one small group, so rows are numbered only once.
    used = numbered.where(F.col("is_case") | (F.col("number") < per_case * F.col("cases")))
    turn = F.when(~F.col("is_case"), F.floor(F.col("number") / F.col("cases")) + 1).cast("int")
    dealt = used.select(*names, (F.col("number") % F.col("cases")).alias("number"), "id", turn.alias("turn"))
    groups = dealt.groupBy(*names, "number").agg(
        F.max(F.when(F.col("turn").isNull(), F.col("id"))).alias("case_id"),
        *(F.max(F.when(F.col("turn") == at, F.col("id"))).alias(f"control_{at}") for at in range(1, per_case + 1)),
    )
    controls = [(at, [F.col(f"control_{at}")]) for at in range(1, per_case + 1)]
    matched = groups.select("case_id", unpivot_row("control_no", controls, ["control_id"])).where("control_id IS NOT NULL")
    return matched.select("case_id", "control_id", "control_no")
