"""Properties of splitting, rebalancing and confusion counts on generated rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.functions import train_flag
from riskframe.operators import metrics, sampling

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

labels = st.lists(
    st.tuples(st.integers(min_value=0, max_value=10**9), st.sampled_from(["Yes", "No", None])), max_size=60
)


@SETTINGS
@given(rows=labels, parts=st.integers(min_value=1, max_value=5))
def test_split_is_disjoint_complete_and_layout_free(spark, rows, parts):
    df = spark.createDataFrame(rows, "k long, y string")
    flagged = df.repartition(parts).withColumn("t", train_flag("k"))
    train = Counter(tuple(r) for r in flagged.where("t").select("k", "y").collect())
    test = Counter(tuple(r) for r in flagged.where("NOT t").select("k", "y").collect())
    assert train + test == Counter(tuple(r) for r in rows)
    assert not set(train) & set(test)
    again = Counter(tuple(r) for r in df.where(train_flag("k")).collect())
    assert again == train


@SETTINGS
@given(rows=labels)
def test_oversample_keeps_distinct_rows_and_ratio(spark, rows):
    df = spark.createDataFrame(rows, "k long, y string")
    out, balance = sampling.rebalance(df, "y")
    assert {tuple(r) for r in out.distinct().collect()} == {tuple(r) for r in df.distinct().collect()}
    n_out = {r.y: r["count"] for r in out.groupBy("y").count().collect()}
    n_in = {r.y: r["count"] for r in df.groupBy("y").count().collect()}
    for label, n in n_in.items():
        assert n_out[label] == n * balance.factor(label)


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 1), st.integers(0, 1)), max_size=50))
def test_confusion_cells_sum_to_rows(spark, pairs):
    df = spark.createDataFrame(pairs, "a int, p int")
    cells = metrics.confusion_cells(metrics.confusion_counts(df, "a", "p")).collect()
    assert len(cells) == 4
    assert sum(r.n for r in cells) == len(pairs)
    assert df.where(F.col("a") == F.col("p")).count() == sum(r.n for r in cells if r.actual == r.predicted)
