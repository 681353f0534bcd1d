"""Correlations, matched controls and model studies, on rows made for the test and on the sample tables."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import association, matching
from riskframe.plans import population
from riskframe.sources import read_cohort_exams
from tests.helpers import same_bag


def test_correlations_equal_numpy(spark):
    choose = random.Random(3)
    rows = [(choose.gauss(0, 1), choose.choice([None, 1.0, 2.0, 7.5]), 4.0, None) for _ in range(80)]
    rows = [(a, None if b is None else b + a, c, d) for a, b, c, d in rows] + [(None, 1.0, 5.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    found = {(r.column_a, r.column_b): r for r in association.correlations(df, {c: F.col(c) for c in "abcd"}).collect()}
    assert sorted(found) == [("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d")]
    both = np.array([r[:2] for r in rows if None not in r[:2]])
    assert found["a", "b"].n == len(both) and found["a", "b"].correlation == pytest.approx(np.corrcoef(both.T)[0, 1])
    assert (found["a", "c"].n, found["a", "c"].correlation) == (80, None)
    assert (found["a", "d"].n, found["a", "d"].correlation) == (0, None)
    assert (found["c", "d"].n, found["c", "d"].correlation) == (1, None)
    assert {r.n for r in association.correlations(df.limit(0), {c: F.col(c) for c in "abcd"}).collect()} == {0}


def test_correlations_of_many_batches_far_from_zero(spark):
    choose = random.Random(4)
    rows = [(at, 1e9 + at + choose.gauss(0, 500), None if at % 7 else -1e9 - at) for at in range(2000)]
    df = spark.createDataFrame(rows, "id int, a double, b double").repartitionByRange(9, "id")
    found = association.correlations(df, {"a": F.col("a"), "b": F.col("b"), "id": F.col("id")})
    steps = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in steps
    both = np.array([row[1:] for row in rows if row[2] is not None])
    pair = next(r for r in found.collect() if (r.column_a, r.column_b) == ("a", "b"))
    assert pair.n == len(both) and pair.correlation == pytest.approx(np.corrcoef(both.T)[0, 1], rel=1e-9)


def test_exam_correlations_equal_pandas(spark, sf001):
    found = population.cohort_correlations(spark, sf001).collect()
    assert len(found) == 120
    exams = read_cohort_exams(spark, sf001).distinct().select("sysBP", "diaBP").toPandas()
    pair = next(r for r in found if (r.column_a, r.column_b) == ("sysBP", "diaBP"))
    assert pair.correlation == pytest.approx(exams.corr().iloc[0, 1]) and pair.n == len(exams.dropna())


@pytest.mark.parametrize("range_rows", [250_000, 50])
def test_matched_controls_equal_direct_dealing(spark, range_rows):
    choose = random.Random(5)
    # One stratum holds most of the people; another has no cases, another no controls.
    people = [(at, choose.random() < 0.1, "big") for at in range(3000)]
    people += [(3000 + at, at % 2 == 0, choose.choice(["x", "y", None])) for at in range(60)]
    people += [(4000, True, "cases only"), (4001, False, "controls only"), (4002, None, "big")]
    found = matching.match_controls(spark.createDataFrame(people, "id long, ill boolean, area string"), "id", "ill", ["area"], range_rows=range_rows)
    groups = defaultdict(lambda: ([], []))
    for key, ill, area in sorted(people, key=lambda row: hashlib.md5(f"match:{row[0]}".encode()).hexdigest()):
        if ill is not None and area is not None:
            groups[area][ill].append(key)
    expected = [
        (cases[at % len(cases)], control, at // len(cases) + 1)
        for controls, cases in groups.values()
        if cases
        for at, control in enumerate(controls[: 4 * len(cases)])
    ]
    ok, why = same_bag([tuple(r) for r in found.collect()], expected)
    assert ok, why
