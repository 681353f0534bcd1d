"""Drift, odds ratios, thresholds, calibration and curation on rows made for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators import association, drift, metrics
from riskframe.plans import survey_quality, workflows
from riskframe.sources import read_survey_responses


@pytest.mark.parametrize("range_values", [1_000_000, 7])
def test_distances_equal_brute_force(spark, range_values):
    choose = random.Random(8)
    rows = [(p, choose.choice(["a", "b", "B", None][p % 2 :]), choose.choice([None, math.nan, *range(-9, 9 + 5 * p)])) for p in (1, 2, 3) for _ in range(60)]
    rows = [(p, t, None if x is None else float(x)) for p, t, x in rows] + [(4, None, None)]
    counts = drift.value_counts(spark.createDataFrame(rows, "p int, t string, x double"), F.col("p"), ["t", "x"])
    found = {(r.period, r.column_name): r for r in drift.distances(counts, range_values).collect()}
    assert len(found) == 8
    for (period, name), row in found.items():
        here, first = ([r[1 if name == "t" else 2] for r in rows if r[0] == p] for p in (period, 1))
        total = len(here)
        here, first = ([v for v in values if v is not None and v == v] for values in (here, first))
        assert row.n == len(here) and row.missing_share == pytest.approx(1 - len(here) / total)
        if not here:
            assert row.distance is None
            continue
        share = (lambda values, v: sum(x == v for x in values) / len(values)) if name == "t" else (lambda values, v: sum(x <= v for x in values) / len(values))
        gaps = [abs(share(here, v) - share(first, v)) for v in {*here, *first}]
        assert row.distance == pytest.approx(sum(gaps) / 2 if name == "t" else max(gaps))
        assert period > 1 or row.distance == 0
    assert drift.distances(counts.limit(0)).count() == 0


def test_odds_ratios_by_hand(spark):
    cells = {("m", True, True): 4, ("m", True, False): 6, ("m", False, True): 2, ("m", False, False): 8}
    cells |= {("f", True, True): 1, ("f", True, False): 3, ("f", False, True): 5, ("f", False, False): 11, (None, True, True): 9}
    rows = [key for key, n in cells.items() for _ in range(n)] + [("m", None, True), ("m", True, None)]
    df = spark.createDataFrame(rows, "sex string, smokes boolean, ill boolean")
    factors = {"smokes": F.col("smokes"), "never": F.lit(False), "unknown": F.lit(None).cast("boolean")}
    found = {r.factor: r for r in association.odds_ratios(df, factors, F.col("ill"), [F.col("sex")]).collect()}
    row = found["smokes"]
    assert (row.a, row.b, row.c, row.d) == (5, 9, 7, 19)
    assert row.crude_or == pytest.approx(5 * 19 / (9 * 7))
    r, s = 4 * 8 / 20 + 1 * 11 / 20, 6 * 2 / 20 + 3 * 5 / 20
    pr = 12 / 20 * 32 / 20 + 12 / 20 * 11 / 20
    ps_qr = 12 / 20 * 12 / 20 + 8 / 20 * 32 / 20 + 12 / 20 * 15 / 20 + 8 / 20 * 11 / 20
    qs = 8 / 20 * 12 / 20 + 8 / 20 * 15 / 20
    width = 1.96 * math.sqrt(pr / (2 * r * r) + ps_qr / (2 * r * s) + qs / (2 * s * s))
    assert (row.adjusted_or, row.ci_low, row.ci_high) == pytest.approx((r / s, r / s * math.exp(-width), r / s * math.exp(width)))
    assert found["never"].crude_or is found["never"].adjusted_or is found["never"].ci_low is None
    assert tuple(found["unknown"])[1:] == (0, 0, 0, 0, None, None, None, None)


def test_equal_answers_are_counted_before_factors_are_listed(spark):
    df = spark.createDataFrame([("m", True, True)] * 9 + [("m", False, False)], "sex string, smokes boolean, ill boolean")
    ratios = association.odds_ratios(df, {"smokes": F.col("smokes"), "other": ~F.col("smokes")}, F.col("ill"), [F.col("sex")])
    steps = ratios._jdf.queryExecution().optimizedPlan().toString()
    assert steps.rindex("Generate inline") < steps.rindex("Aggregate")
    assert {tuple(r)[:5] for r in ratios.collect()} == {("smokes", 9, 0, 0, 1), ("other", 0, 1, 9, 0)}


def test_thresholds_equal_direct_counts(spark):
    scores = [at / 100 for at in range(101)] + [0.29 + 1e-16, 0.57, 0.070000000000000007, 1e-300, 1 - 1e-16]
    rows = [(p, float(at % 3 == 0)) for at, p in enumerate(scores)] + [(None, 1.0), (0.5, None)]
    found = metrics.threshold_counts(spark.createDataFrame(rows, "p_positive double, label double")).collect()
    assert sorted(r.threshold_pct for r in found) == list(range(1, 100))
    for r in found:
        count = lambda label, above: sum((p > r.threshold_pct / 100) == above for p, y in rows if p is not None and y == label)
        assert (r.tn, r.fp, r.fn, r.tp) == (count(0, False), count(0, True), count(1, False), count(1, True))


def test_risk_of_copied_rows_is_undone(spark):
    # 30 of 100 rows are positive; with 2 copies of each, a model sees 60 of 130.
    df = spark.createDataFrame([(60 / 130,)], "p double")
    assert df.select(metrics.undo_rebalancing(F.col("p"), 1, 2)).first()[0] == pytest.approx(0.3)
    scored = spark.createDataFrame([(0.05, 0.0), (0.0999, 1.0), (1.0, 1.0)], "risk double, label double")
    assert sorted(map(tuple, metrics.calibration(scored, "risk").collect())) == [(0, 2, pytest.approx(0.07495), 0.5), (9, 1, 1.0, 1.0)]


def test_threshold_report_and_calibration(spark, sf01, scratch):
    report = {r.threshold_pct: r for r in workflows.survey_threshold_report(spark, sf01, f"{scratch}/t").collect()}
    for at in range(2, 100):
        assert report[at].tp <= report[at - 1].tp and report[at].fp <= report[at - 1].fp
    overall = next(r for r in workflows.mixed_workflow(spark, sf01, f"{scratch}/m").collect() if r.model == "logistic_regression")
    assert [getattr(report[50], c) for c in ("tn", "fp", "fn", "tp")] == [getattr(overall, c) for c in ("tn", "fp", "fn", "tp")]
    bands = workflows.survey_risk_calibration(spark, sf01, f"{scratch}/c").collect()
    assert sum(r.n for r in bands) == overall.tn + overall.fp + overall.fn + overall.tp
    assert all(abs(r.mean_risk - r.observed_share) <= 0.02 + 2 / math.sqrt(r.n) for r in bands)


def test_curated_and_quarantined_hold_each_response_once(spark, sf001, scratch):
    curated = survey_quality.survey_curated_responses(spark, sf001, scratch)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    raw = read_survey_responses(spark, sf001)
    ids = curated.select("response_id").union(quarantine.select("response_id")).collect()
    assert sorted(ids) == sorted(raw.select("response_id").distinct().collect())
    assert quarantine.where("size(missing_columns) = 0").isEmpty()
    counts = {r.stage: r.rows for r in spark.read.parquet(f"{scratch}/counts").collect()}
    assert counts["delivered"] == raw.count() == counts["repeated"] + counts["rejected"] + counts["kept"]
    twice = f"{scratch}/twice"
    raw.union(raw.limit(50)).write.parquet(f"{twice}/survey_responses.parquet")
    again = survey_quality.survey_curated_responses(spark, twice, f"{scratch}/again")
    assert again.exceptAll(curated).isEmpty() and curated.exceptAll(again).isEmpty()
