"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from riskframe.plans import cohort, population, reports, rules, streams, survey, survey_quality, workflows
from riskframe.plans.sql import reference_sql
from tests.conftest import data_root
from tests.helpers import duckdb_result, normalize_rows, same_bag

MODULES = [cohort, survey, rules, workflows, streams, reports, survey_quality, population]
ORDERED = {"survey_rule_sorted_predictions", "survey_preview"}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, name, folder):
    path = f"{data_root()}/{folder}"
    df = job(name)(spark, path)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_result(path, reference_sql()[name])
    assert df.columns == cols
    if name in ORDERED:
        assert normalize_rows(got) == normalize_rows(expected)
    else:
        ok, why = same_bag(got, expected)
        assert ok, why
