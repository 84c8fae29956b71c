"""Exact results: literal null markers, long chains, date ranges that reach the reader."""

import pytest

from tutorflow.operators.chains import downline
from tutorflow.plans.payments import learners_paid_both_years
from tutorflow.sources.files import read_csv, write_csv


def test_csv_keeps_texts_that_look_like_null(spark, scratch):
    rows = [(1, "\\N"), (2, None), (3, ""), (4, "\\\\N"), (5, "a\\b"), (6, "\\")]
    schema = "id int, code string"
    write_csv(spark.createDataFrame(rows, schema), f"{scratch}/null-marker")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/null-marker", schema).collect())) == rows


def test_a_chain_longer_than_allowed_is_an_error(spark):
    nodes = spark.createDataFrame([(k, k - 1 if k else None) for k in range(6)], "id int, parent int")
    with pytest.raises(RuntimeError, match="max_rounds"):
        downline(nodes, "id", "parent", max_rounds=2)


def test_year_bounds_reach_the_reader(spark, sf0001):
    plan = learners_paid_both_years(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(paid_ts" in plan[plan.index("PushedFilters"):]
