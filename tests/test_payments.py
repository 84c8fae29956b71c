import pytest

from tests.oracle import assert_same
from tutorflow.plans import payments as pay

CASES = [
    (pay.payment_net_amount, pay.PAYMENT_NET_AMOUNT_SQL, False),
    (pay.payment_summary_by_status, pay.PAYMENT_SUMMARY_BY_STATUS_SQL, False),
    (pay.payments_above_learner_average, pay.PAYMENTS_ABOVE_LEARNER_AVERAGE_SQL, False),
    (pay.sorted_payments, pay.SORTED_PAYMENTS_SQL, True),
    (pay.top10_payments_usd, pay.TOP10_PAYMENTS_USD_SQL, True),
    (pay.payment_fx_asof, pay.PAYMENT_FX_ASOF_SQL, False),
    (pay.payments_usd_ledger, pay.PAYMENTS_USD_LEDGER_SQL, False),
    (pay.partitioned_payments_write, pay.PARTITIONED_PAYMENTS_WRITE_SQL, False),
    (pay.learners_paid_both_years, pay.LEARNERS_PAID_BOTH_YEARS_SQL, False),
    (pay.learners_paid_2025_not_2026, pay.LEARNERS_PAID_2025_NOT_2026_SQL, False),
    (pay.running_paid_per_learner, pay.RUNNING_PAID_PER_LEARNER_SQL, False),
    (pay.sql_parameterized_course_revenue, pay.SQL_PARAMETERIZED_COURSE_REVENUE_SQL, False),
]


ORDERED = {sql for _, sql, ordered in CASES if ordered}


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), sf001, sql, ordered=ordered)


def test_refunded_partition_is_pruned(spark, sf001):
    plan = pay.partitioned_payments_write(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(status" in plan and "refunded" in plan


def test_fx_calendar_is_broadcast_and_payments_not_shuffled(spark, sf001):
    plan = pay.payment_fx_asof(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan and "NestedLoop" not in plan


def test_top_k_is_planned_as_take_ordered(spark, sf001):
    df = pay.top10_payments_usd(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job,sql", [c[:2] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    d = f"{data_root}/odd"
    assert_same(job(spark, d), d, sql, ordered=sql in ORDERED)
