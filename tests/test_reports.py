import datetime as dt

import pytest

from tests.oracle import assert_same, normalized
from tutorflow.plans import reports as rp
from tutorflow.sources.tables import read_table

CASES = [
    (rp.refund_rate_per_course, rp.REFUND_RATE_PER_COURSE_SQL),
    (rp.revenue_by_course_month_usd, rp.REVENUE_BY_COURSE_MONTH_USD_SQL),
    (rp.learner_lifetime_value_usd, rp.LEARNER_LIFETIME_VALUE_USD_SQL),
    (rp.course_funnel, rp.COURSE_FUNNEL_SQL),
    (rp.daily_kpi_report, rp.DAILY_KPI_REPORT_SQL),
    (rp.promo_code_performance, rp.PROMO_CODE_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    d = f"{data_root}/odd"
    assert_same(job(spark, d), d, sql)


def test_kpi_rerun_replaces_only_its_days(spark, sf001, scratch):
    tables = {n: read_table(spark, sf001, n, cols) for n, cols in rp.KPI_TABLES.items()}
    path = f"{scratch}/kpi"
    full = rp.write_daily_kpis(spark, rp.daily_kpis(tables), path)
    before = normalized(full.collect())
    part = rp.daily_kpis(tables, dt.date(2025, 3, 1), dt.date(2025, 3, 10))
    after = rp.write_daily_kpis(spark, part, path)
    assert normalized(after.collect()) == before
    assert after.count() == (rp.REPORT_END - rp.REPORT_START).days + 1
