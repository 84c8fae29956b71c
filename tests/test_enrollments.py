import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, normalized
from tutorflow.plans import enrollments as en
from tutorflow.sources.tables import read_table

CASES = [
    (en.merge_enrollment_log, en.MERGE_ENROLLMENT_LOG_SQL),
    (en.enrollment_status_history, en.ENROLLMENT_STATUS_HISTORY_SQL),
    (en.enrollment_rollup_track_status, en.ENROLLMENT_ROLLUP_TRACK_STATUS_SQL),
    (en.cohort_fill_rate, en.COHORT_FILL_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_merge_in_landing_batches_is_order_free_and_idempotent(spark, sf001, scratch):
    log = read_table(spark, sf001, "enrollment_log")
    want = normalized(en.current_enrollments(log).collect())
    cut1, cut2 = "2025-06-01", "2026-01-01"
    batches = [log.filter(F.col("ingested_ts") >= cut2),
               log.filter((F.col("ingested_ts") >= cut1) & (F.col("ingested_ts") < cut2)),
               log.filter(F.col("ingested_ts") < cut1)]
    target = f"{scratch}/merge-batches"
    got = en.merge_feed(spark, batches, target, n_buckets=8)
    assert normalized(got.collect()) == want
    # re-applying rows already merged changes nothing
    again = en.merge_feed(spark, [batches[1], log], target, n_buckets=8)
    assert normalized(again.collect()) == want
    with pytest.raises(ValueError, match="8 buckets"):
        en.merge_feed(spark, [log], target, n_buckets=16)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    d = f"{data_root}/odd"
    assert_same(job(spark, d), d, sql)
