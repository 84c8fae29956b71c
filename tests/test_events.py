import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tutorflow.plans import attendance as at
from tutorflow.plans import events as ev
from tutorflow.sources.tables import read_table

CASES = [
    (ev.ingest_app_events, ev.INGEST_APP_EVENTS_SQL),
    (ev.distinct_counts_per_event_name, ev.DISTINCT_COUNTS_PER_EVENT_NAME_SQL),
    (ev.events_per_learner_pivot, ev.EVENTS_PER_LEARNER_PIVOT_SQL),
    (ev.learner_event_map, ev.LEARNER_EVENT_MAP_SQL),
    (ev.event_gap_per_learner, ev.EVENT_GAP_PER_LEARNER_SQL),
    (ev.page_url_parts, ev.PAGE_URL_PARTS_SQL),
    (ev.event_props_fields, ev.EVENT_PROPS_FIELDS_SQL),
    (ev.events_during_lessons, ev.EVENTS_DURING_LESSONS_SQL),
    (ev.events_before_payment, ev.EVENTS_BEFORE_PAYMENT_SQL),
    (at.attendance_register_current, at.ATTENDANCE_REGISTER_CURRENT_SQL),
    (at.attendance_rate_per_lesson, at.ATTENDANCE_RATE_PER_LESSON_SQL),
    (at.teacher_monthly_lessons, at.TEACHER_MONTHLY_LESSONS_SQL),
    (at.teacher_load_by_week, at.TEACHER_LOAD_BY_WEEK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
def test_daily_actives_within_error(spark, data_root, base):
    d = f"{data_root}/{base}"
    got = {r.day: r for r in ev.approx_daily_active_learners(spark, d).collect()}
    exact = dict((r[0], (r[1], r[2])) for r in duck(d).execute(
        "SELECT CAST(timezone('UTC', event_ts) AS DATE), count(DISTINCT learner_id), count(*) "
        "FROM app_events WHERE learner_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, (n, rows) in exact.items():
        assert got[day].n_rows == rows
        bound = 1 if n < 20 else 0.05 * n
        assert abs(got[day].approx_learners - n) <= bound


def test_ingest_rerun_replaces(spark, sf001, scratch):
    raw = read_table(spark, sf001, "app_events")
    first = ev.ingest(spark, raw, f"{scratch}/ing/clean", f"{scratch}/ing/q").count()
    again = ev.ingest(spark, raw, f"{scratch}/ing/clean", f"{scratch}/ing/q").count()
    assert first == again
    reasons = {r[0] for r in spark.read.parquet(f"{scratch}/ing/q").select("reject_reason").distinct().collect()}
    assert reasons == {"props_not_json_object", "event_ts_after_received_ts"}


def test_range_join_plan_has_no_nested_loop(spark, sf001):
    df = ev.events_during_lessons(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_gaps_on_odd_rows(spark, data_root):
    d = f"{data_root}/odd"
    assert_same(ev.event_gap_per_learner(spark, d), d, ev.EVENT_GAP_PER_LEARNER_SQL)


def test_neighbours_across_bucket_edges(spark):
    from tutorflow.operators.windows import neighbours
    rows = [(1, 1, 0), (2, 1, 3599), (3, 1, 3600), (4, 1, 90000), (5, 2, 10), (6, 1, 90000)]
    df = spark.createDataFrame(rows, "event_id long, learner_id long, s long").withColumn(
        "event_ts", F.timestamp_seconds("s"))
    got = {r.event_id: (r.prev_event_id, r.next_event_id)
           for r in neighbours(df, "learner_id", "event_ts", "event_id", ["event_id"], 3600).collect()}
    assert got == {1: (None, 2), 2: (1, 3), 3: (2, 4), 4: (3, 6), 6: (4, None), 5: (None, None)}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    d = f"{data_root}/odd"
    assert_same(job(spark, d), d, sql)
