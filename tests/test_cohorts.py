import itertools

import pytest

from tests.oracle import assert_same, normalized
from tutorflow.plans import cohorts as co

CASES = [
    (co.cohort_course_teacher, co.COHORT_COURSE_TEACHER_SQL),
    (co.cohorts_without_attendance, co.COHORTS_WITHOUT_ATTENDANCE_SQL),
    (co.teacher_schedule_clashes, co.TEACHER_SCHEDULE_CLASHES_SQL),
    (co.cohort_dates_long, co.COHORT_DATES_LONG_SQL),
    (co.cohort_lesson_calendar, co.COHORT_LESSON_CALENDAR_SQL),
    (co.course_prerequisite_depth, co.COURSE_PREREQUISITE_DEPTH_SQL),
]


# No cohort in the shipped tables lacks attendance or clashes with another,
# so those two are also checked on small rows built below.
MAYBE_EMPTY = {co.cohorts_without_attendance, co.teacher_schedule_clashes}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, allow_empty=job in MAYBE_EMPTY)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    d = f"{data_root}/odd"
    assert_same(job(spark, d), d, sql, allow_empty=job in MAYBE_EMPTY)


def test_cohorts_without_attendance_on_built_rows(spark):
    import datetime as dt
    cohorts = spark.createDataFrame(
        [(1, 10, dt.date(2025, 1, 6)), (2, 10, dt.date(2025, 2, 3)), (3, 11, dt.date(2026, 8, 3)),
         (4, 12, dt.date(2026, 6, 30))], "cohort_id long, course_id int, starts_on date")
    att = spark.createDataFrame([(1,), (1,), (5,)], "cohort_id long")
    got = sorted(r.cohort_id for r in co.started_without_attendance(cohorts, att).collect())
    assert got == [2, 4]


def test_overlap_pairs_against_all_pairs(spark):
    import datetime as dt
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(120):
        start = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randrange(400))
        end = None if rnd.random() < 0.2 else start + dt.timedelta(days=rnd.randrange(-5, 200))
        rows.append((i, rnd.randrange(3), 1, "10:00", start, end, 1))
    df = spark.createDataFrame(rows, "cohort_id long, teacher_id int, weekday int, start_time string, "
                                     "starts_on date, ends_on date, course_id int")
    got = normalized(co.schedule_clashes(df).collect())
    want = []
    for a, b in itertools.combinations(rows, 2):
        if a[1] != b[1]:
            continue
        big = dt.date(9999, 12, 31)
        lo, hi = max(a[4], b[4]), min(a[5] or big, b[5] or big)
        if lo <= hi:
            x, y = sorted([a, b])
            to = None if a[5] is None and b[5] is None else hi
            want.append((x[0], y[0], a[1], lo, to))
    assert got == normalized(want)
