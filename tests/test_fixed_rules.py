"""Rules that the shipped tables hardly touch, on rows made up for each."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

from tutorflow.plans import cohorts, events
from tutorflow.sources.tables import SCHEMAS
from tutorflow.streaming import joins

T0 = datetime(2026, 1, 1)
MINUTE = timedelta(minutes=1)

OBJECTS = ['{"course":1}', '\t{"course":1}\r\n', '{"course":1,"course":2}', '{}', '{"x":{"a":1,"a":2}}', '{"ms":9999999999,"course":9999999999}',
           '{"course":"1","price":"4.50","ok":true,"code":7}']
OTHERS = ['{"a":1} {"b":2}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}]', '[{"a":1}]', '{"a":1', "{'a':1}", '{a:1}', '{"a":NaN}', '"{x"', "null", "1", "", None]


def test_props_are_exactly_one_json_object(spark):
    rows = spark.createDataFrame([(k, "x", p) for k, p in enumerate(OBJECTS + OTHERS)], "event_id bigint, event_name string, props string")
    found = {r.event_id: tuple(r)[2:] for r in events.props_fields(rows).collect()}
    assert [found[k][0] for k in range(len(found))] == [True] * len(OBJECTS) + [False] * len(OTHERS)
    assert [found[k][1] for k in range(3)] == [1, 1, 1]
    assert found[5][1:4] == (None, None, 9999999999) and found[6][1:] == (None, None, None, True, D("4.50"), None)


def test_course_without_lessons_has_no_calendar(spark):
    course = spark.createDataFrame([(1, 0), (2, 2)], "course_id int, n_lessons int")
    rows = [(k, k, None, "c", date(2026, 1, 5), None, 1, "10:00", "Europe/Berlin", 9, "live") for k in (1, 2)]
    found = cohorts.lesson_calendar(spark.createDataFrame(rows, SCHEMAS["cohorts"]), course).collect()
    assert sorted((r.cohort_id, r.lesson_no) for r in found) == [(2, 1), (2, 2)]


def test_smallest_payment_of_a_reference_decides_and_the_last_pairs_come_out(spark, scratch):
    root = f"{scratch}/click-pairs"

    def land(table, rows):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{root}/{table}")

    def click(k, ts, who=7):
        return k, ts, ts, who, "s", "purchase_click", None, None, None, None

    def pay(k, ref, status, ts, who=7):
        return k, who, None, D(5), "USD", status, None, ref, ts, None

    def run():
        joins.start_click_payment_join(spark, f"{root}/app_events", f"{root}/payments", f"{root}/out", f"{root}/checkpoint").awaitTermination()

    land("app_events", [click(1, T0), click(2, T0 + 90 * MINUTE)])
    land("payments", [pay(1, "a", "failed", T0 + MINUTE), pay(2, "a", "succeeded", T0 + 2 * MINUTE), pay(4, "b", "succeeded", T0 + 100 * MINUTE),
                      pay(3, "b", "succeeded", T0 + 100 * MINUTE)])
    run()
    late = T0 + timedelta(days=40)  # rows of other kinds also move time on
    land("app_events", [click(9, late, 8)])
    land("payments", [pay(9, "z", "failed", late, 9)])
    run()
    assert [tuple(r)[:2] for r in joins.read_pairs(spark, f"{root}/out").collect()] == [(2, 3)]
