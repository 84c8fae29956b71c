"""Streams whose rows come very late, twice, or from a device with a fast clock.  All rows are made up."""

from datetime import datetime, timedelta
from decimal import Decimal as D

from tutorflow.sources.tables import SCHEMAS
from tutorflow.streaming import dedup, feeds, ingest, windows

T0 = datetime(2026, 1, 1, 10, 0)
DAY, MINUTE = timedelta(days=1), timedelta(minutes=1)


def event(event_id, event_ts, received_ts, learner_id=7):
    return event_id, event_ts, received_ts, learner_id, "s", "page_view", None, None, None, None


# The second event's clock is 20 days ahead; event 1 comes again 30 days later with
# another event time; event 4 comes 30 days late and links the sessions of 1 and 3.
EVENTS = [
    [event(1, T0, T0), event(2, T0 + 20 * DAY, T0 + MINUTE, 8)],
    [event(3, T0 + 40 * MINUTE, T0 + 41 * MINUTE), event(5, T0 + 5 * MINUTE, T0 + 50 * MINUTE, 9)],
    [event(1, T0 + 2 * DAY, T0 + 30 * DAY), event(4, T0 + 20 * MINUTE, T0 + 30 * DAY)],
]


def played(spark, folder, table, batches, start):
    """Land one file for each batch and run the stream after each, from its checkpoint."""
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        start(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return f"{folder}/out"


def test_windows_close_by_arrival_time(spark, scratch):
    out = played(spark, f"{scratch}/late-windows", "app_events", EVENTS, windows.start_hourly_counts)
    found = {(r.window_start, r.n_events) for r in windows.read_window_counts(spark, out).collect()}
    assert found == {(T0, 3), (T0 + 20 * DAY, 1)}


def test_ingest_keeps_one_row_across_dates(spark, scratch):
    start = lambda s, landing, out, ckpt: ingest.start_stream_ingest(s, landing, out, f"{out}-rejected", ckpt)
    out = played(spark, f"{scratch}/late-ingest", "app_events", EVENTS, start)
    found = sorted((r.event_id, r.event_ts) for r in ingest.read_clean(spark, out).collect())
    assert found == [(1, T0), (3, T0 + 40 * MINUTE), (4, T0 + 20 * MINUTE), (5, T0 + 5 * MINUTE)]


def landed_backwards(spark, folder):
    """Files of one micro-batch, the last arrivals in the first: copies of event 1 come after 0, 1, 2, 3 and 4.5 hours."""
    for hours in (4.5, 3, 2, 1, 0):
        late = T0 + timedelta(hours=hours)
        rows = [event(1, T0 + hours * MINUTE, late), event(10 + int(hours), T0, late)]
        spark.createDataFrame(rows, SCHEMAS["app_events"]).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
    return f"{folder}/landing", f"{folder}/out"


def test_dedup_takes_many_files_at_once_in_any_order(spark, scratch):
    landing, out = landed_backwards(spark, f"{scratch}/bulk-dedup")
    dedup.start_dedup(spark, landing, out, f"{out}-checkpoint", files_per_batch=None).awaitTermination()
    kept = dedup.read_kept(spark, out).collect()
    assert sorted(r.received_ts for r in kept if r.event_id == 1) == [T0, T0 + 180 * MINUTE]
    assert sorted(r.event_id for r in kept if r.event_id != 1) == [10, 11, 12, 13, 14]


def test_ingest_takes_many_files_at_once_in_any_order(spark, scratch):
    landing, out = landed_backwards(spark, f"{scratch}/bulk-ingest")
    ingest.start_stream_ingest(spark, landing, out, f"{out}-rejected", f"{out}-checkpoint",
                               files_per_batch=None).awaitTermination()
    found = sorted((r.event_id, r.received_ts) for r in ingest.read_clean(spark, out).collect())
    assert found == [(1, T0), *((10 + h, T0 + timedelta(hours=h)) for h in range(4)), (14, T0 + timedelta(hours=4.5))]


def test_revenue_takes_the_smallest_payment_of_a_reference(spark, scratch):
    pay = lambda k, ref, amount, ts: (k, 1, None, amount, "usd", "succeeded", None, ref, ts, None)
    batches = [[pay(5, "a", D("3.00"), T0)], [pay(6, "b", D("2.00"), T0 + 40 * DAY)],
               [pay(7, "a", D("3.00"), T0 + 41 * DAY), pay(4, "b", D("1.00"), T0 + 2 * DAY)]]
    out = played(spark, f"{scratch}/late-revenue", "payments", batches, feeds.start_revenue)
    assert [tuple(r) for r in feeds.read_revenue(spark, out).collect()] == [("USD", 2, D("4.00"), D("0.00"), D("4.00"))]
