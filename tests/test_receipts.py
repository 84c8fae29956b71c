"""Receipts while payments, emails and rates keep arriving.  All rows are made up."""

from datetime import datetime, timedelta
from decimal import Decimal as D

from tutorflow.sources.tables import SCHEMAS
from tutorflow.streaming import receipts

T0 = datetime(2026, 1, 1)
DAY = timedelta(days=1)


def test_each_batch_sees_the_latest_tables_and_no_receipt_comes_twice(spark, scratch):
    root = f"{scratch}/receipts"

    def store(table, rows):
        spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(f"{root}/{table}")

    def learner(k, email):
        return k, T0, None, email, None, None, None, None, None, None, None

    def pay(k, ref, status, day, who=1):
        return k, who, None, D(10), " eur", status, None, ref, T0 + day * DAY, None

    def batch(rows):
        store("payments", rows)
        receipts.start_receipts(spark, f"{root}/payments", f"{root}/learners", f"{root}/fx_rates", f"{root}/out",
                                f"{root}/checkpoint").awaitTermination()

    store("learners", [learner(1, " Ann@x.org\n")])
    store("fx_rates", [("eur", T0 - DAY, 1.5, "central")])
    batch([pay(1, "a", "failed", 0), pay(2, "a", "succeeded", 1), pay(3, "a", "succeeded", 1), pay(4, "b", "pending", 1)])
    store("learners", [learner(2, " bob@x.org "), learner(3, " ")])
    store("fx_rates", [("EUR", T0 + 2 * DAY, 2.0, "central"), ("EUR", T0 + 2 * DAY, None, "market")])
    batch([pay(5, "a", "succeeded", 3), pay(6, "b", "refunded", 3, 2), pay(7, "c", "succeeded", 3, 3), pay(8, "d", "succeeded", 3, 9)])
    batch([pay(9, "b", "succeeded", 4, 2)])
    found = receipts.read_receipts(spark, f"{root}/out").collect()
    assert {(r.payment_id, r.provider_ref, r.email, r.status, r.amount_usd, r.currency) for r in found} == {
        (2, "a", "Ann@x.org", "succeeded", 15.0, "EUR"), (6, "b", "bob@x.org", "refunded", 20.0, "EUR"),
        (7, "c", None, "succeeded", 20.0, "EUR"), (8, "d", None, "succeeded", 20.0, "EUR")}
    assert len(found) == 4
