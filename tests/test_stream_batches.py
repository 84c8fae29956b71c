"""Micro-batch writers of the streaming jobs, driven with batch DataFrames:
replaying a batch (as after a failure) must not change their output."""

from pyspark.sql import functions as F

from tests.oracle import normalized
from tutorflow.sources.tables import read_table
from tutorflow.streaming import dedup, ingest


def test_ingest_batch_replay_adds_nothing(spark, sf001, scratch):
    raw = read_table(spark, sf001, "app_events")
    cut = raw.approxQuantile("event_id", [0.5], 0.0)[0]
    first, second = raw.filter(F.col("event_id") <= cut), raw.filter(F.col("event_id") > cut)
    clean, quarantine = f"{scratch}/sb-ingest/clean", f"{scratch}/sb-ingest/q"
    ingest.ingest_batch(spark, first, 0, clean, quarantine)
    ingest.ingest_batch(spark, second, 1, clean, quarantine)
    once = normalized(ingest.read_clean(spark, clean).collect())
    ingest.ingest_batch(spark, second, 1, clean, quarantine)
    assert normalized(ingest.read_clean(spark, clean).collect()) == once
    ids = ingest.read_clean(spark, clean).select("event_id")
    assert ids.count() == ids.distinct().count()


def test_dedup_batch_replay_rewrites_same_output(spark, sf001, scratch):
    raw = read_table(spark, sf001, "app_events")
    us = F.unix_micros("received_ts")
    mid = raw.select(F.percentile_approx(us, 0.5)).first()[0]
    parts = [raw.filter(us <= mid), raw.filter(us > mid)]
    out, state = f"{scratch}/sb-dedup/kept", f"{scratch}/sb-dedup/open"
    for i, p in enumerate(parts):
        dedup.dedup_batch(spark, p, i, out, state, 7_200_000_000)
    once = normalized(spark.read.parquet(out).collect())
    dedup.dedup_batch(spark, parts[1], 1, out, state, 7_200_000_000)
    assert normalized(spark.read.parquet(out).collect()) == once
