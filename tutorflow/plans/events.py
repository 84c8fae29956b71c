"""Click-stream jobs: the validated ingest, distinct counts, per-learner
pivots, maps and gaps, URL and props fields, daily actives, and the
range and interval joins with lessons and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorflow.functions import json_props as jp
from tutorflow.functions.common import utc_date
from tutorflow.operators.dedup import first_event_copies
from tutorflow.operators.joins import binned_range_join
from tutorflow.operators.windows import neighbours
from tutorflow.plans.attendance import REGISTER_SQL, register_lines
from tutorflow.session import run_folder
from tutorflow.sources.tables import SCHEMAS, read_table

EVENT_NAMES = ("page_view", "lesson_open", "video_play", "video_pause", "code_run", "submit",
               "quiz_answer", "login", "logout", "purchase_click", "error")

CLEAN_COLUMNS = ["event_id", "event_ts", "received_ts", "event_date", "learner_id", "session_key",
                 "event_name", "page_url", "device", "app_version", "props"]
CLEAN_SCHEMA = SCHEMAS["app_events"] + ", event_date DATE"

# One row per event id, earliest received copy, as DuckDB SQL.
FIRST_COPIES_SQL = """first_copies AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY received_ts, event_ts, learner_id NULLS FIRST, session_key, event_name,
                     page_url NULLS FIRST, device NULLS FIRST, app_version NULLS FIRST,
                     props NULLS FIRST) AS rn
        FROM app_events)
    WHERE rn = 1)"""

# --- ingest -------------------------------------------------------------------

MAX_CLOCK_AHEAD_US = 3_600_000_000


def rejection_reason(props: str = "props", event_ts: str = "event_ts",
                     received_ts: str = "received_ts"):
    """Why a raw event is quarantined, or null when it is accepted."""
    bad_props = F.col(props).isNotNull() & ~jp.is_json_object_text(props)
    ahead = (F.unix_micros(F.col(event_ts)) - F.unix_micros(F.col(received_ts))) > MAX_CLOCK_AHEAD_US
    return (F.when(bad_props, F.lit("props_not_json_object"))
            .when(ahead, F.lit("event_ts_after_received_ts")))


def with_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reject_reason", rejection_reason())


def by_verdict(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events ``with_reason`` into (accepted, quarantined-with-reason)."""
    return (tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason"),
            tagged.filter(F.col("reject_reason").isNotNull()))


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw events into (accepted, quarantined-with-reason)."""
    return by_verdict(with_reason(raw))


def clean_events(accepted: DataFrame) -> DataFrame:
    return first_event_copies(accepted).withColumn("event_date", utc_date("event_ts")).select(*CLEAN_COLUMNS)


def ingest(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate, quarantine, de-duplicate and write the clean table by event_date.

    Writes replace what they cover (dynamic partition overwrite), so a
    rerun on the same input gives the same table.  Returns a scan of the
    clean table."""
    accepted, rejected = validate(raw)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    # REBALANCE lets AQE size write tasks per date: a hot date is split,
    # quiet dates are merged, so files stay few and large.
    (clean_events(accepted).hint("rebalance", "event_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(clean_path))
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path).select(*CLEAN_COLUMNS)


INGEST_APP_EVENTS_SQL = """
WITH app_events AS (
    SELECT * FROM app_events
    WHERE (props IS NULL OR coalesce(try(json_type(props)) = 'OBJECT', false))
      AND epoch_us(event_ts) - epoch_us(received_ts) <= 3600000000),
""" + FIRST_COPIES_SQL + """
SELECT event_id, event_ts, received_ts, CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
       learner_id, session_key, event_name, page_url, device, app_version, props
FROM first_copies
"""


def ingest_app_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch ingest of the click stream into a clean table partitioned by event date."""
    folder = run_folder(spark, "ingest_app_events")
    return ingest(spark, read_table(spark, base_dir, "app_events"), f"{folder}/clean",
                  f"{folder}/quarantine")


def first_copies(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Earliest-received copy per event id, carrying only ``columns``.

    Copies of an event share its payload, so choosing among the needed
    columns keeps the shuffle narrow without changing the answer."""
    events = read_table(spark, base_dir, "app_events")
    if columns is None:
        return first_event_copies(events)
    keep = list(dict.fromkeys(["event_id", "received_ts", *columns]))
    return first_event_copies(events.select(*keep)).select(*columns)


# --- counts, pivots and maps -----------------------------------------------------

DISTINCT_COUNTS_PER_EVENT_NAME_SQL = """
SELECT event_name, count(DISTINCT event_id) AS n_events, count(DISTINCT learner_id) AS n_learners,
       count(DISTINCT session_key) AS n_sessions
FROM app_events GROUP BY event_name
"""


def distinct_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("event_name").agg(
        F.count_distinct("event_id").alias("n_events"),
        F.count_distinct("learner_id").alias("n_learners"),
        F.count_distinct("session_key").alias("n_sessions"))


def distinct_counts_per_event_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events, learners and sessions per event name."""
    return distinct_counts(read_table(spark, base_dir, "app_events",
                                      ["event_name", "event_id", "learner_id", "session_key"]))


EVENTS_PER_LEARNER_PIVOT_SQL = f"""
WITH {FIRST_COPIES_SQL}
SELECT learner_id,
       {", ".join(f"count(*) FILTER (WHERE event_name = '{n}') AS n_{n}" for n in EVENT_NAMES)}
FROM first_copies WHERE learner_id IS NOT NULL
GROUP BY learner_id
"""


def per_learner_pivot(events: DataFrame) -> DataFrame:
    """Long to wide with the eleven known names given explicitly, so the
    pivot needs no extra pass to discover its columns."""
    p = (events.filter(F.col("learner_id").isNotNull())
         .groupBy("learner_id").pivot("event_name", list(EVENT_NAMES)).count())
    return p.select("learner_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(f"n_{n}")
                                    for n in EVENT_NAMES])


def events_per_learner_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per learner, one event count column per known event name."""
    return per_learner_pivot(first_copies(spark, base_dir, ["event_id", "learner_id", "event_name"]))


LEARNER_EVENT_MAP_SQL = f"""
WITH {FIRST_COPIES_SQL},
c AS (SELECT learner_id, event_name, count(*) AS n FROM first_copies
      WHERE learner_id IS NOT NULL GROUP BY 1, 2)
SELECT learner_id, map_from_entries(list((event_name, n))) AS event_counts,
       CAST(count(*) AS INTEGER) AS n_kinds,
       first(event_name ORDER BY n DESC, event_name ASC) AS top_event,
       max(n) AS top_count
FROM c GROUP BY learner_id
"""


def event_maps(events: DataFrame) -> DataFrame:
    """Map from event name to count per learner.  Counts are aggregated
    first, so each learner's list holds one entry per distinct name."""
    c = (events.filter(F.col("learner_id").isNotNull())
         .groupBy("learner_id", "event_name").agg(F.count(F.lit(1)).alias("n")))
    g = c.groupBy("learner_id").agg(
        F.map_from_entries(F.collect_list(F.struct("event_name", "n"))).alias("event_counts"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("event_name").alias("name"))).alias("_top"))
    return g.select("learner_id", "event_counts", F.size("event_counts").cast("int").alias("n_kinds"),
                    F.col("_top.name").alias("top_event"), (-F.col("_top.neg")).alias("top_count"))


def learner_event_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per learner: event-name counts as a map, its size and the top entry."""
    return event_maps(first_copies(spark, base_dir, ["event_id", "learner_id", "event_name"]))


# --- neighbours in time ------------------------------------------------------------

EVENT_GAP_PER_LEARNER_SQL = f"""
WITH {FIRST_COPIES_SQL}
SELECT event_id, learner_id, event_ts,
       lag(event_id) OVER w AS prev_event_id, lead(event_id) OVER w AS next_event_id,
       (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w)) // 1000000 AS gap_seconds,
       lag(event_id) OVER w IS NULL AS is_first
FROM first_copies WHERE learner_id IS NOT NULL
WINDOW w AS (PARTITION BY learner_id ORDER BY event_ts, event_id)
"""


def event_gaps(events: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Previous/next event per learner and the gap in whole seconds.

    Uses the bucketed neighbour window, so a learner who sends a large
    share of all events is spread over many tasks."""
    e = events.filter(F.col("learner_id").isNotNull()).select("event_id", "learner_id", "event_ts")
    n = neighbours(e, "learner_id", "event_ts", "event_id", ["event_id"], bucket_seconds)
    gap = F.floor((F.unix_micros("event_ts") - F.unix_micros("prev_event_ts")) / F.lit(1_000_000))
    return n.select("event_id", "learner_id", "event_ts", "prev_event_id", "next_event_id",
                    gap.cast("bigint").alias("gap_seconds"),
                    F.col("prev_event_id").isNull().alias("is_first"))


def event_gap_per_learner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous and next event of the same learner and the gap to the previous one."""
    return event_gaps(first_copies(spark, base_dir, ["event_id", "learner_id", "event_ts"]))


# --- URL and props fields ------------------------------------------------------------

PAGE_URL_PARTS_SQL = f"""
WITH {FIRST_COPIES_SQL},
u AS (SELECT event_id, page_url,
             CASE WHEN strpos(page_url, '://') > 0
                  THEN regexp_extract(page_url, '://([^/?]*)', 1) END AS host_raw,
             CASE WHEN strpos(page_url, '://') > 0
                  THEN regexp_extract(page_url, '://[^/?]*([^?]*)', 1) END AS path
      FROM first_copies WHERE page_url IS NOT NULL)
SELECT event_id, lower(host_raw) AS host, path,
       TRY_CAST(nullif(regexp_extract(path, '/courses/([0-9]+)', 1), '') AS INTEGER) AS course_id,
       TRY_CAST(nullif(regexp_extract(path, '/lessons/([0-9]+)', 1), '') AS INTEGER) AS lesson_no,
       CASE WHEN regexp_matches(page_url, '[?&]utm_source=')
            THEN regexp_extract(page_url, '[?&]utm_source=([^&#]*)', 1) END AS utm_source,
       CAST(length(page_url) AS INTEGER) AS url_len
FROM u
"""


def url_parts(events: DataFrame) -> DataFrame:
    url = F.col("page_url")
    has_scheme = F.instr(url, "://") > 0
    path = F.when(has_scheme, F.regexp_extract(url, r"://[^/?]*([^?]*)", 1))

    def number_after(prefix: str):
        return F.nullif(F.regexp_extract(path, prefix + r"([0-9]+)", 1), F.lit("")).try_cast("int")

    return events.filter(url.isNotNull()).select(
        "event_id",
        F.when(has_scheme, F.lower(F.regexp_extract(url, r"://([^/?]*)", 1))).alias("host"),
        path.alias("path"),
        number_after("/courses/").alias("course_id"),
        number_after("/lessons/").alias("lesson_no"),
        F.when(url.rlike(r"[?&]utm_source="), F.regexp_extract(url, r"[?&]utm_source=([^&#]*)", 1))
        .alias("utm_source"),
        F.length(url).cast("int").alias("url_len"))


def page_url_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, course and lesson numbers and campaign source of each event's page."""
    return url_parts(first_copies(spark, base_dir, ["event_id", "page_url"]))


EVENT_PROPS_FIELDS_SQL = f"""
WITH {FIRST_COPIES_SQL},
p AS (SELECT event_id, event_name, props,
             props IS NOT NULL AND coalesce(try(json_type(props)) = 'OBJECT', false) AS props_ok
      FROM first_copies)
SELECT event_id, event_name, props_ok,
       CASE WHEN props_ok AND json_type(props, '$.course') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(props, '$.course') AS INTEGER) END AS course,
       CASE WHEN props_ok AND json_type(props, '$.lesson') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(props, '$.lesson') AS INTEGER) END AS lesson,
       CASE WHEN props_ok AND json_type(props, '$.ms') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(props, '$.ms') AS BIGINT) END AS ms,
       CASE WHEN props_ok AND json_type(props, '$.ok') = 'BOOLEAN'
            THEN CAST(json_extract(props, '$.ok') AS BOOLEAN) END AS ok,
       CASE WHEN props_ok AND json_type(props, '$.price') = 'VARCHAR'
            THEN TRY_CAST(json_extract_string(props, '$.price') AS DECIMAL(10,2)) END AS price,
       CASE WHEN props_ok AND json_type(props, '$.code') = 'VARCHAR'
            THEN json_extract_string(props, '$.code') END AS error_code
FROM p
"""


def props_fields(events: DataFrame) -> DataFrame:
    """Fields are read from one parse; only text that it refuses is looked at again."""
    fields = F.col("fields")
    return events.withColumn("fields", jp.json_object("props")).select(
        "event_id", "event_name",
        F.when(fields.isNotNull(), True).otherwise(jp.is_json_object_text("props")).alias("props_ok"),
        jp.int_field(fields, "course").alias("course"), jp.int_field(fields, "lesson").alias("lesson"),
        jp.int_field(fields, "ms", "bigint").alias("ms"), jp.bool_field(fields, "ok").alias("ok"),
        jp.string_field(fields, "price").try_cast("decimal(10,2)").alias("price"),
        jp.string_field(fields, "code").alias("error_code"))


def event_props_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields of each event's props JSON, null where absent or mistyped."""
    return props_fields(first_copies(spark, base_dir, ["event_id", "event_name", "props"]))


# --- approximate daily actives ----------------------------------------------------------

APPROX_DAILY_ACTIVE_LEARNERS_RSD = 0.01


def daily_actives(events: DataFrame, rsd: float = APPROX_DAILY_ACTIVE_LEARNERS_RSD) -> DataFrame:
    """HyperLogLog++ distinct learners per UTC day (relative error ``rsd``)
    and the exact number of rows.  Each task sends one sketch per day."""
    e = events.filter(F.col("learner_id").isNotNull())
    return e.groupBy(utc_date("event_ts").alias("day")).agg(
        F.approx_count_distinct("learner_id", rsd).alias("approx_learners"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_daily_active_learners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct active learners and exact row counts per UTC day."""
    return daily_actives(read_table(spark, base_dir, "app_events", ["learner_id", "event_ts"]))


# --- joins with lessons and payments -------------------------------------------------------

EVENTS_DURING_LESSONS_SQL = f"""
WITH {FIRST_COPIES_SQL},
{REGISTER_SQL},
lines AS (SELECT cohort_id, lesson_no, learner_id, joined_ts,
                 joined_ts + to_minutes(CAST(minutes_online AS BIGINT)) AS left_ts
          FROM register WHERE joined_ts IS NOT NULL AND minutes_online > 0),
m AS (SELECT l.cohort_id, l.lesson_no, l.learner_id, count(*) AS n,
             count(*) FILTER (WHERE e.event_name = 'code_run') AS n_code
      FROM lines l JOIN first_copies e
        ON e.learner_id = l.learner_id AND e.event_ts >= l.joined_ts AND e.event_ts < l.left_ts
      GROUP BY 1, 2, 3)
SELECT l.cohort_id, l.lesson_no, l.learner_id, coalesce(m.n, 0) AS n_events,
       coalesce(m.n_code, 0) AS n_code_runs
FROM lines l LEFT JOIN m USING (cohort_id, lesson_no, learner_id)
"""


def events_in_lessons(attendance: DataFrame, events: DataFrame, bin_seconds: int = 3_600) -> DataFrame:
    """Per online register line, the learner's events while online.

    A range join on (learner, hour bin): each line is exploded over the
    hours it spans, each event has one hour, so pairs are made once and
    a busy learner is spread over the hours of their activity."""
    key = ["cohort_id", "lesson_no", "learner_id"]
    lines = (register_lines(attendance)
             .filter(F.col("joined_ts").isNotNull() & (F.col("minutes_online") > 0))
             .select(*key, "joined_ts",
                     F.timestamp_micros(F.unix_micros("joined_ts")
                                        + F.col("minutes_online").cast("bigint") * 60_000_000)
                     .alias("left_ts")))
    ev = (events.filter(F.col("learner_id").isNotNull())
          .select(F.col("learner_id").alias("e_learner"), "event_ts", "event_name"))
    pairs = binned_range_join(ev, lines, "e_learner", "event_ts", "learner_id", "joined_ts", "left_ts",
                              bin_seconds, how="left")
    return pairs.groupBy(*key).agg(
        F.count("event_ts").alias("n_events"),
        F.count(F.when(F.col("event_name") == "code_run", 1)).alias("n_code_runs"))


def events_during_lessons(spark: SparkSession, base_dir: str) -> DataFrame:
    """App events a learner sent while online in a lesson, per register line."""
    return events_in_lessons(read_table(spark, base_dir, "attendance"),
                             first_copies(spark, base_dir, ["event_id", "learner_id", "event_ts", "event_name"]))


EVENTS_BEFORE_PAYMENT_SQL = f"""
WITH {FIRST_COPIES_SQL},
p AS (SELECT payment_id, learner_id, paid_ts FROM payments WHERE status = 'succeeded'),
m AS (SELECT p.payment_id, count(*) AS n, bool_or(e.event_name = 'purchase_click') AS click,
             max(e.event_ts) AS last_ts
      FROM p JOIN first_copies e
        ON e.learner_id = p.learner_id AND e.event_ts >= p.paid_ts - INTERVAL 1 HOUR
       AND e.event_ts <= p.paid_ts
      GROUP BY 1)
SELECT p.payment_id, p.learner_id, coalesce(m.n, 0) AS n_events,
       coalesce(m.click, false) AS had_purchase_click, m.last_ts AS last_event_ts
FROM p LEFT JOIN m USING (payment_id)
"""


def events_before(payments: DataFrame, events: DataFrame, window_seconds: int = 3_600) -> DataFrame:
    """Per succeeded payment, the learner's events in [paid_ts - 1h, paid_ts]."""
    p = (payments.filter(F.col("status") == "succeeded").select("payment_id", "learner_id", "paid_ts")
         .withColumn("from_ts", F.timestamp_micros(F.unix_micros("paid_ts") - window_seconds * 1_000_000)))
    ev = (events.filter(F.col("learner_id").isNotNull())
          .select(F.col("learner_id").alias("e_learner"), "event_ts", "event_name"))
    pairs = binned_range_join(ev, p, "e_learner", "event_ts", "learner_id", "from_ts", "paid_ts",
                              window_seconds, end_inclusive=True, how="left")
    return pairs.groupBy("payment_id", "learner_id").agg(
        F.count("event_ts").alias("n_events"),
        F.coalesce(F.max(F.col("event_name") == "purchase_click"), F.lit(False)).alias("had_purchase_click"),
        F.max("event_ts").alias("last_event_ts"))


def events_before_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """A learner's app events in the hour before each succeeded payment."""
    return events_before(read_table(spark, base_dir, "payments", ["payment_id", "learner_id", "paid_ts", "status"]),
                         first_copies(spark, base_dir, ["event_id", "learner_id", "event_ts", "event_name"]))
