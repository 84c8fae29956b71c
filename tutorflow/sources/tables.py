"""Declared schemas and the reader for the platform's Parquet tables.

Tables are read with a declared schema rather than the file footer, so
a job fails loudly when an upstream writer changes a column instead of
silently computing on a different type.  The column list given to
``read_table`` becomes the scan's ``ReadSchema``; filters applied to the
result are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark DDL of every table.  Timestamps in the platform tables are UTC
# instants (TIMESTAMP); the shared star schema stores wall-clock
# TIMESTAMP_NTZ values.
SCHEMAS: dict[str, str] = {
    # platform reference tables (fixed size)
    "courses": (
        "course_id INT, course_code STRING, title STRING, track STRING, level STRING, "
        "lang STRING, list_price_usd DECIMAL(10,2), n_lessons INT, prerequisite_id INT, "
        "launched_on DATE, retired_on DATE"
    ),
    "teachers": (
        "teacher_id INT, display_name STRING, email STRING, country_code STRING, "
        "hired_on DATE, hourly_rate_usd DOUBLE, tracks ARRAY<STRING>"
    ),
    "fx_rates": "currency STRING, rate_ts TIMESTAMP, usd_per_unit DOUBLE, source STRING",
    # platform tables that grow with the business
    "learners": (
        "learner_id BIGINT, created_ts TIMESTAMP, full_name STRING, email STRING, "
        "phone STRING, birth_year INT, country_code STRING, city STRING, "
        "referred_by BIGINT, parent_consent BOOLEAN, signup_source STRING"
    ),
    "cohorts": (
        "cohort_id BIGINT, course_id INT, teacher_id INT, cohort_name STRING, "
        "starts_on DATE, ends_on DATE, weekday INT, start_time STRING, timezone STRING, "
        "capacity INT, format STRING"
    ),
    "enrollment_log": (
        "change_id BIGINT, enrollment_id BIGINT, op STRING, learner_id BIGINT, "
        "cohort_id BIGINT, status STRING, price DECIMAL(14,2), currency STRING, "
        "promo_code STRING, changed_ts TIMESTAMP, ingested_ts TIMESTAMP"
    ),
    "attendance": (
        "cohort_id BIGINT, lesson_no INT, learner_id BIGINT, status STRING, "
        "joined_ts TIMESTAMP, minutes_online INT, device STRING, synced_ts TIMESTAMP"
    ),
    "submissions": (
        "submission_id BIGINT, learner_id BIGINT, cohort_id BIGINT, lesson_no INT, "
        "task_code STRING, submitted_ts TIMESTAMP, language STRING, code STRING, "
        "verdict STRING, score INT, runtime_ms INT, test_results ARRAY<BOOLEAN>, "
        "review STRUCT<reviewer_id: INT, grade: STRING, comment: STRING>"
    ),
    "payments": (
        "payment_id BIGINT, learner_id BIGINT, enrollment_id BIGINT, "
        "amount DECIMAL(14,2), currency STRING, status STRING, method STRING, "
        "provider_ref STRING, paid_ts TIMESTAMP, refund_of BIGINT"
    ),
    "app_events": (
        "event_id BIGINT, event_ts TIMESTAMP, received_ts TIMESTAMP, learner_id BIGINT, "
        "session_key STRING, event_name STRING, page_url STRING, device STRING, "
        "app_version STRING, props STRING"
    ),
    # shared star schema
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, "
        "c_mktsegment STRING"
    ),
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
        "p_retailprice DOUBLE"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
        "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
}

# Tables whose size is fixed by the business (a course catalogue, the
# teaching staff, a currency-rate calendar, the star schema's region and
# nation lists).  Only these are ever broadcast explicitly; every other
# join is left to Spark's size-checked planning and AQE.
FIXED_SIZE_TABLES = frozenset({"courses", "teachers", "fx_rates", "region", "nation"})


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` with its declared schema, keeping only ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df
