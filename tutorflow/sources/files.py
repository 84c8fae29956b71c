"""Text-format round trips with declared schemas.

JSON Lines and CSV lose information easily: CSV writers trim spaces,
confuse null with the empty string and mangle quotes and line breaks,
and both formats print timestamps at second precision unless told
otherwise.  The options below make a write followed by a read with the
same schema return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ISO-8601 with microseconds and an explicit offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',          # quotes inside values are doubled (RFC 4180)
    "quoteAll": "true",
    "multiLine": "true",    # values may hold line breaks
    # Null is written as \N and the empty string as "", so the two stay
    # apart on the way back.  Texts that start with a backslash get another
    # one before it, so a text that is literally \N isn't taken for null.
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

JSON_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[F.when(F.col(f"`{name}`").startswith("\\"), change(F.col(f"`{name}`")))
                       .otherwise(F.col(f"`{name}`")).alias(name) if kind == "string" else F.col(f"`{name}`")
                       for name, kind in df.dtypes])


def write_csv(df: DataFrame, path: str) -> None:
    _each_text(df, lambda text: F.concat(F.lit("\\"), text)).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    opts = dict(CSV_OPTIONS, mode="FAILFAST")
    opts["emptyValue"] = ""
    opts.pop("quoteAll")
    return _each_text(spark.read.schema(schema).options(**opts).csv(path), lambda text: F.substring(text, 2, 1 << 30))


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(mode="FAILFAST", **JSON_OPTIONS).json(path)
