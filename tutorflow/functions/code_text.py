"""Measures of submitted code text.

``code_metrics`` is an Arrow-batched pandas UDF: Spark ships column
batches to Python workers, the function measures each text with one
compiled regular expression, and the results come back as a struct.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# SQL keywords counted in homework code (compared case-insensitively).
SQL_KEYWORDS = frozenset({"select", "from", "where", "join", "group", "order", "having", "with"})

# Tokens: maximal runs of Unicode letters, decimal digits and underscore.
TOKEN = regex.compile(r"[\p{L}\p{Nd}_]+")

CODE_METRICS_TYPE = T.StructType([
    T.StructField("n_chars", T.IntegerType()),
    T.StructField("n_lines", T.IntegerType()),
    T.StructField("n_tokens", T.IntegerType()),
    T.StructField("n_keywords", T.IntegerType()),
])


def measure(text: str | None) -> tuple[int | None, ...]:
    """(code points, lines, tokens, SQL keywords) of one text; nulls for null."""
    if text is None:
        return (None, None, None, None)
    unix = text.replace("\r\n", "\n")
    pieces = unix.split("\n")
    if pieces and pieces[-1] == "":
        pieces.pop()
    tokens = TOKEN.findall(text)
    keywords = sum(1 for t in tokens if t.lower() in SQL_KEYWORDS)
    return (len(text), len(pieces), len(tokens), keywords)


@F.pandas_udf(CODE_METRICS_TYPE)
def code_metrics(code: pd.Series) -> pd.DataFrame:
    rows = [measure(None if pd.isna(t) else t) for t in code]
    return pd.DataFrame(rows, columns=["n_chars", "n_lines", "n_tokens", "n_keywords"],
                        dtype="Int32")


def normalized_code(code: str | Column) -> Column:
    """Code compared for copies: CRLF as LF, lower-case, white-space runs
    as one space, trimmed."""
    c = F.col(code) if isinstance(code, str) else code
    unix = F.regexp_replace(c, "\r\n", "\n")
    return F.trim(F.regexp_replace(F.lower(unix), r"\s+", " "))


def code_lines(code: str | Column) -> Column:
    """Lines of a text: split on LF, one trailing CR removed per piece, a
    final empty piece after a trailing LF dropped; empty text has none."""
    c = F.col(code) if isinstance(code, str) else code
    pieces = F.split(c, "\n", -1)
    trimmed = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)) \
        .otherwise(pieces)
    return F.transform(trimmed, lambda p: F.regexp_replace(p, r"\r\z", ""))
