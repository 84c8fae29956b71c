"""First-copy selection and de-duplication.

``pick_per_key`` keeps one row per key chosen by an ordering.  It is an
aggregation (``min_by`` over a struct), not a window: every map task
collapses its own copies before the shuffle, so a key with a huge group
of copies costs one row per map task on the wire instead of landing
whole in a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc(c: str | Column, nulls_last: bool = False) -> list[Column]:
    """Sort-key parts for an ascending column."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c] if nulls_last else [c]


def desc_number(c: str | Column, nulls_last: bool = True) -> list[Column]:
    """Sort-key parts for a descending numeric column."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), -c] if nulls_last else [c.isNotNull(), -c]


def desc_ts(c: str | Column) -> list[Column]:
    """Sort-key parts for a descending non-null timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return [-F.unix_micros(c)]


def rank_of(c: str | Column, values: Sequence[str]) -> Column:
    """Position of ``c`` in ``values`` (unknown values sort last)."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.lit(len(values))
    for i, v in reversed(list(enumerate(values))):
        expr = F.when(c == F.lit(v), F.lit(i)).otherwise(expr)
    return expr


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` key.

    ``order`` lists ascending sort-key parts (see ``asc``/``desc_*``).
    ``extra_aggs`` are further aggregates over the whole key group, such
    as counts, computed in the same pass.
    """
    payload = [c for c in df.columns if c not in keys]
    key = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    picked = F.min_by(F.struct(*payload), key).alias("_picked")
    out = df.groupBy(*keys).agg(picked, *extra_aggs)
    rest = [c for c in out.columns if c not in set(keys) | {"_picked"}]
    return out.select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in payload], *rest)


EVENT_COLUMNS = ["event_id", "event_ts", "received_ts", "learner_id", "session_key",
                 "event_name", "page_url", "device", "app_version", "props"]


def first_event_copies(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest received_ts.

    Copies received at the same instant are ordered by their payload so
    the choice is deterministic.
    """
    tiebreak = [c for c in events.columns if c not in ("event_id", "received_ts")]
    order = asc("received_ts") + [p for c in tiebreak for p in asc(c)]
    return pick_per_key(events, ["event_id"], order).select(*events.columns)
