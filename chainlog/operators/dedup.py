"""Keeping one row per key.

``first_per_key`` is ``row_number() == 1`` over a key window.  Spark plans it
with a partial ``WindowGroupLimit`` before the shuffle, so each map task
forwards at most one row per key and a hot key costs no more to shuffle than a
cold one.  Remaining ties are broken by every other orderable column, which
makes the choice deterministic however the input is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from chainlog.functions.columns import normalize_name
from chainlog.sources.landed import key_columns

_RANK = "__rank"


class MissingKeyColumn(ValueError):
    """A batch lacks a column of its table's key; nothing of it may be stored."""


class NameCollision(ValueError):
    """Two landed columns normalise to the same name."""


def _orderable(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, MapType)]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], tie_break: bool = True) -> DataFrame:
    """One row per distinct ``keys`` value: the first by ``order``.

    With ``tie_break`` the remaining ties are broken by every other orderable
    column, which makes the choice deterministic even between rows that tie
    on ``order``; it also makes the sort read every column.  Without it the
    window references only the keys and ``order``, so Catalyst prunes the
    other columns down to the scan.
    """
    used = set(keys)
    rest = [F.col(c).asc_nulls_first() for c in _orderable(df) if c not in used] if tie_break else []
    window = Window.partitionBy(*keys).orderBy(*order, *rest)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its trimmed, lower-case form; refuse collisions."""
    names = [normalize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise NameCollision(f"columns collide after normalisation: {dupes}")
    return df.toDF(*names)


def require_key_columns(df: DataFrame, table_name: str) -> list[str]:
    keys = key_columns(table_name)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise MissingKeyColumn(f"{table_name}: batch has no key column {missing}")
    return keys


def null_key(keys: Sequence[str]) -> Column:
    """True when any key part is NULL."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def keyed_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Normalised landed rows whose key has no NULL part."""
    df = normalize_columns(df)
    keys = require_key_columns(df, table_name)
    return df.where(~null_key(keys))


def rejected_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Normalised landed rows with a NULL key part: the quarantine."""
    df = normalize_columns(df)
    keys = require_key_columns(df, table_name)
    return df.where(null_key(keys))


def first_landed(df: DataFrame, keys: Sequence[str], tie_break: bool = True) -> DataFrame:
    """Per key the earliest-fetched row, then the smallest log index."""
    order = [F.col("fetched_at").asc_nulls_first(), F.col("log_index").asc_nulls_first()]
    return first_per_key(df, keys, order, tie_break)


def stored_rows(landed: DataFrame, table_name: str) -> DataFrame:
    """What the store holds for a landed table taken as one batch.

    Names are trimmed and lower-cased, rows with a NULL key part are rejected,
    and per key the earliest-fetched row (then the smallest log index) is kept.
    Values and types are unchanged.  Rows of one key that also tie on
    ``fetched_at`` and ``log_index`` are repeats of one log, so no further
    tie-break is applied and reports read only the columns they use.
    """
    rows = keyed_rows(landed, table_name)
    return first_landed(rows, key_columns(table_name), tie_break=False)
