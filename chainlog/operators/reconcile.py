"""Reconciling the two versions of the opened-commitment event.

Version 2 renamed ``bid`` to ``bidAmt`` and added ``slashAmt``.  Both versions
are projected onto eight shared columns, stacked with a version tag, and per
(commitmentindex, txnhash) the current row is kept: the highest
``blocknumber`` (a NULL ranks above every number), then version 2, then the
row that sorts first by the remaining columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlog.operators.dedup import first_per_key

OPENED_COLUMNS = (
    "commitmentindex",
    "txnhash",
    "blocknumber",
    "bidder",
    "bid",
    "decaystarttimestamp",
    "decayendtimestamp",
    "dispatchtimestamp",
)
OPENED_KEY = ("commitmentindex", "txnhash")
OPENED_UNIQUE = ("commitmentindex", "blocknumber")


def align_version(stored: DataFrame, version: int) -> DataFrame:
    """Project one version's stored rows onto the eight shared columns, tagged by version."""
    if version == 2:
        stored = stored.withColumnsRenamed({"bidamt": "bid"})
    return stored.select(F.lit(version).cast("int").alias("version"), *OPENED_COLUMNS)


def union_versions(v1_stored: DataFrame, v2_stored: DataFrame) -> DataFrame:
    """Bag union of both versions on the shared columns; nothing is removed."""
    return align_version(v2_stored, 2).unionByName(align_version(v1_stored, 1))


def opened_rank() -> list[Column]:
    """The order in which a commitment's opened rows compete; the first one is current."""
    return [
        F.col("blocknumber").desc_nulls_first(),
        F.col("version").desc(),
        F.col("bidder").asc_nulls_first(),
        F.col("bid").asc_nulls_first(),
        F.col("decaystarttimestamp").asc_nulls_first(),
        F.col("decayendtimestamp").asc_nulls_first(),
        F.col("dispatchtimestamp").asc_nulls_first(),
    ]


def opened_commitments_all(v1_stored: DataFrame, v2_stored: DataFrame) -> DataFrame:
    """One current opened row per (commitmentindex, txnhash), across both versions."""
    stacked = union_versions(v1_stored, v2_stored)
    return first_per_key(stacked, OPENED_KEY, opened_rank()).select(*OPENED_COLUMNS)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, ignoring keys with a NULL part.

    This is the check a unique index makes; ``count`` is the number of rows.
    The aggregation combines map-side, so a hot key shuffles one row per task.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def _rank_struct() -> Column:
    """opened_rank() as one ascending struct, for min_by within a version."""
    bn = F.col("blocknumber")
    return F.struct(
        bn.isNotNull().alias("has_block"),
        (-bn).alias("neg_block"),
        F.col("bidder"),
        F.col("bid"),
        F.col("decaystarttimestamp"),
        F.col("decayendtimestamp"),
        F.col("dispatchtimestamp"),
    )


def version_overlap(v1_stored: DataFrame, v2_stored: DataFrame) -> DataFrame:
    """Commitments opened in both versions: blocks, bids and which version wins.

    One aggregation keyed on (commitmentindex, txnhash) picks each version's
    leading row with ``min_by``; the overall winner is version 1 only when its
    block ranks strictly higher, since a tie goes to version 2.
    """
    stacked = union_versions(v1_stored, v2_stored).withColumn("rank_key", _rank_struct())
    row = F.struct("blocknumber", "bid")

    def lead(version: int) -> Column:
        is_v = F.col("version") == version
        return F.min_by(F.when(is_v, row), F.when(is_v, F.col("rank_key")))

    per_key = (
        stacked.groupBy(*OPENED_KEY)
        .agg(lead(1).alias("v1"), lead(2).alias("v2"))
        .where(F.col("v1").isNotNull() & F.col("v2").isNotNull())
    )
    b1, b2 = F.col("v1.blocknumber"), F.col("v2.blocknumber")
    v1_wins = (b1.isNull() & b2.isNotNull()) | (b1.isNotNull() & b2.isNotNull() & (b1 > b2))
    return per_key.select(
        "commitmentindex",
        "txnhash",
        b1.alias("v1_blocknumber"),
        b2.alias("v2_blocknumber"),
        F.col("v1.bid").alias("v1_bid"),
        F.col("v2.bid").alias("v2_bid"),
        F.when(v1_wins, F.lit("v1")).otherwise(F.lit("v2")).alias("winner"),
        (~F.col("v1.bid").eqNullSafe(F.col("v2.bid"))).alias("bid_changed"),
    )
