"""Lazily composed views over a folder of landed tables.

``Landed`` builds, once per object, the DataFrames every report starts from:
the stored rows of each event table, the reconciled opened commitments, the
L1 transactions a first enrichment run would store, and the served view.
Nothing is computed until an action runs, so Catalyst sees each report's
whole plan and prunes columns down to the Parquet scans.

The ``*_SQL`` constants state the same results for DuckDB, with the landed
tables registered as views under their own names.  They are test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.operators.dedup import stored_rows
from chainlog.operators.enrich import new_l1_rows
from chainlog.operators.preconf import commitment_lifecycle, preconf_txs
from chainlog.operators.reconcile import opened_commitments_all, union_versions
from chainlog.sources.landed import EVENT_TABLES, read_landed


class Landed:
    """The landed tables under ``base`` and the views derived from them."""

    def __init__(self, spark: SparkSession, base: str, before=None):
        self.spark = spark
        self.base = base
        self.before = before
        self._memo: dict[str, DataFrame] = {}

    def _get(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def raw(self, name: str) -> DataFrame:
        """A landed table; with ``before``, event batches only hold rows fetched before it."""

        def build() -> DataFrame:
            df = read_landed(self.spark, self.base, name)
            if self.before is not None and name in EVENT_TABLES:
                df = df.where(F.col("fetched_at") < F.lit(self.before))
            return df

        return self._get(f"raw:{name}", build)

    def stored(self, name: str) -> DataFrame:
        return self._get(f"stored:{name}", lambda: stored_rows(self.raw(name), name))

    def union_versions(self) -> DataFrame:
        return union_versions(self.stored("openedcommitmentstored"), self.stored("openedcommitmentstoredv2"))

    def opened(self) -> DataFrame:
        return self._get(
            "opened",
            lambda: opened_commitments_all(self.stored("openedcommitmentstored"), self.stored("openedcommitmentstoredv2")),
        )

    def l1(self) -> DataFrame:
        """The stored L1 table after one enrichment run from empty storage."""
        return self._get("l1", lambda: new_l1_rows(self.opened(), self.raw("chain_txs"), None))

    def lifecycle(self) -> DataFrame:
        return commitment_lifecycle(self.stored("unopenedcommitmentstored"), self.opened(), self.stored("commitmentprocessed"))

    def preconf(self) -> DataFrame:
        return self._get(
            "preconf",
            lambda: preconf_txs(
                self.stored("unopenedcommitmentstored"), self.opened(), self.stored("commitmentprocessed"), self.l1()
            ),
        )


def _stored_cte(alias: str, table: str, key: str, before: str | None = None) -> str:
    source = table if before is None else f"(SELECT * FROM {table} WHERE fetched_at < TIMESTAMPTZ '{before}')"
    return (
        f"{alias} AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY block_number, {key} ORDER BY fetched_at, log_index) AS rn FROM {source} "
        f"WHERE block_number IS NOT NULL AND {key} IS NOT NULL) WHERE rn = 1)"
    )


STORED_UNOPENED_SQL = _stored_cte("s_unopened", "unopenedcommitmentstored", "hash")
STORED_OPENED_V1_SQL = _stored_cte("s_opened_v1", "openedcommitmentstored", "hash")
STORED_OPENED_V2_SQL = _stored_cte("s_opened_v2", "openedcommitmentstoredv2", "hash")
STORED_PROCESSED_SQL = _stored_cte("s_processed", "commitmentprocessed", "hash")
STORED_STAKED_SQL = _stored_cte("s_staked", "staked", "valBLSPubKey")
STORED_STAKED_OLD_SQL = _stored_cte("s_staked_old", "staked_old", "valBLSPubKey")


def union_versions_ctes(x: str = "", before: str | None = None) -> str:
    """CTEs ending in ``o_union{x}``: both versions' stored rows on the shared columns."""
    return f"""{_stored_cte(f"s_opened_v1{x}", "openedcommitmentstored", "hash", before)},
{_stored_cte(f"s_opened_v2{x}", "openedcommitmentstoredv2", "hash", before)},
o_union{x} AS (
  SELECT 2 AS version, commitmentIndex AS commitmentindex, txnHash AS txnhash, blockNumber AS blocknumber,
         bidder, bidAmt AS bid, decayStartTimeStamp AS decaystarttimestamp,
         decayEndTimeStamp AS decayendtimestamp, dispatchTimestamp AS dispatchtimestamp
  FROM s_opened_v2{x}
  UNION ALL
  SELECT 1, commitmentIndex, txnHash, blockNumber, bidder, bid, decayStartTimeStamp, decayEndTimeStamp,
         dispatchTimestamp
  FROM s_opened_v1{x})"""


def opened_all_ctes(x: str = "", before: str | None = None) -> str:
    """CTEs ending in ``o_all{x}``: one current opened row per commitment and transaction."""
    return f"""{union_versions_ctes(x, before)},
o_all{x} AS (
  SELECT commitmentindex, txnhash, blocknumber, bidder, bid, decaystarttimestamp, decayendtimestamp,
         dispatchtimestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY commitmentindex, txnhash ORDER BY
          blocknumber DESC NULLS FIRST, version DESC, bidder ASC NULLS FIRST, bid ASC NULLS FIRST,
          decaystarttimestamp ASC NULLS FIRST, decayendtimestamp ASC NULLS FIRST,
          dispatchtimestamp ASC NULLS FIRST) AS rn
        FROM o_union{x})
  WHERE rn = 1)"""


def l1_ctes(x: str = "", before: str | None = None) -> str:
    """CTEs ending in ``l1{x}``: the L1 rows a lookup from empty storage stores."""
    return f"""{opened_all_ctes(x, before)},
l1{x} AS (
  SELECT DISTINCT hash, block_number, transaction_index, "from", "to", value, gas_price, status, "timestamp",
         extra_data
  FROM chain_txs
  WHERE chain = 'l1'
    AND hash IN (SELECT CASE WHEN starts_with(txnhash, '0x') THEN txnhash ELSE '0x' || txnhash END
                 FROM o_all{x} WHERE blocknumber > 0))"""


def preconf_ctes(x: str = "", before: str | None = None) -> str:
    """CTEs ending in ``preconf{x}``: the served view over the landed rows (fetched before ``before``)."""
    return f"""{l1_ctes(x, before)},
{_stored_cte(f"s_unopened{x}", "unopenedcommitmentstored", "hash", before)},
{_stored_cte(f"s_processed{x}", "commitmentprocessed", "hash", before)},
pj{x} AS (
  SELECT u.commitmentIndex AS commitmentindex, u.committer, u.commitmentDigest AS commitmentdigest,
         '0x' || o.txnhash AS txnhash, p.isSlash AS isslash, o.blocknumber AS inc_block_number, l.hash,
         l."timestamp", l.extra_data AS builder_graffiti, o.bidder, o.bid, o.decaystarttimestamp,
         o.decayendtimestamp, o.dispatchtimestamp,
         CAST(o.bid AS DOUBLE) / 1e18 AS bid_eth,
         make_timestamp(l."timestamp" * 1000) AS date,
         coalesce(greatest(CASE WHEN o.decayendtimestamp - o.dispatchtimestamp = 0 THEN NULL
                                ELSE CAST(o.decayendtimestamp - o.decaystarttimestamp AS DOUBLE)
                                     / CAST(o.decayendtimestamp - o.dispatchtimestamp AS DOUBLE) END,
                           0.0), 0.0) + 0.0 AS decay_multiplier
  FROM s_unopened{x} u
  JOIN o_all{x} o ON u.commitmentIndex = o.commitmentindex
  JOIN s_processed{x} p ON u.commitmentIndex = p.commitmentIndex
  JOIN l1{x} l ON '0x' || o.txnhash = l.hash),
preconf{x} AS (
  SELECT commitmentindex, committer, commitmentdigest, txnhash, isslash, inc_block_number, hash, "timestamp",
         builder_graffiti, bidder, bid, decaystarttimestamp, decayendtimestamp, dispatchtimestamp, bid_eth,
         date, decay_multiplier, decay_multiplier * bid_eth AS decayed_bid_eth
  FROM pj{x})"""


UNION_VERSIONS_CTE = union_versions_ctes()
OPENED_ALL_CTE = opened_all_ctes()
L1_FROM_EMPTY_CTE = l1_ctes()
PRECONF_CTE = preconf_ctes()

LIFECYCLE_CTE = f"""{OPENED_ALL_CTE},
{STORED_UNOPENED_SQL},
{STORED_PROCESSED_SQL},
lifecycle AS (
  SELECT u.commitmentIndex AS commitmentindex, u.committer, u.commitmentDigest AS commitmentdigest,
         o.txnhash, o.blocknumber, o.bidder, o.bid, p.isSlash AS isslash
  FROM s_unopened u
  JOIN o_all o ON u.commitmentIndex = o.commitmentindex
  JOIN s_processed p ON u.commitmentIndex = p.commitmentIndex)"""
