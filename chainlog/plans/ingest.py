"""Ingesting landed event batches into the block-partitioned store.

``ingest_batch`` is the one write path.  A batch's names are normalised, rows
with a NULL key part go to the table's quarantine, and per key the
earliest-fetched row (then the smallest log index) is kept.  Keys already
stored are removed with an anti join against only the ``block_chunk``
partitions the batch touches; this is sound because every key contains
``block_number``.  What is left is appended, so replaying a batch stores
nothing new.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.operators.dedup import first_landed, normalize_columns, null_key, require_key_columns
from chainlog.plans.landed import (
    STORED_OPENED_V1_SQL,
    STORED_OPENED_V2_SQL,
    STORED_PROCESSED_SQL,
    STORED_STAKED_OLD_SQL,
    STORED_STAKED_SQL,
    STORED_UNOPENED_SQL,
    Landed,
)
from chainlog.sources.landed import EVENT_TABLES
from chainlog.sources.store import CHUNK, Store, with_chunk

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


@dataclass
class BatchReport:
    table_name: str
    landed_rows: int | None
    rejected_rows: int | None
    added_rows: int | None
    stored_rows: int | None
    max_block: int | None
    error: str | None = None


def quarantine_name(table: str) -> str:
    return f"{table}__rejected"


def stored_keys_in_chunks(store: Store, table: str, keys: list[str], batch: DataFrame) -> DataFrame | None:
    """Keys already stored in the partitions the batch touches; None for a new table."""
    if not store.exists(table):
        return None
    chunks = [r[0] for r in with_chunk(batch.select("block_number")).select(CHUNK).distinct().collect()]
    stored = store.read(table)
    return stored.where(F.col(CHUNK).isin(chunks)).select(*keys)


def new_rows(store: Store, table: str, batch: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The rows of a normalised batch that insert-if-absent would add, one per key, which ``also`` widens."""
    keys = [*require_key_columns(batch, table), *also]
    keyed = batch.where(~null_key(keys))
    first = first_landed(keyed, keys)
    existing = stored_keys_in_chunks(store, table, keys, keyed)
    return first if existing is None else first.join(existing, keys, "left_anti")


def ingest_batch(store: Store, table: str, landed: DataFrame, also: tuple[str, ...] = ()) -> BatchReport:
    """Store one landed batch of an event table, first row per key winning; report counts.

    A batch that lacks a key column raises before anything is written.  The
    counts read only the key columns, so the batch is not cached.  Columns in
    ``also`` widen the table's key; every batch of a table must name the same.
    """
    batch = normalize_columns(landed)
    keys = [*require_key_columns(batch, table), *also]
    counts = batch.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(null_key(keys), F.lit(1))).alias("bad")).first()
    if counts.bad:
        store.append_unseen(quarantine_name(table), batch.where(null_key(keys)))
    added = store.append(table, new_rows(store, table, batch, also)) if counts.n > counts.bad else 0
    if not store.exists(table):
        store.create(table, batch.schema, partitioned=True)
    rows, top = store.stats(table)
    return BatchReport(table, counts.n, counts.bad, added, rows, top)


REPORT_SCHEMA = "table_name string, landed_rows bigint, rejected_rows bigint, stored_rows bigint, max_block bigint"

#: A landed batch, or how to open it; opening is part of what may fail for one table alone.
Batch = DataFrame | Callable[[], DataFrame]


def opened_batch(landed: Batch) -> DataFrame:
    return landed if isinstance(landed, DataFrame) else landed()


def isolated(store: Store, table: str, landed: Batch, ingest: Callable[[Store, str, DataFrame], BatchReport]) -> BatchReport:
    """The report of ``ingest``, holding the error if it failed."""
    try:
        return ingest(store, table, opened_batch(landed))
    except Exception as exc:  # each table's failure is isolated and reported
        log.error("ingest of %s failed: %s", table, exc)
        return BatchReport(table, None, None, None, None, None, error=str(exc))


def ingest_tables(store: Store, batches: dict[str, Batch], parallel: int = 8, also: tuple[str, ...] = ()) -> list[BatchReport]:
    """Ingest several tables concurrently; a failure in one is reported, the others go on.

    Each table is its own chain of Spark jobs, submitted from its own thread,
    so small tables do not leave the cluster idle while they run one by one.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(batches)))) as pool:
        futures = [pool.submit(isolated, store, t, df, partial(ingest_batch, also=also)) for t, df in batches.items()]
        reports = [f.result() for f in futures]
    failures = [(r.table_name, r.error) for r in reports if r.error]
    if failures:
        store.append_unseen("ingest_failures", store.spark.createDataFrame(failures, "table_name string, error string"))
    return reports


def report_frame(spark: SparkSession, reports: list[BatchReport]) -> DataFrame:
    """One row per table; a table that failed has no counts."""
    rows = [(r.table_name, r.landed_rows, r.rejected_rows, r.stored_rows, r.max_block) for r in reports]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def landed_batches(spark: SparkSession, base: str, tables=EVENT_TABLES, before=None, since=None) -> dict[str, Callable[[], DataFrame]]:
    """How to open each landed table, cut to the rows fetched in a period."""
    landed = Landed(spark, base)

    def read(table: str) -> DataFrame:
        df = landed.raw(table)
        if before is not None:
            df = df.where(F.col("fetched_at") < F.lit(before))
        if since is not None:
            df = df.where(F.col("fetched_at") >= F.lit(since))
        return df

    return {t: partial(read, t) for t in tables}


def ingest_event_batches(spark: SparkSession, base: str) -> DataFrame:
    """Ingest every landed event batch into a fresh store; one report row per table."""
    store = Store.fresh(spark, "ingest")
    return report_frame(spark, ingest_tables(store, landed_batches(spark, base)))


def _report_sql(table: str, alias: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS landed_rows,
       (SELECT count(*) FROM {table} WHERE block_number IS NULL OR {key} IS NULL) AS rejected_rows,
       (SELECT count(*) FROM {alias}) AS stored_rows, (SELECT coalesce(max(block_number), 0) FROM {alias}) AS max_block"""


INGEST_EVENT_BATCHES_SQL = f"""WITH {STORED_UNOPENED_SQL},
{STORED_OPENED_V1_SQL},
{STORED_OPENED_V2_SQL},
{STORED_PROCESSED_SQL},
{STORED_STAKED_SQL},
{STORED_STAKED_OLD_SQL}
""" + "\nUNION ALL\n".join(
    _report_sql(t, a, k)
    for t, a, k in [
        ("unopenedcommitmentstored", "s_unopened", "hash"),
        ("openedcommitmentstored", "s_opened_v1", "hash"),
        ("openedcommitmentstoredv2", "s_opened_v2", "hash"),
        ("commitmentprocessed", "s_processed", "hash"),
        ("staked", "s_staked", "valBLSPubKey"),
        ("staked_old", "s_staked_old", "valBLSPubKey"),
    ]
)


def insert_if_absent(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Rows stored before a cut-off, then the later landed rows appended insert-if-absent."""
    store = Store.fresh(spark, "insert")
    table = "commitmentprocessed"
    ingest_batch(store, table, landed_batches(spark, base, [table], before=cutoff)[table]())
    ingest_batch(store, table, landed_batches(spark, base, [table], since=cutoff)[table]())
    return store.read(table).drop(CHUNK)


INSERT_IF_ABSENT_SQL = f"""WITH {STORED_PROCESSED_SQL}
SELECT block_number, hash, log_index, "from", "timestamp", fetched_at, commitmentIndex AS commitmentindex,
       isSlash AS isslash
FROM s_processed"""


def schema_evolution(spark: SparkSession, base: str) -> DataFrame:
    """Version 2 opened rows appended to a table created from version 1; new columns added."""
    store = Store.fresh(spark, "evolve")
    landed = Landed(spark, base)
    table = "openedcommitmentstored"
    ingest_batch(store, table, landed.raw("openedcommitmentstored"))
    ingest_batch(store, table, landed.raw("openedcommitmentstoredv2"))
    return store.read(table).drop(CHUNK)


SCHEMA_EVOLUTION_SQL = f"""WITH {STORED_OPENED_V1_SQL},
{STORED_OPENED_V2_SQL}
SELECT block_number, hash, log_index, "from", "timestamp", fetched_at, commitmentIndex AS commitmentindex, bidder,
       committer, bid, blockNumber AS blocknumber, bidHash AS bidhash, decayStartTimeStamp AS decaystarttimestamp,
       decayEndTimeStamp AS decayendtimestamp, dispatchTimestamp AS dispatchtimestamp, txnHash AS txnhash,
       revertingTxHashes AS revertingtxhashes, commitmentDigest AS commitmentdigest,
       CAST(NULL AS DECIMAL(20,0)) AS bidamt, CAST(NULL AS DECIMAL(20,0)) AS slashamt
FROM s_opened_v1
UNION ALL
SELECT block_number, hash, log_index, "from", "timestamp", fetched_at, commitmentIndex, bidder, committer, NULL,
       blockNumber, bidHash, decayStartTimeStamp, decayEndTimeStamp, dispatchTimestamp, txnHash, revertingTxHashes,
       commitmentDigest, bidAmt, slashAmt
FROM s_opened_v2 v
WHERE NOT EXISTS (SELECT 1 FROM s_opened_v1 o WHERE o.block_number = v.block_number AND o.hash = v.hash)"""


def block_partitioning(spark: SparkSession, base: str) -> DataFrame:
    """Ingest all event tables partitioned by block_chunk and report the written layout."""
    store = Store.fresh(spark, "chunks")
    ingest_tables(store, landed_batches(spark, base))
    frames = []
    for t in EVENT_TABLES:
        frames.append(
            store.read(t)
            .groupBy(CHUNK)
            .agg(F.count(F.lit(1)).alias("rows"), F.min("block_number").alias("min_block"), F.max("block_number").alias("max_block"))
            .select(F.lit(t).alias("table_name"), CHUNK, "rows", "min_block", "max_block")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


RESUME_SCHEMA = "table_name string, cursor bigint, rows_read bigint, rows_added bigint, rows_skipped bigint"


def resume_step(store: Store, table: str, landed_since: DataFrame, start_block: int = 0) -> tuple:
    """One incremental step: read rows above max(cursor, start_block) and store them.

    Rows at or below the cursor are never read; this is also the rule for
    late data, which is why a cursor-trusting ingest loses late rows.
    """
    cursor = max(store.stats(table)[1], start_block)
    batch = landed_since.where(F.col("block_number") > F.lit(cursor))
    counts = landed_since.agg(
        F.count(F.when(F.col("block_number") > F.lit(cursor), F.lit(1))).alias("read"),
        F.count(F.when(F.col("block_number") <= F.lit(cursor), F.lit(1))).alias("skipped"),
    ).first()
    added = ingest_batch(store, table, batch).added_rows if counts.read else 0
    return (table, cursor, counts.read, added, counts.skipped)


def resume_from_cursor(
    spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF, start_block: int = 0
) -> DataFrame:
    """Per event table, the state before a cut-off and one incremental step past its cursor."""
    store = Store.fresh(spark, "resume")
    ingest_tables(store, landed_batches(spark, base, before=cutoff))
    later = landed_batches(spark, base, since=cutoff)
    rows = [resume_step(store, t, later[t](), start_block) for t in EVENT_TABLES]
    return spark.createDataFrame(rows, RESUME_SCHEMA)


def _resume_sql(table: str, alias: str, key: str, cutoff: str, start_block: int) -> str:
    return f"""SELECT * FROM (
  WITH st AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY block_number, {key}
                ORDER BY fetched_at, log_index) AS rn FROM {table}
              WHERE fetched_at < TIMESTAMPTZ '{cutoff}' AND block_number IS NOT NULL AND {key} IS NOT NULL) WHERE rn = 1),
  k AS (SELECT greatest(coalesce(max(block_number), 0), {start_block}) AS cursor FROM st),
  later AS (SELECT * FROM {table} WHERE fetched_at >= TIMESTAMPTZ '{cutoff}')
  SELECT '{table}' AS table_name, k.cursor,
         (SELECT count(*) FROM later WHERE block_number > k.cursor) AS rows_read,
         (SELECT count(*) FROM (SELECT DISTINCT block_number, {key} FROM later
                                WHERE block_number > k.cursor AND {key} IS NOT NULL) n
          WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.block_number = n.block_number AND st.{key} = n.{key}))
           AS rows_added,
         (SELECT count(*) FROM later WHERE block_number <= k.cursor) AS rows_skipped
  FROM k)"""


RESUME_FROM_CURSOR_SQL = "\nUNION ALL\n".join(
    _resume_sql(t, "", k, "2026-03-15 00:00:00+00", 0)
    for t, k in [
        ("unopenedcommitmentstored", "hash"),
        ("openedcommitmentstored", "hash"),
        ("openedcommitmentstoredv2", "hash"),
        ("commitmentprocessed", "hash"),
        ("staked", "valBLSPubKey"),
        ("staked_old", "valBLSPubKey"),
    ]
)


def create_from_batch(spark: SparkSession, base: str) -> DataFrame:
    """Create each event table from its first batch and list the schema it records.

    One row per (table_name, position): the normalised column name and its
    type, in table order, as the store's commit log holds them.
    """
    store = Store.fresh(spark, "create")
    ingest_tables(store, landed_batches(spark, base))
    rows = [
        (t, i, f.name, f.dataType.simpleString())
        for t in EVENT_TABLES
        for i, f in enumerate(store.schema(t).fields)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")
