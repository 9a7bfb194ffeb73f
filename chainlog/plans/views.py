"""Publishing the two stored views, L1 enrichment, and the full ingest cycle.

Views are recomputed from the stored tables and published as snapshots:

1. ``opened_commitments_all`` from both opened-commitment tables,
2. the L1 lookup, appending newly found transactions to ``l1transactions``,
3. ``preconf_txs`` from the stored tables, the published first view and
   ``l1transactions``.

A view is skipped while one of its input tables is missing.  Each computed
view is first written to a staging folder; its row count and unique-key
audit are read from those files, and only then is the snapshot committed.
A violation keeps the old snapshot and publishes the offending keys instead;
the first snapshot of ``opened_commitments_all`` is published anyway.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from chainlog.operators import enrich, preconf, reconcile, staking
from chainlog.functions.columns import prefix_hex
from chainlog.operators.dedup import first_per_key, normalize_columns, null_key, require_key_columns
from chainlog.plans.ingest import (
    DEFAULT_CUTOFF,
    Batch,
    BatchReport,
    ingest_tables,
    landed_batches,
    new_rows,
    opened_batch,
    quarantine_name,
)
from chainlog.plans.landed import Landed, preconf_ctes
from chainlog.sources.store import CHUNK, PART, Store

OPENED_VIEW = "opened_commitments_all"
SERVED_VIEW = "preconf_txs"
L1_TABLE = "l1transactions"
STAKED_FIXED = "staked_corrected"

OPENED_INPUTS = ("openedcommitmentstored", "openedcommitmentstoredv2")
COMMITMENT_TABLES = ("unopenedcommitmentstored", *OPENED_INPUTS, "commitmentprocessed")
SERVED_SCHEMA = """commitmentindex string, committer string, commitmentdigest string, txnhash string, isslash boolean,
  inc_block_number bigint, hash string, timestamp bigint, builder_graffiti string, bidder string, bid decimal(20,0),
  decaystarttimestamp bigint, decayendtimestamp bigint, dispatchtimestamp bigint, bid_eth double, date timestamp,
  decay_multiplier double, decayed_bid_eth double"""
SERVED_INPUTS = ("unopenedcommitmentstored", "commitmentprocessed", OPENED_VIEW, L1_TABLE)


@dataclass
class ViewResult:
    view_name: str
    computed_rows: int
    violations: int
    published: bool
    #: The computed rows, published or not; None for a view that was skipped.
    rows: DataFrame | None = None


def _stored(store: Store, name: str) -> DataFrame:
    return store.read(name).drop(CHUNK)


def held_back(store: Store, name: str) -> bool:
    """Whether the last audit of a view found keys that more than one row holds."""
    report = store.meta(f"{name}__violations")
    return bool(report and report.get("violations", 1))


def publish_audited(
    store: Store, name: str, rows: DataFrame, unique: tuple[str, ...], first_anyway: bool, options: dict | None = None, **extra
) -> ViewResult:
    """Stage a view, audit it from the staged files, and commit it if the audit allows.

    ``options`` are those of the Parquet files; ``extra`` is kept with the commit.
    """
    staged = f"{store.path(name)}/{store.new_folder(name, 'snapshot')}"
    rows.write.mode("errorifexists").options(**options or {}).parquet(staged)
    written = store.spark.read.parquet(staged)
    computed = written.count()
    bad = reconcile.duplicate_keys(written, unique)
    violations = bad.count()
    had_snapshot = store.exists(name)
    publish = violations == 0 or (first_anyway and not had_snapshot)
    if violations or held_back(store, name):
        store.publish(f"{name}__violations", bad, violations=violations)
    if publish:
        store.commit_snapshot(name, written.schema, staged.rsplit("/", 1)[1], **extra)
    return ViewResult(name, computed, violations, publish or had_snapshot, written)


#: Rows of a view that one part holds, about, and the fewest parts there are.
PART_ROWS = 1_000_000
LEAST_PARTS = 16


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("commitmentindex"), F.lit(parts)).cast("int")


def _parts_of(commitments: DataFrame, parts: int) -> list[int]:
    """The parts in which some commitments lie: a short list, whatever their number."""
    return [r[0] for r in commitments.select(_part(parts)).distinct().collect()]


def publish_parts(store: Store, name: str, rows: DataFrame, unique: tuple[str, ...], replaced: list[int], parts: int, hidden: tuple[str, ...] = ()) -> ViewResult:
    """Stage some parts of a view, audit them, and make them current if the audit allows; the other parts stay as they are.

    ``rows`` are all rows of the ``replaced`` parts.  A key lies in one part, so
    the audit needs no others.  ``hidden`` columns are stored for the next
    refresh, but readers do not see them.
    """
    folder = store.new_folder(name, "parts")
    staged = f"{store.path(name)}/{folder}"
    rows.withColumn(PART, _part(parts)).repartition(PART).write.partitionBy(PART).mode("errorifexists").parquet(staged)
    written = store.spark.read.schema(rows.withColumn(PART, F.lit(0)).schema).parquet(staged)
    filled = {r[PART]: r["count"] for r in written.groupBy(PART).count().collect()}
    schema = rows.drop(*hidden).schema
    others = store.read_parts(name, set(range(parts)) - set(replaced), schema) if store.parts(name) == parts else written.limit(0).select(*schema.names)
    bad = reconcile.duplicate_keys(written, unique)
    violations = bad.count()
    if violations or held_back(store, name):
        store.publish(f"{name}__violations", bad, violations=violations)
    if not violations:
        store.commit_parts(name, schema, folder, replaced, filled, parts)
    return ViewResult(name, sum(filled.values()), violations, True, others.unionByName(written.select(*schema.names)))


def refresh_opened_for(store: Store, changed: DataFrame) -> ViewResult:
    """Refresh the reconciled view where opened events of the ``changed`` commitments may have been added.

    The view keeps the version of each row, which its readers do not see.  So the best row so far competes
    with the stored rows of the changed commitments, and only the parts that hold these are read and written.
    """
    parts = store.parts(OPENED_VIEW)
    if held_back(store, OPENED_VIEW) or not parts:
        if not store.exists(OPENED_VIEW) or held_back(store, OPENED_VIEW):
            return refresh_opened(store)
        parts = LEAST_PARTS
        while parts * PART_ROWS < store.stats(OPENED_INPUTS[0])[0] + store.stats(OPENED_INPUTS[1])[0]:
            parts *= 2
        replaced, rows = [*range(parts)], reconcile.union_versions(*[_stored(store, t) for t in OPENED_INPUTS])
    else:
        replaced = _parts_of(changed, parts)
        if not replaced:
            return ViewResult(OPENED_VIEW, 0, 0, True)
        best = StructType([StructField("version", IntegerType()), *store.schema(OPENED_VIEW).fields])
        new = reconcile.union_versions(*[_stored(store, t) for t in OPENED_INPUTS]).join(changed, "commitmentindex", "left_semi")
        rows = store.read_parts(OPENED_VIEW, replaced, best).unionByName(new)
    current = first_per_key(rows, reconcile.OPENED_KEY, reconcile.opened_rank()).select(*reconcile.OPENED_COLUMNS, "version")
    return publish_parts(store, OPENED_VIEW, current, reconcile.OPENED_UNIQUE, replaced, parts, hidden=("version",))


def refresh_opened(store: Store) -> ViewResult:
    if not all(store.exists(t) for t in OPENED_INPUTS):
        return ViewResult(OPENED_VIEW, 0, 0, store.exists(OPENED_VIEW))
    rows = reconcile.opened_commitments_all(_stored(store, OPENED_INPUTS[0]), _stored(store, OPENED_INPUTS[1]))
    return publish_audited(store, OPENED_VIEW, rows, reconcile.OPENED_UNIQUE, first_anyway=True)


def opened_rows(store: Store) -> DataFrame:
    """The reconciled commitments as of the last refresh, also while an audit holds their publication back.

    What is computed from them must not miss commitments because an unrelated
    key is doubled, so only readers of the view itself see the old snapshot.
    """
    if not held_back(store, OPENED_VIEW):
        return store.read(OPENED_VIEW)
    return reconcile.opened_commitments_all(_stored(store, OPENED_INPUTS[0]), _stored(store, OPENED_INPUTS[1]))


def enrich_l1(store: Store, chain_txs: DataFrame, gap_free: bool = False, any_block: bool = False) -> int:
    """Append the L1 transactions of pending hashes; nothing until the opened view exists.

    The default picks hashes above the stored L1 cursor, as the lookup job
    always has.  ``gap_free`` picks every hash without a stored row instead,
    so late commitments and failed lookups are retried.  The served view has no
    use for hashes promised without a block above 0; ``any_block`` has ``gap_free``
    look these up too.
    """
    if not store.exists(OPENED_VIEW):
        return 0
    opened = opened_rows(store)
    stored = _stored(store, L1_TABLE) if store.exists(L1_TABLE) else None
    if gap_free:
        wanted = enrich.pending_gapfree(opened if any_block else opened.where(F.col("blocknumber") > 0), stored)
        found = first_per_key(enrich.lookup_txs(chain_txs, wanted), enrich.L1_KEY, [])
        if stored is not None:
            found = found.join(stored.select(*enrich.L1_KEY), list(enrich.L1_KEY), "left_anti")
        rows = found.select(*enrich.L1_COLUMNS)
    else:
        rows = enrich.new_l1_rows(opened, chain_txs, stored)
    added = store.append(L1_TABLE, rows)
    if not store.exists(L1_TABLE):
        store.create(L1_TABLE, rows.schema, partitioned=True)
    return added


def served_l1(store: Store, opened: DataFrame) -> DataFrame:
    """Stored L1 rows whose hash the opened view asks for.

    A lookup from empty storage asks for the hashes of opened rows with a
    block above 0; rows looked up for a commitment that has since been
    replaced stay stored but are not served.
    """
    return _stored(store, L1_TABLE).join(enrich.eligible_hashes(opened), "hash", "left_semi")


def served_rows(store: Store) -> DataFrame:
    opened = opened_rows(store)
    return preconf.preconf_txs(
        _stored(store, "unopenedcommitmentstored"),
        opened,
        _stored(store, "commitmentprocessed"),
        served_l1(store, opened),
    )


def refresh_served(store: Store) -> ViewResult:
    if not all(store.exists(t) for t in SERVED_INPUTS):
        return ViewResult(SERVED_VIEW, 0, 0, store.exists(SERVED_VIEW))
    return publish_audited(store, SERVED_VIEW, served_rows(store), preconf.PRECONF_UNIQUE, first_anyway=False)


def publish_repaired(store: Store, staked: DataFrame, old: DataFrame) -> int:
    """Publish ``staked`` with repaired senders and all its columns; write nothing when no senders disagree."""
    mismatches = staking.mismatch_pairs(staked, old).first().mismatch_pairs
    if mismatches:
        store.publish(STAKED_FIXED, staking.repaired(staked, old).drop("changed"))
    return mismatches


def repair_staking(store: Store) -> int:
    """Publish a corrected staked snapshot when senders disagree; the stored tables stay as they are."""
    if not (store.exists("staked") and store.exists("staked_old")):
        return 0
    return publish_repaired(store, _stored(store, "staked"), _stored(store, "staked_old"))


def opened_commitments_all(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Reconcile the opened commitments, publish them subject to their audit, and return what was computed."""
    store = store or Store.fresh(spark, "opened")
    return publish_audited(store, OPENED_VIEW, Landed(spark, base).opened(), reconcile.OPENED_UNIQUE, first_anyway=True).rows


def preconf_txs(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Build the served view, publish it if its keys are unique, and read the published snapshot.

    A failed audit keeps the snapshot that ``store`` has and lists the doubled
    keys beside it; the computed rows are returned only where there is none.
    """
    store = store or Store.fresh(spark, "served")
    result = publish_audited(store, SERVED_VIEW, Landed(spark, base).preconf(), preconf.PRECONF_UNIQUE, first_anyway=False)
    return store.read(SERVED_VIEW) if result.published else result.rows


def staked_backfill(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Repair the staking senders and publish the corrected table if any were wrong."""
    landed = Landed(spark, base)
    staked, old = landed.stored("staked"), landed.stored("staked_old")
    publish_repaired(store or Store.fresh(spark, "staking"), staked, old)
    return staking.staked_backfill(staked, old)


VIEW_REPORT_SCHEMA = "view_name string, computed_rows bigint, violations bigint, published boolean"


def publish_views(spark: SparkSession, base: str) -> DataFrame:
    """Create both views in order over freshly stored tables; one report row per view."""
    store = Store.fresh(spark, "views")
    landed = Landed(spark, base)
    ingest_tables(store, landed_batches(spark, base))
    results = [refresh_opened(store)]
    enrich_l1(store, landed.raw("chain_txs"))
    results.append(refresh_served(store))
    return spark.createDataFrame([(r.view_name, r.computed_rows, r.violations, r.published) for r in results], VIEW_REPORT_SCHEMA)


def run_cycle(store: Store, batches: dict[str, Batch], chain_txs: DataFrame, gap_free: bool = False) -> list[ViewResult]:
    """One cycle: ingest, then reconcile, L1 lookup and served view in order, and the staking repair.

    The staking repair reads only the staking tables, so it runs in its own
    thread beside the commitment views.
    """
    ingest_tables(store, batches)
    with ThreadPoolExecutor(max_workers=1) as pool:
        staking_done = pool.submit(repair_staking, store)
        results = [refresh_opened(store)]
        enrich_l1(store, chain_txs, gap_free)
        results.append(refresh_served(store))
        staking_done.result()
    return results


def batch_cycle(spark: SparkSession, base: str) -> DataFrame:
    """A full cycle from empty storage; returns the served view it computed, no rows if an input is missing."""
    store = Store.fresh(spark, "cycle")
    served = run_cycle(store, landed_batches(spark, base), Landed(spark, base).raw("chain_txs"))[-1].rows
    return spark.createDataFrame([], SERVED_SCHEMA) if served is None else served


def enrich_l1_transactions(spark: SparkSession, base: str) -> DataFrame:
    """The stored L1 table after one lookup run over freshly stored events."""
    store = Store.fresh(spark, "enrich")
    ingest_tables(store, landed_batches(spark, base, OPENED_INPUTS))
    refresh_opened(store)
    txs = Landed(spark, base).raw("chain_txs")
    enrich_l1(store, txs)
    return _stored(store, L1_TABLE) if store.exists(L1_TABLE) else txs.select(*enrich.L1_COLUMNS).limit(0)


def snapshot_diff(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Rows the served view gains and loses between an earlier snapshot and now, with multiplicity."""
    return view_changes(Landed(spark, base, before=cutoff).preconf(), Landed(spark, base).preconf())


def view_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Whole served rows that only one of two snapshots has, as often as it has more of them."""
    removed = before.exceptAll(now).select(F.lit("removed").alias("change"), *preconf.PRECONF_COLUMNS)
    added = now.exceptAll(before).select(F.lit("added").alias("change"), *preconf.PRECONF_COLUMNS)
    return removed.unionByName(added)


def _ingest_new_rows(store: Store, table: str, landed: Batch) -> tuple[str, DataFrame, BatchReport]:
    """Quarantine, append the rows insert-if-absent adds, and return the batch's commitments.

    The commitments returned are those of every keyed row of the batch, new or
    not: a replay after a failed attempt finds some rows already stored, and
    their commitments must still be recomputed.
    """
    batch = normalize_columns(opened_batch(landed))
    keys = require_key_columns(batch, table)
    counts = batch.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(null_key(keys), F.lit(1))).alias("bad")).first()
    if counts.bad:
        store.append_unseen(quarantine_name(table), batch.where(null_key(keys)))
    commitments = batch.where(~null_key(keys)).select("commitmentindex").distinct().checkpoint()
    added = store.append(table, new_rows(store, table, batch))
    rows, top = store.stats(table)
    return table, commitments, BatchReport(table, counts.n, counts.bad, added, rows, top)


_PRECONF_COLS = """commitmentindex, committer, commitmentdigest, txnhash, isslash, inc_block_number, hash,
  "timestamp", builder_graffiti, bidder, bid, decaystarttimestamp, decayendtimestamp, dispatchtimestamp, bid_eth,
  date, decay_multiplier, decayed_bid_eth"""

SNAPSHOT_DIFF_SQL = f"""WITH {preconf_ctes("_a", "2026-03-15 00:00:00+00")},
{preconf_ctes("_b")}
SELECT 'removed' AS change, * FROM (SELECT {_PRECONF_COLS} FROM preconf_a EXCEPT ALL SELECT {_PRECONF_COLS} FROM preconf_b)
UNION ALL
SELECT 'added', * FROM (SELECT {_PRECONF_COLS} FROM preconf_b EXCEPT ALL SELECT {_PRECONF_COLS} FROM preconf_a)"""


def refresh_incremental(
    store: Store,
    batches: dict[str, Batch],
    chain_txs: DataFrame,
    reports: list | None = None,
    touched_out: list | None = None,
) -> DataFrame:
    """Ingest new batches and recompute the served view only for the commitments they touch.

    Touched commitments are those with unopened, opened or processed rows in
    the batch (new or replayed), those whose promised transaction got a new
    L1 row, and those
    sharing a promised hash with a commitment whose opened row changed (the
    hash may have stopped or started being looked up).  Every served row
    depends only on its commitment's events and on the L1 row of its promised
    hash, so the untouched rows of the old snapshot stay as they are.  The
    lookup retries every eligible hash without a stored row, so the merged
    view equals a full build.

    Tables other than the four commitment tables are ingested as they are.
    Ingest reports are appended to ``reports``, and the checkpointed set of
    touched commitment indexes to ``touched_out``, when they are given.  The L1
    keys stored before the lookup are checkpointed: they must not be recomputed
    once the store has changed underneath them.

    Both views are cut into parts by a hash of the commitment, and only the parts
    that hold touched commitments are read and written.  The merged view is
    published if its keys are unique, and returned in any case.  While an audit holds it back its snapshot is out of date, so the
    view is then built in full.
    """
    reports = [] if reports is None else reports
    others = {t: df for t, df in batches.items() if t not in COMMITMENT_TABLES}
    if others:
        reports += ingest_tables(store, others)
    mine = [(t, df) for t, df in batches.items() if t in COMMITMENT_TABLES]
    with ThreadPoolExecutor(max_workers=max(1, len(mine))) as pool:
        done = list(pool.map(lambda item: _ingest_new_rows(store, *item), mine))
    touched_parts = [commitments for _, commitments, _ in done]
    opened_changed = [commitments for t, commitments, _ in done if t in OPENED_INPUTS]
    reports += [report for _, _, report in done]
    if not touched_parts:
        return store.read(SERVED_VIEW)
    changed = reduce(DataFrame.unionByName, opened_changed).distinct() if opened_changed else touched_parts[0].limit(0)
    refresh_opened_for(store, changed)
    if held_back(store, SERVED_VIEW) or not store.exists(SERVED_VIEW):
        enrich_l1(store, chain_txs, gap_free=True)
        return refresh_served(store).rows
    before_keys = _stored(store, L1_TABLE).select(*enrich.L1_KEY).checkpoint()
    enrich_l1(store, chain_txs, gap_free=True)
    new_l1 = _stored(store, L1_TABLE).join(before_keys, list(enrich.L1_KEY), "left_anti").select("hash")
    opened = opened_rows(store)
    keyed = opened.withColumn("hash", prefix_hex("txnhash"))
    via_l1 = keyed.join(new_l1, "hash", "left_semi").select("commitmentindex")
    # Every hash that a changed commitment ever promised, in whichever version it stood before.
    ever = reconcile.union_versions(*[_stored(store, t) for t in OPENED_INPUTS])
    changed_hashes = (
        ever.join(changed, "commitmentindex", "left_semi")
        .select(prefix_hex("txnhash").alias("hash"))
        .distinct()
    )
    via_hash = keyed.join(changed_hashes, "hash", "left_semi").select("commitmentindex")
    touched = reduce(DataFrame.unionByName, [*touched_parts, via_l1, via_hash]).distinct().checkpoint()
    if touched_out is not None:
        touched_out.append(touched)

    def only_touched(df: DataFrame) -> DataFrame:
        return df.join(touched, "commitmentindex", "left_semi")

    recomputed = preconf.preconf_txs(
        only_touched(_stored(store, "unopenedcommitmentstored")),
        only_touched(opened),
        only_touched(_stored(store, "commitmentprocessed")),
        served_l1(store, opened),
    )
    parts = store.parts(SERVED_VIEW)
    if parts:
        replaced = _parts_of(touched, parts)
        served = store.read_parts(SERVED_VIEW, replaced, store.schema(SERVED_VIEW))
    else:
        parts = store.parts(OPENED_VIEW) or LEAST_PARTS
        replaced, served = [*range(parts)], store.read(SERVED_VIEW)
    if not replaced:
        return store.read(SERVED_VIEW)
    kept = served.join(touched, "commitmentindex", "left_anti")
    return publish_parts(store, SERVED_VIEW, kept.unionByName(recomputed), preconf.PRECONF_UNIQUE, replaced, parts).rows


def preconf_txs_incremental(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The served view refreshed incrementally from a snapshot taken at a cut-off."""
    store = Store.fresh(spark, "incremental")
    chain_txs = Landed(spark, base).raw("chain_txs")
    ingest_tables(store, landed_batches(spark, base, COMMITMENT_TABLES, before=cutoff))
    refresh_opened(store)
    enrich_l1(store, chain_txs, gap_free=True)
    refresh_served(store)
    return refresh_incremental(store, landed_batches(spark, base, COMMITMENT_TABLES, since=cutoff), chain_txs)



REFRESH_SCHEMA = "view_name string, rows_before bigint, rows_after bigint, snapshot_changed boolean, published boolean"


def view_refresh(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Create both views from the rows landed before a cut-off, then refresh them after the rest.

    One row per view: rows in the first and in the refreshed snapshot, whether
    the refresh committed a new snapshot, and whether one is published now.
    Readers of a view see the first snapshot until the refreshed one is
    committed.
    """
    store = Store.fresh(spark, "refresh")
    txs = Landed(spark, base).raw("chain_txs")
    run_cycle(store, landed_batches(spark, base, before=cutoff), txs)
    before = {v: (store.meta(v) or {}).get("seq") for v in (OPENED_VIEW, SERVED_VIEW)}
    counts = {v: store.read(v).count() if store.exists(v) else 0 for v in before}
    # Late commitments may promise blocks below the stored L1 cursor.
    run_cycle(store, landed_batches(spark, base, since=cutoff), txs, gap_free=True)
    rows = []
    for v in (OPENED_VIEW, SERVED_VIEW):
        after = (store.meta(v) or {}).get("seq")
        rows.append((v, counts[v], store.read(v).count() if store.exists(v) else 0, after != before[v], store.exists(v)))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)
