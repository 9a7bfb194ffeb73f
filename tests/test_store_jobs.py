"""Jobs that write: ingest, insert-if-absent, schema growth, chunks, cursors, views, cycles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainlog.operators.dedup import MissingKeyColumn
from chainlog.plans import ingest, views
from chainlog.plans.landed import Landed
from chainlog.sources.store import CHUNK, Store
from tests.oracle import assert_same, duck, spark_rows


def test_ingest_event_batches(spark, sf001):
    assert assert_same(ingest.ingest_event_batches(spark, sf001), duck(sf001), ingest.INGEST_EVENT_BATCHES_SQL) == 6


def test_insert_if_absent(spark, sf001):
    assert assert_same(ingest.insert_if_absent(spark, sf001), duck(sf001), ingest.INSERT_IF_ABSENT_SQL) > 0


@pytest.mark.parametrize("cutoff", [dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc), dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)])
def test_insert_if_absent_any_cutoff(spark, sf0001, cutoff):
    assert assert_same(ingest.insert_if_absent(spark, sf0001, cutoff), duck(sf0001), ingest.INSERT_IF_ABSENT_SQL) > 0


def test_replay_and_empty_batch_add_nothing(spark, sf0001):
    store = Store.fresh(spark, "replay")
    batch = ingest.landed_batches(spark, sf0001, ["commitmentprocessed"])["commitmentprocessed"]()
    first = ingest.ingest_batch(store, "commitmentprocessed", batch)
    again = ingest.ingest_batch(store, "commitmentprocessed", batch)
    empty = ingest.ingest_batch(store, "commitmentprocessed", batch.limit(0))
    assert first.added_rows == first.stored_rows > 0
    assert again.added_rows == 0 and again.stored_rows == first.stored_rows
    assert empty.added_rows == 0 and empty.stored_rows == first.stored_rows


def test_first_row_per_key_wins(spark):
    # Made-up rows: one stored key, then a batch repeating it and holding one new key twice.
    store = Store.fresh(spark, "first")
    schema = "block_number long, hash string, log_index int, fetched_at timestamp, v string"
    t0 = dt.datetime(2026, 2, 2)
    ingest.ingest_batch(store, "commitmentprocessed", spark.createDataFrame([(1, "a", 0, t0, "x")], schema))
    batch = spark.createDataFrame([(1, "a", 0, t0, "y"), (2, "a", 0, t0, "p"), (2, "a", 1, t0, "q")], schema)
    ingest.ingest_batch(store, "commitmentprocessed", batch)
    got = sorted((r.block_number, r.hash, r.v) for r in store.read("commitmentprocessed").collect())
    assert got == [(1, "a", "x"), (2, "a", "p")]


def test_staking_key_keeps_both_validators(spark):
    # Made-up validator keys staked in one transaction.
    store = Store.fresh(spark, "stakekey")
    schema = "block_number long, valBLSPubKey string, hash string, log_index int, fetched_at timestamp"
    t0 = dt.datetime(2026, 2, 2)
    ingest.ingest_batch(store, "staked", spark.createDataFrame([(1, "k1", "h", 0, t0), (1, "k2", "h", 1, t0)], schema))
    assert store.read("staked").count() == 2


def test_missing_key_column_rejects_whole_batch(spark):
    # A made-up batch without a hash column.
    store = Store.fresh(spark, "nokey")
    df = spark.createDataFrame([(1, 0, dt.datetime(2026, 2, 2))], "block_number long, log_index int, fetched_at timestamp")
    with pytest.raises(MissingKeyColumn):
        ingest.ingest_batch(store, "commitmentprocessed", df)
    assert not store.exists("commitmentprocessed")
    reports = ingest.ingest_tables(store, {"commitmentprocessed": df})
    assert reports[0].error and store.exists("ingest_failures")


def test_null_keys_are_quarantined(spark, sf001):
    from chainlog.sources.landed import EVENT_TABLES, key_columns

    batches = ingest.landed_batches(spark, sf001)
    dirty = [t for t in EVENT_TABLES
             if batches[t]().where(f"block_number IS NULL OR {key_columns(t)[1]} IS NULL").count() > 0]
    assert dirty
    store = Store.fresh(spark, "quarantine")
    table = dirty[0]
    report = ingest.ingest_batch(store, table, batches[table]())
    assert report.rejected_rows == batches[table]().where(f"block_number IS NULL OR {key_columns(table)[1]} IS NULL").count()
    assert store.read(ingest.quarantine_name(table)).count() == report.rejected_rows


def test_schema_evolution(spark, sf001):
    out = ingest.schema_evolution(spark, sf001)
    assert out.columns[-2:] == ["bidamt", "slashamt"] and out.columns[0] == "block_number"
    assert assert_same(out, duck(sf001), ingest.SCHEMA_EVOLUTION_SQL) > 0


def test_boundary_blocks_fall_in_their_chunks(spark):
    # Made-up rows on both sides of a chunk boundary.
    store = Store.fresh(spark, "boundary")
    schema = "block_number long, hash string, log_index int, fetched_at timestamp"
    t0 = dt.datetime(2026, 2, 2)
    ingest.ingest_batch(store, "commitmentprocessed", spark.createDataFrame([(99999, "a", 0, t0), (100000, "b", 0, t0)], schema))
    assert sorted((r.block_number, r[CHUNK]) for r in store.read("commitmentprocessed").collect()) == [(99999, 0), (100000, 1)]


def test_resume_from_cursor(spark, sf001):
    assert assert_same(ingest.resume_from_cursor(spark, sf001), duck(sf001), ingest.RESUME_FROM_CURSOR_SQL) == 6


def test_resume_step_reads_past_cursor_only(spark):
    # Made-up rows: cursor 10, later rows at blocks 9 to 12.
    store = Store.fresh(spark, "cursor")
    schema = "block_number long, hash string, log_index int, fetched_at timestamp"
    t0 = dt.datetime(2026, 2, 2)
    ingest.ingest_batch(store, "commitmentprocessed", spark.createDataFrame([(10, "s", 0, t0)], schema))
    later = spark.createDataFrame([(b, f"h{b}", 0, t0) for b in (9, 10, 11, 12)], schema)
    assert ingest.resume_step(store, "commitmentprocessed", later) == ("commitmentprocessed", 10, 2, 2, 2)
    store2 = Store.fresh(spark, "cursor2")
    ingest.ingest_batch(store2, "commitmentprocessed", spark.createDataFrame([(10, "s", 0, t0)], schema))
    assert ingest.resume_step(store2, "commitmentprocessed", later, start_block=11) == ("commitmentprocessed", 11, 1, 1, 3)


def test_missing_input_skips_view(spark, sf0001):
    store = Store.fresh(spark, "skip")
    ingest.ingest_tables(store, ingest.landed_batches(spark, sf0001, ["openedcommitmentstored"]))
    r = views.refresh_opened(store)
    assert (r.computed_rows, r.published) == (0, False)
    assert views.enrich_l1(store, spark.read.parquet(f"{sf0001}/chain_txs.parquet")) == 0
    assert not store.exists(views.L1_TABLE)


def test_snapshot_diff_matches_duckdb(spark, sf001):
    assert assert_same(views.snapshot_diff(spark, sf001), duck(sf001), views.SNAPSHOT_DIFF_SQL) > 0


def test_snapshot_diff_law(spark, sf001):
    from collections import Counter

    from chainlog.plans.landed import Landed

    diff = views.snapshot_diff(spark, sf001)
    a = Counter(spark_rows(Landed(spark, sf001, before=ingest.DEFAULT_CUTOFF).preconf()))
    b = Counter(spark_rows(Landed(spark, sf001).preconf()))
    removed = Counter(tuple(r[1:]) for r in spark_rows(diff.where("change = 'removed'")))
    added = Counter(tuple(r[1:]) for r in spark_rows(diff.where("change = 'added'")))
    assert a - b == removed and b - a == added and added


def test_create_from_batch_records_landed_schemas(spark, sf0001):
    got = {}
    for r in ingest.create_from_batch(spark, sf0001).collect():
        got.setdefault(r.table_name, []).append((r.position, r.column_name, r.data_type))
    for t, cols in got.items():
        landed = spark.read.parquet(f"{sf0001}/{t}.parquet")
        assert [c for _, c, _ in sorted(cols)] == [c.strip().lower() for c in landed.columns]
        assert [d for _, _, d in sorted(cols)] == [f.dataType.simpleString() for f in landed.schema.fields]
    assert len(got) == 6


def test_replay_after_uncommitted_append_adds_nothing(spark, sf0001):
    store = Store.fresh(spark, "crash")
    table = "commitmentprocessed"
    batches = ingest.landed_batches(spark, sf0001, [table], before=ingest.DEFAULT_CUTOFF)
    later = ingest.landed_batches(spark, sf0001, [table], since=ingest.DEFAULT_CUTOFF)[table]()
    ingest.ingest_batch(store, table, batches[table]())
    # The files of an append land, but its commit line is never written, as if the driver died.
    from chainlog.operators.dedup import normalize_columns
    from chainlog.sources.store import with_chunk

    lost = ingest.new_rows(store, table, normalize_columns(later)).checkpoint()
    with_chunk(lost).write.mode("append").partitionBy(CHUNK).parquet(f"{store.path(table)}/data")
    ingest.ingest_batch(store, table, later)
    stored = store.read(table)
    assert stored.count() == stored.select("block_number", "hash").distinct().count()
    assert assert_same(stored.drop(CHUNK), duck(sf0001), ingest.INSERT_IF_ABSENT_SQL) > 0


def test_compaction_keeps_rows_and_later_appends(spark, sf0001):
    store = Store.fresh(spark, "compact")
    table = "commitmentprocessed"
    for part in (ingest.landed_batches(spark, sf0001, [table], before=ingest.DEFAULT_CUTOFF),
                 ingest.landed_batches(spark, sf0001, [table], since=ingest.DEFAULT_CUTOFF)):
        ingest.ingest_batch(store, table, part[table]())
    before = sorted(spark_rows(store.read(table)), key=repr)
    files_before = len(store.read(table).inputFiles())
    store.compact(table)
    assert sorted(spark_rows(store.read(table)), key=repr) == before
    assert len(store.read(table).inputFiles()) <= files_before
    again = ingest.ingest_batch(store, table, ingest.landed_batches(spark, sf0001, [table])[table]())
    assert again.added_rows == 0 and store.read(table).count() == len(before)


def test_small_batches_rewrite_only_the_parts_they_touch(spark, sf0001):
    """Both views equal a full build after every batch, and a replayed batch changes no row."""
    store, txs = Store.fresh(spark, "parts"), Landed(spark, sf0001).raw("chain_txs")
    times = [dt.datetime(2026, m, d, tzinfo=dt.timezone.utc) for m, d in ((3, 1), (3, 20), (4, 5), (4, 10))]
    views.run_cycle(store, ingest.landed_batches(spark, sf0001, views.COMMITMENT_TABLES, before=times[0]), txs, gap_free=True)
    same = lambda a, b: a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    places = lambda: {v: dict(store.meta(v)["places"]) for v in (views.OPENED_VIEW, views.SERVED_VIEW)}
    for i, (since, before) in enumerate(zip(times, times[1:])):
        held = places() if i else None
        batch = {t: Landed(spark, sf0001, before=before).raw(t).where(F.col("fetched_at") >= F.lit(since)) for t in views.COMMITMENT_TABLES}
        if i == 1:
            batch = {t: df.orderBy("fetched_at").limit(1) for t, df in batch.items()}
        for _ in range(2 if i == 1 else 1):
            served = views.refresh_incremental(store, batch, txs)
            opened = views.reconcile.opened_commitments_all(*[store.read(t).drop(CHUNK) for t in views.OPENED_INPUTS])
            assert same(store.read(views.OPENED_VIEW), opened)
            assert same(served, views.served_rows(store)) and same(store.read(views.SERVED_VIEW), served)
        if i == 1:
            moved = {v: sum(held[v].get(p) != f for p, f in now.items()) for v, now in places().items()}
            assert 0 < moved[views.OPENED_VIEW] <= 2 and moved[views.SERVED_VIEW] < views.LEAST_PARTS
