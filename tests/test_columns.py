"""Hand-made edge cases for pricing, prefixes, time, version ranking, audits and lookups."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainlog.functions.columns import decay_multiplier, ensure_hex_prefix, epoch_ms_to_timestamp, prefix_hex, wei_to_eth
from chainlog.operators import enrich, reconcile

# Made-up decay windows: (start, end, dispatch, multiplier); the bid is 2 ETH.
DECAY = [
    (1000, 2000, 1000, 1.0),
    (1000, 2000, 1500, 2.0),
    (1000, 2000, 1999, 1000.0),
    (1000, 2000, 0, 0.5),
    (1000, 2000, 2000, 0.0),
    (1000, 2000, 2500, 0.0),
    (1000, 2000, None, 0.0),
    (2000, 2000, 2500, 0.0),
    (3000, 2000, 2500, 2.0),
]


def test_decay_multiplier_and_decayed_bid(spark):
    df = spark.createDataFrame([(s, e, d) for s, e, d, _ in DECAY], "s long, e long, d long")
    bid = F.lit(Decimal(2 * 10**18)).cast("decimal(20,0)")
    got = df.select(decay_multiplier("s", "e", "d").alias("m"), (decay_multiplier("s", "e", "d") * wei_to_eth(bid)).alias("b")).collect()
    for (_, _, _, want), row in zip(DECAY, got):
        assert row.m == want and row.b == 2 * want
        assert str(row.m) != "-0.0"


def test_hex_prefixes(spark):
    df = spark.createDataFrame([("ab",), ("0xab",), ("0Xab",), (None,)], "h string")
    got = df.select(ensure_hex_prefix("h").alias("f1"), prefix_hex("h").alias("f2")).collect()
    assert [(r.f1, r.f2) for r in got] == [("0xab", "0xab"), ("0xab", "0x0xab"), ("0x0Xab", "0x0Xab"), (None, None)]


def test_epoch_millis_keep_milliseconds(spark):
    row = spark.createDataFrame([(1700000000123,)], "t long").select(epoch_ms_to_timestamp("t").alias("d")).first()
    want = dt.datetime(2023, 11, 14, 22, 13, 20, 123000, tzinfo=dt.timezone.utc)
    assert row.d.replace(tzinfo=dt.timezone.utc) == want


OPENED = "commitmentindex string, txnhash string, blocknumber long, bidder string, bid decimal(20,0), " \
         "decaystarttimestamp long, decayendtimestamp long, dispatchtimestamp long"


def _opened(spark, rows, bid_column="bid"):
    df = spark.createDataFrame(rows, OPENED)
    return df.withColumnRenamed("bid", bid_column)


@pytest.mark.parametrize("v1_block,v2_block,winner", [(5, 4, 1), (5, 5, 2), (5, None, 2), (None, 5, 1)])
def test_latest_opened_row_wins(spark, v1_block, v2_block, winner):
    # Made-up commitment opened once per version, told apart by the bid.
    v1 = _opened(spark, [("c", "t", v1_block, "b", Decimal(1), 0, 1, 0)])
    v2 = _opened(spark, [("c", "t", v2_block, "b", Decimal(2), 0, 1, 0)], "bidamt")
    row = reconcile.opened_commitments_all(v1, v2).first()
    assert row.bid == Decimal(winner)


def test_duplicate_key_audit(spark):
    # Made-up opened rows: one commitment and block promising two transactions.
    rows = _opened(spark, [("c", "t1", 7, "b", Decimal(1), 0, 1, 0), ("c", "t2", 7, "b", Decimal(1), 0, 1, 0),
                           ("d", "t3", None, "b", Decimal(1), 0, 1, 0), ("d", "t4", None, "b", Decimal(1), 0, 1, 0)])
    bad = reconcile.duplicate_keys(rows, reconcile.OPENED_UNIQUE).collect()
    assert [(r.commitmentindex, r.blocknumber, r.rows) for r in bad] == [("c", 7, 2)]


def test_pending_hashes_cursor_and_gap_free(spark):
    # Made-up commitments at blocks 9 and 11 with a stored L1 cursor of 10 and nothing fetched for them.
    opened = _opened(spark, [("c9", "aa", 9, "b", Decimal(1), 0, 1, 0), ("c11", "bb", 11, "b", Decimal(1), 0, 1, 0)])
    stored = spark.createDataFrame([("0xzz", 10)], "hash string, block_number long")
    cursor = [r.txnhash for r in enrich.pending_tx_hashes(opened, enrich.block_cursor(stored)).collect()]
    gap_free = sorted(r.hash for r in enrich.pending_gapfree(opened, stored).collect())
    assert cursor == ["bb"] and gap_free == ["0xaa", "0xbb"]


def test_unsigned_64_bit_amount_survives_the_store(spark):
    from chainlog.plans.ingest import ingest_batch
    from chainlog.sources.store import Store

    store = Store.fresh(spark, "uint64")
    # A made-up staking row carrying the largest unsigned 64-bit amount.
    df = spark.createDataFrame(
        [(1, "k", "h", 0, dt.datetime(2026, 2, 2), Decimal(18446744073709551615))],
        "block_number long, valBLSPubKey string, hash string, log_index int, fetched_at timestamp, amount decimal(20,0)",
    )
    ingest_batch(store, "staked", df)
    assert store.read("staked").first().amount == Decimal(18446744073709551615)
