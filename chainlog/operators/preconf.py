"""The served view, ``preconf_txs``, and the joins it is built from.

A commitment is served when it was stored (unopened), opened and processed,
and its promised transaction is on L1.  The three commitment events join on
``commitmentindex``; Spark shuffles them once on that key and joins them in
the same stage, then matches L1 rows on ``'0x' || txnhash``.  Repeated events
multiply, as an inner join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlog.functions.columns import (
    decay_multiplier,
    epoch_ms_to_timestamp,
    prefix_hex,
    wei_to_eth,
)

PRECONF_COLUMNS = (
    "commitmentindex",
    "committer",
    "commitmentdigest",
    "txnhash",
    "isslash",
    "inc_block_number",
    "hash",
    "timestamp",
    "builder_graffiti",
    "bidder",
    "bid",
    "decaystarttimestamp",
    "decayendtimestamp",
    "dispatchtimestamp",
    "bid_eth",
    "date",
    "decay_multiplier",
    "decayed_bid_eth",
)
PRECONF_UNIQUE = ("commitmentindex", "hash")


def commitment_lifecycle(unopened: DataFrame, opened: DataFrame, processed: DataFrame) -> DataFrame:
    """Commitments stored, opened and processed, matched on commitmentindex."""
    u = unopened.select("commitmentindex", "committer", "commitmentdigest")
    o = opened.select("commitmentindex", "txnhash", "blocknumber", "bidder", "bid")
    p = processed.select("commitmentindex", "isslash")
    return u.join(o, "commitmentindex").join(p, "commitmentindex").select(
        "commitmentindex", "committer", "commitmentdigest", "txnhash", "blocknumber", "bidder", "bid", "isslash"
    )


def l1_inclusion_join(opened: DataFrame, l1: DataFrame) -> DataFrame:
    """Opened rows matched to stored L1 rows by exact ``'0x' || txnhash = hash``."""
    o = opened.select("commitmentindex", prefix_hex("txnhash").alias("txnhash"), F.col("blocknumber").alias("inc_block_number"))
    l = l1.select("hash", F.col("block_number").alias("l1_block_number"), F.col("extra_data").alias("builder_graffiti"))
    return o.join(l, o.txnhash == l.hash).select(
        "commitmentindex",
        "txnhash",
        "inc_block_number",
        "hash",
        "l1_block_number",
        "builder_graffiti",
        (F.col("l1_block_number") - F.col("inc_block_number")).alias("block_delay"),
    )


def with_pricing(df: DataFrame) -> DataFrame:
    """Add bid_eth, date, decay_multiplier and decayed_bid_eth.

    ``date`` is the L1 ``timestamp`` read as epoch milliseconds; the multiplier
    is :func:`chainlog.functions.columns.decay_multiplier` and is named once.
    """
    mult = decay_multiplier("decaystarttimestamp", "decayendtimestamp", "dispatchtimestamp")
    return (
        df.withColumn("bid_eth", wei_to_eth("bid"))
        .withColumn("date", epoch_ms_to_timestamp("timestamp"))
        .withColumn("decay_multiplier", mult)
        .withColumn("decayed_bid_eth", F.col("decay_multiplier") * F.col("bid_eth"))
    )


def preconf_txs(unopened: DataFrame, opened: DataFrame, processed: DataFrame, l1: DataFrame) -> DataFrame:
    """One priced row per stored, opened and processed commitment whose transaction is on L1."""
    u = unopened.select("commitmentindex", "committer", "commitmentdigest")
    p = processed.select("commitmentindex", "isslash")
    o = opened.select(
        "commitmentindex",
        prefix_hex("txnhash").alias("txnhash"),
        F.col("blocknumber").alias("inc_block_number"),
        "bidder",
        "bid",
        "decaystarttimestamp",
        "decayendtimestamp",
        "dispatchtimestamp",
    )
    l = l1.select("hash", "timestamp", F.col("extra_data").alias("builder_graffiti"))
    joined = u.join(o, "commitmentindex").join(p, "commitmentindex")
    joined = joined.join(l, joined.txnhash == l.hash)
    return with_pricing(joined).select(*PRECONF_COLUMNS)


def commitment_decay(opened: DataFrame) -> DataFrame:
    """Price every opened row: bid in ETH, multiplier, decayed bid, window and dispatch offset."""
    mult = decay_multiplier("decaystarttimestamp", "decayendtimestamp", "dispatchtimestamp")
    return opened.select(
        "commitmentindex",
        "txnhash",
        wei_to_eth("bid").alias("bid_eth"),
        mult.alias("decay_multiplier"),
        (mult * wei_to_eth("bid")).alias("decayed_bid_eth"),
        (F.col("decayendtimestamp") - F.col("decaystarttimestamp")).alias("window_ms"),
        (F.col("dispatchtimestamp") - F.col("decaystarttimestamp")).alias("dispatch_offset_ms"),
    )


def recent_preconfs(preconf: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` rows by promised block, NULL blocks first, in a total order."""
    first = [
        F.col("inc_block_number").desc_nulls_first(),
        F.col("commitmentindex").asc_nulls_first(),
        F.col("hash").asc_nulls_first(),
    ]
    rest = [F.col(c).asc_nulls_first() for c in preconf.columns if c not in ("inc_block_number", "commitmentindex", "hash")]
    return preconf.orderBy(*first, *rest).limit(int(n))


SERVICE_ROW_CAP = 1000


def capped_read(preconf: DataFrame, n: int = SERVICE_ROW_CAP) -> DataFrame:
    """A read as the service returns it: at most 1,000 rows, in key order."""
    first = [F.col("commitmentindex").asc_nulls_first(), F.col("hash").asc_nulls_first()]
    rest = [F.col(c).asc_nulls_first() for c in preconf.columns if c not in ("commitmentindex", "hash")]
    return preconf.orderBy(*first, *rest).limit(min(int(n), SERVICE_ROW_CAP))


def filter_by_bidder(preconf: DataFrame, bidder: str | None = None) -> DataFrame:
    """Rows of one bidder, compared exactly.

    Without a bidder, the one with the most rows (ties to the smallest value)
    is chosen by an aggregation on the cluster and applied as a semi join.
    """
    if bidder is not None:
        return preconf.where(F.col("bidder") == F.lit(bidder))
    top = (
        preconf.where(F.col("bidder").isNotNull())
        .groupBy("bidder")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("bidder").asc())
        .limit(1)
        .select("bidder")
    )
    return preconf.join(F.broadcast(top), "bidder", "left_semi").select(*preconf.columns)
