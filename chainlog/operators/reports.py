"""Reports over the served view, the lifecycle and the chain tables.

All of them are grouped aggregations that combine map-side before the
shuffle, so a hot bidder or committer costs one partial row per task.  Exact
percentiles first count each (group, value) pair and then walk the distinct
values in value ranges, so no task ever holds a whole group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlog.functions.columns import MICROS_PER_HOUR, utc_date, utc_hour, wei_to_eth


def count_rows() -> Column:
    return F.count(F.lit(1))


def count_true(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.count(F.when(c, F.lit(1)))


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    ranks: dict[str, tuple[int, int]],
    width: int = 1024,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Nearest-rank percentiles, exactly: per group the value at position ceil(n * a / b).

    ``ranks`` maps an output name to the fraction ``(a, b)``; positions are
    computed in integer arithmetic.  Rows are first reduced to
    ``(group, value, count)`` on the map side.  Integer values are then cut
    into ranges of ``width`` consecutive values: a running count runs inside
    each (group, range), and a prefix over the per-range totals gives each
    range its offset.  A hot group is therefore spread over many tasks, each
    holding at most ``width`` distinct values.  NULL is a group.  Returns the
    groups with ``n``, ``min``, ``max``, one column per rank and the ``extra``
    aggregates, which see one row per distinct value with its count ``cnt``.
    """
    groups = list(groups)
    if not groups:
        raise ValueError("exact_percentiles needs at least one group column; see running_counts")
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(count_rows().alias("cnt"))
        .withColumn("bucket", F.floor(F.col(value) / F.lit(width)).cast("long"))
    )
    within = Window.partitionBy(*groups, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("cum_in", F.sum("cnt").over(within))
    totals = counts.groupBy(*groups, "bucket").agg(F.sum("cnt").alias("tot"))
    prefix = Window.partitionBy(*groups).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select(
        *groups,
        "bucket",
        (F.sum("tot").over(prefix) - F.col("tot")).alias("offset"),
        F.sum("tot").over(Window.partitionBy(*groups)).alias("n"),
    )
    c, o = counts.alias("c"), offsets.alias("o")
    cond = [F.col(f"c.{g}").eqNullSafe(F.col(f"o.{g}")) for g in groups] + [F.col("c.bucket") == F.col("o.bucket")]
    walked = c.join(o, cond).select(
        *[F.col(f"c.{g}").alias(g) for g in groups],
        F.col(f"c.{value}").alias(value),
        F.col("c.cnt").alias("cnt"),
        (F.col("o.offset") + F.col("c.cum_in")).alias("cum"),
        F.col("o.n").alias("n"),
    )
    picks = []
    for name, (a, b) in ranks.items():
        pos = F.floor((F.col("n") * F.lit(a) + F.lit(b - 1)) / F.lit(b)).cast("long")
        pos = F.greatest(pos, F.lit(1))
        hit = (F.col("cum") >= pos) & (F.col("cum") - F.col("cnt") < pos)
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    return walked.groupBy(*groups).agg(
        F.first("n").alias("n"), F.min(value).alias("min"), F.max(value).alias("max"), *picks, *extra
    )


def bidder_daily_spend(preconf: DataFrame) -> DataFrame:
    return (
        preconf.withColumn("day", utc_date("date"))
        .groupBy("bidder", "day")
        .agg(
            count_rows().alias("commitments"),
            count_true("isslash").alias("slashed"),
            F.countDistinct("hash").alias("included_txs"),
            F.sum("bid_eth").alias("bid_eth_sum"),
            F.sum("decayed_bid_eth").alias("decayed_bid_eth_sum"),
        )
    )


def committer_slash_rate(lifecycle: DataFrame) -> DataFrame:
    slashed_bid = F.when(F.col("isslash") & F.col("bid").isNotNull(), wei_to_eth("bid"))
    agg = lifecycle.groupBy("committer").agg(
        count_rows().alias("processed"),
        count_true("isslash").alias("slashed"),
        F.count(F.when(F.col("isslash").isNull(), F.lit(1))).alias("unknown"),
        F.coalesce(F.sum(slashed_bid), F.lit(0.0)).alias("bid_eth_slashed"),
    )
    known = F.col("processed") - F.col("unknown")
    rate = F.when(known != 0, F.col("slashed").cast("double") / known.cast("double"))
    return agg.select("committer", "processed", "slashed", "unknown", rate.alias("slash_rate"), "bid_eth_slashed")


def builder_inclusion_share(preconf: DataFrame) -> DataFrame:
    total = preconf.agg(count_rows()).scalar()
    agg = preconf.groupBy("builder_graffiti").agg(
        count_rows().alias("commitments"),
        F.countDistinct("hash").alias("l1_txs"),
        F.countDistinct("bidder").alias("bidders"),
        F.sum("decayed_bid_eth").alias("decayed_bid_eth_sum"),
    )
    return agg.select(
        "builder_graffiti",
        "commitments",
        "l1_txs",
        "bidders",
        (F.col("commitments").cast("double") / total.cast("double")).alias("share"),
        "decayed_bid_eth_sum",
    )


def builder_label(c: Column | str) -> Column:
    """Trimmed (Unicode white space) and lower-cased label; empty becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def builder_label_variants(chain_txs: DataFrame) -> DataFrame:
    l1 = chain_txs.where(F.col("chain") == "l1").withColumn("label", builder_label("extra_data"))
    agg = l1.groupBy("label").agg(
        F.countDistinct("extra_data").alias("distinct_values"),
        F.max(F.col("extra_data").isNull().cast("int")).alias("has_null"),
        F.countDistinct("block_number").alias("blocks"),
        F.countDistinct("hash").alias("txs"),
    )
    return agg.select(
        "label", (F.col("distinct_values") + F.col("has_null")).cast("long").alias("variants"), "blocks", "txs"
    )


def top_bidders(preconf: DataFrame, k: int = 10) -> DataFrame:
    per = (
        preconf.where(F.col("bidder").isNotNull())
        .groupBy("bidder")
        .agg(
            F.coalesce(F.sum("decayed_bid_eth"), F.lit(0.0)).alias("decayed_bid_eth_sum"),
            count_rows().alias("commitments"),
        )
    )
    order = [F.col("decayed_bid_eth_sum").desc(), F.col("bidder").asc()]
    top = per.orderBy(*order).limit(int(k))
    # The window spans the k rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "bidder", "decayed_bid_eth_sum", "commitments"
    )


def commitment_funnel(unopened: DataFrame, opened: DataFrame, processed: DataFrame, preconf: DataFrame) -> DataFrame:
    parts = [
        unopened.select("commitmentindex", F.col("timestamp").alias("ts"), F.lit(1).alias("s"), F.lit(0).alias("o"), F.lit(0).alias("p"), F.lit(0).alias("v")),
        opened.select("commitmentindex", F.lit(None).cast("timestamp").alias("ts"), F.lit(0).alias("s"), F.lit(1).alias("o"), F.lit(0).alias("p"), F.lit(0).alias("v")),
        processed.select("commitmentindex", F.lit(None).cast("timestamp").alias("ts"), F.lit(0).alias("s"), F.lit(0).alias("o"), F.lit(1).alias("p"), F.lit(0).alias("v")),
        preconf.select("commitmentindex", F.lit(None).cast("timestamp").alias("ts"), F.lit(0).alias("s"), F.lit(0).alias("o"), F.lit(0).alias("p"), F.lit(1).alias("v")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    per = stacked.groupBy("commitmentindex").agg(
        F.min("ts").alias("first_ts"), F.max("s").alias("s"), F.max("o").alias("o"), F.max("p").alias("p"), F.max("v").alias("v")
    )
    return (
        per.withColumn("day", utc_date("first_ts"))
        .groupBy("day")
        .agg(
            count_rows().alias("seen"),
            F.sum("s").cast("long").alias("stored"),
            F.sum("o").cast("long").alias("opened"),
            F.sum("p").cast("long").alias("processed"),
            F.sum("v").cast("long").alias("served"),
        )
    )


def lifecycle_gaps(unopened: DataFrame, opened: DataFrame, processed: DataFrame) -> DataFrame:
    stacked = (
        unopened.select("commitmentindex", F.lit(1).alias("s"), F.lit(0).alias("o"), F.lit(0).alias("p"))
        .unionByName(opened.select("commitmentindex", F.lit(0).alias("s"), F.lit(1).alias("o"), F.lit(0).alias("p")))
        .unionByName(processed.select("commitmentindex", F.lit(0).alias("s"), F.lit(0).alias("o"), F.lit(1).alias("p")))
    )
    per = stacked.groupBy("commitmentindex").agg(F.max("s").alias("s"), F.max("o").alias("o"), F.max("p").alias("p"))
    return per.where((F.col("s") + F.col("o") + F.col("p")) < 3).select(
        "commitmentindex",
        (F.col("s") == 1).alias("has_stored"),
        (F.col("o") == 1).alias("has_opened"),
        (F.col("p") == 1).alias("has_processed"),
    )


def commitment_inclusion_delay(preconf: DataFrame) -> DataFrame:
    delays = preconf.select("committer", (F.col("timestamp") - F.col("decayendtimestamp")).alias("delay_ms"))
    p = exact_percentiles(delays, ["committer"], "delay_ms", {"median_ms": (1, 2), "p90_ms": (9, 10)})
    return p.select("committer", F.col("n").cast("long"), F.col("min").alias("min_ms"), "median_ms", "p90_ms", F.col("max").alias("max_ms"))


def l1_block_commitments(preconf: DataFrame, l1: DataFrame) -> DataFrame:
    blocks = l1.select("hash", "block_number").distinct()
    joined = preconf.join(blocks, "hash")
    return joined.groupBy("block_number").agg(
        count_rows().alias("commitments"),
        F.countDistinct("hash").alias("l1_txs"),
        F.countDistinct("bidder").alias("bidders"),
        F.countDistinct("committer").alias("committers"),
        F.sum("bid_eth").alias("bid_eth_sum"),
        F.sum("decayed_bid_eth").alias("decayed_bid_eth_sum"),
        F.min("builder_graffiti").alias("builder_graffiti"),
    )


def approx_distinct_bidders_daily(preconf: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct bidders per day by HyperLogLog++; ``rsd`` 0.01 keeps days well within 5%."""
    return (
        preconf.where(F.col("date").isNotNull())
        .withColumn("day", utc_date("date"))
        .groupBy("day")
        .agg(count_rows().alias("commitments"), F.approx_count_distinct("bidder", rsd).alias("approx_bidders"))
    )


APPROX_QUANTILES = (0.5, 0.9, 0.99)


def approx_bid_quantiles(preconf: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, p90 and p99 of bid_eth by Spark's quantile sketch; rank error at most n / accuracy."""
    bids = preconf.where(F.col("bid_eth").isNotNull())
    qs = F.array(*[F.lit(q) for q in APPROX_QUANTILES])
    agg = bids.agg(count_rows().alias("n"), F.percentile_approx("bid_eth", qs, accuracy).alias("vals"))
    return agg.where(F.col("n") > 0).select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("v"))).alias("z"), "n"
    ).select(F.col("z.q").alias("q"), "n", F.col("z.v").alias("approx_bid_eth"))


def hourly_bid_volume_rolling(preconf: DataFrame) -> DataFrame:
    """Hourly totals with a trailing 24-hour sum.

    Each hour's totals are sent to itself and the 23 hours after it, then
    summed per receiving hour: a fully partitioned plan with no global window.
    """
    hourly = (
        preconf.where(F.col("date").isNotNull())
        .withColumn("hour", utc_hour("date"))
        .groupBy("hour")
        .agg(
            count_rows().alias("commitments"),
            F.coalesce(F.sum("decayed_bid_eth"), F.lit(0.0)).alias("decayed_bid_eth_sum"),
        )
    )
    shifted = hourly.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(23)),
                lambda i: F.timestamp_micros(F.unix_micros("hour") + i.cast("long") * F.lit(MICROS_PER_HOUR)),
            )
        ).alias("hour"),
        "commitments",
        "decayed_bid_eth_sum",
    )
    rolling = shifted.groupBy("hour").agg(
        F.sum("commitments").cast("long").alias("rolling_24h_commitments"),
        F.sum("decayed_bid_eth_sum").alias("rolling_24h_decayed_bid_eth"),
    )
    return hourly.join(rolling, "hour").select(
        "hour", "commitments", "decayed_bid_eth_sum", "rolling_24h_commitments", "rolling_24h_decayed_bid_eth"
    )


def committer_bidder_pairs(preconf: DataFrame) -> DataFrame:
    return preconf.groupBy("committer", "bidder").agg(
        count_rows().alias("commitments"),
        count_true("isslash").alias("slashed"),
        F.sum("decayed_bid_eth").alias("decayed_bid_eth_sum"),
        F.min("inc_block_number").alias("first_inc_block"),
        F.max("inc_block_number").alias("last_inc_block"),
    )


def slash_on_included(preconf: DataFrame, l1: DataFrame) -> DataFrame:
    blocks = l1.select("hash", F.col("block_number").alias("l1_block_number")).distinct()
    slashed = preconf.where(F.col("isslash"))
    return slashed.join(blocks, "hash", "left").select(
        "commitmentindex",
        "committer",
        "bidder",
        "hash",
        "inc_block_number",
        "l1_block_number",
        (F.col("l1_block_number") == F.col("inc_block_number")).alias("on_time"),
        "decayed_bid_eth",
    )


def tx_commitment_fanout(preconf: DataFrame) -> DataFrame:
    return preconf.groupBy("hash").agg(
        count_rows().alias("commitments"),
        F.countDistinct("commitmentindex").alias("distinct_commitments"),
        F.countDistinct("committer").alias("committers"),
        F.countDistinct("bidder").alias("bidders"),
        F.sum("decayed_bid_eth").alias("decayed_bid_eth_sum"),
        F.max("decay_multiplier").alias("max_decay_multiplier"),
    )


def block_placement(preconf: DataFrame, l1: DataFrame) -> DataFrame:
    """Per builder, how promised transactions stand to the ordinary ones of their L1 block.

    ``l1`` may repeat transactions.  The two kinds meet on their block and are
    counted as they meet; the gas limit of a block bounds both, and adaptive
    execution splits a block that holds more.  Transactions without a block
    meet none.
    """
    txs = l1.select("hash", "block_number", "transaction_index", "gas_price", F.col("extra_data").alias("builder")).dropDuplicates(["hash"])
    promised = txs.join(preconf.select("hash").distinct().withColumn("promised", F.lit(True)), "hash", "left")
    ordinary = promised.where("promised IS NULL").select("block_number", F.col("transaction_index").alias("at"), F.col("gas_price").alias("price"))
    ahead = F.col("transaction_index") < F.col("at")
    return (
        promised.where("promised")
        .join(ordinary.withColumn("met", F.lit(True)), "block_number", "left")
        .groupBy("builder", "hash")
        .agg(
            count_true("met").alias("pairs"),
            count_true(ahead).alias("ahead"),
            count_true(F.col("transaction_index") > F.col("at")).alias("behind"),
            count_true(ahead & (F.col("gas_price") < F.col("price"))).alias("ahead_for_less"),
        )
        .groupBy("builder")
        .agg(count_rows().alias("promised_txs"), *[F.sum(c).alias(c) for c in ("pairs", "ahead", "behind", "ahead_for_less")])
    )


def bid_rollup(preconf: DataFrame) -> DataFrame:
    agg = preconf.rollup("committer", "bidder").agg(
        F.grouping_id().alias("gid"),
        count_rows().alias("commitments"),
        F.sum("bid_eth").alias("bid_eth_sum"),
        F.sum("decayed_bid_eth").alias("decayed_bid_eth_sum"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return agg.select(level.alias("level"), "committer", "bidder", "commitments", "bid_eth_sum", "decayed_bid_eth_sum")


def _bucket_of(v: Column, splits: list[float], lo: int, hi: int) -> Column:
    """Number of ``splits`` strictly below ``v``, as a balanced comparison tree."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(v > F.lit(splits[mid]), _bucket_of(v, splits, mid + 1, hi)).otherwise(_bucket_of(v, splits, lo, mid))


def running_counts(counts: DataFrame, value: str, values_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``cum``, the number of rows with a value at or below each distinct value.

    ``counts`` holds one row per distinct ``value`` with its count ``cnt``.
    A quantile sketch cuts the values into ranges of about
    ``values_per_bucket`` distinct values, however many that takes; each range
    is summed in its own task, and the per-range totals, one row each, give
    every range its offset.  Exact, with no task holding more than one range.
    """
    as_double = F.col(value).cast("double")
    distinct = counts.count()
    buckets = max(1, -(-distinct // values_per_bucket))
    splits: list[float] = []
    if buckets > 1:
        fractions = [i / buckets for i in range(1, buckets)]
        sketch = counts.agg(F.percentile_approx(as_double, fractions, max(10_000, 20 * buckets)).alias("s")).first()
        splits = sorted({x for x in (sketch.s or []) if x is not None})
    bucketed = counts.withColumn("bucket", _bucket_of(as_double, splits, 0, len(splits)))
    within = Window.partitionBy("bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucketed = bucketed.withColumn("cum_in", F.sum("cnt").over(within))
    totals = bucketed.groupBy("bucket").agg(F.sum("cnt").alias("tot"))
    # One row for each range: the prefix over them is a small bounded window.
    prefix = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select(
        "bucket",
        (F.sum("tot").over(prefix) - F.col("tot")).alias("offset"),
        F.sum("tot").over(Window.partitionBy()).alias("n"),
    )
    joined = bucketed.join(F.broadcast(offsets), "bucket")
    return joined.select(value, "cnt", (F.col("offset") + F.col("cum_in")).alias("cum"), "n")


def bid_deciles(opened: DataFrame) -> DataFrame:
    """Exact nearest-rank decile boundaries of the bids, compared as unsigned integers.

    Bids are ``decimal(20,0)``, so values above 2^63 stay exact.  Decile d is
    the bid at position ceil(d * n / 10); ``rows_at_or_below`` counts the bids
    not above it.
    """
    counts = opened.where(F.col("bid").isNotNull()).groupBy("bid").agg(count_rows().alias("cnt"))
    walked = running_counts(counts, "bid")

    def hits(d):
        pos = F.floor((F.col("n") * d + F.lit(9)) / F.lit(10)).cast("long")
        return (F.col("cum") >= pos) & (F.col("cum") - F.col("cnt") < pos)

    return walked.select(
        F.explode(F.filter(F.sequence(F.lit(1), F.lit(10)), hits)).alias("decile"), "bid", "cum"
    ).select(F.col("decile").cast("int"), F.col("bid").alias("upper_bid"), F.col("cum").cast("long").alias("rows_at_or_below"))


def committer_on_time_rate(preconf: DataFrame, l1: DataFrame) -> DataFrame:
    """Per committer, how many served commitments landed in exactly the promised block.

    Each served row is matched to the L1 block of its transaction; rows with
    no promised block count as unknown.  ``on_time_rate`` is on-time rows
    over rows with a known block, NULL when there are none.
    """
    blocks = l1.select("hash", F.col("block_number").alias("l1_block")).distinct()
    rows = preconf.join(blocks, "hash", "left")
    delay = F.col("l1_block") - F.col("inc_block_number")
    agg = rows.groupBy("committer").agg(
        count_rows().alias("served"),
        count_true(delay == 0).alias("on_time"),
        count_true(delay > 0).alias("late"),
        count_true(delay < 0).alias("early"),
        count_true(F.col("inc_block_number").isNull()).alias("unknown_block"),
        count_true("isslash").alias("slashed"),
        count_true(F.col("isslash") & (delay == 0)).alias("slashed_on_time"),
    )
    known = F.col("served") - F.col("unknown_block")
    rate = F.when(known != 0, F.col("on_time").cast("double") / known.cast("double"))
    return agg.withColumn("on_time_rate", rate)
