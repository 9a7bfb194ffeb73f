"""Reports over the served view, against DuckDB or against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from chainlog.plans import reports
from tests.oracle import assert_same, duck

CASES = [
    ("bidder_daily_spend", reports.bidder_daily_spend, reports.BIDDER_DAILY_SPEND_SQL),
    ("committer_slash_rate", reports.committer_slash_rate, reports.COMMITTER_SLASH_RATE_SQL),
    ("builder_inclusion_share", reports.builder_inclusion_share, reports.BUILDER_INCLUSION_SHARE_SQL),
    ("builder_label_variants", reports.builder_label_variants, reports.BUILDER_LABEL_VARIANTS_SQL),
    ("top_bidders", reports.top_bidders, reports.TOP_BIDDERS_SQL),
    ("commitment_funnel", reports.commitment_funnel, reports.COMMITMENT_FUNNEL_SQL),
    ("lifecycle_gaps", reports.lifecycle_gaps, reports.LIFECYCLE_GAPS_SQL),
    ("commitment_inclusion_delay", reports.commitment_inclusion_delay, reports.COMMITMENT_INCLUSION_DELAY_SQL),
    ("l1_block_commitments", reports.l1_block_commitments, reports.L1_BLOCK_COMMITMENTS_SQL),
    ("hourly_bid_volume_rolling", reports.hourly_bid_volume_rolling, reports.HOURLY_BID_VOLUME_ROLLING_SQL),
    ("committer_bidder_pairs", reports.committer_bidder_pairs, reports.COMMITTER_BIDDER_PAIRS_SQL),
    ("slash_on_included", reports.slash_on_included, reports.SLASH_ON_INCLUDED_SQL),
    ("tx_commitment_fanout", reports.tx_commitment_fanout, reports.TX_COMMITMENT_FANOUT_SQL),
    ("bid_rollup", reports.bid_rollup, reports.BID_ROLLUP_SQL),
    ("bid_deciles", reports.bid_deciles, reports.BID_DECILES_SQL),
    ("committer_on_time_rate", reports.committer_on_time_rate, reports.COMMITTER_ON_TIME_RATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), duck(sf001), sql) > 0


def test_approx_distinct_bidders_within_five_percent(spark, sf001):
    from chainlog.plans.landed import Landed
    from chainlog.functions.columns import utc_date

    got = {r.day: (r.commitments, r.approx_bidders) for r in reports.approx_distinct_bidders_daily(spark, sf001).collect()}
    exact = (
        Landed(spark, sf001).preconf().where(F.col("date").isNotNull()).groupBy(utc_date("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("c"), F.countDistinct("bidder").alias("b")).collect()
    )
    assert len(got) == len(exact) > 0
    for r in exact:
        c, a = got[r.day]
        assert c == r.c
        assert abs(a - r.b) <= 0.05 * r.b


def test_approx_bid_quantiles_rank_error(spark, sf001):
    from chainlog.plans.landed import Landed

    bids = sorted(r.bid_eth for r in Landed(spark, sf001).preconf().where("bid_eth IS NOT NULL").select("bid_eth").collect())
    n = len(bids)
    rows = reports.approx_bid_quantiles(spark, sf001).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.n == n
        lo = bids.index(r.approx_bid_eth) + 1
        hi = n - bids[::-1].index(r.approx_bid_eth)
        target = r.q * n
        assert min(abs(k - target) for k in (lo, hi)) <= 0.01 * n or lo <= target <= hi


def test_running_counts_is_exact_across_buckets(spark):
    from chainlog.operators.reports import running_counts

    # Made-up values with heavy repeats; cum must be the count of values at or below.
    vals = [(v % 37, 1 + v % 5) for v in range(500)]
    df = spark.createDataFrame(vals, "bid long, cnt long").groupBy("bid").agg(F.sum("cnt").alias("cnt"))
    got = {r.bid: r.cum for r in running_counts(df, "bid", values_per_bucket=5).collect()}
    totals = {}
    for v, c in vals:
        totals[v] = totals.get(v, 0) + c
    acc = 0
    for v in sorted(totals):
        acc += totals[v]
        assert got[v] == acc
    assert not math.isnan(acc)


def test_slash_risk_model_scores_every_opened_commitment(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from chainlog.plans.landed import Landed
    from chainlog.sources.store import Store

    # Writes to a store leave observations in the session, which no task can carry.
    Store.fresh(spark, "before").append("rows", spark.range(3), partitioned=False)
    scored = reports.slash_risk_model(spark, sf01).cache()
    assert scored.count() == Landed(spark, sf01).opened().count()
    assert scored.where("risk < 0 OR risk > 1 OR risk IS NULL").count() == 0
    held = scored.where("held_out AND is_slash IS NOT NULL").withColumn("label", F.col("is_slash").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(held)
    assert auc > 0.75
