"""Reports over the served view, the commitment lifecycle and the L1 chain.

Each job takes a Spark session and the folder of landed tables.  Where a
report has an exact answer, a ``*_SQL`` constant states it for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.operators import reports
from chainlog.plans.landed import L1_FROM_EMPTY_CTE, LIFECYCLE_CTE, PRECONF_CTE, Landed


def bidder_daily_spend(spark: SparkSession, base: str) -> DataFrame:
    """Each bidder's served commitments, slashes and bids per UTC day."""
    return reports.bidder_daily_spend(Landed(spark, base).preconf())


BIDDER_DAILY_SPEND_SQL = f"""WITH {PRECONF_CTE}
SELECT bidder, CAST(date AS DATE) AS day, count(*) AS commitments, count(*) FILTER (WHERE isslash) AS slashed,
       count(DISTINCT hash) AS included_txs, sum(bid_eth) AS bid_eth_sum,
       sum(decayed_bid_eth) AS decayed_bid_eth_sum
FROM preconf GROUP BY bidder, CAST(date AS DATE)"""


def committer_slash_rate(spark: SparkSession, base: str) -> DataFrame:
    """How often each committer is slashed over its processed commitments."""
    return reports.committer_slash_rate(Landed(spark, base).lifecycle())


COMMITTER_SLASH_RATE_SQL = f"""WITH {LIFECYCLE_CTE},
agg AS (
  SELECT committer, count(*) AS processed, count(*) FILTER (WHERE isslash) AS slashed,
         count(*) FILTER (WHERE isslash IS NULL) AS unknown,
         coalesce(sum(CASE WHEN isslash AND bid IS NOT NULL THEN CAST(bid AS DOUBLE) / 1e18 END), 0.0)
           AS bid_eth_slashed
  FROM lifecycle GROUP BY committer)
SELECT committer, processed, slashed, unknown,
       CASE WHEN processed - unknown = 0 THEN NULL ELSE CAST(slashed AS DOUBLE) / (processed - unknown) END
         AS slash_rate,
       bid_eth_slashed
FROM agg"""


def builder_inclusion_share(spark: SparkSession, base: str) -> DataFrame:
    """Which L1 builders included the served commitments, and their share."""
    return reports.builder_inclusion_share(Landed(spark, base).preconf())


BUILDER_INCLUSION_SHARE_SQL = f"""WITH {PRECONF_CTE}
SELECT builder_graffiti, count(*) AS commitments, count(DISTINCT hash) AS l1_txs,
       count(DISTINCT bidder) AS bidders, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM preconf) AS share,
       sum(decayed_bid_eth) AS decayed_bid_eth_sum
FROM preconf GROUP BY builder_graffiti"""


def builder_label_variants(spark: SparkSession, base: str) -> DataFrame:
    """Builder labels after trimming and case folding, with their raw spellings."""
    return reports.builder_label_variants(Landed(spark, base).raw("chain_txs"))


BUILDER_LABEL_VARIANTS_SQL = r"""WITH t AS (
  SELECT *, nullif(lower(regexp_replace(extra_data, '^\s+|\s+$', '', 'g')), '') AS label
  FROM chain_txs WHERE chain = 'l1')
SELECT label, count(DISTINCT extra_data) + max(CASE WHEN extra_data IS NULL THEN 1 ELSE 0 END) AS variants,
       count(DISTINCT block_number) AS blocks, count(DISTINCT hash) AS txs
FROM t GROUP BY label"""


def top_bidders(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k bidders with the largest decayed bid value."""
    return reports.top_bidders(Landed(spark, base).preconf(), k)


TOP_BIDDERS_SQL = f"""WITH {PRECONF_CTE},
per AS (SELECT bidder, coalesce(sum(decayed_bid_eth), 0.0) AS s, count(*) AS c
        FROM preconf WHERE bidder IS NOT NULL GROUP BY bidder)
SELECT CAST(row_number() OVER (ORDER BY s DESC, bidder) AS INTEGER) AS rank, bidder, s AS decayed_bid_eth_sum,
       c AS commitments
FROM per ORDER BY rank LIMIT 10"""


def commitment_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per day of first storage, how many commitments reached each lifecycle stage."""
    landed = Landed(spark, base)
    return reports.commitment_funnel(
        landed.stored("unopenedcommitmentstored"), landed.opened(), landed.stored("commitmentprocessed"), landed.preconf()
    )


COMMITMENT_FUNNEL_SQL = f"""WITH {PRECONF_CTE},
ids AS (SELECT commitmentIndex AS ci FROM s_unopened UNION SELECT commitmentindex FROM o_all
        UNION SELECT commitmentIndex FROM s_processed UNION SELECT commitmentindex FROM preconf),
su AS (SELECT commitmentIndex AS ci, min("timestamp") AS first_ts FROM s_unopened GROUP BY 1),
so AS (SELECT DISTINCT commitmentindex AS ci FROM o_all),
sp AS (SELECT DISTINCT commitmentIndex AS ci FROM s_processed),
sv AS (SELECT DISTINCT commitmentindex AS ci FROM preconf),
per AS (
  SELECT ids.ci, su.first_ts, su.ci IS NOT NULL AS s, so.ci IS NOT NULL AS o, sp.ci IS NOT NULL AS p,
         sv.ci IS NOT NULL AS v
  FROM ids LEFT JOIN su ON su.ci = ids.ci LEFT JOIN so ON so.ci = ids.ci LEFT JOIN sp ON sp.ci = ids.ci
  LEFT JOIN sv ON sv.ci = ids.ci)
SELECT CAST(first_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS seen, count(*) FILTER (WHERE s) AS stored,
       count(*) FILTER (WHERE o) AS opened, count(*) FILTER (WHERE p) AS processed,
       count(*) FILTER (WHERE v) AS served
FROM per GROUP BY 1"""


def lifecycle_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Commitments that miss one or two of the stored, opened and processed events."""
    landed = Landed(spark, base)
    return reports.lifecycle_gaps(
        landed.stored("unopenedcommitmentstored"), landed.opened(), landed.stored("commitmentprocessed")
    )


LIFECYCLE_GAPS_SQL = f"""WITH {LIFECYCLE_CTE},
ids AS (SELECT commitmentIndex AS ci FROM s_unopened UNION SELECT commitmentindex FROM o_all
        UNION SELECT commitmentIndex FROM s_processed),
per AS (
  SELECT ci, ci IN (SELECT commitmentIndex FROM s_unopened) AS has_stored,
         ci IN (SELECT commitmentindex FROM o_all) AS has_opened,
         ci IN (SELECT commitmentIndex FROM s_processed) AS has_processed
  FROM ids)
SELECT ci AS commitmentindex, has_stored, has_opened, has_processed FROM per
WHERE NOT (has_stored AND has_opened AND has_processed)"""


def commitment_inclusion_delay(spark: SparkSession, base: str) -> DataFrame:
    """Per committer, exact percentiles of how long after the decay end the L1 block came."""
    return reports.commitment_inclusion_delay(Landed(spark, base).preconf())


COMMITMENT_INCLUSION_DELAY_SQL = f"""WITH {PRECONF_CTE},
d AS (SELECT committer, "timestamp" - decayendtimestamp AS delay FROM preconf
      WHERE "timestamp" IS NOT NULL AND decayendtimestamp IS NOT NULL),
r AS (SELECT committer, delay, row_number() OVER (PARTITION BY committer ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY committer) AS n FROM d)
SELECT committer, n, min(delay) AS min_ms, max(CASE WHEN rn = (n + 1) // 2 THEN delay END) AS median_ms,
       max(CASE WHEN rn = (9 * n + 9) // 10 THEN delay END) AS p90_ms, max(delay) AS max_ms
FROM r GROUP BY committer, n"""


def l1_block_commitments(spark: SparkSession, base: str) -> DataFrame:
    """Per L1 block, the served commitments it included."""
    landed = Landed(spark, base)
    return reports.l1_block_commitments(landed.preconf(), landed.l1())


L1_BLOCK_COMMITMENTS_SQL = f"""WITH {PRECONF_CTE}
SELECT l.block_number, count(*) AS commitments, count(DISTINCT p.hash) AS l1_txs,
       count(DISTINCT p.bidder) AS bidders, count(DISTINCT p.committer) AS committers,
       sum(p.bid_eth) AS bid_eth_sum, sum(p.decayed_bid_eth) AS decayed_bid_eth_sum,
       min(p.builder_graffiti) AS builder_graffiti
FROM preconf p JOIN (SELECT DISTINCT hash, block_number FROM l1) l ON p.hash = l.hash
GROUP BY l.block_number"""


def approx_distinct_bidders_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day, the exact row count and a HyperLogLog estimate of distinct bidders."""
    return reports.approx_distinct_bidders_daily(Landed(spark, base).preconf())


def approx_bid_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, p90 and p99 of served bids from a quantile sketch."""
    return reports.approx_bid_quantiles(Landed(spark, base).preconf())


def hourly_bid_volume_rolling(spark: SparkSession, base: str) -> DataFrame:
    """Hourly served volume with a trailing 24-hour total."""
    return reports.hourly_bid_volume_rolling(Landed(spark, base).preconf())


HOURLY_BID_VOLUME_ROLLING_SQL = f"""WITH {PRECONF_CTE},
h AS (SELECT date_trunc('hour', date) AS hour, count(*) AS c, coalesce(sum(decayed_bid_eth), 0.0) AS s
      FROM preconf WHERE date IS NOT NULL GROUP BY 1)
SELECT a.hour, a.c AS commitments, a.s AS decayed_bid_eth_sum, sum(b.c) AS rolling_24h_commitments,
       sum(b.s) AS rolling_24h_decayed_bid_eth
FROM h a JOIN h b ON b.hour > a.hour - INTERVAL 24 HOUR AND b.hour <= a.hour
GROUP BY a.hour, a.c, a.s"""


def committer_bidder_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Served commitments between each committer and bidder."""
    return reports.committer_bidder_pairs(Landed(spark, base).preconf())


COMMITTER_BIDDER_PAIRS_SQL = f"""WITH {PRECONF_CTE}
SELECT committer, bidder, count(*) AS commitments, count(*) FILTER (WHERE isslash) AS slashed,
       sum(decayed_bid_eth) AS decayed_bid_eth_sum, min(inc_block_number) AS first_inc_block,
       max(inc_block_number) AS last_inc_block
FROM preconf GROUP BY committer, bidder"""


def slash_on_included(spark: SparkSession, base: str) -> DataFrame:
    """Slashed commitments whose promised transaction reached L1, with its block."""
    landed = Landed(spark, base)
    return reports.slash_on_included(landed.preconf(), landed.l1())


SLASH_ON_INCLUDED_SQL = f"""WITH {PRECONF_CTE}
SELECT p.commitmentindex, p.committer, p.bidder, p.hash, p.inc_block_number, l.block_number AS l1_block_number,
       l.block_number = p.inc_block_number AS on_time, p.decayed_bid_eth
FROM preconf p LEFT JOIN (SELECT DISTINCT hash, block_number FROM l1) l ON p.hash = l.hash
WHERE p.isslash"""


def tx_commitment_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Per included L1 transaction, the commitments, committers and bidders it carries."""
    return reports.tx_commitment_fanout(Landed(spark, base).preconf())


TX_COMMITMENT_FANOUT_SQL = f"""WITH {PRECONF_CTE}
SELECT hash, count(*) AS commitments, count(DISTINCT commitmentindex) AS distinct_commitments,
       count(DISTINCT committer) AS committers, count(DISTINCT bidder) AS bidders,
       sum(decayed_bid_eth) AS decayed_bid_eth_sum, max(decay_multiplier) AS max_decay_multiplier
FROM preconf GROUP BY hash"""


def bid_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Served bid value rolled up from (committer, bidder) to committer to a grand total."""
    return reports.bid_rollup(Landed(spark, base).preconf())


BID_ROLLUP_SQL = f"""WITH {PRECONF_CTE}
SELECT CAST(CASE grouping(committer, bidder) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       committer, bidder, count(*) AS commitments, sum(bid_eth) AS bid_eth_sum,
       sum(decayed_bid_eth) AS decayed_bid_eth_sum
FROM preconf GROUP BY ROLLUP (committer, bidder)"""


def bid_deciles(spark: SparkSession, base: str) -> DataFrame:
    """Exact decile boundaries of the opened-commitment bids."""
    return reports.bid_deciles(Landed(spark, base).opened())


BID_DECILES_SQL = f"""WITH {L1_FROM_EMPTY_CTE},
b AS (SELECT bid, row_number() OVER (ORDER BY bid) AS rn, count(*) OVER () AS n FROM o_all WHERE bid IS NOT NULL),
d AS (SELECT CAST(range AS INTEGER) AS decile FROM range(1, 11)),
picked AS (SELECT d.decile, b.bid AS upper_bid FROM d JOIN b ON b.rn = (d.decile * b.n + 9) // 10)
SELECT decile, upper_bid,
       (SELECT count(*) FROM o_all WHERE bid IS NOT NULL AND bid <= picked.upper_bid) AS rows_at_or_below
FROM picked"""


def slash_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """A slashing risk score for every opened commitment, from a logistic regression."""
    from chainlog.operators.risk import slash_risk

    landed = Landed(spark, base)
    events = [landed.stored(t).select("commitmentindex", "txnhash", "timestamp") for t in ("openedcommitmentstored", "openedcommitmentstoredv2")]
    opened_at = events[0].unionByName(events[1]).groupBy("commitmentindex", "txnhash").agg(F.unix_millis(F.min("timestamp")).alias("opened_at"))
    return slash_risk(
        landed.opened(), opened_at, landed.stored("unopenedcommitmentstored"), landed.stored("commitmentprocessed"), landed.raw("chain_txs")
    )


def committer_on_time_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per committer, served commitments that landed on time, early or late, with slashes."""
    landed = Landed(spark, base)
    return reports.committer_on_time_rate(landed.preconf(), landed.l1())


COMMITTER_ON_TIME_RATE_SQL = f"""WITH {PRECONF_CTE},
r AS (SELECT p.*, l.block_number - p.inc_block_number AS d
      FROM preconf p LEFT JOIN (SELECT DISTINCT hash, block_number FROM l1) l ON p.hash = l.hash),
a AS (SELECT committer, count(*) AS served, count(*) FILTER (WHERE d = 0) AS on_time,
             count(*) FILTER (WHERE d > 0) AS late, count(*) FILTER (WHERE d < 0) AS early,
             count(*) FILTER (WHERE inc_block_number IS NULL) AS unknown_block,
             count(*) FILTER (WHERE isslash) AS slashed, count(*) FILTER (WHERE isslash AND d = 0) AS slashed_on_time
      FROM r GROUP BY committer)
SELECT *, CASE WHEN served - unknown_block = 0 THEN NULL
               ELSE CAST(on_time AS DOUBLE) / (served - unknown_block) END AS on_time_rate
FROM a"""


def preconf_block_placement(spark: SparkSession, base: str) -> DataFrame:
    """Whether builders place promised transactions ahead of ordinary ones in their block, even at a lower gas price."""
    landed = Landed(spark, base)
    return reports.block_placement(landed.preconf(), landed.raw("chain_txs").where(F.col("chain") == "l1"))


PRECONF_BLOCK_PLACEMENT_SQL = f"""WITH {PRECONF_CTE},
t AS (SELECT DISTINCT ON (hash) *, hash IN (SELECT hash FROM preconf) AS promised FROM chain_txs WHERE chain = 'l1')
SELECT p.extra_data AS builder, count(DISTINCT p.hash) AS promised_txs, count(o.hash) AS pairs,
       count(*) FILTER (WHERE p.transaction_index < o.transaction_index) AS ahead,
       count(*) FILTER (WHERE p.transaction_index > o.transaction_index) AS behind,
       count(*) FILTER (WHERE p.transaction_index < o.transaction_index AND p.gas_price < o.gas_price) AS ahead_for_less
FROM t p LEFT JOIN t o ON o.block_number = p.block_number AND NOT o.promised
WHERE p.promised GROUP BY p.extra_data"""
