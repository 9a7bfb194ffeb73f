"""Staking jobs over the stored rows of ``staked`` and ``staked_old``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chainlog.operators import staking
from chainlog.plans.ingest import DEFAULT_CUTOFF
from chainlog.plans.landed import STORED_STAKED_OLD_SQL, STORED_STAKED_SQL, Landed


def _pair(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    landed = Landed(spark, base)
    return landed.stored("staked"), landed.stored("staked_old")


def staked_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Stored staked rows with msgsender repaired from the old contract's originator."""
    return staking.staked_backfill(*_pair(spark, base))


_STAKING_CTES = f"""{STORED_STAKED_SQL},
{STORED_STAKED_OLD_SQL},
cand AS (
  SELECT valBLSPubKey AS k, arg_max(txOriginator, (block_number, log_index, txOriginator)) AS candidate
  FROM s_staked_old WHERE txOriginator IS NOT NULL GROUP BY valBLSPubKey),
fixed AS (
  SELECT s.block_number, s.valBLSPubKey AS valblspubkey, s.hash, s.log_index,
         (s.msgSender IS NOT NULL AND c.candidate IS NOT NULL AND c.candidate <> s.msgSender) AS changed,
         s.msgSender AS old_sender, c.candidate
  FROM s_staked s LEFT JOIN cand c ON c.k = s.valBLSPubKey)"""

STAKED_BACKFILL_SQL = f"""WITH {_STAKING_CTES}
SELECT block_number, valblspubkey, hash, log_index,
       CASE WHEN changed THEN candidate ELSE old_sender END AS msgsender, changed
FROM fixed"""


def staked_mismatch_count(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of staked and old rows whose senders disagree, and rows the repair changes."""
    return staking.staked_mismatch_count(*_pair(spark, base))


STAKED_MISMATCH_COUNT_SQL = f"""WITH {_STAKING_CTES}
SELECT (SELECT count(*) FROM s_staked s JOIN s_staked_old o ON s.valBLSPubKey = o.valBLSPubKey
        WHERE o.txOriginator IS NOT NULL AND s.msgSender IS NOT NULL AND s.msgSender <> o.txOriginator)
         AS mismatch_pairs,
       (SELECT count(*) FROM fixed WHERE changed) AS rows_to_change"""


def validator_stake_history(spark: SparkSession, base: str) -> DataFrame:
    """Each validator key's stakes across the old and new staking contracts."""
    return staking.validator_stake_history(*_pair(spark, base))


VALIDATOR_STAKE_HISTORY_SQL = f"""WITH {STORED_STAKED_SQL},
{STORED_STAKED_OLD_SQL},
b AS (SELECT valBLSPubKey AS k, block_number, amount, 'staked' AS src FROM s_staked
      UNION ALL SELECT valBLSPubKey, block_number, amount, 'staked_old' FROM s_staked_old)
SELECT k AS valblspubkey, count(*) AS stakes, count(*) FILTER (WHERE src = 'staked_old') AS old_stakes,
       count(*) FILTER (WHERE src = 'staked') AS new_stakes, min(block_number) AS first_block,
       max(block_number) AS last_block, CAST(sum(amount) AS DECIMAL(30,0)) AS total_amount
FROM b GROUP BY k"""


def validators_per_sender(spark: SparkSession, base: str) -> DataFrame:
    """Validators per staking sender after the sender repair."""
    return staking.validators_per_sender(staked_backfill(spark, base))


VALIDATORS_PER_SENDER_SQL = f"""WITH {_STAKING_CTES},
r AS (SELECT valblspubkey, CASE WHEN changed THEN candidate ELSE old_sender END AS msgsender, changed FROM fixed)
SELECT msgsender, count(DISTINCT valblspubkey) AS validators, count(*) AS rows,
       count(*) FILTER (WHERE changed) AS changed_rows
FROM r GROUP BY msgsender"""


def unmigrated_validators(spark: SparkSession, base: str) -> DataFrame:
    """Validator keys staked with only one of the two contracts."""
    return staking.unmigrated_validators(*_pair(spark, base))


UNMIGRATED_VALIDATORS_SQL = f"""WITH {STORED_STAKED_SQL},
{STORED_STAKED_OLD_SQL},
b AS (SELECT valBLSPubKey AS k, block_number, log_index, msgSender AS sender, 'staked' AS src FROM s_staked
      UNION ALL SELECT valBLSPubKey, block_number, log_index, txOriginator, 'staked_old' FROM s_staked_old)
SELECT k AS valblspubkey, min(src) AS only_in, count(*) AS rows, max(block_number) AS last_block,
       arg_max(sender, (block_number, log_index)) AS last_sender
FROM b GROUP BY k HAVING min(src) = max(src)"""


def operator_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Validator keys grouped into operator clusters through the addresses that staked them."""
    return staking.operator_clusters(*_pair(spark, base))


def operator_cluster_changes(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """How operator clusters merged or split since a cut-off, with the address that links most of each.

    A snapshot counts only a key's latest stake with each contract.
    """

    def snapshot(landed: Landed) -> tuple[DataFrame, DataFrame]:
        return tuple(staking.latest_stakes(landed.stored(t)) for t in ("staked", "staked_old"))

    return staking.cluster_changes(snapshot(Landed(spark, base, before=cutoff)), snapshot(Landed(spark, base)))
