"""Staking tables: sender repair, stake history and operator clusters.

``staked`` (new contract) records ``msgsender``, often a router address;
``staked_old`` records ``txoriginator``.  The repair takes, per validator key,
the latest non-NULL old originator and substitutes it where the two disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlog.operators.components import connected_components

KEY = "valblspubkey"


def sender_candidates(old: DataFrame) -> DataFrame:
    """Per validator key, the txoriginator of its latest old row with one.

    Latest is the highest block_number, then the highest log_index.  ``max_by``
    combines map-side, so a key staked many times shuffles one row per task.
    """
    order = F.struct("block_number", "log_index", "txoriginator")
    return (
        old.where(F.col("txoriginator").isNotNull())
        .groupBy(KEY)
        .agg(F.max_by("txoriginator", order).alias("candidate"))
    )


def repaired(staked: DataFrame, old: DataFrame) -> DataFrame:
    """The staked rows, all columns kept, with ``msgsender`` repaired and ``changed`` telling where.

    A non-NULL msgsender that differs from the key's candidate is replaced; a
    NULL msgsender is never filled.  Applying the repair to its own output
    changes nothing.
    """
    joined = staked.join(sender_candidates(old), KEY, "left")
    changed = F.col("msgsender").isNotNull() & F.col("candidate").isNotNull() & (F.col("candidate") != F.col("msgsender"))
    sender = F.when(changed, F.col("candidate")).otherwise(F.col("msgsender")).alias("msgsender")
    return joined.select(*[sender if c == "msgsender" else F.col(f"`{c}`") for c in staked.columns], changed.alias("changed"))


def staked_backfill(staked: DataFrame, old: DataFrame) -> DataFrame:
    """Key, log and repaired sender of every stored staked row."""
    return repaired(staked, old).select("block_number", KEY, "hash", "log_index", "msgsender", "changed")


def mismatch_pairs(staked: DataFrame, old: DataFrame) -> DataFrame:
    """Number of (staked, old) row pairs on one key whose non-NULL senders differ.

    Counted without forming the pairs: per key, all pairs of non-NULL senders
    minus the pairs whose senders are equal, each side reduced to counts first.
    """
    s = staked.where(F.col("msgsender").isNotNull())
    o = old.where(F.col("txoriginator").isNotNull())
    s_key = s.groupBy(KEY).agg(F.count(F.lit(1)).alias("s_n"))
    o_key = o.groupBy(KEY).agg(F.count(F.lit(1)).alias("o_n"))
    all_pairs = s_key.join(o_key, KEY).agg(F.sum(F.col("s_n") * F.col("o_n")).alias("n"))
    s_val = s.groupBy(KEY, F.col("msgsender").alias("sender")).agg(F.count(F.lit(1)).alias("s_n"))
    o_val = o.groupBy(KEY, F.col("txoriginator").alias("sender")).agg(F.count(F.lit(1)).alias("o_n"))
    equal_pairs = s_val.join(o_val, [KEY, "sender"]).agg(F.sum(F.col("s_n") * F.col("o_n")).alias("n"))
    return all_pairs.select(
        (F.coalesce(F.col("n"), F.lit(0)) - F.coalesce(equal_pairs.scalar(), F.lit(0))).cast("long").alias("mismatch_pairs")
    )


def staked_mismatch_count(staked: DataFrame, old: DataFrame) -> DataFrame:
    """Mismatching pairs and the number of staked rows the repair would change."""
    to_change = staked_backfill(staked, old).agg(F.count(F.when(F.col("changed"), F.lit(1)))).scalar()
    return mismatch_pairs(staked, old).select("mismatch_pairs", to_change.cast("long").alias("rows_to_change"))


def _both(staked: DataFrame, old: DataFrame) -> DataFrame:
    new_rows = staked.select(KEY, "block_number", "log_index", "amount", F.col("msgsender").alias("sender"), F.lit("staked").alias("source"))
    old_rows = old.select(KEY, "block_number", "log_index", "amount", F.col("txoriginator").alias("sender"), F.lit("staked_old").alias("source"))
    return new_rows.unionByName(old_rows)


def validator_stake_history(staked: DataFrame, old: DataFrame) -> DataFrame:
    both = _both(staked, old)
    return both.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("stakes"),
        F.count(F.when(F.col("source") == "staked_old", F.lit(1))).alias("old_stakes"),
        F.count(F.when(F.col("source") == "staked", F.lit(1))).alias("new_stakes"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        F.sum("amount").cast("decimal(30,0)").alias("total_amount"),
    )


def validators_per_sender(backfilled: DataFrame) -> DataFrame:
    return backfilled.groupBy("msgsender").agg(
        F.countDistinct(KEY).alias("validators"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("changed"), F.lit(1))).alias("changed_rows"),
    )


def unmigrated_validators(staked: DataFrame, old: DataFrame) -> DataFrame:
    both = _both(staked, old)
    per = both.groupBy(KEY).agg(
        F.min("source").alias("lo"),
        F.max("source").alias("hi"),
        F.count(F.lit(1)).alias("rows"),
        F.max("block_number").alias("last_block"),
        F.max_by("sender", F.struct("block_number", "log_index")).alias("last_sender"),
    )
    return per.where(F.col("lo") == F.col("hi")).select(KEY, F.col("lo").alias("only_in"), "rows", "last_block", "last_sender")


def operator_clusters(staked: DataFrame, old: DataFrame) -> DataFrame:
    """Connected components of validator keys linked through shared sender addresses.

    Keys and senders are the nodes of one graph, told apart by a leading
    letter; keys sort first, so a component is named by its smallest key.  A
    key that no known sender staked is a cluster of its own.
    """
    both = _both(staked, old)
    node = F.concat(F.lit("k"), KEY)
    edges = both.where(F.col("sender").isNotNull()).select(node.alias("a"), F.concat(F.lit("s"), "sender").alias("b"))
    found = connected_components(edges, "a", "b")
    is_key = F.col("node").startswith("k")
    sizes = found.groupBy("component").agg(
        F.count(F.when(is_key, 1)).alias("validators"), F.count(F.when(~is_key, 1)).alias("senders")
    )
    linked = found.where(is_key).join(sizes, "component")
    named = linked.select(F.substring("node", 2, 2**31 - 1).alias(KEY), F.substring("component", 2, 2**31 - 1).alias("cluster_id"), "validators", "senders")
    alone = both.select(KEY).distinct().join(named.select(KEY), KEY, "left_anti")
    return named.unionByName(alone.select(KEY, F.col(KEY).alias("cluster_id"), F.lit(1).cast("long").alias("validators"), F.lit(0).cast("long").alias("senders")))


def latest_stakes(stored: DataFrame) -> DataFrame:
    """Per validator key the stored row with the highest block, so a key staked anew drops its old sender."""
    row = F.struct(*[F.col(f"`{c}`") for c in stored.columns])
    return stored.groupBy(KEY).agg(F.max_by(row, "block_number").alias("row")).select("row.*")


def cluster_changes(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """How the clusters of one stake snapshot went into those of a later one.

    Each snapshot is a pair of (staked, staked_old) rows.  One row per earlier
    and later cluster that share a key, with the address linked to most keys
    of the later cluster; keys staked since have no earlier cluster.
    """
    old = operator_clusters(*before).select(KEY, F.col("cluster_id").alias("before_id"))
    new = operator_clusters(*after).select(KEY, F.col("cluster_id").alias("after_id")).checkpoint()
    pairs = new.join(old, KEY, "left").groupBy("before_id", "after_id").agg(F.count(F.lit(1)).alias("validators")).checkpoint()
    merged = pairs.groupBy("after_id").agg(F.count("before_id").alias("merged_from"))
    split = pairs.where(F.col("before_id").isNotNull()).groupBy("before_id").agg(F.count(F.lit(1)).alias("split_into"))
    links = _both(*after).where(F.col("sender").isNotNull()).select(KEY, "sender").distinct().join(new, KEY)
    keys = links.groupBy("after_id", "sender").agg(F.count(F.lit(1)).alias("n"))
    routers = keys.groupBy("after_id").agg(F.min_by(F.struct("sender", "n"), F.struct(-F.col("n"), "sender")).alias("router"))
    return pairs.join(merged, "after_id").join(split, "before_id", "left").join(routers, "after_id", "left").select(
        "before_id",
        "after_id",
        "validators",
        "merged_from",
        "split_into",
        F.col("router.sender").alias("router"),
        F.coalesce("router.n", F.lit(0)).cast("long").alias("router_validators"),
    )
