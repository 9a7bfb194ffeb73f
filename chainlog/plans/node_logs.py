"""Jobs over ``node_logs``, the undecoded logs behind the landed event batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.functions.columns import normalize_name
from chainlog.operators import decode, recovery
from chainlog.operators.dedup import normalize_columns
from chainlog.plans import views
from chainlog.plans.landed import Landed
from chainlog.plans.logs import event_inputs, store_routed
from chainlog.sources.landed import EVENT_TABLES, STAKING_TABLES, key_columns
from chainlog.sources.store import Store


def chain_to_served_view(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """The served view built from undecoded logs alone.

    Decodes and stores the logs per event, reconciles the opened commitments,
    looks up their L1 transactions, repairs the staking senders, and publishes
    both views subject to their audits.  Returns the computed rows, published
    or not; none if an event table could not be stored.
    """
    landed = Landed(spark, base)
    store = store or Store.fresh(spark, "chain")
    registry = landed.raw("event_registry")
    store_routed(store, decode.route(landed.raw("node_logs"), registry), registry, whole_numbers=True)
    views.refresh_opened(store)
    views.enrich_l1(store, landed.raw("chain_txs"), gap_free=store.exists(views.L1_TABLE))
    views.repair_staking(store)
    served = views.refresh_served(store).rows
    wide = views.SERVED_SCHEMA.replace("bid decimal(20,0)", "bid decimal(38,0)")
    return spark.createDataFrame([], wide) if served is None else served


def _decoded(spark: SparkSession, base: str, label: str) -> tuple[Landed, DataFrame, DataFrame, dict]:
    """The landed tables, the node's decodable logs, those stored per event, and each event's inputs."""
    landed = Landed(spark, base)
    registry = landed.raw("event_registry")
    laid, stored, _ = store_routed(Store.fresh(spark, label), decode.route(landed.raw("node_logs"), registry), registry)
    return landed, laid, stored, event_inputs(registry)


def _span(logs: DataFrame, chain: str) -> Column:
    """Whether a row's block lies between the first and last block of a chain's logs."""
    mine = logs.where(F.col("chain") == F.lit(chain))
    return F.col("block_number").between(mine.agg(F.min("block_number")).scalar(), mine.agg(F.max("block_number")).scalar())


def decoded_event_tables(spark: SparkSession, base: str) -> DataFrame:
    """Each event's decoded logs compared with the batches landed for it, log by log.

    Landed rows count where the node's logs cover their block.  Only events
    that have a landed batch can agree; the logs of others are ``only_decoded``.
    """
    landed, _, stored, inputs = _decoded(spark, base, "compare")
    frames = []
    for name, params in inputs.items():
        if name in EVENT_TABLES:
            chain = "l1" if name in STAKING_TABLES else "protocol"
            rows = normalize_columns(landed.raw(name)).where(F.col("hash").isNotNull() & _span(landed.raw("node_logs"), chain))
            frames.append(recovery.compare_event(name, stored, rows, params, key_columns(name)[1]))
    others = stored.where(~F.col("name").isin(*EVENT_TABLES)).select(
        "name", "block_number", "hash", "log_index", F.lit("only_decoded").alias("status"), F.array().cast("array<string>").alias("differing")
    )
    return reduce(DataFrame.unionByName, frames, others)


def recover_lost_events(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Stored event tables repaired from the node's logs, published beside the landed ones; one report row per table.

    Each published row tells in ``filled`` and ``added`` what was recovered.
    """
    landed, laid, stored, inputs = _decoded(spark, base, "decode")
    store = store or Store.fresh(spark, "recovered")
    logs = decode.decoded_logs_wide(decode.decoded_params(laid)).checkpoint()
    reports = []
    for name in EVENT_TABLES:
        params = inputs.get(normalize_name(name), [])
        store.publish(name, recovery.repair_event(name, landed.stored(name), logs, stored, params, key_columns(name)))
        reports.append(recovery.repair_counts(name, store.read(name), params))
    return reduce(DataFrame.unionByName, reports)
