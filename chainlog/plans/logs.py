"""Jobs over the raw chain logs, the event registry and the chain's transactions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.operators import decode, nested
from chainlog.plans.ingest import DEFAULT_CUTOFF, BatchReport, ingest_tables
from chainlog.plans.landed import Landed
from chainlog.sources.store import Store

SCAN_EVENT = "openedcommitmentstoredv2"
SCAN_START_BLOCK = 7_000_000
NESTED_TABLE = "nested_logs"


def _logs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    landed = Landed(spark, base)
    return landed.raw("raw_logs"), landed.raw("event_registry")


def decode_logs(spark: SparkSession, base: str) -> DataFrame:
    """Decoded parameters of every routed raw log that can be decoded."""
    return decode.decode_logs(*_logs(spark, base))


def decode_stored(spark: SparkSession, base: str) -> DataFrame:
    """Decoded parameters of every routed raw log, read from the table that also quarantines the rest.

    ``decoded_logs`` holds one row per routed log: its parameters, or the
    reason it cannot be decoded.
    """
    store = Store.fresh(spark, "decode")
    laid = decode.decode_layout(decode.route(*_logs(spark, base)))
    store.append(decode.DECODED_TABLE, decode.decoded_or_quarantined(laid))
    return decode.params_of_stored(store.read(decode.DECODED_TABLE))


def decode_nested_logs(spark: SparkSession, logs: DataFrame, params: list[dict]) -> DataFrame:
    """``logs`` (with ``data``) and ``params``, their parameters of the given nested types as text.

    ``nested_logs`` also keeps the logs that cannot be decoded, with the reason.
    """
    store = Store.fresh(spark, "nested")
    store.append(NESTED_TABLE, nested.decode_nested(logs, params), partitioned=False)
    return store.read(NESTED_TABLE).where(F.col("reason").isNull()).drop("reason")


def malformed_logs(spark: SparkSession, base: str) -> DataFrame:
    """Routed raw logs that cannot be decoded, with the reason."""
    raw, registry = _logs(spark, base)
    return decode.malformed_logs(decode.decode_layout(decode.route(raw, registry)))


def event_scan(spark: SparkSession, base: str, name: str = SCAN_EVENT, start_block: int = SCAN_START_BLOCK) -> DataFrame:
    """Raw logs of one configured event from a given block onward."""
    raw, registry = _logs(spark, base)
    return decode.event_scan(raw, registry, name, start_block)


EVENT_SCAN_SQL = f"""SELECT r.chain, r.block_number, r.hash, r.log_index, r.address, r.topics, r.data, r.fetched_at
FROM raw_logs r JOIN event_registry g
  ON g.name = '{SCAN_EVENT}' AND r.chain = g.chain AND r.address = g.address AND r.topics[1] = g.topic0
WHERE r.block_number >= {SCAN_START_BLOCK}"""


def imposter_logs(spark: SparkSession, base: str) -> DataFrame:
    """Contracts emitting a configured event's topic without being its configured emitter."""
    return decode.imposter_logs(*_logs(spark, base))


IMPOSTER_LOGS_SQL = """WITH l AS (SELECT chain, address, topics[1] AS topic0, hash, log_index FROM raw_logs
           WHERE len(topics) > 0),
f AS (SELECT * FROM l WHERE topic0 IN (SELECT topic0 FROM event_registry)
      AND NOT EXISTS (SELECT 1 FROM event_registry g WHERE g.chain = l.chain AND g.address = l.address
                      AND g.topic0 = l.topic0)),
c AS (SELECT chain, address, topic0, count(DISTINCT (hash, log_index)) AS logs FROM f GROUP BY 1, 2, 3),
n AS (SELECT topic0, string_agg(DISTINCT name, ',' ORDER BY name) AS registry_names FROM event_registry GROUP BY 1)
SELECT c.chain, c.address, c.topic0, c.logs, n.registry_names FROM c JOIN n ON c.topic0 = n.topic0"""


def contract_log_volume(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw logs per emitting contract, their span and how many are routed."""
    return decode.contract_log_volume(*_logs(spark, base))


CONTRACT_LOG_VOLUME_SQL = """WITH l AS (SELECT DISTINCT chain, address, hash, log_index, block_number,
                  CASE WHEN len(topics) > 0 THEN topics[1] END AS topic0 FROM raw_logs),
g AS (SELECT DISTINCT chain, address, topic0 FROM event_registry)
SELECT l.chain, l.address, count(*) AS logs, count(DISTINCT l.hash) AS txs, min(l.block_number) AS first_block,
       max(l.block_number) AS last_block, count(g.topic0) AS routed, count(DISTINCT l.topic0) AS topics0
FROM l LEFT JOIN g ON g.chain = l.chain AND g.address = l.address AND g.topic0 = l.topic0
GROUP BY l.chain, l.address"""


def approx_heavy_contracts(spark: SparkSession, base: str) -> DataFrame:
    """Contracts emitting at least 1% of all raw log rows, with their row counts."""
    raw, _ = _logs(spark, base)
    return decode.heavy_contracts(raw)


APPROX_HEAVY_CONTRACTS_SQL = """SELECT address, count(*) AS approx_logs FROM raw_logs GROUP BY address
HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_logs)"""


def attach_tx_data(spark: SparkSession, base: str) -> DataFrame:
    """Every raw log with its carrying transaction's and block's fields."""
    landed = Landed(spark, base)
    txs = landed.raw("chain_txs").select(
        "chain", "block_number", "hash", "from", "to", "transaction_index", "status",
        F.col("timestamp").alias("tx_timestamp"), "extra_data",
    ).distinct()
    return landed.raw("raw_logs").join(txs, ["chain", "block_number", "hash"], "left").select(
        "chain", "block_number", "hash", "log_index", "address", "topics", "data", "fetched_at",
        "from", "to", "transaction_index", "status", "tx_timestamp", "extra_data",
    )


ATTACH_TX_DATA_SQL = """SELECT r.chain, r.block_number, r.hash, r.log_index, r.address, r.topics, r.data, r.fetched_at,
       t."from", t."to", t.transaction_index, t.status, t."timestamp" AS tx_timestamp, t.extra_data
FROM raw_logs r LEFT JOIN (SELECT DISTINCT chain, block_number, hash, "from", "to", transaction_index, status,
                                  "timestamp", extra_data FROM chain_txs) t
  ON r.chain = t.chain AND r.block_number = t.block_number AND r.hash = t.hash"""


def bidder_deposits(spark: SparkSession, base: str) -> DataFrame:
    """Each bidder's registrations and deposits from decoded registry logs."""
    return decode.bidder_deposits(decode_logs(spark, base))


def committer_rewards(spark: SparkSession, base: str) -> DataFrame:
    """Each committer's rewards and slashes from decoded settlement logs."""
    return decode.committer_rewards(decode_logs(spark, base))


def event_inputs(registry: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """The (name, type) of every configured event's inputs, in declaration order."""
    rows = registry.select("name", F.transform("inputs", lambda p: F.struct(p["name"], p["type"])).alias("inputs")).collect()
    return {r.name: [(i[0], i[1]) for i in r.inputs] for r in rows}


def store_routed(
    store: Store, routed: DataFrame, registry: DataFrame, whole_numbers: bool = False
) -> tuple[DataFrame, DataFrame, list[BatchReport]]:
    """Decode routed logs into one typed table per configured event, and quarantine those that cannot be decoded.

    Returns the logs with their layout, the logs that insert-if-absent would
    store in an empty store, and a report per event.
    """
    laid = decode.decode_layout(routed).checkpoint()
    stored = decode.stored_decoded_logs(decode.decoded_logs_wide(decode.decoded_params(laid))).checkpoint()
    store.append_unseen("decode_quarantine", decode.malformed_logs(laid))
    tables = {name: decode.typed_table(stored, name, inputs, whole_numbers) for name, inputs in event_inputs(registry).items()}
    return laid, stored, ingest_tables(store, tables)


def _store_raw_logs(spark: SparkSession, base: str):
    raw, registry = _logs(spark, base)
    store = Store.fresh(spark, "rawlogs")
    laid, stored, reports = store_routed(store, decode.route(raw, registry), registry)
    return laid, stored, store, reports


def ingest_raw_logs(spark: SparkSession, base: str) -> DataFrame:
    """Decode raw logs and store them, deduplicated, in one typed table per configured event.

    Routed logs that cannot be decoded go to the ``decode_quarantine`` table.
    Returns the stored logs with their decoded parameters as a map.
    """
    return _store_raw_logs(spark, base)[1]


def multi_event_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Route every configured event of both chains to its own table and report per event.

    One row per registry entry: the routed logs (one per chain, hash and log
    index), those quarantined as undecodable, the rows its typed table holds
    afterwards, and the error if that table failed; a failure in one table
    does not stop the others.
    """
    laid, _, store, reports = _store_raw_logs(spark, base)
    per = laid.groupBy("chain", "name").agg(
        F.count(F.lit(1)).alias("routed_logs"), F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("quarantined_logs")
    )
    _, registry = _logs(spark, base)
    stored = spark.createDataFrame(
        [(r.table_name, store.stats(r.table_name)[0], r.error) for r in reports], "name string, stored_rows bigint, error string"
    )
    return (
        registry.select("chain", "name")
        .join(per, ["chain", "name"], "left")
        .join(stored, "name", "left")
        .select(
            "chain",
            "name",
            F.coalesce("routed_logs", F.lit(0)).cast("long").alias("routed_logs"),
            F.coalesce("quarantined_logs", F.lit(0)).cast("long").alias("quarantined_logs"),
            F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
            "error",
        )
    )


#: Events that the onboarding job adds unless told otherwise.
NEW_EVENTS = ("bidderregistered", "fundsrewarded", "fundsslashed", "unstaked")
ONBOARD_SCHEMA = "name string, rows_before bigint, rows_after bigint"


def onboard(store: Store, raw: DataFrame, registry: DataFrame, names: Sequence[str], since: dt.datetime) -> DataFrame:
    """Bring a running store up to a registry that has gained the events ``names``.

    The new events are filled from their first log on, the others with the
    logs landed from ``since`` on, whatever their block.  A log counts as
    landed when its first copy did, so a later copy of a log that could not be
    decoded does not replace it.  Only those logs are decoded.  Running the
    job again, also after a crash, adds nothing twice.

    One row per configured event; an event that failed keeps its rows, and
    ``ingest_failures`` in the store tells why.
    """
    before = {name: store.stats(name)[0] for name in event_inputs(registry)}
    routed = decode.route(raw, registry)
    store_routed(store, routed.where(F.col("name").isin(*names) | (F.col("fetched_at") >= F.lit(since))), registry)
    counts = store.spark.createDataFrame([(n, b, store.stats(n)[0]) for n, b in before.items()], ONBOARD_SCHEMA)
    blocks = [store.read(n).select(F.lit(n).alias("name"), "block_number") for n in before if store.exists(n)]
    spans = reduce(DataFrame.unionByName, blocks, store.spark.createDataFrame([], "name string, block_number bigint"))
    spans = spans.groupBy("name").agg(F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block"))
    return counts.join(spans, "name", "left").select(
        "name",
        ((F.col("rows_before") == 0) & (F.col("rows_after") > 0)).alias("created"),
        "rows_before",
        (F.col("rows_after") - F.col("rows_before")).alias("rows_added"),
        "rows_after",
        "first_block",
        "last_block",
    )


def onboard_events(
    spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF, names: Sequence[str] = NEW_EVENTS, store: Store | None = None
) -> DataFrame:
    """Store the logs landed before a cut-off without the events ``names``, then onboard those and catch up."""
    raw, registry = _logs(spark, base)
    store = store or Store.fresh(spark, "onboard")
    known = registry.where(~F.col("name").isin(*names))
    store_routed(store, decode.route(raw.where(F.col("fetched_at") < F.lit(cutoff)), known), known)
    return onboard(store, raw, registry, names, cutoff)
