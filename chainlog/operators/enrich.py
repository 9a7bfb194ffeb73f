"""Finding the L1 transactions that opened commitments promise.

The lookup is a semi join of the chain's transactions against the wanted
hashes, so unknown hashes give nothing and a hash wanted twice is returned
once.  The cursor is a scalar subquery: it is computed on the cluster and
never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlog.functions.columns import ensure_hex_prefix
from chainlog.operators.dedup import first_per_key

L1_COLUMNS = (
    "hash",
    "block_number",
    "transaction_index",
    "from",
    "to",
    "value",
    "gas_price",
    "status",
    "timestamp",
    "extra_data",
)
L1_KEY = ("block_number", "hash")


def block_cursor(stored: DataFrame | None) -> Column:
    """Highest stored ``block_number`` as a scalar subquery; 0 when empty or missing."""
    if stored is None:
        return F.lit(0).cast("long")
    return stored.agg(F.coalesce(F.max("block_number"), F.lit(0)).cast("long")).scalar()


def pending_tx_hashes(opened: DataFrame, cursor: Column | int) -> DataFrame:
    """Promised hashes of opened rows above the cursor, unchanged and with repeats.

    This is the block-cursor rule: a commitment at or below the cursor is not
    listed again, even if its transaction was never found.
    """
    cursor = cursor if isinstance(cursor, Column) else F.lit(int(cursor)).cast("long")
    return opened.where(F.col("blocknumber") > cursor).select("txnhash", "blocknumber")


def l1_transactions(chain_txs: DataFrame) -> DataFrame:
    """The L1 chain's transactions, chain column dropped."""
    return chain_txs.where(F.col("chain") == "l1").select(*L1_COLUMNS)


def lookup_txs(chain_txs: DataFrame, wanted: DataFrame, column: str = "hash") -> DataFrame:
    """Distinct L1 transactions whose hash equals a wanted one (0x added when missing).

    ``wanted`` may repeat hashes; the semi join returns each transaction once.
    Exact repeats in ``chain_txs`` collapse.
    """
    return _matching(chain_txs, wanted, column).distinct()


def _matching(chain_txs: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    keys = wanted.select(ensure_hex_prefix(F.col(column)).alias("hash")).where(F.col("hash").isNotNull())
    return l1_transactions(chain_txs).join(keys, "hash", "left_semi")


def new_l1_rows(opened: DataFrame, chain_txs: DataFrame, stored_l1: DataFrame | None) -> DataFrame:
    """One enrichment step: L1 rows for hashes above the stored cursor, not yet stored.

    Per (block_number, hash) one row is kept, and keys already in the stored
    table are left out, so the result can be appended as it is.
    """
    pending = pending_tx_hashes(opened, block_cursor(stored_l1)).select(F.col("txnhash"))
    # Rows equal in (chain, hash) are copies, so no tie-break is needed and
    # only the selected columns are read.
    found = first_per_key(_matching(chain_txs, pending, "txnhash"), L1_KEY, [F.col("transaction_index").asc()], tie_break=False)
    if stored_l1 is not None:
        found = found.join(stored_l1.select(*L1_KEY), list(L1_KEY), "left_anti")
    return found.select(*L1_COLUMNS)


def promised_hashes(opened: DataFrame) -> DataFrame:
    """Every distinct prefixed hash that opened rows promise, whatever their block."""
    return opened.where(F.col("txnhash").isNotNull()).select(ensure_hex_prefix(F.col("txnhash")).alias("hash")).distinct()


def pending_gapfree(opened: DataFrame, stored_l1: DataFrame | None) -> DataFrame:
    """Every distinct prefixed promised hash with no stored L1 row, whatever its block.

    Late commitments and failed lookups stay listed until their transaction is
    stored, which the block cursor cannot guarantee.
    """
    hashes = promised_hashes(opened)
    if stored_l1 is None:
        return hashes
    return hashes.join(stored_l1.select("hash"), "hash", "left_anti")


def eligible_hashes(opened: DataFrame) -> DataFrame:
    """Distinct prefixed hashes a lookup from empty storage would ask for (blocknumber above 0)."""
    return promised_hashes(opened.where(F.col("blocknumber") > 0))
