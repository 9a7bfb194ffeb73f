"""Reading landed tables: one Parquet dataset per table under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six decoded event batches, in the order reports list them.
EVENT_TABLES = (
    "unopenedcommitmentstored",
    "openedcommitmentstored",
    "openedcommitmentstoredv2",
    "commitmentprocessed",
    "staked",
    "staked_old",
)

# Tables keyed by validator key instead of the carrying transaction.
STAKING_TABLES = ("staked", "staked_old")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The landed rows of one table, exactly as delivered."""
    return spark.read.parquet(table_path(base, name))


def key_columns(table_name: str) -> list[str]:
    """Storage key of an event table, after name normalisation."""
    if table_name in STAKING_TABLES:
        return ["block_number", "valblspubkey"]
    return ["block_number", "hash"]
