"""Comparing event tables with the logs behind them, and repairing the tables from those logs.

Decoded logs carry ``params``, a map from every input name to its text value;
event tables carry one typed column per input, named in lower case.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG = ("hash", "log_index")


def _comparable(value: Column, solidity_type: str) -> Column:
    """A value as text that is equal for equal values: hex in lower case, numbers in plain digits."""
    if solidity_type.startswith(("uint", "int")):
        return value.try_cast("decimal(38,0)").cast("string")
    text = value.cast("string")
    return text if solidity_type == "string" else F.lower(text)


def compare_event(name: str, decoded: DataFrame, landed: DataFrame, inputs: Sequence[tuple[str, str]], key: str) -> DataFrame:
    """One event's decoded logs against its landed rows, one row per log that either side has.

    ``differing`` lists the inputs whose decoded value no landed row of the log
    holds.  A log that was not decoded is ``displaced`` when another decoded
    log took its place under the table's key, else ``only_landed``.  Landed
    copies of a log combine before the shuffle, so a log delivered many times
    costs one row per task.
    """
    inputs = sorted(inputs)
    columns = {p: p.strip().lower() for p, _ in inputs}
    wanted = decoded.where(F.col("name") == F.lit(name)).select(
        *LOG, F.col("block_number").alias("decoded_block"), *[F.col("params")[p].alias(f"d_{i}") for i, (p, _) in enumerate(inputs)]
    )
    held = [F.col(f"`{columns[p]}`") if columns[p] in landed.columns else F.lit(None) for p, _ in inputs]
    rows = landed.select(
        *LOG, "block_number", F.lower(F.col(key)).alias("key_value"), *[_comparable(c, t).alias(f"l_{i}") for i, (c, (_, t)) in enumerate(zip(held, inputs))]
    ).distinct()
    both = rows.join(wanted.withColumn("is_decoded", F.lit(True)), list(LOG), "full_outer")
    agrees = [F.coalesce(F.max(_decoded_text(i, t) == F.col(f"l_{i}")), F.lit(False)) for i, (_, t) in enumerate(inputs)]
    differing = F.array(*[F.when(~agree, F.lit(p)) for agree, (p, _) in zip(agrees, inputs)])
    logs = both.groupBy(*LOG).agg(
        F.coalesce(F.max("decoded_block"), F.min("block_number")).alias("block_number"),
        F.max(F.coalesce("is_decoded", F.lit(False))).alias("is_decoded"),
        F.max(F.col("block_number").isNotNull()).alias("is_landed"),
        F.array_compact(differing).alias("differing"),
    )
    taken = decoded.where(F.col("name") == F.lit(name)).select("block_number", F.lower("key_value").alias("key_value")).distinct()
    displaced = rows.join(taken, ["block_number", "key_value"], "left_semi").select(*LOG).distinct().withColumn("displaced", F.lit(True))
    status = (
        F.when(F.col("is_decoded") & F.col("is_landed"), F.when(F.size("differing") == 0, F.lit("match")).otherwise(F.lit("differs")))
        .when(F.col("is_decoded"), F.lit("only_decoded"))
        .when(F.col("displaced"), F.lit("displaced"))
        .otherwise(F.lit("only_landed"))
    )
    none = F.array().cast("array<string>")
    return logs.join(displaced, list(LOG), "left").select(
        F.lit(name).alias("name"),
        "block_number",
        *LOG,
        status.alias("status"),
        F.when(F.col("is_decoded") & F.col("is_landed"), F.col("differing")).otherwise(none).alias("differing"),
    )


def _decoded_text(i: int, solidity_type: str) -> Column:
    return _comparable(F.col(f"d_{i}"), solidity_type)


def repair_event(
    name: str, stored: DataFrame, decoded: DataFrame, kept: DataFrame, inputs: Sequence[tuple[str, str]], keys: Sequence[str]
) -> DataFrame:
    """An event table's stored rows with their NULL parameters filled from the logs, and the events it never got.

    ``decoded`` holds every decoded log, ``kept`` those a store would keep.  A
    value that is there stays, also where the log says otherwise; one that the
    column cannot hold stays NULL.  ``filled`` lists the parameters filled in a
    row, and ``added`` marks the rows that come from a log alone.
    """
    types = {f.name: f.dataType for f in stored.schema.fields}
    params = {p.strip().lower(): p for p, _ in inputs if p.strip().lower() in types}
    logs = decoded.where(F.col("name") == F.lit(name)).select(*LOG, F.col("params").alias("log_params"))
    value = {c: F.col("log_params")[p].try_cast(types[c]) for c, p in params.items()}
    fills = [F.when(F.col(f"`{c}`").isNull() & value[c].isNotNull(), F.lit(c)) for c in params]
    repaired = stored.join(logs, list(LOG), "left").select(
        *[F.coalesce(F.col(f"`{c}`"), value[c]).alias(c) if c in params else F.col(f"`{c}`") for c in stored.columns],
        F.array_compact(F.array(*fills)).alias("filled"),
        F.lit(False).alias("added"),
    )
    block, key = keys
    # Hexadecimal keys are the same in either case.
    have = stored.select(F.col(block), F.lower(F.col(key)).alias("low_key")).distinct()
    lost = kept.where(F.col("name") == F.lit(name)).withColumn("low_key", F.lower("key_value")).join(have, [block, "low_key"], "left_anti")
    given = {c: F.col("params")[p].try_cast(types[c]) for c, p in params.items()}
    new = lost.select(
        *[(given[c] if c in given else F.col(f"`{c}`") if c in lost.columns else F.lit(None)).cast(types[c]).alias(c) for c in stored.columns],
        F.array().cast("array<string>").alias("filled"),
        F.lit(True).alias("added"),
    )
    return repaired.unionByName(new)


def repair_counts(table_name: str, repaired: DataFrame, inputs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows, filled and still missing values, and added rows of one repaired table."""
    params = [c for c in (p.strip().lower() for p, _ in inputs) if c in repaired.columns]
    missing = reduce(lambda a, b: a + b, [F.col(f"`{c}`").isNull().cast("long") for c in params], F.lit(0).cast("long"))
    old = ~F.col("added")
    return repaired.agg(
        F.count_if(old).alias("stored_rows"),
        F.coalesce(F.sum(F.size("filled")), F.lit(0)).cast("long").alias("filled_values"),
        F.count_if("added").alias("added_rows"),
        F.count(F.lit(1)).alias("final_rows"),
        F.coalesce(F.sum(F.when(old, missing)), F.lit(0)).cast("long").alias("null_values"),
    ).select(F.lit(table_name).alias("table_name"), "*")
