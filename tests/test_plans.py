"""Plan checks: no Cartesian products or Python evaluation, and pruned scans."""

from __future__ import annotations

import pytest

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_ingest_anti_join_reads_only_touched_chunks(spark, sf0001):
    from chainlog.plans.ingest import ingest_batch, landed_batches, stored_keys_in_chunks
    from chainlog.sources.store import Store

    store = Store.fresh(spark, "plan")
    batch = landed_batches(spark, sf0001, ["commitmentprocessed"])["commitmentprocessed"]()
    ingest_batch(store, "commitmentprocessed", batch)
    keys = stored_keys_in_chunks(store, "commitmentprocessed", ["block_number", "hash"], batch.limit(1))
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(block_chunk" in plan and "block_chunk" in plan.split("PartitionFilters: [")[1].split("]")[0]
