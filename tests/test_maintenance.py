"""Merging small files and dropping superseded snapshots."""

from __future__ import annotations
from chainlog.sources.store import Store


def test_folders_of_other_runs_stay(spark):
    first = Store.fresh(spark, "others")
    first.publish("t", spark.range(3))
    second = Store(spark, first.root)
    second.publish("t", spark.range(4))
    second.publish("t", spark.range(5))
    second.publish("t", spark.range(6))
    assert second.remove_superseded("t", keep=1) == 1
    assert second.remove_superseded("t") == 1 and second.remove_superseded("t") == 0
    assert sorted(r[0] for r in spark.read.parquet(f"{first.root}/t/snapshot-*").groupBy().count().collect()) == [9]
    assert second.read("t").count() == 6
