"""Staking jobs against DuckDB, a union-find brute force and hand-made rows."""

from __future__ import annotations

from collections import Counter

import pytest

from chainlog.operators import staking as ops
from chainlog.plans import staking
from chainlog.plans.landed import Landed
from tests.oracle import assert_same, duck

CASES = [
    ("staked_backfill", staking.staked_backfill, staking.STAKED_BACKFILL_SQL),
    ("staked_mismatch_count", staking.staked_mismatch_count, staking.STAKED_MISMATCH_COUNT_SQL),
    ("validator_stake_history", staking.validator_stake_history, staking.VALIDATOR_STAKE_HISTORY_SQL),
    ("validators_per_sender", staking.validators_per_sender, staking.VALIDATORS_PER_SENDER_SQL),
    ("unmigrated_validators", staking.unmigrated_validators, staking.UNMIGRATED_VALIDATORS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), duck(sf001), sql) > 0


def test_backfill_cases(spark):
    # Made-up keys and senders covering replace, keep, NULL sender and no candidate.
    schema_s = "block_number long, valblspubkey string, hash string, log_index int, msgsender string"
    schema_o = "block_number long, valblspubkey string, hash string, log_index int, txoriginator string"
    s = spark.createDataFrame(
        [(1, "k1", "h1", 0, "a"), (1, "k2", "h1", 1, "a"), (1, "k3", "h1", 2, None), (1, "k4", "h1", 3, "a")], schema_s
    )
    o = spark.createDataFrame(
        [(5, "k1", "x", 0, "b"), (6, "k2", "x", 0, None), (4, "k2", "y", 0, "a"), (5, "k3", "x", 1, "b")], schema_o
    )
    got = {r.valblspubkey: (r.msgsender, r.changed) for r in ops.staked_backfill(s, o).collect()}
    assert got == {"k1": ("b", True), "k2": ("a", False), "k3": (None, False), "k4": ("a", False)}
    again = ops.staked_backfill(ops.staked_backfill(s, o).drop("changed"), o)
    assert again.where("changed").count() == 0


def _union_find(edges, keys):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for k in keys:
        find(("k", k))
    for k, s in edges:
        a, b = find(("k", k)), find(("s", s))
        if a != b:
            parent[a] = b
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for members in comps.values():
        ks = sorted(n[1] for n in members if n[0] == "k")
        ss = [n for n in members if n[0] == "s"]
        for k in ks:
            out[k] = (ks[0], len(ks), len(ss))
    return out


def test_operator_clusters_equal_union_find(spark, sf001):
    landed = Landed(spark, sf001)
    s, o = landed.stored("staked"), landed.stored("staked_old")
    edges = [(r[0], r[1]) for r in s.select("valblspubkey", "msgsender").where("msgsender IS NOT NULL").collect()]
    edges += [(r[0], r[1]) for r in o.select("valblspubkey", "txoriginator").where("txoriginator IS NOT NULL").collect()]
    keys = {r[0] for r in s.select("valblspubkey").union(o.select("valblspubkey")).collect()}
    want = _union_find(edges, keys)
    got = {r.valblspubkey: (r.cluster_id, r.validators, r.senders) for r in ops.operator_clusters(s, o).collect()}
    assert got == want


def test_operator_clusters_chain(spark):
    # Made-up keys chained through senders: k1-a-k2-b-k3, and k4 alone.
    schema_s = "block_number long, valblspubkey string, hash string, log_index int, msgsender string, amount decimal(20,0)"
    schema_o = "block_number long, valblspubkey string, hash string, log_index int, txoriginator string, amount decimal(20,0)"
    s = spark.createDataFrame([(1, "k3", "h", 0, "b", None), (1, "k2", "h", 1, "a", None), (1, "k4", "h", 2, None, None)], schema_s)
    o = spark.createDataFrame([(1, "k1", "h", 0, "a", None), (2, "k2", "h", 0, "b", None)], schema_o)
    got = {r.valblspubkey: (r.cluster_id, r.validators, r.senders) for r in ops.operator_clusters(s, o).collect()}
    assert got == {"k1": ("k1", 3, 2), "k2": ("k1", 3, 2), "k3": ("k1", 3, 2), "k4": ("k4", 1, 0)}


def test_cluster_changes_equal_union_find(spark, sf001):
    cutoff = staking.DEFAULT_CUTOFF

    def snapshot(landed):
        links = []
        for table, sender in (("staked", "msgsender"), ("staked_old", "txoriginator")):
            latest = {}
            for r in landed.stored(table).select("valblspubkey", "block_number", sender).collect():
                if r[0] not in latest or r[1] > latest[r[0]][0]:
                    latest[r[0]] = (r[1], r[2])
            links += [(k, s) for k, (_, s) in latest.items()]
        edges = {(k, s) for k, s in links if s is not None}
        return {k: v[0] for k, v in _union_find(edges, {k for k, _ in links}).items()}, edges

    old, _ = snapshot(Landed(spark, sf001, before=cutoff))
    new, edges = snapshot(Landed(spark, sf001))
    pairs = Counter((old.get(k), c) for k, c in new.items())
    linked = Counter((new[k], s) for k, s in edges)
    want = set()
    for (b, a), n in pairs.items():
        count, router = min(((-m, s) for (c, s), m in linked.items() if c == a), default=(0, None))
        merged = sum(x is not None and y == a for x, y in pairs)
        want.add((b, a, n, merged, None if b is None else sum(x == b for x, _ in pairs), router, -count))
    got = [tuple(r) for r in staking.operator_cluster_changes(spark, sf001).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(w[3] > 1 for w in want)


def test_a_key_staked_anew_leaves_its_cluster(spark):
    # Made-up keys: k2 first staked through a, then through b.
    schema = "valblspubkey string, block_number long, log_index int, {} string, amount decimal(20,0)"
    rows = [("k1", 1, 0, "a", None), ("k2", 1, 1, "a", None)]
    old = spark.createDataFrame([], schema.format("txoriginator"))
    before = spark.createDataFrame(rows, schema.format("msgsender"))
    after = ops.latest_stakes(spark.createDataFrame([*rows, ("k2", 2, 0, "b", None), ("k3", 2, 1, None, None)], schema.format("msgsender")))
    got = {tuple(r) for r in ops.cluster_changes((before, old), (after, old)).collect()}
    assert got == {("k1", "k1", 1, 1, 2, "a", 1), ("k1", "k2", 1, 1, 2, "b", 1), (None, "k3", 1, 0, None, None, 0)}
