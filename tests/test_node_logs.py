"""Jobs over the logs behind the landed batches, against a plain decoder and plain loops."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from chainlog.plans import logs, node_logs, views
from chainlog.sources.landed import EVENT_TABLES, STAKING_TABLES, key_columns
from chainlog.sources.store import Store
from tests.oracle import spark_rows
from tests.test_logs import plain_decode


def _rows(base, table):
    cur = duckdb.sql(f"SELECT * FROM '{base}/{table}.parquet'")
    names = [c.lower() for c in cur.columns]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module")
def plain_events(sf001):
    """Decoded node logs by log, and by table those that win their key."""
    rows, _ = plain_decode(sf001, "node_logs")
    fetched = {}
    for r in _rows(sf001, "node_logs"):
        k = (r["chain"], r["hash"], r["log_index"])
        fetched[k] = min(fetched.get(k, r["fetched_at"]), r["fetched_at"])
    decoded = defaultdict(dict)
    for chain, block, h, li, name, _, param, kind, value in rows:
        decoded[(name, chain, block, h, li)][param] = (kind, value)
    kept = {}
    for (name, chain, block, h, li), params in decoded.items():
        key = (name, block, params["valBLSPubKey"][1] if name in STAKING_TABLES else h)
        rank = (fetched[(chain, h, li)], li)
        if key not in kept or rank < kept[key][0]:
            kept[key] = (rank, h, li, params)
    return {(n, h, li): p for (n, _, _, h, li), p in decoded.items()}, kept


def _same(kind, decoded, landed):
    if landed is None or decoded is None:
        return False
    if kind.startswith(("uint", "int")):
        return int(decoded) == int(landed)
    if kind == "bool":
        return decoded == str(landed).lower()
    return decoded == landed if kind == "string" else decoded.lower() == landed.lower()


def test_comparison_equals_plain_loops(spark, sf001, plain_events):
    _, kept = plain_events
    spans = dict((c, (a, b)) for c, a, b in duckdb.sql(
        f"SELECT chain, min(block_number), max(block_number) FROM '{sf001}/node_logs.parquet' GROUP BY 1").fetchall())
    mine = {(n, h, li): (block, p) for (n, block, _), (_, h, li, p) in kept.items()}
    taken = {(n, block, key.lower()) for n, block, key in kept}
    landed = defaultdict(list)
    for t in EVENT_TABLES:
        low, high = spans["l1" if t in STAKING_TABLES else "protocol"]
        for r in _rows(sf001, t):
            if r["hash"] is not None and r["block_number"] is not None and low <= r["block_number"] <= high:
                landed[(t, r["hash"], r["log_index"])].append(r)
    want = set()
    for log in mine.keys() | landed.keys():
        here, there = mine.get(log), landed.get(log)
        differing = ()
        if here and there:
            differing = tuple(sorted(p for p, (k, v) in here[1].items() if not any(_same(k, v, r[p.lower()]) for r in there)))
            status = "differs" if differing else "match"
        elif here:
            status = "only_decoded"
        else:
            key = key_columns(log[0])[1]
            status = "displaced" if any((log[0], r["block_number"], (r[key] or "").lower()) in taken for r in there) else "only_landed"
        want.add((log[0], here[0] if here else min(r["block_number"] for r in there), log[1], log[2], status, differing))
    got = spark_rows(node_logs.decoded_event_tables(spark, sf001))
    assert len(got) == len(want) and set(got) == want
    assert {w[4] for w in want} == {"match", "differs", "only_decoded", "only_landed", "displaced"}


def test_recovery_fills_and_adds_what_the_logs_hold(spark, sf001, plain_events):
    decoded, kept = plain_events
    store = Store.fresh(spark, "recovered")
    got = {r.table_name: tuple(r)[1:] for r in node_logs.recover_lost_events(spark, sf001, store).collect()}
    for t in EVENT_TABLES:
        block, key = key_columns(t)
        best = {}
        for r in _rows(sf001, t):
            k, rank = (r[block], r[key]), (r["fetched_at"], r["log_index"])
            if None not in k and (k not in best or rank < best[k][0]):
                best[k] = (rank, r)
        params = {p.lower() for (n, *_), q in decoded.items() if n == t for p in q}
        filled = missing = 0
        for _, r in best.values():
            log = {p.lower(): v for p, (_, v) in decoded.get((t, r["hash"], r["log_index"]), {}).items()}
            for p in params:
                if r[p] is None:
                    filled, missing = (filled + 1, missing) if log.get(p) is not None else (filled, missing + 1)
        have = {(b, k.lower()) for b, k in best}
        added = sum((b, k.lower()) not in have for n, b, k in kept if n == t)
        assert got[t] == (len(best), filled, added, len(best) + added, missing)
    rows = store.read("staked")
    assert rows.where("size(filled) > 0 AND msgsender IS NOT NULL").count() == got["staked"][1] > 0


def test_served_view_from_logs_agrees_with_the_landed_batches(spark, sf001):
    store = Store.fresh(spark, "chain")
    rows = node_logs.chain_to_served_view(spark, sf001, store)
    assert dict(rows.dtypes)["bid"] == "decimal(38,0)"
    first = spark_rows(rows)
    tables = {t: store.stats(t)[0] for t in (*EVENT_TABLES, views.L1_TABLE)}
    assert all(tables.values()) and store.exists(views.SERVED_VIEW) and store.exists(views.STAKED_FIXED)
    landed = {(r.commitmentindex, r.hash): r for r in views.preconf_txs(spark, sf001).collect()}
    shared = [r for r in rows.collect() if (r.commitmentindex, r.hash) in landed]
    same = sum(r.bid == Decimal(landed[(r.commitmentindex, r.hash)].bid or -1) for r in shared)
    # A few logs hold another value than their batch.
    assert len(shared) > 0.9 * len(first) > 0 and same > 0.95 * len(shared)
    again = spark_rows(node_logs.chain_to_served_view(spark, sf001, store))
    assert sorted(map(repr, again)) == sorted(map(repr, first))
    assert tables == {t: store.stats(t)[0] for t in tables}


def test_onboarding_equals_one_full_run(spark, sf001):
    store = Store.fresh(spark, "onboard")
    got = {r.name: r for r in logs.onboard_events(spark, sf001, store=store).collect()}
    whole = defaultdict(set)
    for r in logs.ingest_raw_logs(spark, sf001).collect():
        whole[r.name].add((r.block_number, r.hash, r.log_index, r.fetched_at))
    for name, r in got.items():
        stored = {tuple(x) for x in store.read(name).select("block_number", "hash", "log_index", "fetched_at").collect()}
        assert stored == whole[name] and r.rows_after == len(stored) == r.rows_before + r.rows_added
        assert r.created == (name in logs.NEW_EVENTS)
        assert (r.first_block, r.last_block) == (min(x[0] for x in stored), max(x[0] for x in stored))
    raw, registry = logs._logs(spark, sf001)
    again = logs.onboard(store, raw, registry, logs.NEW_EVENTS, logs.DEFAULT_CUTOFF).collect()
    assert all(r.rows_added == 0 and not r.created for r in again)
