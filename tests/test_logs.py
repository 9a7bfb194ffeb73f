"""Raw-log jobs: DuckDB where SQL states the answer, a plain ABI decoder otherwise."""

from __future__ import annotations

import datetime
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from chainlog.operators import decode
from chainlog.plans import logs
from tests.oracle import assert_same, duck

CASES = [
    ("event_scan", logs.event_scan, logs.EVENT_SCAN_SQL),
    ("imposter_logs", logs.imposter_logs, logs.IMPOSTER_LOGS_SQL),
    ("contract_log_volume", logs.contract_log_volume, logs.CONTRACT_LOG_VOLUME_SQL),
    ("approx_heavy_contracts", logs.approx_heavy_contracts, logs.APPROX_HEAVY_CONTRACTS_SQL),
    ("attach_tx_data", logs.attach_tx_data, logs.ATTACH_TX_DATA_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), duck(sf001), sql) > 0


def _signed(word: str) -> int:
    v = int(word, 16)
    return v - (1 << 256) if v >= 1 << 255 else v


def plain_decode(base: str, table: str = "raw_logs"):
    """Decode the raw logs the way the ABI specification describes, one log at a time."""
    con = duckdb.connect()
    reg = {}
    for name, chain, address, topic0, inputs in con.execute(
        f"SELECT name, chain, address, topic0, inputs FROM '{base}/event_registry.parquet'"
    ).fetchall():
        reg[(chain, address, topic0)] = (name, inputs)
    best = {}
    for chain, block, h, li, address, topics, data, fetched in con.execute(
        f"SELECT chain, block_number, hash, log_index, address, topics, data, fetched_at FROM '{base}/{table}.parquet'"
    ).fetchall():
        if not topics or (chain, address, topics[0]) not in reg:
            continue
        k = (chain, h, li)
        if k not in best or fetched < best[k][-1]:
            best[k] = (chain, block, h, li, address, topics, data, fetched)
    rows, bad = [], {}
    for chain, block, h, li, address, topics, data, _ in best.values():
        name, inputs = reg[(chain, address, topics[0])]
        n_idx = sum(1 for p in inputs if p["indexed"])
        body = (data[2:] if data[:2] in ("0x", "0X") else data).lower()
        nbytes = len(body) / 2
        key = (chain, block, h, li, name)
        if len(topics) != n_idx + 1:
            bad[key] = "topic_count"
            continue
        if len(body) % 2 or any(c not in "0123456789abcdef" for c in body):
            bad[key] = "odd_hex"
            continue
        if len(body) < 64 * (len(inputs) - n_idx):
            bad[key] = "short_data"
            continue
        out, ti, di, broken = [], 0, 0, False
        for pos, p in enumerate(inputs):
            t = p["type"]
            if p["indexed"]:
                word = topics[1 + ti][2:].lower()
                ti += 1
            else:
                word = body[di * 64:(di + 1) * 64]
                di += 1
            content = None
            if t in ("bytes", "string") and not p["indexed"]:
                off = int(word, 16)
                if off + 32 > nbytes:
                    broken = True
                    break
                length = int(body[off * 2:off * 2 + 64], 16)
                if off + 32 + length > nbytes:
                    broken = True
                    break
                content = body[off * 2 + 64:off * 2 + 64 + length * 2]
            if t == "address":
                v = "0x" + word[24:]
            elif t == "bool":
                v = "true" if int(word, 16) else "false"
            elif t.startswith("uint"):
                v = str(int(word, 16))
            elif t.startswith("int"):
                v = str(_signed(word))
            elif content is not None:
                v = bytes.fromhex(content).decode("utf-8", errors="replace") if t == "string" else "0x" + content
            elif t.startswith("bytes") and t[5:].isdigit():
                v = "0x" + word[: 2 * int(t[5:])]
            else:
                v = "0x" + word
            out.append((chain, block, h, li, name, pos, p["name"], t, v))
        if broken:
            bad[key] = "bad_offset"
        else:
            rows.extend(out)
    return rows, bad


@pytest.fixture(scope="module")
def plain(sf001):
    return plain_decode(sf001)


def test_decode_logs_equals_plain_decoder(spark, sf001, plain):
    rows, _ = plain
    got = Counter(tuple(r) for r in logs.decode_logs(spark, sf001).collect())
    assert got == Counter(rows)
    assert len(rows) > 0


def test_malformed_logs_equal_plain_decoder(spark, sf001, plain):
    _, bad = plain
    got = {tuple(r[:5]): r[5] for r in logs.malformed_logs(spark, sf001).collect()}
    assert got == bad
    assert bad


def test_malformed_reasons_on_made_up_logs(spark):
    from chainlog.operators import decode

    # Made-up registry row and logs, one per failure reason plus one good log.
    reg = spark.createDataFrame(
        [("e", "protocol", "0xc", "0xt", "E", [("who", "address", True), ("n", "uint256", False), ("s", "string", False)])],
        "name string, chain string, address string, topic0 string, event string, "
        "inputs array<struct<name:string,type:string,indexed:boolean>>",
    )

    def word(v):
        return format(v, "064x")

    good = "0x" + word(5) + word(64) + word(2) + "6869".ljust(64, "0")
    logs_in = [
        ("protocol", 1, "0xa", 0, "0xc", ["0xt", "0x" + word(7)], good),
        ("protocol", 1, "0xa", 1, "0xc", ["0xt"], good),
        ("protocol", 1, "0xa", 2, "0xc", ["0xt", "0x" + word(7)], good + "0"),
        ("protocol", 1, "0xa", 3, "0xc", ["0xt", "0x" + word(7)], "0x" + word(5)),
        ("protocol", 1, "0xa", 4, "0xc", ["0xt", "0x" + word(7)], "0x" + word(5) + word(4096)),
    ]
    raw = spark.createDataFrame(
        [(*r, datetime.datetime(2026, 2, 2)) for r in logs_in],
        "chain string, block_number long, hash string, log_index int, address string, topics array<string>, "
        "data string, fetched_at timestamp",
    )
    laid = decode.decode_layout(decode.route(raw, reg))
    reasons = {r.log_index: r.reason for r in decode.malformed_logs(laid).collect()}
    assert reasons == {1: "topic_count", 2: "odd_hex", 3: "short_data", 4: "bad_offset"}
    values = {r.param: r.value for r in decode.decoded_params(laid).collect()}
    assert values == {"who": "0x" + word(7)[24:], "n": "5", "s": "hi"}


def test_every_routed_log_decodes_or_is_quarantined(spark, sf001):
    decoded = logs.decode_logs(spark, sf001).select("chain", "hash", "log_index").distinct()
    bad = logs.malformed_logs(spark, sf001).select("chain", "hash", "log_index")
    assert decoded.join(bad, ["chain", "hash", "log_index"]).count() == 0


def _sum38(values):
    total = sum(values)
    return None if abs(total) >= 10**38 else Decimal(total)


def test_bidder_deposits_and_committer_rewards(spark, sf001, plain):
    rows, _ = plain
    per_log = {}
    for chain, block, h, li, name, pos, param, t, v in rows:
        per_log.setdefault((chain, h, li, block, name), {})[param] = v
    want_b = {}
    for (chain, h, li, block, name), p in per_log.items():
        if name == "bidderregistered":
            want_b.setdefault(p["bidder"], []).append((int(p["depositedAmount"]), int(p["windowNumber"]), block))
    got_b = {r.bidder: r for r in logs.bidder_deposits(spark, sf001).collect()}
    assert set(got_b) == set(want_b) and want_b
    for b, regs in want_b.items():
        r = got_b[b]
        assert r.registrations == len(regs)
        assert r.deposited_wei == _sum38([d for d, _, _ in regs])
        assert (r.first_window, r.last_window) == (min(w for _, w, _ in regs), max(w for _, w, _ in regs))
        assert (r.first_block, r.last_block) == (min(x for _, _, x in regs), max(x for _, _, x in regs))
    want_c = {}
    for (chain, h, li, block, name), p in per_log.items():
        if name in ("fundsrewarded", "fundsslashed"):
            c = want_c.setdefault(p["committer"], {"r": [], "s": [], "d": []})
            if name == "fundsrewarded":
                c["r"].append(int(p["amount"]))
            else:
                c["s"].append(int(p["amount"]))
                c["d"].append(int(p["delta"]))
    got_c = {r.committer: r for r in logs.committer_rewards(spark, sf001).collect()}
    assert set(got_c) == set(want_c) and want_c
    for k, c in want_c.items():
        r = got_c[k]
        assert (r.rewards, r.slashes) == (len(c["r"]), len(c["s"]))
        assert r.rewarded_wei == _sum38(c["r"])
        assert r.slashed_wei == _sum38(c["s"])
        assert r.net_delta == _sum38(c["d"])


def test_wide_integers(spark):
    from pyspark.sql import functions as F

    from chainlog.functions import words

    cases = ["0" * 63 + "1", "f" * 64, "0" * 33 + "f" * 31, "0" * 32 + "8" + "0" * 31, "8" + "0" * 63,
             "f" * 48 + "0" * 16, "0" * 64, "7" + "f" * 63, "0123456789abcdef" * 4]
    df = spark.createDataFrame([(w,) for w in cases], "w string")
    signed = df.withColumn("v", words.int_text(F.col("w")))
    signed = words.with_wide_integers(signed, "w", F.lit(True), F.col("v").isNull() | F.lit(True), "v")
    unsigned = df.withColumn("v", words.uint_text(F.col("w")))
    unsigned = words.with_wide_integers(unsigned, "w", F.lit(False), F.lit(True), "v")
    assert {r.w: r.v for r in signed.collect()} == {w: str(_signed(w)) for w in cases}
    assert {r.w: r.v for r in unsigned.collect()} == {w: str(int(w, 16)) for w in cases}
    small = df.select("w", words.uint_text(F.col("w")).alias("u"), words.int_text(F.col("w")).alias("i")).collect()
    for r in small:
        assert r.u in (None, str(int(r.w, 16))) and r.i in (None, str(_signed(r.w)))
        if len(r.w.lstrip("0")) <= 31:
            assert r.u == str(int(r.w, 16))



def test_ingest_raw_logs_equals_plain_decoder(spark, sf001, plain):
    import duckdb as _duckdb

    rows, _ = plain
    fetched = {}
    for chain, h, li, f in _duckdb.sql(f"SELECT chain, hash, log_index, min(fetched_at) FROM '{sf001}/raw_logs.parquet' GROUP BY ALL").fetchall():
        fetched[(chain, h, li)] = f
    per_log = {}
    for chain, block, h, li, name, pos, param, t, v in rows:
        per_log.setdefault((name, chain, block, h, li), {})[param] = v
    best = {}
    for (name, chain, block, h, li), params in per_log.items():
        kv = params["valBLSPubKey"] if name in ("staked", "staked_old") else h
        k = (name, block, kv)
        cand = (fetched[(chain, h, li)], li, chain, h, params)
        if k not in best or cand[:2] < best[k][:2]:
            best[k] = cand
    want = {(n, c, b, h, li, kv): p for (n, b, kv), (f, li, c, h, p) in best.items()}
    got = {(r.name, r.chain, r.block_number, r.hash, r.log_index, r.key_value): dict(r.params) for r in logs.ingest_raw_logs(spark, sf001).collect()}
    assert got == want and want


def test_multi_event_ingest_reports_every_configured_event(spark, sf001, plain):
    rows, bad = plain
    got = {(r.chain, r.name): r for r in logs.multi_event_ingest(spark, sf001).collect()}
    reg = duckdb.sql(f"SELECT chain, name FROM '{sf001}/event_registry.parquet'").fetchall()
    assert set(got) == set(reg)
    decoded_logs = {(c, n, h, li) for c, b, h, li, n, *_ in rows}
    for (chain, name), r in got.items():
        assert r.error is None
        assert r.quarantined_logs == sum(1 for k in bad if k[0] == chain and k[4] == name)
        assert r.routed_logs == r.quarantined_logs + sum(1 for k in decoded_logs if k[0] == chain and k[1] == name)


@pytest.mark.parametrize(
    "values, total",
    [
        (["5", "-7"], -2),
        ([str(2**256 - 1), str(-(2**256) + 3)], 2),
        ([str(-(10**40)), str(10**40 - 10**37)], -(10**37)),
        ([str(10**38 - 1)], 10**38 - 1),
        ([str(1 - 10**38)], 1 - 10**38),
        ([str(10**38)], None),
        ([str(-(10**38))], None),
        ([str(10**37)] * 10, None),
        ([str(10**26), "-1"], 10**26 - 1),
        ([str(-(10**26)), "1", None], 1 - 10**26),
        ([None], None),
    ],
)
def test_sums_are_exact_where_single_values_are_wider_than_the_total(spark, values, total):
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    assert rows.agg(decode._exact_sum(F.col("v")).alias("s")).first().s == total
