"""Nested ABI values: a plain encoder's output decodes to what went in."""

from __future__ import annotations

import json

import pytest

from chainlog.operators import decode, nested
from chainlog.plans import logs


def word(n):
    return (n % (1 << 256)).to_bytes(32, "big")


def inner(param):
    base, _, rest = param["type"].rpartition("[")
    return {**param, "type": base}, rest[:-1]


def is_dynamic(param):
    if param["type"].endswith("]"):
        element, length = inner(param)
        return not length or is_dynamic(element)
    return any(map(is_dynamic, param["components"])) if param["type"] == "tuple" else param["type"] in ("string", "bytes")


def encode(param, value):
    kind = param["type"]
    if kind.endswith("]"):
        element, length = inner(param)
        return (b"" if length else word(len(value))) + encode_all([element] * len(value), value)
    if kind == "tuple":
        return encode_all(param["components"], value.values())
    if kind in ("string", "bytes"):
        data = value.encode() if kind == "string" else value
        return word(len(data)) + data + bytes(-len(data) % 32)
    return value.ljust(32, b"\0") if isinstance(value, bytes) else word(int(value))


def encode_all(params, values):
    parts = [(is_dynamic(p), encode(p, v)) for p, v in zip(params, values)]
    heads, tail, size = b"", b"", sum(32 if d else len(data) for d, data in parts)
    for moved, data in parts:
        heads += word(size + len(tail)) if moved else data
        tail += data if moved else b""
    return heads + tail


def shown(value):
    if isinstance(value, dict):
        return {k: shown(v) for k, v in value.items()}
    if isinstance(value, list):
        return [shown(v) for v in value]
    if isinstance(value, bool):
        return str(value).lower()
    return f"0x{value.hex()}" if isinstance(value, bytes) else str(value)


def texts(value):
    return json.dumps(shown(value), separators=(",", ":"), ensure_ascii=False) if isinstance(value, (list, dict)) else shown(value)


PERSON = [{"name": "who", "type": "string"}, {"name": "marks", "type": "int16[]"}, {"name": "at", "type": "tuple", "components": [{"name": "x", "type": "uint256"}, {"name": "ok", "type": "bool"}]}]
CASES = [
    ("uint256[]", None, [7, 9, 2**256 - 1, 0]),
    ("uint256[]", None, []),
    ("int64[2]", None, [-1, 2**62]),
    ("int256[2][]", None, [[-(2**255), 1], [2, -3]]),
    ("string[][2]", None, [["", 'a "quoted" \\ line\n'], ["größer/漢字🙂", "\x01\x7f", "x" * 70]]),
    ("bytes[]", None, [b"", b"\xff" * 33]),
    ("bytes4[3]", None, [b"abcd", b"\0\0\0\0", b"\xff\xfe\xfd\xfc"]),
    ("tuple", PERSON, {"who": "one", "marks": [-5], "at": {"x": 3, "ok": True}}),
    ("tuple[]", PERSON, [{"who": "", "marks": [], "at": {"x": 2**200, "ok": False}}, {"who": "two", "marks": [1, 2], "at": {"x": 0, "ok": True}}]),
]


@pytest.mark.parametrize("kind, components, value", CASES, ids=[f"{c[0]}-{i}" for i, c in enumerate(CASES)])
def test_values_decode_to_what_was_encoded(spark, kind, components, value):
    param = {"name": "v", "type": kind, **({"components": components} if components else {})}
    around = [{"name": "before", "type": "string"}, param, {"name": "after", "type": "uint8"}]
    data = encode_all(around, ["first", value, 5])
    rows = spark.createDataFrame([("0x" + data.hex(),), ("0x" + data.hex().upper(),)], "data string")
    for r in nested.decode_nested(rows, around).collect():
        assert r.reason is None and r.params == {"before": "first", "v": texts(value), "after": "5"}


def test_what_cannot_be_decoded_has_a_reason(spark):
    params = [{"name": "v", "type": "string[]"}]
    good = encode_all(params, [["abc", "de"]])
    bad = [None, "0x1", "0xzz", "0x", "0x" + good[:-32].hex(), "0x" + word(2**255).hex(), "0x" + (good[:32] + word(10**6) + good[64:]).hex(), "0x" + (good[:64] + word(999) + good[96:]).hex()]
    want = ["odd_hex"] * 3 + ["short_data"] + ["bad_offset"] * 4
    rows = spark.createDataFrame([(i, d) for i, d in enumerate([*bad, "0x" + good.hex()])], "i int, data string")
    stored = logs.decode_nested_logs(spark, rows, params).collect()
    assert [(r.i, r.params) for r in stored] == [(len(bad), {"v": '["abc","de"]'})]
    assert [r.reason for r in nested.decode_nested(rows, params).orderBy("i").collect()] == [*want, None]
    with pytest.raises(ValueError):
        nested.decode_nested(rows, [{"name": "v", "type": "function"}])


def test_configured_events_may_have_arrays(spark):
    # Made-up events: arrays are decoded, an indexed one is known by its hash, a tuple without its parts is set aside.
    inputs = "array<struct<name:string,type:string,indexed:boolean>>"
    registry = spark.createDataFrame(
        [
            ("lists", "l1", "0xa", "0x1", [("n", "uint8", True), ("ids", "uint256[]", False), ("pair", "int64[2]", False), ("note", "string", False), ("old", "uint256[]", True)]),
            ("parts", "l1", "0xb", "0x2", [("what", "tuple", False)]),
            ("plain", "l1", "0xc", "0x3", [("n", "uint256", False)]),
        ],
        f"name string, chain string, address string, topic0 string, inputs {inputs}",
    )
    given = [{"type": "uint256[]"}, {"type": "int64[2]"}, {"type": "string"}]
    data = "0x" + encode_all(given, [[7, 9], [-1, 5], "hello"]).hex()
    digest = "ab" * 32
    raw = spark.createDataFrame(
        [
            ("l1", 1, "h1", 0, "0xa", ["0x1", "0x" + word(3).hex(), "0x" + digest], data, 1),
            ("l1", 1, "h1", 1, "0xa", ["0x1", "0x" + word(3).hex(), "0x" + digest], data[:-128], 1),
            ("l1", 1, "h2", 0, "0xb", ["0x2"], data, 1),
            ("l1", 1, "h3", 0, "0xc", ["0x3"], "0x" + word(4).hex(), 1),
        ],
        "chain string, block_number long, hash string, log_index int, address string, topics array<string>, data string, fetched_at long",
    )
    got = {(r.hash, r.log_index, r.param): r.value for r in decode.decode_logs(raw, registry).collect()}
    assert got == {
        ("h1", 0, "n"): "3", ("h1", 0, "ids"): '["7","9"]', ("h1", 0, "pair"): '["-1","5"]', ("h1", 0, "note"): "hello", ("h1", 0, "old"): f"0x{digest}", ("h3", 0, "n"): "4",
    }
    bad = decode.malformed_logs(decode.decode_layout(decode.route(raw, registry))).collect()
    assert {(r.hash, r.log_index, r.reason) for r in bad} == {("h1", 1, "bad_offset"), ("h2", 0, "unknown_type")}
