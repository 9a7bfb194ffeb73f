"""Routing raw chain logs to configured events and decoding their parameters.

A log belongs to the registry row with the same chain, emitting address and
first topic.  Copies of a log (same chain, hash and log index) are reduced to
the earliest fetched one before the registry's layout joins them.

Decoding follows the Solidity ABI: indexed inputs come from topics 2, 3, ...
in order; the others are consecutive 32-byte words of ``data``, where bytes
and string hold an offset to a length word followed by the content.  Events
with arrays or tuples go through :mod:`chainlog.operators.nested`.  All of it is built-in array, string and decimal functions evaluated per log, in one
pass; integers wider than 124 bits take :func:`chainlog.functions.words.with_wide_integers`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chainlog.functions import words
from chainlog.operators import nested
from chainlog.operators.dedup import first_per_key

LOG_KEY = ("chain", "hash", "log_index")
DYNAMIC_TYPES = ("bytes", "string")
#: Stored table of :func:`decoded_or_quarantined` rows.
DECODED_TABLE = "decoded_logs"


def first_topic(topics: Column) -> Column:
    return F.try_element_at(topics, F.lit(1))


def route(raw_logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Logs of configured events, one per (chain, hash, log_index), with the registry name and layout.

    The input layout (slots, counts, dynamic inputs) depends only on the
    registry row, so it is computed on the registry.  It joins the logs after
    their copies are gone, so the shuffle carries the raw columns alone.
    """
    emitter = ["chain", "address", "topic0"]
    slots = _slots(F.col("inputs"))
    events = first_per_key(registry.select(*emitter, "name", "inputs"), emitter, [])
    layout = events.select(
        *emitter,
        "name",
        "inputs",
        slots.alias("slots"),
        F.size(F.filter(slots, lambda x: x["indexed"])).alias("n_indexed"),
        F.when(~_has_nested(F.col("inputs")), F.filter(slots, _dynamic)).otherwise(F.slice(slots, 1, 0)).alias("dynamic_slots"),
    ).withColumn("n_data", F.size("slots") - F.col("n_indexed"))
    logs = raw_logs.withColumn("topic0", first_topic(F.col("topics")))
    routed = logs.join(registry.select(*emitter), emitter, "left_semi")
    found = first_per_key(routed, LOG_KEY, [F.col("fetched_at").asc()]).join(layout, emitter)
    # The registry is configuration; the few events with nested types each get an expression of their own.
    special = registry.where(_has_nested(F.col("inputs"))).select(*emitter, F.filter("inputs", _in_data).alias("inputs")).collect()
    return found.withColumn("nested", _nested_values(special)).drop("topic0")


def _in_data(p: Column) -> Column:
    return ~F.coalesce(p["indexed"], F.lit(False))


def _has_nested(inputs: Column) -> Column:
    return F.coalesce(F.exists(inputs, lambda p: p["type"].rlike(nested.NESTED) & _in_data(p)), F.lit(False))


def _nested_values(events: list[Row]) -> Column:
    """For logs of events with arrays or tuples, the texts of their inputs in ``data`` or the ``reason`` there are none."""
    value = F.lit(None).cast("struct<reason:string,texts:array<string>>")
    body = F.unhex(words.strip_0x(F.col("data")))
    for event in events:
        params = [p.asDict(recursive=True) for p in event.inputs]
        known = all(map(nested.readable, params))
        texts = nested.decoded_texts(body, params) if known else F.lit(None).cast("array<string>")
        reason = F.when(texts.isNull(), "bad_offset" if known else "unknown_type")
        mine = (F.col("chain") == event.chain) & (F.col("address") == event.address) & (F.col("topic0") == event.topic0)
        value = F.when(mine, F.struct(reason.alias("reason"), texts.alias("texts"))).otherwise(value)
    return value


def _slots(inputs: Column) -> Column:
    """Inputs with their position, topic slot (among indexed) and data slot (among the rest)."""

    def slot(p: Column, i: Column) -> Column:
        before = F.slice(inputs, 1, i)
        indexed_before = F.size(F.filter(before, lambda q: F.coalesce(q["indexed"], F.lit(False))))
        return F.struct(
            i.alias("position"),
            p["name"].alias("param"),
            p["type"].alias("type"),
            F.coalesce(p["indexed"], F.lit(False)).alias("indexed"),
            indexed_before.alias("topic_slot"),
            (i - indexed_before).alias("data_slot"),
        )

    return F.transform(inputs, slot)


def _dynamic(s: Column) -> Column:
    return s["type"].isin(*DYNAMIC_TYPES) & ~s["indexed"]


def _with_layout(routed: DataFrame) -> DataFrame:
    return routed.withColumn("body", F.lower(words.strip_0x(F.col("data"))))


def _data_word(slot: Column) -> Column:
    return F.col("body").substr(slot * F.lit(words.WORD_HEX) + F.lit(1), F.lit(words.WORD_HEX))


def _content(s: Column) -> tuple[Column, Column, Column]:
    """Offset and length (bytes) of a dynamic value, and its hex content."""
    offset = words.small_uint(_data_word(s["data_slot"]))
    length_word = F.col("body").substr((offset * 2 + 1).try_cast("int"), F.lit(words.WORD_HEX))
    length = words.small_uint(length_word)
    content = F.col("body").substr((offset * 2 + 65).try_cast("int"), (length * 2).try_cast("int"))
    return offset, length, content


def malformed_reason() -> Column:
    """The first reason a routed log cannot be decoded, or NULL."""
    n_bytes = F.length("body") / 2

    def past_data(s: Column) -> Column:
        offset, length, _ = _content(s)
        return offset.isNull() | (offset + 32 > n_bytes) | length.isNull() | (offset + 32 + length > n_bytes)

    return (
        F.when(F.size("topics") != F.col("n_indexed") + 1, F.lit("topic_count"))
        .when((F.length("body") % 2 == 1) | ~F.col("body").rlike("^[0-9a-f]*$"), F.lit("odd_hex"))
        .when(F.length("body") < F.col("n_data") * words.WORD_HEX, F.lit("short_data"))
        .when(F.col("nested.reason").isNotNull(), F.col("nested.reason"))
        .when(F.exists(F.col("dynamic_slots"), past_data), F.lit("bad_offset"))
    )


def _value(s: Column, word: Column) -> Column:
    """Decoded text of one input, NULL when it needs the wide-integer path."""
    t = s["type"]
    _, _, content = _content(s)
    n_bytes = F.regexp_extract(t, r"^bytes([0-9]+)$", 1)
    return (
        F.when(t.rlike(nested.NESTED), F.concat(F.lit("0x"), word))
        .when(t == "address", words.address_text(word))
        .when(t == "bool", F.when(words.significant(word) == "", F.lit("false")).otherwise(F.lit("true")))
        .when(t.startswith("uint"), words.uint_text(word))
        .when(t.startswith("int"), words.int_text(word))
        .when(_dynamic(s) & (t == "string"), words.utf8_text(content))
        .when(_dynamic(s), F.concat(F.lit("0x"), content))
        .when(n_bytes != "", F.concat(F.lit("0x"), word.substr(F.lit(1), n_bytes.cast("int") * 2)))
        .otherwise(F.concat(F.lit("0x"), word))
    )


def _needs_wide(s: Column, word: Column) -> Column:
    t = s["type"]
    wide = (t.startswith("uint") & ~words.uint_fits(word)) | (t.startswith("int") & ~words.int_fits(word))
    return wide & ~t.rlike(nested.NESTED)


def decode_layout(routed: DataFrame) -> DataFrame:
    """Routed logs with the body, slot layout and malformed reason (NULL when decodable)."""
    return _with_layout(routed).withColumn("reason", malformed_reason())


def malformed_logs(laid_out: DataFrame) -> DataFrame:
    return laid_out.where(F.col("reason").isNotNull()).select(
        "chain", "block_number", "hash", "log_index", "name", "reason"
    )


def _param_rows(laid_out: DataFrame) -> DataFrame:
    """One row per input of every decodable log; one row with NULL inputs for any other.

    The inputs are exploded first, so the word and value expressions are plain
    column expressions that whole-stage codegen compiles.
    """
    log = ["chain", "block_number", "hash", "log_index", "fetched_at", "name", "reason"]
    readable = F.when(F.col("reason").isNull(), F.col("slots"))
    rows = laid_out.select(*log, "topics", "body", F.col("nested.texts").alias("texts"), F.explode_outer(readable).alias("s"))
    s = F.col("s")
    topic = F.lower(words.strip_0x(F.try_element_at(F.col("topics"), s["topic_slot"] + 2)))
    word = F.when(s["indexed"], topic).otherwise(_data_word(s["data_slot"]))
    given = F.when(~s["indexed"], F.get("texts", s["data_slot"]))
    rows = rows.select(*log, "topics", "body", "s", word.alias("word"), given.alias("given"))
    rows = rows.select(
        *log,
        s["position"].cast("int").alias("position"),
        s["param"].alias("param"),
        s["type"].alias("type"),
        F.coalesce("given", _value(s, F.col("word"))).alias("value"),
        (F.col("given").isNull() & _needs_wide(s, F.col("word"))).alias("wide"),
        "word",
    )
    rows = words.with_wide_integers(rows, "word", F.col("type").startswith("int"), F.col("wide"), "value")
    return rows.drop("wide", "word")


def decoded_params(laid_out: DataFrame) -> DataFrame:
    """One row per input of every decodable routed log, with its decoded text value."""
    rows = _param_rows(laid_out.where(F.col("reason").isNull()))
    return rows.where(F.col("position").isNotNull()).drop("reason")


def decoded_or_quarantined(laid_out: DataFrame) -> DataFrame:
    """One row per routed log: its decoded ``params`` by position, or the ``reason`` it has none.

    A log is one row, so a write that dies leaves no log half stored.
    """
    param = F.when(F.col("position").isNotNull(), F.struct("position", "param", "type", "value"))
    return _param_rows(laid_out).groupBy("chain", "block_number", "hash", "log_index", "name", "reason").agg(
        F.sort_array(F.collect_list(param)).alias("params")
    )


def params_of_stored(logs: DataFrame) -> DataFrame:
    """The decoded parameters held by rows of :func:`decoded_or_quarantined`, one per row."""
    return logs.select("chain", "block_number", "hash", "log_index", "name", F.inline("params"))


def decode_logs(raw_logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Decoded parameters of every routed, decodable log."""
    rows = decoded_params(decode_layout(route(raw_logs, registry)))
    return rows.select("chain", "block_number", "hash", "log_index", "name", "position", "param", "type", "value")


def event_scan(raw_logs: DataFrame, registry: DataFrame, name: str, start_block: int) -> DataFrame:
    """Raw logs of one configured event from ``start_block`` on; repeats kept, nothing decoded."""
    reg = registry.where(F.col("name") == F.lit(name)).select("chain", "address", "topic0")
    logs = raw_logs.where(F.col("block_number") >= F.lit(start_block)).withColumn("topic0", first_topic(F.col("topics")))
    return logs.join(reg, ["chain", "address", "topic0"]).select(
        "chain", "block_number", "hash", "log_index", "address", "topics", "data", "fetched_at"
    )


def imposter_logs(raw_logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Emitters of a configured topic that are not the configured emitter."""
    reg = registry.select("chain", "address", "topic0", "name")
    logs = raw_logs.withColumn("topic0", first_topic(F.col("topics"))).where(F.col("topic0").isNotNull())
    known_topic = logs.join(reg.select("topic0").distinct(), "topic0", "left_semi")
    foreign = known_topic.join(reg.select("chain", "address", "topic0"), ["chain", "address", "topic0"], "left_anti")
    counts = foreign.groupBy("chain", "address", "topic0").agg(F.countDistinct("hash", "log_index").alias("logs"))
    names = reg.groupBy("topic0").agg(F.array_join(F.array_sort(F.collect_set("name")), ",").alias("registry_names"))
    return counts.join(names, "topic0").select("chain", "address", "topic0", "logs", "registry_names")


def contract_log_volume(raw_logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct logs per emitting contract, their span, and how many are routed."""
    reg = registry.select("chain", "address", "topic0").distinct().withColumn("is_routed", F.lit(1))
    logs = (
        raw_logs.select("chain", "address", "hash", "log_index", "block_number", first_topic(F.col("topics")).alias("topic0"))
        .distinct()
        .join(reg, ["chain", "address", "topic0"], "left")
    )
    return logs.groupBy("chain", "address").agg(
        F.count(F.lit(1)).alias("logs"),
        F.countDistinct("hash").alias("txs"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        F.count("is_routed").alias("routed"),
        F.countDistinct("topic0").alias("topics0"),
    )


def heavy_contracts(raw_logs: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses emitting at least ``share`` of all raw rows, repeats counted.

    The per-address counts are exact, which is within any stated error; the
    aggregation combines map-side, so the one contract that emits a tenth of
    all rows costs one partial row per task.
    """
    total = raw_logs.agg(F.count(F.lit(1))).scalar()
    counts = raw_logs.groupBy("address").agg(F.count(F.lit(1)).alias("approx_logs"))
    return counts.where(F.col("approx_logs") >= total * F.lit(share))


def params_of(decoded: DataFrame, event: str, params: list[str]) -> DataFrame:
    """One row per decoded log of ``event`` with the named parameters as columns."""
    rows = decoded.where(F.col("name") == F.lit(event))
    return rows.groupBy("chain", "hash", "log_index", "block_number").agg(
        *[F.max(F.when(F.col("param") == p, F.col("value"))).alias(p) for p in params]
    )


def _exact_sum(text: Column) -> Column:
    """Exact sum of decimal texts of up to 78 digits: NULL when the total passes 38 digits, or without values.

    The digits are summed in three limbs of 26, whose carries are settled at
    the end, so single values may be wider than the total.
    """
    wide = "decimal(38,0)"
    base = F.lit(str(10**26)).cast(wide)
    digits = F.lpad(F.regexp_replace(text, "^-", ""), 78, "0")
    sign = F.when(text.startswith("-"), F.lit(-1)).otherwise(F.lit(1)).cast("decimal(1,0)")
    high, middle, low = (F.sum((digits.substr(at, 26).cast("decimal(26,0)") * sign).cast("decimal(27,0)")).cast(wide) for at in (1, 27, 53))

    def settled(limb: Column) -> tuple[Column, Column]:
        rest = F.pmod(limb, base).cast(wide)
        return rest, ((limb - rest).cast(wide) / base).cast(wide)

    low, carry = settled(low)
    middle, carry = settled((middle + carry).cast(wide))
    high = (high + carry).cast(wide)
    upper = F.when(high == 0, middle).when(high == -1, (middle - base).cast(wide))
    # A negative total is taken from the next limb up, so that no step is wider than the total.
    up, down = upper + F.when((upper < 0) & (low > 0), 1).otherwise(0), F.when((upper < 0) & (low > 0), low - base).otherwise(low)
    return F.try_add(F.try_multiply(up.cast(wide), base), down.cast(wide)).try_cast(wide)


def bidder_deposits(decoded: DataFrame) -> DataFrame:
    regs = params_of(decoded, "bidderregistered", ["bidder", "depositedAmount", "windowNumber"])
    total = _exact_sum(F.col("depositedAmount"))
    window = F.col("windowNumber").try_cast("decimal(38,0)")
    return regs.groupBy("bidder").agg(
        F.count(F.lit(1)).alias("registrations"),
        total.cast("decimal(38,0)").alias("deposited_wei"),
        F.min(window).try_cast("bigint").alias("first_window"),
        F.max(window).try_cast("bigint").alias("last_window"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )


def committer_rewards(decoded: DataFrame) -> DataFrame:
    rewarded = params_of(decoded, "fundsrewarded", ["committer", "amount"]).select(
        "committer", F.lit("r").alias("kind"), "amount", F.lit(None).cast("string").alias("delta")
    )
    slashed = params_of(decoded, "fundsslashed", ["committer", "amount", "delta"]).select(
        "committer", F.lit("s").alias("kind"), "amount", "delta"
    )
    both = rewarded.unionByName(slashed)
    r_sum = _exact_sum(F.when(F.col("kind") == "r", F.col("amount")))
    s_sum = _exact_sum(F.when(F.col("kind") == "s", F.col("amount")))
    d_sum = _exact_sum(F.col("delta"))
    zero = F.lit(0).cast("decimal(38,0)")

    def or_zero(total: Column, kind: str | None) -> Column:
        any_value = F.count(F.when(F.col("kind") == kind, F.lit(1))) if kind else F.count("delta")
        return F.when(any_value == 0, zero).otherwise(total).cast("decimal(38,0)")

    return both.groupBy("committer").agg(
        F.count(F.when(F.col("kind") == "r", F.lit(1))).alias("rewards"),
        or_zero(r_sum, "r").alias("rewarded_wei"),
        F.count(F.when(F.col("kind") == "s", F.lit(1))).alias("slashes"),
        or_zero(s_sum, "s").alias("slashed_wei"),
        or_zero(d_sum, None).alias("net_delta"),
    )


STAKING_NAMES = ("staked", "staked_old")
KEY_PARAM = "valBLSPubKey"


def decoded_logs_wide(decoded: DataFrame) -> DataFrame:
    """One row per decoded log with ``params``, a map from every input name to its text value.

    ``decoded`` is the output of :func:`decoded_params`; the grouping key is
    one log, so each group holds only that log's few inputs.
    """
    return decoded.groupBy("name", "chain", "block_number", "hash", "log_index", "fetched_at").agg(
        F.map_from_entries(F.collect_list(F.struct("param", "value"))).alias("params")
    )


def stored_decoded_logs(wide: DataFrame) -> DataFrame:
    """Per target table and key the earliest-fetched log, then the smallest log index.

    The key is (block_number, hash), or (block_number, decoded valBLSPubKey)
    for the two staking tables.
    """
    key_value = F.when(F.col("name").isin(*STAKING_NAMES), F.col("params")[KEY_PARAM]).otherwise(F.col("hash"))
    keyed = wide.withColumn("key_value", key_value).where(F.col("key_value").isNotNull())
    first = first_per_key(keyed, ["name", "block_number", "key_value"], [F.col("fetched_at").asc(), F.col("log_index").asc()])
    return first.select("name", "chain", "block_number", "hash", "log_index", "fetched_at", "key_value", "params")


def storage_type(solidity_type: str, whole_numbers: bool = False) -> str:
    """Column type of a decoded parameter in its typed table.

    Integers above 64 bits stay text, which loses no digit; with
    ``whole_numbers`` every integer gets the numeric type that views calculate
    with, and one too large for it reads NULL.
    """
    for prefix, small in (("uint", "decimal(20,0)"), ("int", "bigint")):
        if solidity_type.startswith(prefix):
            rest = solidity_type[len(prefix):]
            narrow = rest.isdigit() and int(rest) <= 64
            if whole_numbers:
                return "bigint" if narrow else "decimal(38,0)"
            return small if narrow else "string"
    return "boolean" if solidity_type == "bool" else "string"


def typed_table(stored: DataFrame, name: str, inputs: list[tuple[str, str]], whole_numbers: bool = False) -> DataFrame:
    """The stored logs of one registry name with one typed column per input."""
    rows = stored.where(F.col("name") == F.lit(name))
    cols = [F.col("params")[p].try_cast(storage_type(t, whole_numbers)).alias(p.strip().lower()) for p, t in inputs]
    return rows.select("block_number", "hash", "log_index", "chain", "fetched_at", *cols)
