"""Decoding ABI-encoded arrays and tuples, nested to any depth.

The declared types are known before a job runs, so they are turned into one
Column expression of built-in functions: arrays become Spark arrays, tuples
structs and elementary values text.  A parameter is described as in a compiled
interface: ``name``, ``type`` and, for tuples, ``components``.

A dynamic value (``bytes``, ``string``, an array without a length, or anything
that holds one) stands behind an offset, counted from the start of the tuple or
array around it.  Whatever points past the data reads as NULL, and no valid
value does, so a value without NULLs was encoded properly.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlog.functions import words

WORD = 32
ELEMENTARY = re.compile(r"address|bool|string|bytes([0-9]*)|u?int([0-9]*)")
#: Array types and tuples, as opposed to elementary ones.
NESTED = r"\]$|^tuple"


def _element(param: dict) -> tuple[dict, str] | None:
    """An array's element type and its length, '' where the length varies; None for other types."""
    found = re.fullmatch(r"(.*)\[([0-9]*)\]", param["type"])
    return ({**param, "type": found[1]}, found[2]) if found else None


def readable(param: dict) -> bool:
    """Whether a declared type is one that this module decodes."""
    if array := _element(param):
        return readable(array[0])
    if param["type"] == "tuple":
        return bool(param.get("components")) and all(map(readable, param["components"]))
    return ELEMENTARY.fullmatch(param["type"]) is not None


def _dynamic(param: dict) -> bool:
    if array := _element(param):
        return array[1] == "" or _dynamic(array[0])
    return any(map(_dynamic, param["components"])) if param["type"] == "tuple" else param["type"] in ("bytes", "string")


def _head(param: dict) -> int:
    """Bytes that a value takes in the tuple or array around it."""
    if _dynamic(param):
        return WORD
    if array := _element(param):
        return int(array[1]) * _head(array[0])
    return sum(map(_head, param["components"])) if param["type"] == "tuple" else WORD


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _word(data: Column, at: Column) -> Column:
    """The 64 hex digits of the word at a position; NULL where the data ends before."""
    return F.when((at >= 0) & (at + WORD <= F.length(data)), F.lower(F.hex(F.substring(data, at + 1, F.lit(WORD)))))


def _number(data: Column, at: Column) -> Column:
    """A word that counts or points, NULL if it is larger than any data."""
    number = words.small_uint(_word(data, at))
    return F.when(number <= F.length(data), number.cast("int"))


def _value(param: dict, data: Column, start: Column, at: Column) -> Column:
    """The value whose place ``at`` lies in the tuple or array that begins at ``start``."""
    if not _dynamic(param):
        return _content(param, data, at)
    return _bound(start + _number(data, at), lambda place: _content(param, data, place))


def _content(param: dict, data: Column, at: Column) -> Column:
    kind = param["type"]
    if array := _element(param):
        element, length = array
        size = _head(element)

        def elements(count: Column, first: Column) -> Column:
            # One more than needed, as a sequence is never empty.
            places = F.slice(F.sequence(F.lit(0), count), F.lit(1), count)
            return F.when(first + count * size <= F.length(data), F.transform(places, lambda i: _value(element, data, first, first + i * size)))

        return elements(F.lit(int(length)), at) if length else _bound(_number(data, at), lambda count: elements(count, at + WORD))
    if kind == "tuple":
        fields, place = [], 0
        for i, part in enumerate(param["components"]):
            fields.append(_value(part, data, at, at + place).alias(part.get("name") or str(i)))
            place += _head(part)
        return F.struct(*fields)
    if kind in ("bytes", "string"):
        return _bound(_number(data, at), lambda size: _bytes(kind, data, at + WORD, size))
    return _bound(_word(data, at), lambda word: _text(kind, word))


def _bytes(kind: str, data: Column, at: Column, size: Column) -> Column:
    content = F.when(at + size <= F.length(data), F.substring(data, at + 1, size))
    return F.make_valid_utf8(content.cast("string")) if kind == "string" else F.concat(F.lit("0x"), F.lower(F.hex(content)))


def _text(kind: str, word: Column) -> Column:
    if kind == "address":
        return words.address_text(word)
    if kind == "bool":
        return F.when(words.significant(word) == "", "false").when(word.isNotNull(), "true")
    if kind.startswith("uint"):
        return F.coalesce(words.uint_text(word), words.wide_integer_text(word, F.lit(False)))
    if kind.startswith("int"):
        return F.coalesce(words.int_text(word), words.wide_integer_text(word, F.lit(True)))
    return F.concat(F.lit("0x"), word.substr(1, 2 * int(kind.removeprefix("bytes"))))


def _whole(param: dict, value: Column) -> Column:
    """Whether a value has no NULL anywhere."""
    if array := _element(param):
        return value.isNotNull() & F.coalesce(F.forall(value, lambda x: _whole(array[0], x)), F.lit(False))
    if param["type"] != "tuple":
        return value.isNotNull()
    whole = value.isNotNull()
    for i, part in enumerate(param["components"]):
        whole = whole & _whole(part, value[part.get("name") or str(i)])
    return whole


def _json(param: dict, value: Column) -> Column:
    """A value as JSON, NULL if it has a NULL anywhere."""
    return _bound(value, lambda v: F.when(_whole(param, v), F.to_json(v, {"ignoreNullFields": "false"})))


def decoded_texts(data: Column, params: list[dict]) -> Column:
    """The texts of all parameters in ``data`` (binary) as an array, NULL if any points past the data.

    Arrays and tuples are JSON without white space whose elementary values are
    strings; other parameters stand as they are.
    """
    texts, place = [], 0
    for param in params:
        value = _value(param, data, F.lit(0), F.lit(place))
        if re.search(NESTED, param["type"]):
            value = _json(param, value)
        texts.append(value)
        place += _head(param)
    found = F.array(*texts).cast("array<string>")
    return F.when(~F.exists(found, lambda t: t.isNull()), found)


def decode_nested(logs: DataFrame, params: list[dict]) -> DataFrame:
    """Add ``params``, a map from parameter name to text, and ``reason``, why a log has none.

    The reasons are ``odd_hex`` (``data`` is NULL or no whole bytes in hex digits),
    ``short_data`` (fewer words than parameters) and ``bad_offset`` (something
    points past the data).
    """
    unreadable = [p["type"] for p in params if not readable(p)]
    if unreadable:
        raise ValueError(f"no such types: {unreadable}")
    digits = words.strip_0x(F.col("data"))
    rows = logs.withColumn("_data", F.when(F.length(digits) % 2 == 0, F.unhex(digits)))
    rows = rows.withColumn("params", F.map_from_arrays(F.array(*[F.lit(p["name"]) for p in params]), decoded_texts(F.col("_data"), params)))
    reason = F.when(F.col("_data").isNull(), "odd_hex").when(F.length("_data") < sum(map(_head, params)), "short_data").when(F.col("params").isNull(), "bad_offset")
    return rows.withColumn("reason", reason).drop("_data")
