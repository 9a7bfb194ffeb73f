"""Scalar column expressions: hash prefixes, pricing and time conversion.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_PER_ETH = 1e18
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ensure_hex_prefix(c: Column | str) -> Column:
    """Put ``0x`` in front unless the value already starts with exactly ``0x``.

    Case-sensitive: ``0X..`` gets a second prefix.  NULL stays NULL.
    """
    c = _col(c)
    return F.when(c.startswith("0x"), c).otherwise(F.concat(F.lit("0x"), c))


def prefix_hex(c: Column | str) -> Column:
    """Always put ``0x`` in front; the served view's join key.  NULL stays NULL."""
    return F.concat(F.lit("0x"), _col(c))


def wei_to_eth(c: Column | str) -> Column:
    """Amount in wei as a double number of ETH (bid / 10^18)."""
    return _col(c).cast("double") / F.lit(WEI_PER_ETH)


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds as a timestamp instant; milliseconds are kept."""
    return F.timestamp_millis(_col(c).cast("long"))


def decay_multiplier(start: Column | str, end: Column | str, dispatch: Column | str) -> Column:
    """``(end - start) / (end - dispatch)``, floored at 0.

    The value is 1 when dispatched at the decay start, 2 halfway, and grows
    without bound as dispatch nears the end: it is the reciprocal of a linear
    decay, kept exactly as the served view has always priced it.  A zero
    divisor, a negative ratio or any NULL input gives 0, never -0.
    """
    start, end, dispatch = _col(start), _col(end), _col(dispatch)
    divisor = end - dispatch
    ratio = F.when(divisor != 0, (end - start).cast("double") / divisor.cast("double"))
    # greatest() skips NULLs; adding 0.0 turns -0.0 into 0.0.
    return F.greatest(ratio, F.lit(0.0)) + F.lit(0.0)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    hour_micros = F.floor(micros / F.lit(MICROS_PER_HOUR)).cast("long") * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(hour_micros)


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of an instant, truncated toward negative infinity."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1000)).cast("long")


def normalize_name(name: str) -> str:
    """Trimmed, lower-cased column or table name."""
    return name.strip().lower()
