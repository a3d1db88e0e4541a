"""Keys, dates, repeatable hashing and small numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# 2^32: the range of the first eight hex digits of an md5 digest.
HASH_RANGE = 4294967296.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def post_key(link_id: Column | str, tag: str = "t3_") -> Column:
    """Post key of a thread link id: every occurrence of ``tag`` removed."""
    return F.replace(_col(link_id), F.lit(tag), F.lit(""))


def utc_date(epoch_seconds: Column | str) -> Column:
    """Calendar date in UTC of epoch seconds, whatever the session time zone."""
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_date(epoch_seconds: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of epoch seconds in the named zone (daylight saving included).

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant; reading the shifted value back as seconds gives local wall-clock
    seconds, so the result does not depend on the session time zone.
    """
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_date(epoch_seconds)
    shifted = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(_col(epoch_seconds)), tz))
    return utc_date(shifted)


def event_date(value: Column | str, tz: str = "UTC", string_input: bool = False) -> Column:
    """A calendar date from epoch seconds (in ``tz``) or, with ``string_input``, from ``yyyy-MM-dd`` text."""
    if string_input:
        return F.to_date(_col(value), "yyyy-MM-dd")
    return local_date(value, tz)


def weekday(epoch_seconds: Column | str, tz: str = "UTC") -> Column:
    """Day of week of epoch seconds, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(local_date(epoch_seconds, tz))


def keyed_uniform(key: Column | str, seed: int) -> Column:
    """A repeatable number in [0, 1) per key: md5 of ``"<seed>:<key>"``, first 8 hex digits / 2^32.

    The value depends only on the key and the seed, never on partitioning or
    row order, so samples and splits drawn from it are stable across runs and
    clusters.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(HASH_RANGE)


def body_length(body: Column | str) -> Column:
    """Length of a text in Unicode code points."""
    return F.length(_col(body))


def net(pos: Column | str = "pos", neg: Column | str = "neg") -> Column:
    """Positive rate minus negative rate."""
    return _col(pos) - _col(neg)


def rescale(value: Column | str, lo: float, hi: float) -> Column:
    """Linear map of [lo, hi] onto [0, 1], unclamped; NULL stays NULL."""
    if hi == lo:
        raise ValueError("rescale needs lo != hi")
    return (_col(value) - F.lit(float(lo))) / F.lit(float(hi - lo))
