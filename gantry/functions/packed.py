"""Packed text layouts of stored results, and their parsing.

Stored result tables keep lists and histograms as delimited text. These
helpers render native arrays and maps to those layouts (for export) and parse
them back (so stored tables can be queried):

=============================  ======================================
histogram (``monitor_infos``)  ``0001=20|0002=30``
missing cameras                ``0002:07553,07554~0003:07544``
track                          ``0001,0002``
timed track                    ``0001=<time>|0002=<time>``
slot cars                      ``<plate>=<time>|<plate>=<time>``
=============================  ======================================

A ``key=value`` token counts only when splitting on ``=`` gives exactly two
parts. Field lookup takes the first matching token; building a map keeps the
last value of a repeated key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gantry.functions.timekeys import second_text

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(delim: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in delim)


def tokens(text: Column | str, delim: str = "|") -> Column:
    """Split packed text into its tokens; null text gives an empty array."""
    t = _c(text)
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")).otherwise(
        F.split(t, _quote(delim), -1)
    )


def is_pair(token: Column) -> Column:
    return F.size(F.split(token, "=", -1)) == 2


def pair_key(token: Column) -> Column:
    return F.get(F.split(token, "=", -1), 0)


def pair_value(token: Column) -> Column:
    return F.get(F.split(token, "=", -1), 1)


def packed_field(text: Column | str, field: str, delim: str = "|") -> Column:
    """Value of the first well-formed ``field=value`` token, or null."""
    hits = F.filter(
        tokens(text, delim), lambda t: is_pair(t) & (pair_key(t) == F.lit(field))
    )
    return pair_value(F.get(hits, 0))


def set_packed_field(text: Column | str, field: str, value: Column | str, delim: str = "|") -> Column:
    """Replace the value of the first ``field=`` token; text without one is unchanged."""
    toks = tokens(text, delim)
    first = F.array_position(
        F.transform(toks, lambda t: is_pair(t) & (pair_key(t) == F.lit(field))), F.lit(True)
    )
    new_tok = F.concat(F.lit(field + "="), _c(value) if not isinstance(value, str) else F.lit(value))
    replaced = F.transform(
        toks, lambda t, i: F.when(i + 1 == first, new_tok).otherwise(t)
    )
    return F.when(_c(text).isNull(), F.lit(None)).otherwise(F.array_join(replaced, delim))


def packed_map(text: Column | str, delim: str = "|") -> Column:
    """``MAP<STRING,STRING>`` of the well-formed tokens; a repeated key keeps its last value."""
    pairs = F.filter(tokens(text, delim), is_pair)
    keys = F.array_distinct(F.transform(pairs, pair_key))
    last = F.transform(keys, lambda k: pair_value(F.element_at(F.filter(pairs, lambda t: pair_key(t) == k), -1)))
    return F.map_from_arrays(keys, last)


def trim_comma(text: Column | str) -> Column:
    """Strip at most one comma from each end."""
    return F.regexp_replace(_c(text), r"^,|,\z", "")


def valid_slot_token(token: Column) -> Column:
    """A slot token ``plate=yyyy-MM-dd HH:mm:ss`` with a non-empty plate and a real time."""
    value = pair_value(token)
    return (
        is_pair(token)
        & (F.length(pair_key(token)) > 0)
        & F.coalesce(value.rlike(_TIME_RE), F.lit(False))
        & F.try_to_timestamp(value, F.lit(TIME_PATTERN)).isNotNull()
    )


def slot_tokens(cars: Column | str) -> Column:
    """The well-formed tokens of a stored slot's ``cars`` text (empty for null or empty)."""
    return F.filter(tokens(cars), valid_slot_token)


def render_slot_entries(entries: Column | str) -> Column:
    """``ARRAY<STRUCT<car, action_time>>`` to an array of ``plate=time`` tokens."""
    return F.transform(
        _c(entries),
        lambda e: F.concat(e["car"], F.lit("="), second_text(e["action_time"])),
    )


def pack_histogram(hist: Column | str) -> Column:
    """``MAP<STRING,BIGINT>`` to ``key=count|key=count`` in key order."""
    return F.array_join(
        F.transform(
            F.array_sort(F.map_entries(_c(hist))),
            lambda e: F.concat(e["key"], F.lit("="), e["value"].cast("string")),
        ),
        "|",
    )


def unpack_histogram(text: Column | str) -> Column:
    """``key=count|...`` to ``MAP<STRING,BIGINT>``; bare keys weigh 1, repeated keys add up."""
    toks = F.filter(tokens(text), lambda t: t != "")
    entries = F.transform(
        toks,
        lambda t: F.struct(
            pair_key(t).alias("key"),
            F.when(F.size(F.split(t, "=", -1)) == 1, F.lit(1).cast("long"))
            .otherwise(pair_value(t).try_cast("long"))
            .alias("value"),
        ),
    )
    good = F.filter(entries, lambda e: e["value"].isNotNull() & (F.size(F.split(e["key"], "=", -1)) == 1))
    keys = F.array_sort(F.array_distinct(F.transform(good, lambda e: e["key"])))
    return F.map_from_arrays(
        keys,
        F.transform(
            keys,
            lambda k: F.aggregate(
                F.filter(good, lambda e: e["key"] == k), F.lit(0).cast("long"), lambda acc, e: acc + e["value"]
            ),
        ),
    )


def pack_missing(missing: Column | str) -> Column:
    """``MAP<monitor, ARRAY<camera>>`` to ``monitor:cam,cam~monitor:cam`` in monitor order."""
    return F.array_join(
        F.transform(
            F.array_sort(F.map_entries(_c(missing))),
            lambda e: F.concat(e["key"], F.lit(":"), F.array_join(e["value"], ",")),
        ),
        "~",
    )


def pack_track(track: Column | str) -> Column:
    return F.array_join(_c(track), ",")


def pack_timed_track(track: Column | str) -> Column:
    """``ARRAY<STRUCT<action_time, monitor_id>>`` to ``monitor=time|monitor=time``."""
    return F.array_join(
        F.transform(
            _c(track),
            lambda s: F.concat(s["monitor_id"], F.lit("="), second_text(s["action_time"])),
        ),
        "|",
    )


def unpack_track(text: Column | str) -> Column:
    """``0001,0002`` (at most one stray comma at each end) to ``ARRAY<STRING>`` of monitor ids."""
    t = trim_comma(text)
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")).otherwise(F.split(t, ",", -1))


def unpack_timed_track(text: Column | str) -> Column:
    """``monitor=time|...`` to ``ARRAY<STRUCT<action_time, monitor_id>>`` in stored order.

    Tokens that are not a monitor and a ``yyyy-MM-dd HH:mm:ss`` time are skipped.
    """
    good = F.filter(tokens(text), valid_slot_token)
    return F.transform(
        good,
        lambda t: F.struct(
            F.to_timestamp_ntz(pair_value(t), F.lit(TIME_PATTERN)).alias("action_time"),
            pair_key(t).alias("monitor_id"),
        ),
    )
