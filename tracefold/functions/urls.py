"""Column builders for request URLs found in span tags.

Spark's ``parse_url`` returns the first duplicate parameter undecoded and
rejects hosts with ``_``; ``str_to_map`` fails on repeated names. The rules
here are built from ``split``, ``regexp_extract`` and ``try_url_decode``
instead, so that every URL of a table is handled by JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable URL: scheme http, https, ftp or file in any case, "://", optional
# user info ending in "@", the host (group 1) up to "/", "?", "#" or ":", an
# optional all-digit port, then the path (group 2) up to "?" or "#".
USABLE_URL = r"^(?i)(?:https?|ftp|file)://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?(?=[/?#]|\z)([^?#]*)"

# A query piece kept as a parameter: exactly "name=value" once trailing empty
# parts of a split on "=" are dropped (so "a=1==" counts, "a=1=2" does not).
PARAM_PIECE = r"^([^=]*)=([^=]+)=*\z"

# Control characters and space, which a URL is trimmed of before it is judged.
_EDGE_SPACE = "".join(map(chr, range(0x21)))

_PAIRS = "array<struct<name: string, raw: string, value: string>>"


def trimmed(url: Column) -> Column:
    return F.btrim(url, F.lit(_EDGE_SPACE))


def base_url(url: Column) -> Column:
    """Text before the first ``?``, or the whole URL."""
    return F.get(F.split(url, r"\?", 2), 0)


def query_of(url: Column) -> Column:
    """Text after the first ``?``, else the empty string."""
    return F.coalesce(F.get(F.split(url, r"\?", 2), 1), F.lit(""))


def label_of(url: Column) -> Column:
    """Text after the first ``#``, else null. Independent of the ``?`` split."""
    return F.get(F.split(url, "#", 2), 1)


def query_pairs(query: Column) -> Column:
    """Kept ``name=value`` pieces of a query string, in order, as
    ``array<struct<name, raw, value>>``. The query is cut at its first ``#``
    and split on ``&``; ``value`` is ``raw`` decoded as UTF-8 with ``+`` as a
    space, null when an escape is broken. Names are not decoded."""
    pieces = F.split(F.substring_index(query, "#", 1), "&")
    kept = F.filter(pieces, lambda p: p.rlike(PARAM_PIECE))
    named = F.transform(
        kept,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("name"),
            F.substring_index(F.rtrim(p, F.lit("=")), "=", -1).alias("raw"),
        ),
    )
    return F.transform(
        named,
        lambda p: F.struct(p["name"].alias("name"), p["raw"].alias("raw"), F.try_url_decode(p["raw"]).alias("value")),
    )


def url_pairs(url: Column) -> Column:
    """The kept parameters of a URL; most have no query, which is seen without splitting them."""
    return F.when(url.contains("?"), query_pairs(query_of(url))).otherwise(F.array().cast(_PAIRS))


def last_param(pairs: Column, name: str) -> Column:
    """Decoded value of the last kept parameter with exactly this name."""
    return F.try_element_at(F.filter(pairs, lambda p: p["name"] == F.lit(name)), F.lit(-1))["value"]


def comma_ids(value: Column) -> Column:
    """A decoded list value split on commas the way Java's ``String.split``
    does: trailing empty parts dropped, inner ones kept. A value of only
    commas gives no ids."""
    stripped = F.regexp_replace(value, r",+\z", "")
    empty = F.array().cast("array<string>")
    return (
        F.when(value.isNull() | (stripped == ""), empty)
        .otherwise(F.split(stripped, ","))
    )


def ids_from_pairs(pairs: Column, single: str, plural: str) -> Column:
    """Ids named by a URL's parameters: the last ``single`` value whole, plus
    the last ``plural`` value split on commas. Missing parameters add nothing."""
    one = last_param(pairs, single)
    many = last_param(pairs, plural)
    return F.concat(F.array_compact(F.array(one)), comma_ids(many))
