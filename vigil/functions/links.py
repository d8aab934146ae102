"""Time-scoped dashboard links for stored alerts.

An alert's graph link and extra link are rewritten so that the dashboard
they open shows the alert's time range.  Three rules exist, each enabled by
a pattern matched against the URL text; the first matching rule applies and
a URL that matches none is kept as given.

URLs are split with ``regexp_extract`` (``try_parse_url`` gives up on raw
braces and quotes, which PromQL queries are full of).  A query string is
handled as an array of decoded ``(k, v)`` pairs: setting a parameter
replaces its first occurrence in place, drops later ones, or appends it, and
the whole query is then written back form-encoded (``url_encode`` leaves
only letters, digits and ``*-._`` bare and writes a space as ``+``).
Everything is a built-in expression, evaluated inside generated code.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Default patterns of the three rewrite rules.  The dashboard rule is shipped
# switched off (an empty pattern matches nothing).
GRAPH_PATTERN = r"/graph\?g0\.expr="
DASHBOARD_PATTERN = ""
LOG_SEARCH_PATTERN = "/app/kibana"

DEFAULT_AS_OF = "2021-09-01 00:00:00"
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_URL_PARTS = r"(?s)^([^?#]*)(\?([^#]*))?(#(.*))?$"
_ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#\s]+"


def usable_pattern(pattern: str | None) -> bool:
    """An empty or invalid pattern matches nothing.  Spark itself is asked, once and up
    front, since its patterns differ from Python's."""
    if not pattern:
        return False
    try:
        SparkSession.active().sql("SELECT '' RLIKE :pattern", args={"pattern": pattern}).collect()
    except PySparkException:
        return False
    return True


def matches(url: Column, pattern: str | None) -> Column:
    return url.rlike(pattern) if usable_pattern(pattern) else F.lit(False)


def is_absolute_url(url: Column) -> Column:
    return F.coalesce(url.rlike(_ABSOLUTE), F.lit(False))


def _decode(text: Column) -> Column:
    """Decoded text; a ``%`` that starts no escape stands for itself."""
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(escaped), text)


def _after(text: Column, mark: str) -> Column:
    """What follows the first ``mark`` in a text that holds it."""
    return F.substr(text, F.instr(text, mark) + 1)


def query_pairs(query: Column) -> Column:
    """``a=1&b=x+y`` as ``[{k:'a',v:'1'}, {k:'b',v:'x y'}]``; empty pieces skipped."""
    pieces = F.filter(F.split(F.coalesce(query, F.lit("")), "&", -1), lambda p: p != F.lit(""))
    return F.transform(pieces, lambda p: F.struct(
        _decode(F.substring_index(p, "=", 1)).alias("k"),
        F.when(F.instr(p, "=") > 0, _decode(_after(p, "=")))
        .otherwise(F.lit("")).alias("v")))


def set_params(pairs: Column, settings: list[tuple[str, Column]]) -> Column:
    """Set each ``(key, value)``: replace the key's first occurrence in place
    and drop later ones, else append it (settings in the order given).

    One fold over the pairs, so the pair array is referenced once however
    many keys are set.
    """
    keys = F.array(*[F.lit(k) for k, _ in settings])
    pair_type = "struct<k:string,v:string>"

    def value_for(k: Column) -> Column:
        out = None
        for key, value in settings:
            v = value.cast("string")
            out = F.when(k == F.lit(key), v) if out is None else out.when(k == F.lit(key), v)
        return out

    def step(acc: Column, p: Column) -> Column:
        is_set = F.array_contains(keys, p["k"])
        seen = F.array_contains(acc["seen"], p["k"])
        replaced = F.struct(p["k"].alias("k"), value_for(p["k"]).alias("v"))
        return (F.when(is_set & seen, acc)
                .when(is_set, F.struct(F.concat(acc["out"], F.array(replaced)).alias("out"),
                                       F.concat(acc["seen"], F.array(p["k"])).alias("seen")))
                .otherwise(F.struct(F.concat(acc["out"], F.array(p)).alias("out"), acc["seen"].alias("seen"))))

    def finish(acc: Column) -> Column:
        appended = F.filter(F.array(*[F.struct(F.lit(k).alias("k"), v.cast("string").alias("v"))
                                      for k, v in settings]),
                            lambda x: ~F.array_contains(acc["seen"], x["k"]))
        return F.concat(acc["out"], appended)

    init = F.struct(F.array().cast(f"array<{pair_type}>").alias("out"),
                    F.array().cast("array<string>").alias("seen"))
    return F.aggregate(pairs.cast(f"array<{pair_type}>"), init, step, finish)


def form_encode(pairs: Column) -> Column:
    return F.array_join(F.transform(pairs, lambda p: F.concat(F.url_encode(p["k"]), F.lit("="),
                                                              F.url_encode(p["v"]))), "&")


def _parts(url: Column):
    return (F.regexp_extract(url, _URL_PARTS, 1), F.regexp_extract(url, _URL_PARTS, 2) != F.lit(""),
            F.regexp_extract(url, _URL_PARTS, 3), F.regexp_extract(url, _URL_PARTS, 4) != F.lit(""),
            F.regexp_extract(url, _URL_PARTS, 5))


def _with_query(url: Column, settings: list[tuple[str, Column]]) -> Column:
    head, _, query, has_frag, frag = _parts(url)
    pairs = set_params(query_pairs(query), settings)
    tail = F.when(has_frag, F.concat(F.lit("#"), frag)).otherwise(F.lit(""))
    return F.concat(head, F.lit("?"), form_encode(pairs), tail)


def window_end(ends_at: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    """The alert's end, or the reference time for one still open."""
    return F.coalesce(ends_at, F.to_timestamp(F.lit(as_of)))


def _millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def graph_window_url(url: Column, starts_at: Column, ends_at: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    """Graph link showing five minutes either side of the alert."""
    start = _millis(starts_at)
    end = _millis(window_end(ends_at, as_of))
    seconds = (end - start) / F.lit(1000.0) + F.lit(600)
    range_input = F.concat(F.ceil(seconds).cast("bigint").cast("string"), F.lit("s"))
    end_input = F.date_format(F.timestamp_millis(end + F.lit(300 * 1000)), ISO_MILLIS)
    return _with_query(url, [("g0.range_input", range_input), ("g0.end_input", end_input),
                             ("g0.tab", F.lit("0"))])


def dashboard_url(url: Column, starts_at: Column, ends_at: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    """Dashboard link with ``from`` and ``to`` in epoch milliseconds."""
    return _with_query(url, [("from", _millis(starts_at).cast("string")),
                             ("to", _millis(window_end(ends_at, as_of)).cast("string"))])


def log_search_url(url: Column, starts_at: Column, ends_at: Column, as_of: str = DEFAULT_AS_OF) -> Column:
    """Log-search link whose query, kept inside the fragment, covers the alert.

    The fragment is split at its first ``?``; text after a second ``?`` is
    lost.  The part before ``#`` is kept as given.
    """
    head, has_query, query, _, frag = _parts(url)
    before = F.concat(head, F.when(has_query, F.concat(F.lit("?"), query)).otherwise(F.lit("")))
    frag_head = F.substring_index(frag, "?", 1)
    rest = F.when(F.instr(frag, "?") > 0, _after(frag, "?"))
    frag_query = F.substring_index(F.coalesce(rest, F.lit("")), "?", 1)
    start = F.date_format(starts_at, ISO_MILLIS)
    end = F.date_format(window_end(ends_at, as_of), ISO_MILLIS)
    g = F.concat(F.lit("(time:(from:'"), start, F.lit("',mode:absolute,to:'"), end, F.lit("'))"))
    pairs = set_params(query_pairs(frag_query), [("_g", g)])
    return F.concat(before, F.lit("#"), frag_head, F.lit("?"), form_encode(pairs))


def display_link(url: Column, starts_at: Column, ends_at: Column, as_of: str = DEFAULT_AS_OF,
                 graph_pattern: str | None = GRAPH_PATTERN, dashboard_pattern: str | None = DASHBOARD_PATTERN,
                 log_pattern: str | None = LOG_SEARCH_PATTERN) -> Column:
    """The first matching rewrite of ``url``, else ``url``; null when the URL
    is null, empty or not absolute."""
    rules = [(graph_pattern, graph_window_url), (dashboard_pattern, dashboard_url),
             (log_pattern, log_search_url)]
    out = None
    for pattern, build in rules:
        if not usable_pattern(pattern):
            continue
        cond = url.rlike(pattern)
        rewritten = build(url, starts_at, ends_at, as_of)
        out = F.when(cond, rewritten) if out is None else out.when(cond, rewritten)
    chosen = url if out is None else out.otherwise(url)
    return F.when(is_absolute_url(url), chosen)
