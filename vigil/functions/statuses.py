"""Status and time normalization for raw alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def raw_state(raw: Column) -> Column:
    """The state that a raw status names: a string, or an object with ``state``.

    ``from_json`` hands an object status over as its JSON text, so text that
    opens with ``{`` is read for its ``state`` member (null when missing).
    """
    return F.when(F.ltrim(raw).startswith("{"), F.get_json_object(raw, "$.state")).otherwise(raw)


def status_of_state(state: Column) -> Column:
    """``active`` means firing; every other state passes through unchanged, case included."""
    return F.when(state == F.lit("active"), F.lit("firing")).otherwise(state)


def normalized_status(raw: Column) -> Column:
    """The status that a raw status, a string or an object, stands for."""
    return status_of_state(raw_state(raw))


def payload_time(raw: Column) -> Column:
    """An RFC 3339 payload time as an instant; null when absent or unreadable.

    ``try_cast`` honours offsets, keeps microseconds (dropping further
    digits) and reads the ``0001-01-01T00:00:00Z`` "no end" value as year 1.
    It would also read a time of day as today's, so a full date is required.
    """
    return F.when(raw.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), raw.try_cast("timestamp"))


def status_group(status: Column) -> Column:
    """The merge's split of stored statuses: exact, case-sensitive."""
    return (F.when(status == "firing", "firing")
            .when(status.isin("resolved", "suppressed"), "resolved_or_suppressed")
            .when(status == "stale", "stale")
            .otherwise("other"))


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    ``from_json`` ignores text after the first value.  Wrapped in brackets, a valid
    text is an array of exactly one element.  Mostly that is an object, of which one
    member is enough to read; other values are read as text.
    """
    def one(element: str) -> Column:
        wrapped = F.concat(F.lit("["), text, F.lit("]"))
        return F.size(F.from_json(wrapped, f"array<{element}>", {"allowSingleQuotes": "false"})) == 1

    return F.coalesce(one("struct<status:string>"), one("string"), F.lit(False))
