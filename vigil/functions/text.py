"""Incident titles, tags and bodies, and per-alert display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRING_TAG = "firing"
UNTITLED = "Untitled alert topic"
DEFAULT_LINK_TEXT = "Open Link"
DEFAULT_BASE_URL = "https://forum.example"


def base_title(common_annotations: Column, group_labels: Column) -> Column:
    """``topic_title`` when present (even empty), else ``k: v, k: v`` of the
    group labels in payload order, else ``''``."""
    labels = F.transform(
        F.map_entries(group_labels),
        lambda e: F.concat(e["key"], F.lit(": "), F.coalesce(e["value"], F.lit(""))),
    )
    from_labels = F.coalesce(F.array_join(labels, ", "), F.lit(""))
    return F.coalesce(common_annotations.getItem("topic_title"), from_labels)


def payload_tags(common_labels: Column, common_annotations: Column) -> Column:
    """The common datacenter, then ``topic_tags`` split on commas.

    Items keep their white space; empty items are dropped; duplicates stay.
    """
    dc = common_labels.getItem("datacenter")
    dc_tags = F.when(dc.isNotNull(), F.array(dc)).otherwise(F.array().cast("array<string>"))
    topic = F.coalesce(F.split(common_annotations.getItem("topic_tags"), ",", -1),
                       F.array().cast("array<string>"))
    return F.concat(dc_tags, F.filter(topic, lambda t: t != F.lit("")))


def incident_title(base: Column, firing_count: Column) -> Column:
    """``<base> (<n> firing)``, or ``<base>`` at zero; a blank base is untitled."""
    blank = base.isNull() | base.rlike(r"(?U)^\s*$")
    b = F.when(blank, F.lit(UNTITLED)).otherwise(base)
    return F.when(firing_count > 0, F.format_string("%s (%d firing)", b, firing_count)).otherwise(b)


def adjust_firing_tag(tags: Column, firing_count: Column) -> Column:
    """Sorted distinct tags with ``firing`` present exactly while something fires."""
    without = F.array_remove(F.array_distinct(tags), FIRING_TAG)
    with_tag = F.when(firing_count > 0, F.array_union(without, F.array(F.lit(FIRING_TAG)))).otherwise(without)
    return F.array_sort(with_tag)


def previous_link(prev_id: Column, prev_created_at: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """``[Previous alert](<base>/t/<id>) [date=... time=... ...]\\n\\n``; ``''`` when the
    predecessor is gone."""
    link = F.concat(
        F.lit("[Previous alert]("), F.lit(base_url), F.lit("/t/"), prev_id.cast("string"), F.lit(") "),
        F.lit("[date="), F.date_format(prev_created_at, "yyyy-MM-dd"), F.lit(" time="),
        F.date_format(prev_created_at, "HH:mm:ss"),
        F.lit(' format="YYYY-MM-DD HH:mm" displayedTimezone="UTC"]'), F.lit("\n\n"),
    )
    return F.when(prev_created_at.isNull(), F.lit("")).otherwise(link)


def incident_body(topic_body: Column, prev_id: Column, prev_created_at: Column,
                  base_url: str = DEFAULT_BASE_URL) -> Column:
    """The body text (null is ``''``), then a blank line and the predecessor link."""
    text = F.coalesce(topic_body, F.lit(""))
    return F.when(prev_id.isNull(), text).otherwise(
        F.concat(text, F.lit("\n\n"), previous_link(prev_id, prev_created_at, base_url)))


def digest_line(identifier: Column, datacenter: Column, starts_at: Column, description: Column) -> Column:
    """``**<id>** - <dc> - [date=... time=HH:mm:ss.SSSZ ...] - <description>``."""
    stamp = F.concat(
        F.lit("[date="), F.date_format(starts_at, "yyyy-MM-dd"), F.lit(" time="),
        F.date_format(starts_at, "HH:mm:ss.SSS"), F.lit('Z displayedTimezone=UTC format="YYYY-MM-DD HH:mm"]'),
    )
    head = F.concat(F.lit("**"), F.coalesce(identifier, F.lit("")), F.lit("**"))
    with_dc = F.when(datacenter.isNull(), head).otherwise(F.concat(head, F.lit(" - "), datacenter))
    line = F.concat(with_dc, F.lit(" - "), stamp)
    has_desc = description.isNotNull() & (description != F.lit(""))
    return F.when(has_desc, F.concat(line, F.lit(" - "), description)).otherwise(line)


def time_range(starts_at: Column, ends_at: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` of the start, then `` - `` and the end, whose date is
    left out when it falls on the start's UTC date."""
    start = F.date_format(starts_at, "yyyy-MM-dd HH:mm")
    same_day = F.to_date(starts_at) == F.to_date(ends_at)
    end = F.when(same_day, F.date_format(ends_at, "HH:mm")).otherwise(F.date_format(ends_at, "yyyy-MM-dd HH:mm"))
    return F.when(ends_at.isNull(), start).otherwise(F.concat(start, F.lit(" - "), end))


def link_text(stored: Column) -> Column:
    return F.when(stored.isNull() | (stored == F.lit("")), F.lit(DEFAULT_LINK_TEXT)).otherwise(stored)
