"""Exact deduplication: which documents hold the same bytes.

Texts are grouped by a 128-bit content hash *and* by their bytes, so two
different texts that share a hash never end in one group.  The grouping is a
plain aggregate: copies within a task collapse before the shuffle, so a text
that makes up a third of the corpus arrives as one row per task.  Only
hashes, ids and counts travel back to the documents.

Defined results: a null text counts as empty; empty texts are copies of each
other; a repeated row is a copy of itself and both rows get the same group;
other columns are left as they are; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``docs`` without its text, with ``keep_id`` (the id of the copy that stays),
    ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` is ``"smallest"`` or ``"largest"`` id.  ``content_hash`` maps a text
    to its group hash; a weaker one costs time, never correctness.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    pick = {"smallest": F.min, "largest": F.max}[keep]
    groups = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
              .groupBy(content_hash(F.col("text")).alias("group_hash"), "text")
              .agg(pick("id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("group_hash", F.sha2("text", 256).alias("group_sha256"), "keep_id", "group_size"))
    clash = ["group_hash", "group_sha256", "keep_id", "group_size", "kept", "text_sha256"]
    members = (docs.withColumns({"group_hash": content_hash(text), "text_sha256": F.sha2(text, 256)})
               .select(*[c for c in docs.columns if c != text_col and c not in clash], "group_hash", "text_sha256"))
    joined = members.join(groups, (members["group_hash"] == groups["group_hash"])
                          & (members["text_sha256"] == groups["group_sha256"]))
    return joined.select(*[members[c] for c in members.columns if c not in ("group_hash", "text_sha256")],
                         "keep_id", "group_size", (members[id_col] == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``docs`` with one row for each distinct text, that of the smallest id.  A null text comes back empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = [c for c in docs.columns if c != text_col]
    kept = (docs.select(text.alias("text"), F.struct(*rest).alias("rest"))
            .groupBy(content_hash(F.col("text")).alias("hash"), "text")
            .agg(F.min_by("rest", F.col(f"rest.{id_col}")).alias("rest")))
    return kept.select(*[F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns])
