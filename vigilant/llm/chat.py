"""Format multi-turn conversations as training text, with the loss mask that goes with it.

Turns are sorted inside each conversation, neighbours with the same role share one
block, and everything is joined into a single string by array functions:

    <s>user\\nHi<sep>Are you there?</s><s>assistant\\nYes.</s>

``<s>role\\n`` opens a block, ``<sep>`` separates merged turns, ``</s>`` closes it.
A text that itself holds one of these control strings gets a backslash after the
``<`` (one more if some are there already), which reading back removes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(/?s>|sep>)"


def escape(text: Column) -> Column:
    """Make every control string in ``text`` ordinary text."""
    return F.regexp_replace(text, r"<(\\*)" + CONTROL, r"<\\$1$2")


def unescape(text: Column) -> Column:
    """The exact inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)" + CONTROL, "<$1$2")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``formatted``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``segments`` are (text, loss) pieces that make up ``formatted`` in order; the
    model learns from pieces with ``loss`` set, which are the texts of
    ``learn_role`` alone, without markers. Rows are ordered by turn, then role and
    text, so ties and repeated rows (which all stay) give the same output every
    time. A null turn sorts first, a null role or text counts as empty, and rows
    with a null conv_id form one conversation. An empty table gives no rows.
    """
    grouped = turns.select(
        "conv_id",
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                 F.coalesce("text", F.lit("")).alias("text")).alias("row"),
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def pieces(row: Column, i: Column) -> Column:
        before = F.get("rows", i - 1)["role"]
        opening = F.concat(F.lit("<s>"), F.url_encode(row["role"]), F.lit("\n"))
        marker = (F.when(i == 0, opening)
                  .when(before == row["role"], F.lit("<sep>"))
                  .otherwise(F.concat(F.lit("</s>"), opening)))
        return F.array(
            F.struct(marker.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(row["text"]).alias("text"), (row["role"] == learn_role).alias("loss")))

    closing = F.array(F.struct(F.lit("</s>").alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform("rows", pieces)), closing)
    return (grouped.select("conv_id", segments.alias("segments"))
            .withColumn("formatted", F.concat_ws("", "segments.text")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made from, in order."""
    def turns_of(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = F.url_decode(F.substring(head, 4, 2**31 - 1))
        body = F.substr(block, F.length(head) + 2)
        return F.transform(F.split(body, "<sep>", -1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.filter(F.split(formatted, "</s>", -1), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns_of))


def read_learned_text(segments: Column) -> Column:
    """All text under the loss mask, joined without anything between."""
    return F.concat_ws("", F.transform(F.filter(segments, lambda s: s["loss"]),
                                       lambda s: unescape(s["text"])))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turn counts, lengths and checksums per conversation, read back from the formatted output."""
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            read_learned_text(F.col("segments")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
