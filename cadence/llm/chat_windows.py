"""Chat conversations as training windows with a loss mask.

Prefix sums of turn costs cut a conversation into spans of whole turns that
fit a budget. Each window starts with the conversation's system turn and the
last turns before its span, within a budget of their own. Only assistant
turns of the span itself are trained on, so each is trained on once however
often it is repeated as history.

A turn reads ``<|turn|>role``, a line break, its text, ``<|end|>`` and a line
break. Control strings inside texts, of this and of other common templates,
are escaped in a way that ``unescape`` reverts exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
#: What a turn costs besides its words and signs.
MARKERS = 4


def escape(text: Column) -> Column:
    """``text`` without control strings: ``<|``, ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``."""
    for pattern, code in ((r"&(?=(?:amp|lt|#91|#10);)", "&amp;"), (r"<(?=/?s>|\|)", "&lt;"), (r"\[(?=/?INST\])", "&#91;")):
        text = F.regexp_replace(text, pattern, code)
    return text


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    for code, sign in (("&lt;", "<"), ("&#91;", "["), ("&#10;", "\n"), ("&amp;", "&")):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """``(conv_id, window, n_context, formatted, loss)`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``budget`` and ``history`` count words and other signs. A turn too long
    for half the room is a span of its own and is never cut. ``n_context``
    is the number of repeated turns at the start of ``formatted``; ``loss``
    holds the start and length, in characters, of the texts to train on.

    Null roles and texts count as empty. Rows of one conversation with the
    same ``turn`` are ordered by role and text, repeated rows stay, and rows
    without ``conv_id`` form one conversation. Other columns play no part.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(TURN), F.replace(escape(role), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), head.alias("head"), escape(text).alias("body"))
    rows = rows.withColumn("cost", F.regexp_count("text", F.lit(r"\w+|[^\w\s]")).cast("long") + MARKERS)
    rows = rows.withColumn("size", (F.length("head") + F.length("body") + len(END)).cast("long"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    system = F.first(F.when(F.col("role") == "system", F.col("cost")).otherwise(0)).over(so_far)
    rows = rows.select(
        "*",
        F.row_number().over(order).alias("number"),
        (F.sum("cost").over(so_far) - F.col("cost")).alias("start"),
        (F.sum("size").over(so_far) - F.col("size")).alias("place"),
        F.greatest(F.lit(MARKERS), F.floor((budget - history - system) / 2)).alias("half"),
    )
    rows = rows.withColumn("alone", F.col("cost") > F.col("half")).withColumn("cell", F.floor(F.col("start") / F.col("half")))
    before = [F.lag(c).over(order) for c in ("alone", "cell")]
    begins = F.col("alone") | F.coalesce(before[0] | (before[1] != F.col("cell")), F.lit(True))
    rows = rows.withColumn("begins", begins.cast("long")).withColumn("window", F.sum("begins").over(so_far))

    turn = F.struct("number", "start", "place", "role", F.concat("head", "body", F.lit(END)).alias("piece"), F.length("head").alias("skip"), F.length("body").alias("length"))
    spans = rows.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.min("start").alias("start"), F.min("place").alias("place"))
    windows = Window.partitionBy("conv_id").orderBy("window")
    is_system = lambda t: (t.number == 1) & (t.role == "system")
    first = F.first(F.filter(F.slice("turns", 1, 1), is_system)).over(windows.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.filter(F.lag("turns").over(windows), lambda t: ~is_system(t))
    spans = spans.withColumn("system", F.when(F.col("window") > 1, first)).withColumn("last", last)
    recent = F.filter("last", lambda t: t.start >= F.col("start") - history)
    spans = spans.withColumn("context", F.when(F.col("window") > 1, F.concat("system", recent)).otherwise(F.slice("turns", 1, 0)))
    spans = spans.withColumn("repeated", F.array_join(F.transform("context", lambda t: t.piece), ""))
    trained = F.filter("turns", lambda t: t.role == "assistant")
    return spans.select(
        "conv_id",
        "window",
        F.size("context").alias("n_context"),
        F.concat("repeated", F.array_join(F.transform("turns", lambda t: t.piece), "")).alias("formatted"),
        F.transform(trained, lambda t: F.struct((F.length("repeated") + t.place - F.col("place") + t.skip).cast("int").alias("start"), t.length.alias("length"))).alias("loss"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What ``chat_windows`` made, read back to one row for each conversation.

    ``turns_sha256`` is the digest of role, line break, text and line break of
    each turn outside the repeated ones, ``loss_sha256`` that of all text under
    the loss mask.
    """
    pieces = F.split("formatted", r"<\|end\|>\n", -1)
    new = F.slice(pieces, F.col("n_context") + 1, F.size(pieces) - 1 - F.col("n_context"))
    trained = F.transform("loss", lambda s: unescape(F.substr("formatted", s.start + 1, s.length)))
    read = windows.select(
        "conv_id",
        F.struct(
            "window",
            F.size(new).alias("n"),
            F.array_join(F.transform(new, lambda p: F.concat(unescape(F.substr(p, F.lit(len(TURN) + 1))), F.lit("\n"))), "").alias("turns"),
            F.array_join(trained, "").alias("loss"),
            F.length("formatted").alias("length"),
        ).alias("w"),
    )
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("w.n").alias("n_turns"), F.sum("w.length").alias("formatted_chars"))
    turns, loss = (F.array_join(F.col(f"w.{c}"), "") for c in ("turns", "loss"))
    return whole.select(
        "conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars"
    )
