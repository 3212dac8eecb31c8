"""Chat logs rendered into training text, from the events that produced them.

A log holds, for each conversation, numbered events of its messages: ``delta`` appends text as
it was streamed, ``edit`` replaces the message's text so far, and ``regenerate`` starts the
message anew, with the event's text as its first piece.  The final text of a message is what
its last edit or regeneration left, plus the deltas since.

Messages are rendered between control strings.  Texts cannot fake those: the characters that
control strings of common templates start with are escaped, and unescaping restores every
text exactly.  The loss mask lists the stretches that a model is trained to produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SEP, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: Escaped characters, in the order of escaping; unescaping goes backwards.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&lbrack;"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) of every message once all its events are applied.

    ``events`` has conv_id, seq, message, kind, role and text.  Messages keep their numbers; a
    message's role is that of its first event.  Null texts and roles are empty, unknown kinds
    count as deltas, and events that share a number apply in the order of kind and text.
    """
    order = ("seq", "kind", "text")
    restarts = F.col("kind").isin("edit", "regenerate").cast("long")
    versions = Window.partitionBy("conv_id", "message").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = events.select(
        "conv_id", "message", F.coalesce("seq", F.lit(-1)).alias("seq"), F.coalesce("kind", F.lit("delta")).alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("version", F.sum(restarts).over(versions))
    kept = pieces.groupBy("conv_id", "message", "version").agg(
        F.min_by("role", F.struct(*order)).alias("role"), F.sort_array(F.collect_list(F.struct(*order))).alias("pieces"))
    last = kept.groupBy("conv_id", "message").agg(
        F.min_by("role", "version").alias("role"), F.max_by("pieces", "version").alias("pieces"))
    return last.select("conv_id", "message", "role", F.array_join("pieces.text", "").alias("text"))


def render_chats(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss) of every conversation.

    ``loss`` lists the (start, length) of assistant texts within ``formatted``, in code points.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SEP))
    turns = final_messages(events).select(
        "conv_id", "message", (F.col("role") == "assistant").alias("trained"), head.alias("head"), escape(F.col("text")).alias("body"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "trained", "head", "body"))).alias("turns"))
    sizes = F.transform("turns", lambda t: F.struct(
        t.trained.alias("trained"), F.length(t.head).alias("head"), F.length(t.body).alias("body")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    walk = F.aggregate(sizes, start, lambda done, t: F.struct(
        (done.at + t.head + t.body + len(END)).alias("at"),
        F.when(t.trained, F.concat(done.loss, F.array(F.struct((done.at + t.head).alias("start"), t.body.alias("length")))))
        .otherwise(done.loss).alias("loss")), lambda done: done.loss)
    text = F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(END))), "")
    return chats.select("conv_id", text.alias("formatted"), walk.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn in a rendered chat."""
    parts = F.filter(F.split(formatted, F.lit(r"\Q" + TURN + r"\E")), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, SEP, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, SEP, -1), END, 1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order and without anything between them."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s.start + 1, s.length))), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per rendered chat: its turns and trained texts, read back from the output, as digests."""
    turns, trained = read_turns(F.col("formatted")), read_loss(F.col("formatted"), F.col("loss"))
    return chats.select("conv_id", "formatted", turns.alias("turns"), trained.alias("trained")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
