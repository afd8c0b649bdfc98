"""Conversations in reply order, rebuilt from what messages quote.

Mail and chat exports repeat earlier messages behind ``>`` marks.  The quoted
lines of each nesting level are taken together, cut into passages, normalised
and hashed, and joined to the messages of the same conversation that wrote
them.  A passage is a line or a sentence: a quote that a mail program wrapped
anew has other lines, but the same sentences.  The first level of quotes names
the message that is answered.  The quotes themselves are then dropped.

Answers form trees.  Walking around a tree passes every message on the way
down and on the way up; pointer jumping along that walk counts, in a logarithmic
number of joins, how many messages come before each one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import written
from ledgerline.operators.lookups import broadcast_if_small

MARKS = r"^\s*((?:>\s*)*)"
SENTENCE_END = r"[.!?。！？]+"


def quoted_lines(text: str) -> Column:
    """Lines of a text as (level, line): the number of leading ``>`` marks and what follows them."""
    lines = F.split(F.coalesce(text, F.lit("")), "\r?\n")
    return F.transform(
        lines,
        lambda line: F.when(
            line.rlike(r"^\s*>"),
            F.struct(
                F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"\s", "")).alias("level"),
                F.regexp_replace(line, MARKS, "").alias("line"),
            ),
        ).otherwise(F.struct(F.lit(0).alias("level"), line.alias("line"))),
    )


def passages(lines: Column) -> Column:
    """Hashes of the lines and of the sentences they make up, without case, marks and spacing."""
    sentences = F.split(F.array_join(lines, " "), SENTENCE_END)
    plain = F.transform(F.concat(lines, sentences), lambda p: F.regexp_replace(F.lower(p), r"[^\p{L}\p{N}]+", ""))
    return F.transform(F.array_distinct(F.filter(plain, lambda p: p != "")), lambda p: F.xxhash64(p, F.length(p)))


def _lines_of(level: Column | int) -> Column:
    return F.transform(F.filter("lines", lambda s: s["level"] == level), lambda s: s["line"])


def answered_turns(parsed: DataFrame) -> DataFrame:
    """``reply_to`` of each (``conv_id``, ``turn``) that quotes an earlier message."""
    known = parsed.where("conv_id is not null and turn is not null")
    levels = F.array_distinct(F.filter(F.transform("lines", lambda s: s["level"]), lambda level: level > 0))
    quotes = (
        known.select("conv_id", "turn", "lines", F.explode(levels).alias("level"))
        .select("conv_id", "turn", "level", F.explode(passages(_lines_of(F.col("level")))).alias("passage"))
        .groupBy("conv_id", "turn", "passage")
        .agg(F.min("level").alias("level"))
    )
    authors = (
        known.select("conv_id", "turn", F.explode(passages(_lines_of(0))).alias("passage"))
        .groupBy("conv_id", "passage")
        .agg(F.min("turn").alias("author"))
    )
    # The shallowest quote counts; among its authors, the latest.
    nearest = F.max(F.struct((-F.col("level")).alias("depth"), "author"))
    return (
        quotes.join(authors, ["conv_id", "passage"])
        .where("author < turn")
        .groupBy("conv_id", "turn")
        .agg(nearest.getField("author").alias("reply_to"))
    )


def reply_places(answered: DataFrame) -> DataFrame:
    """``thread`` (first turn) and ``place`` (from 1) in it of every message that answers or is answered.

    A message is followed by the first answer to it and all that this one
    led to, then by the next answer.
    """
    siblings = Window.partitionBy("conv_id", "reply_to").orderBy("turn")
    children = answered.withColumn("elder", F.lag("turn").over(siblings))
    parents = answered.groupBy("conv_id", F.col("reply_to").alias("turn")).agg(F.max("turn").alias("youngest"))
    nodes = children.join(parents, ["conv_id", "turn"], "full")
    # Each message is passed twice; `before` is the step that comes before, null at the start of the walk.
    elder = F.struct(F.col("elder").alias("turn"), F.lit(True).alias("up"))
    parent = F.struct(F.col("reply_to").alias("turn"), F.lit(False).alias("up"))
    youngest = F.struct(F.col("youngest").alias("turn"), F.lit(True).alias("up"))
    down = F.struct(F.col("turn").alias("turn"), F.lit(False).alias("up"))
    steps = F.array(
        F.struct(
            F.lit(False).alias("up"),
            F.when(F.col("elder").isNotNull(), elder).when(F.col("reply_to").isNotNull(), parent).alias("before"),
            F.lit(1).alias("place"),
        ),
        F.struct(
            F.lit(True).alias("up"), F.when(F.col("youngest").isNotNull(), youngest).otherwise(down).alias("before"), F.lit(0).alias("place")
        ),
    )
    walk = written(nodes.select("conv_id", "turn", F.inline(steps), F.col("turn").alias("thread")), "walk")
    # Steps that have reached the start of their walk take no part in later rounds, but others may lead to them.
    done = walk.where("before is null")
    ahead = walk.where("before is not null")
    while not ahead.isEmpty():
        earlier = done.unionByName(ahead).select(
            "conv_id",
            F.struct("turn", "up").alias("before"),
            F.col("before").alias("_before"),
            F.col("place").alias("_place"),
            F.col("thread").alias("_thread"),
        )
        jumped = ahead.join(earlier, ["conv_id", "before"]).select(
            "conv_id",
            "turn",
            "up",
            F.col("_before").alias("before"),
            (F.col("place") + F.col("_place")).alias("place"),
            F.col("_thread").alias("thread"),
        )
        jumped = written(jumped, "walk")
        done = done.unionByName(jumped.where("before is null"))
        ahead = jumped.where("before is not null")
    return done.where("not up").select("conv_id", "turn", "thread", "place")


def reply_order(messages: DataFrame) -> DataFrame:
    """Messages without quotes, with what they answer and their place in the conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returned per
    row: ``conv_id``, ``thread`` (first turn of the messages that answers
    connect), ``place`` in it, ``turn``, ``reply_to`` (turn answered, null if nothing
    earlier is quoted), ``role`` and ``text``.  Ordered by these columns a
    conversation reads in reply order.  A passage that several earlier messages
    wrote counts for the first.  Null texts become empty, and rows without
    ``conv_id`` or ``turn`` stay unlinked.  Conversations are never gathered: the
    joins are by passage and by message.
    """
    parsed = written(messages.select("conv_id", "turn", "role", quoted_lines("text").alias("lines")), "parsed-messages")
    answered = written(answered_turns(parsed), "replies")
    linked = written(reply_places(answered).join(answered, ["conv_id", "turn"], "left"), "reply-places")
    return (
        parsed.select("conv_id", "turn", "role", F.trim(F.array_join(_lines_of(0), "\n")).alias("text"))
        .join(broadcast_if_small(linked), ["conv_id", "turn"], "left")
        .select(
            "conv_id",
            F.coalesce("thread", "turn").alias("thread"),
            F.coalesce("place", F.lit(1)).alias("place"),
            "turn",
            "reply_to",
            "role",
            "text",
        )
    )
