"""Conversations from messages that quote each other.

Mail-like messages repeat what they answer, with a ``>`` before every quoted line and one
more for each level.  The quoted lines tell which message is answered; after that they only
repeat text.  This module finds the answered message, takes the quotes out, and puts every
conversation in the order of its replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.llm._shared import saved
from tablesmith.llm.components import connected_components
from tablesmith.operators.ordering import with_position

#: The marks of quoting at the start of a line, each with a space or none around it.
MARKS = "^(?: ?>)+ ?"


def parsed_lines(text: Column) -> Column:
    """A text's lines as structs of ``level`` (0: the message's own) and ``body`` without quotation marks."""
    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        return F.struct(F.char_length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.regexp_replace(line, MARKS, "").alias("body"))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), parse)


def passage_digest(body: Column) -> Column:
    """A digest that ignores case and the amount of white space; null for a blank passage."""
    plain = F.btrim(F.regexp_replace(F.lower(body), "\\s+", " "))
    return F.when(plain != "", F.md5(plain.cast("binary")))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Turn ``messages(conv_id, turn, role, text)`` into reply-ordered conversations without quotes.

    Per message: ``conv_id, position`` (from 1 in its conversation), ``turn, role, text`` (its
    own lines), ``reply_to`` (the turn it answers, or null), ``thread`` (the turn that began its
    chain of replies), ``n_quotes`` and ``n_linked`` (quoted lines, and those whose author was
    found).  Threads follow each other in order of their first turns, and every message comes
    after the one it answers.

    A quoted line belongs to the first message of the conversation that holds it as its own.
    A message answers the earlier message it quotes most of at the first level; ties go to
    the later one.  Null texts are empty.  Repeated rows stay, in adjacent positions.  Different
    messages with the same turn have quotes and answers of their own, but share a thread.  Messages
    without conversation or turn aren't linked.  Other columns are ignored.
    """
    lines = messages.select("conv_id", "turn", "role", parsed_lines(F.col("text")).alias("lines"))
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["body"]), "\n")
    parsed = saved(lines.select("conv_id", "turn", "role", F.btrim(own, F.lit(" \t\r\n")).alias("text"), "lines",
                                F.monotonically_increasing_id().alias("row")), "parsed-messages")

    passages = parsed.where("conv_id IS NOT NULL AND turn IS NOT NULL").select("conv_id", "turn", "row", F.explode("lines").alias("x")) \
        .select("conv_id", "turn", "row", F.col("x.level").alias("level"), F.char_length("x.body").alias("size"), passage_digest(F.col("x.body")).alias("passage")) \
        .where("passage IS NOT NULL")
    authors = passages.where("level = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("author"))
    quoted = passages.where("level > 0").join(authors, ["conv_id", "passage"], "left") \
        .withColumn("author", F.when(F.col("author") < F.col("turn"), F.col("author")))
    by_author = quoted.groupBy("row", "conv_id", "turn", "author").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("level") == 1, F.col("size"))).alias("direct"))
    answered = F.when(F.col("author").isNotNull() & F.col("direct").isNotNull(), F.struct("direct", "author"))
    replies = saved(by_author.groupBy("row", "conv_id", "turn").agg(
        F.max(answered)["author"].alias("reply_to"), F.sum("n").alias("n_quotes"),
        F.coalesce(F.sum(F.when(F.col("author").isNotNull(), F.col("n"))), F.lit(0)).alias("n_linked")), "replies")

    node = lambda turn: F.struct(F.col("conv_id").alias("conv_id"), F.col(turn).alias("turn"))
    chains = connected_components(replies.where("reply_to IS NOT NULL").select(node("turn").alias("a"), node("reply_to").alias("b"))) \
        .select("node.conv_id", "node.turn", F.col("root.turn").alias("thread"))
    linked = parsed.drop("lines").join(replies.drop("conv_id", "turn"), "row", "left").join(chains, ["conv_id", "turn"], "left") \
        .withColumns({"thread": F.coalesce("thread", "turn"), "n_quotes": F.coalesce("n_quotes", F.lit(0)), "n_linked": F.coalesce("n_linked", F.lit(0))})
    return with_position(linked, [F.col("thread"), F.col("turn")], ["conv_id"]) \
        .select("conv_id", "position", "turn", "role", "text", "reply_to", "thread", "n_quotes", "n_linked")
