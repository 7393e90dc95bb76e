"""Chat training texts from reply trees, in built-in Spark expressions only.

A tree's messages name the message they reply to. Self-joins that double their
reach each time find the root-to-leaf paths: after k joins every message knows
its ancestor 2^k replies up, and its depth and score so far. The best paths of
each tree are kept, and the same tables, read backwards, list their messages.
Each path becomes one text with the places of the assistant's words in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmart.llm.files import store

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
"""What follows the bracket of a control string of this or another common template."""


def escape(text: Column) -> Column:
    """Put a backslash into every control string, so that a text cannot end its turn.

    A control string that already holds backslashes gets one more, so ``unescape``
    restores every text.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def reply_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """(tree, leaf, node, depth) for each message of the ``best`` paths of each tree.

    ``messages`` has tree, node, parent (null: a root) and score. Paths rank by
    mean score, a null score counting as 0; of equal paths the smaller leaf comes
    first. A message whose parent is missing is a root. Messages in a circle of
    replies have no root and are left out. (tree, node) must be unique.
    """
    here = ["tree", "node"]
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    first = messages.select(*here, F.col("parent").alias("up"), F.lit(1).cast("long").alias("depth"), score.alias("total"))
    # Each step holds the messages that had not reached their root before it.
    steps = [store(first, "replies")]
    size = steps[0].count()
    while 2 ** (len(steps) - 1) <= size and not steps[-1].where("up is not null").isEmpty():
        known = reduce(DataFrame.unionByName, [s.where("up is null") for s in steps[:-1]], steps[-1])
        above = known.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("total").alias("rest"))
        depth, total = F.col("depth") + F.coalesce("more", F.lit(0)), F.col("total") + F.coalesce("rest", F.lit(0.0))
        further = steps[-1].where("up is not null").join(above, ["tree", "up"], "left")
        steps.append(store(further.select(*here, F.col("next").alias("up"), depth.alias("depth"), total.alias("total")), "replies"))
    rooted = reduce(DataFrame.unionByName, [s.where("up is null") for s in steps])
    parents = messages.select("tree", F.col("parent").alias("node")).distinct()
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "node")
    leaves = rooted.join(parents, here, "left_anti").withColumn("place", F.row_number().over(order)).where(F.col("place") <= best)
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node")
    for step in reversed(steps[:-1]):
        higher = paths.join(step.where("up is not null").select(*here, "up"), here).select("tree", "leaf", F.col("up").alias("node"))
        paths = store(paths.unionByName(higher), "paths")
    return paths.join(rooted.select(*here, "depth"), here).select("tree", "leaf", "node", "depth")


def format_paths(turns: DataFrame) -> DataFrame:
    """One text per (tree, leaf) from rows (tree, leaf, depth, role, text).

    Returns tree, leaf, ``formatted`` and ``learned``: start and length, in
    characters, of each assistant text within ``formatted``. Null roles and texts
    count as empty.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    pieces = turns.select("tree", "leaf", "depth", F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("head"), text.alias("body"), F.col("role").eqNullSafe(LEARNED_ROLE).alias("learn"))
    before = Window.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + len(END)
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head")
    placed = pieces.withColumn("span", F.struct(start.alias("start"), F.length("body").alias("length")))
    whole = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("piece"), F.when(F.col("learn"), F.col("span")).alias("span"))
    grouped = placed.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(whole)).alias("turns"))
    return grouped.select(
        "tree",
        "leaf",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.array_compact(F.transform("turns", lambda t: t["span"])).alias("learned"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted text was made of."""
    pieces = F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.length(formatted))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, TEXT, 1)
        body = F.substring(piece, F.length(role) + len(TEXT) + 1, F.length(piece) - F.length(role) - len(TEXT) - len(END))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format linear conversations (conv_id, turn, role, text): each turn replies to the last.

    Returns conv_id, ``formatted`` and ``learned``. Rows with the same turn number
    follow each other by role and text. Rows without a conv_id form one
    conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.select("conv_id", "turn", "role", "text").select(F.struct("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text")
    replies = messages.select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"))
    turns = reply_paths(replies).join(messages, ["tree", "node"])
    return format_paths(turns).select("tree.conv_id", "formatted", "learned")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Per conversation: number and SHA-256 of its turns (role, line feed, text, line
    feed), length and SHA-256 of the learned text, and length of the whole.
    """
    out = format_conversations(conversations)
    read = out.withColumn("turns", read_turns(F.col("formatted")))
    spoken = F.transform("learned", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"])))
    read = read.withColumn("spoken", F.array_join(spoken, ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("spoken").cast("long").alias("loss_chars"),
        F.sha2(F.col("spoken"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
