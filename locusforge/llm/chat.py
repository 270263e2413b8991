"""Conversations from reply trees, formatted for training with a loss mask.

A message may have several replies, so a tree holds several conversations: one per path from
the first message to a last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from locusforge.llm.scratch import Scratch

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Break control strings in a text: ``<`` and ``|`` get a backslash more between them."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def rank_leaves(messages: DataFrame, scratch: Scratch) -> tuple[DataFrame, list[DataFrame]]:
    """Mean score of the path from each leaf to its root, and the jumps that lead up there.

    ``messages`` has ``tree, node, parent, score``.  Each self-join doubles the reach of a
    message: it takes over the sum, the length and the goal of the message that it had reached.
    A message whose parent is missing is a root.  One on a cycle, or below it, never reaches a
    root; when a round brings no message there, only such are left and they get no path.

    Returns ``tree, leaf, score``, and for each power of two ``tree, node, to``: the message so
    many steps above.
    """
    nodes = messages.select("tree", F.col("node").alias("to"), F.lit(True).alias("known"))
    state = scratch.save(
        messages.withColumnRenamed("parent", "to").join(nodes, ["tree", "to"], "left")
        .select("tree", "node", F.when(F.col("known"), F.col("to")).alias("to"),
                F.col("score").alias("total"), F.lit(1).cast("bigint").alias("steps")), "reach-0")
    first, jumps, left = state, [], None
    while True:
        open_ends = state.where("to is not null")
        now = open_ends.count()
        if now in (0, left):
            break
        left = now
        jumps.append(open_ends.select("tree", "node", "to"))
        above = state.select("tree", F.col("node").alias("to"), F.col("to").alias("end"),
                             F.col("total").alias("more"), F.col("steps").alias("further"))
        state = scratch.save(
            open_ends.join(above, ["tree", "to"])
            .select("tree", "node", F.col("end").alias("to"), (F.col("total") + F.col("more")).alias("total"),
                    (F.col("steps") + F.col("further")).alias("steps"))
            .union(state.where("to is null")), f"reach-{len(jumps)}")
    parents = first.where("to is not null").select("tree", F.col("to").alias("node"))
    leaves = state.where("to is null").join(parents, ["tree", "node"], "left_anti")
    return leaves.select("tree", F.col("node").alias("leaf"),
                         (F.col("total") / F.col("steps")).alias("score")), jumps


def root_paths(leaves: DataFrame, jumps: list[DataFrame], scratch: Scratch) -> DataFrame:
    """Every message on the path from each of ``leaves (tree, leaf)`` up to its root:
    ``tree, leaf, node, up``.  Each self-join with the next jumps doubles the paths' length."""
    paths = leaves.select("tree", "leaf", F.col("leaf").alias("node"), F.lit(0).cast("bigint").alias("up"))
    for turn, jump in enumerate(jumps):
        further = paths.join(jump, ["tree", "node"]).select(
            "tree", "leaf", F.col("to").alias("node"), (F.col("up") + 2 ** turn).alias("up"))
        paths = scratch.save(paths.union(further), f"paths-{turn}")
        if turn:
            scratch.drop(f"paths-{turn - 1}")
    return paths


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best ``branches`` of every reply tree, each as one conversation.

    ``messages`` has ``tree, node, parent, role, text, score``; ``node`` is unique in its tree
    and ``parent`` null for a first message.  A branch's score is the mean of its messages'
    scores (null counts as 0); ties go to the smaller last ``node``.  Null roles and texts are
    empty.  Replies that form a cycle have no first message and are in no conversation, nor is
    what follows them.

    Returns one row per branch: ``tree, leaf, rank`` (from 1), ``score``, and the formatted
    conversation as ``pieces``, whose ``text`` joined in order is the training text and whose
    ``loss`` marks the assistant's words.  Control strings inside texts are escaped.
    """
    scratch = Scratch(messages.sparkSession, "reply-paths")
    whole = messages.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
    scored, jumps = rank_leaves(messages.select(
        "tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score")), scratch)
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = scratch.save(scored.withColumn("rank", F.row_number().over(best))
                          .where(F.col("rank") <= branches), "chosen")
    paths = root_paths(chosen, jumps, scratch)
    turns = (paths.join(chosen, ["tree", "leaf"]).join(whole, ["tree", "node"])
             .groupBy("tree", "leaf", "rank", "score")
             .agg(F.sort_array(F.collect_list(F.struct(
                 (-F.col("up")).alias("at"), "role", "text"))).alias("turns")))

    def pieces(turn: Column) -> Column:
        role = F.regexp_replace(F.regexp_replace(turn["role"], r"\\", r"\\\\"), "\n", r"\\n")
        return F.array(
            F.struct(F.concat(F.lit(START), escape(role), F.lit("\n")).alias("text"),
                     F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"),
                     (turn["role"] == "assistant").alias("loss")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))

    return turns.select("tree", "leaf", "rank", "score",
                        F.flatten(F.transform("turns", pieces)).alias("pieces"))


def joined(pieces: Column, only_loss: bool = False) -> Column:
    """The training text, or only what lies under the loss mask (still escaped)."""
    if only_loss:
        pieces = F.filter(pieces, lambda p: p["loss"])
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Parse a training text back into its turns: an array of ``role, text``."""
    parts = F.split(formatted, r"<\|im_start\|>")
    parts = F.slice(parts, F.lit(2), F.size(parts) - 1)  # nothing stands before the first turn

    def turn(part: Column) -> Column:
        role = F.regexp_replace(F.regexp_replace(
            unescape(F.substring_index(part, "\n", 1)), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"),
            r"\\\\", r"\\")
        text = F.regexp_replace(part, r"\A[^\n]*\n|<\|im_end\|>\n\z", "")
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def as_chain(conversations: DataFrame) -> DataFrame:
    """Linear conversations ``(conv_id, turn, role, text)`` as trees with one branch.

    Rows follow each other by ``turn``, nulls first; ties are ordered by role and text.  A
    null ``conv_id`` is no conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.where("conv_id is not null")
            .withColumn("node", F.row_number().over(order).cast("bigint"))
            .select(F.col("conv_id").alias("tree"), "node",
                    F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations and summarise each as read back from its training text.

    Returns ``conv_id``; ``n_turns`` and ``turns_sha256`` of the parsed turns (role, line
    feed, text, line feed); ``loss_chars`` and ``loss_sha256`` of the text under the loss
    mask; and ``formatted_chars``.
    """
    formatted = format_branches(as_chain(conversations)).select(
        F.col("tree").alias("conv_id"), joined(F.col("pieces")).alias("formatted"),
        F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]),
                                 lambda p: unescape(p["text"])), "").alias("loss"))
    turns = formatted.withColumn("turns", read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
