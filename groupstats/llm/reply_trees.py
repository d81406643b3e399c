"""Chat conversations from reply trees, in DataFrame functions only.

Messages that answer each other form trees. Self-joins that double their reach
in each round list every path from a leaf up to its root, so a path of n
messages takes log2(n) rounds. Paths are ranked by the score of their messages,
and each chosen path is written as one conversation with a mask of the text that
a model is to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from groupstats.llm import tables

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""Take control strings out of a text: ``\`` becomes ``\s`` and ``<|`` becomes ``<\p``."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\s")), F.lit("<|"), F.lit("<\\p"))


def unescape(text: Column) -> Column:
    """Undo ``escape``; every backslash of an escaped text belongs to an escape."""
    for written, meant in (("\\l", "\n"), ("\\p", "|"), ("\\s", "\\")):
        text = F.replace(text, F.lit(written), F.lit(meant))
    return text


def best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """Messages on the ``branches`` best root-to-leaf paths of each tree.

    ``messages`` has non-null ``tree`` and ``node``, ``parent`` and ``score``.
    Returns ``tree``, ``leaf``, ``node`` and ``above`` (steps from the leaf up).
    """
    nodes = tables.written(messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score")),
                           "replies")
    present = nodes.select("tree", F.col("node").alias("parent"))
    up = tables.written(nodes.join(present, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("to")),
                        "replies")
    leaves = nodes.join(up.select("tree", F.col("to").alias("node")), ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above"))
    most, reach = nodes.count(), 1
    while not up.isEmpty():
        if reach > most:
            raise ValueError("some messages answer each other in a circle")
        further = paths.join(up, ["tree", "node"]).select(
            "tree", "leaf", F.col("to").alias("node"), (F.col("above") + reach).alias("above"))
        paths = tables.written(paths.unionByName(further), "replies")
        onwards = up.select("tree", F.col("node").alias("to"), F.col("to").alias("end"))
        up = tables.written(up.join(onwards, ["tree", "to"]).select("tree", "node", F.col("end").alias("to")), "replies")
        reach *= 2
    ranked = (paths.join(nodes.select("tree", "node", "score"), ["tree", "node"])
              .groupBy("tree", "leaf").agg(F.sum("score").alias("total"))
              .withColumn("place", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "leaf")))
              .where(F.col("place") <= branches))
    return paths.join(ranked.select("tree", "leaf"), ["tree", "leaf"])


def format_conversations(messages: DataFrame, tree: str = "conv_id", node: str = "node", parent: str = "parent",
                         role: str = "role", text: str = "text", score: str = "score", branches: int = 1) -> DataFrame:
    """Write the best paths of each reply tree as conversations.

    Node ids are numbers, unique in their tree. A message whose parent is null
    or missing is a root; trees with several roots compete as one tree. Null
    texts and roles are empty, null scores 0, and a null tree id is a tree of
    its own. Messages without a node id are left out. An empty table gives an
    empty result. Messages that answer each other in a circle raise an error.

    Returns the tree id, ``leaf``, ``formatted`` (each message between control
    strings, which are escaped inside texts), ``loss`` (start, from 0, and
    length in code points of each assistant text in ``formatted``) and
    ``n_turns``.
    """
    known = messages.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"), F.col(tree).alias("own"),
        F.col(node).cast("long").alias("node"), F.col(parent).cast("long").alias("parent"),
        F.col(score).cast("double").alias("score"), F.col(role).alias("role"), F.col(text).alias("text"),
    ).where("node is not null")
    paths = best_paths(known, branches)
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\l")), F.lit("\n"))
    order = Window.partitionBy("tree", "leaf").orderBy(F.desc("above"))
    turns = (
        paths.join(known, ["tree", "node"])
        .select("tree", "leaf", "own", "above", "role", head.alias("head"), escape(F.col("text")).alias("body"))
        .withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
        .withColumn("start", F.sum(F.length("piece").cast("long")).over(order) - F.length("piece") + F.length("head")))
    return (
        turns.groupBy("tree", "leaf").agg(
            F.first("own").alias(tree), F.count(F.lit(1)).alias("n_turns"),
            F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("turn"), "piece"))).alias("pieces"),
            F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", F.struct(
                "start", F.length("body").cast("long").alias("length"))))).alias("loss"))
        .select(tree, "leaf", F.concat_ws("", F.col("pieces.piece")).alias("formatted"), "loss", "n_turns"))


def read_turns(formatted: Column) -> Column:
    """Role, line feed and text of each message of a formatted conversation, with escapes undone."""
    pattern = r"(?s)<\|im_start\|>(.*?)<\|im_end\|>\n"
    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), F.lit(1)), unescape)


def masked_text(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, with escapes undone and nothing between them."""
    return F.concat_ws("", F.transform(loss, lambda span: unescape(
        F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))))
