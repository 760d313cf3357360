"""Chat transcripts for training: branches of reply trees formatted as conversations.

Messages form trees by their parents. Every leaf ends one branch; branches are
ranked by the mean score of their messages, and each chosen one becomes a
conversation. Ancestors are found by repeated self-joins that double the
distance each time, so a thread of n messages takes log2(n) of them.

A turn is written as ``<s>[INST]role[/INST]text</s>``. Control strings inside
roles and texts get a backslash, which reading takes away again.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventhouse.session import checkpoint_root

_ESCAPE = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_UNESCAPE = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str | None, str | None]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the (start, end) of the texts to learn from: those of role ``learn``."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"<s>[INST]{escape(role or '')}[/INST]", escape(text or "")
        if role == learn:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</s>"]
        at += len(head) + len(body) + 4
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of a formatted conversation; nulls come back as empty strings."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def branches(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf, node_id, up) for each leaf and all its ancestors, ``up`` steps above it.

    Messages have distinct (tree_id, node_id) and a parent_id. One whose
    parent is null or missing is a root. Messages in a circle have no branch.
    """
    checkpoint_root(messages.sparkSession)
    nodes = messages.select("tree_id", "node_id", "parent_id").checkpoint()
    known = nodes.select("tree_id", F.col("node_id").alias("parent_id"))
    above = nodes.join(known, ["tree_id", "parent_id"], "left_semi").select("tree_id", "node_id", F.col("parent_id").alias("high")).checkpoint()
    parents = above.select("tree_id", F.col("high").alias("node_id")).distinct()
    paths = nodes.join(parents, ["tree_id", "node_id"], "left_anti") \
        .select("tree_id", F.col("node_id").alias("leaf"), "node_id", F.lit(0).alias("up"))
    jumps, most = [above], nodes.count()
    while 2 ** (len(jumps) - 1) <= most and not jumps[-1].isEmpty():
        above = jumps[-1]
        further = above.select("tree_id", F.col("node_id").alias("low"), F.col("high").alias("node_id"))
        jumps.append(further.join(above, ["tree_id", "node_id"]).select("tree_id", F.col("low").alias("node_id"), "high").checkpoint())
    # The longest jumps come first, so that the paths reach their full number of rows only at the end.
    for i, jump in reversed(list(enumerate(jumps[:-1]))):
        both = F.array(F.struct("node_id", "up"), F.struct(F.col("high").alias("node_id"), (F.col("up") + 2 ** i).alias("up")))
        paths = paths.join(jump, ["tree_id", "node_id"], "left") \
            .select("tree_id", "leaf", F.explode(F.filter(both, lambda x: x["node_id"].isNotNull())).alias("x")) \
            .select("tree_id", "leaf", "x.*")
    # What still has something above it after so many steps is in a circle, or hangs from one.
    return paths.join(jumps[-1].select("tree_id", F.col("node_id").alias("leaf")), ["tree_id", "leaf"], "left_anti")


def conversations(messages: DataFrame, keep: int | None = None) -> DataFrame:
    """(tree_id, leaf, score, formatted, loss_mask) of each tree's branches, or of its ``keep`` best.

    Messages have tree_id, node_id, parent_id, role, text and score; a null
    score counts as 0, ties go to the smaller leaf. ``loss_mask`` holds the
    (start, end) of assistant texts in ``formatted``. Rows without a tree_id
    or node_id take no part; of rows that repeat both, the smallest counts.
    """
    rest = F.struct("parent_id", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    messages = messages.filter(F.col("tree_id").isNotNull() & F.col("node_id").isNotNull()) \
        .groupBy("tree_id", "node_id").agg(F.min(rest).alias("m")).select("tree_id", "node_id", "m.*")
    lines = branches(messages).join(messages, ["tree_id", "node_id"])
    if keep is not None:
        scores = lines.groupBy("tree_id", "leaf").agg(F.avg("score").alias("score"))
        best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")
        chosen = scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= keep)
        lines = lines.join(chosen.select("tree_id", "leaf"), ["tree_id", "leaf"], "left_semi")

    @F.pandas_udf("struct<formatted:string,loss_mask:array<struct<start:int,end:int>>>")
    def write(turns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turns([(t["role"], t["text"]) for t in sorted(ts, key=lambda t: -t["up"])]) for ts in turns],
                            columns=["formatted", "loss_mask"])

    grouped = lines.groupBy("tree_id", "leaf").agg(F.avg("score").alias("score"), F.collect_list(F.struct("up", "role", "text")).alias("turns"))
    return grouped.select("tree_id", "leaf", "score", write("turns").alias("w")).select("tree_id", "leaf", "score", "w.*")
