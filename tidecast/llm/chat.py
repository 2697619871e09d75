"""Chat transcripts from reply trees: find root-to-leaf paths, rank them and format each as one text.

Paths are found by self-joins that double the reach each time: after k joins a
leaf knows its 2^k nearest ancestors, so a tree of depth d takes log2(d) joins.
Branches rank by the mean score of their messages (null counts as 0), then by
leaf id.

A formatted turn is ``<|turn|>role<|text|>text<|end|>``. Where a role or text
holds one of these control strings, a backslash is put after its first
character (one more if it has some already), which reading takes off again. The
loss mask lists the assistant's texts as start and end, in code points.

Null roles and texts count as empty. A message whose parent is missing starts
a tree. Messages in a circle of parents have no root and are in no path.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.common import stored

CONTROL = re.compile(r"<(\\*)\|(turn|text|end)\|>")
ESCAPED = re.compile(r"<\\(\\*)\|(turn|text|end)\|>")
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    return CONTROL.sub(r"<\\\1|\2|>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|\2|>", text)


def format_turns(roles: list[str | None], texts: list[str | None]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and its loss mask."""
    out, mask, at = [], [], 0
    for role, text in zip(roles, texts, strict=True):
        head, body = f"<|turn|>{escape(role or '')}<|text|>", escape(text or "")
        if role == TRAINED_ROLE:
            mask.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, "<|end|>"]
        at += len(head) + len(body) + len("<|end|>")
    return "".join(out), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best ``per_tree`` root-to-leaf paths of each tree.

    ``messages`` has ``tree``, ``message``, ``parent`` and ``score``; message ids
    are unique in their tree. Returns one row per message of each chosen path:
    ``tree``, ``leaf``, ``message`` and ``depth`` (0 for the root).
    """
    nodes = stored(messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score")), "messages")
    known = nodes.select("tree", F.col("message").alias("parent"))
    jumps = stored(nodes.join(known, ["tree", "parent"]).select("tree", "message", F.col("parent").alias("ancestor")), "jumps")
    leaves = nodes.join(jumps.select("tree", F.col("ancestor").alias("message")), ["tree", "message"], "left_anti")
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("up"))
    reach, largest = 1, nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while reach < largest and jumps.limit(1).count():
        step = jumps.select("tree", "message", "ancestor")
        further = paths.join(step, ["tree", "message"]).select("tree", "leaf", F.col("ancestor").alias("message"),
                                                              (F.col("up") + reach).alias("up"))
        paths = stored(paths.unionByName(further), "paths")
        onward = step.select("tree", F.col("message").alias("ancestor"), F.col("ancestor").alias("next"))
        jumps = stored(step.join(onward, ["tree", "ancestor"]).where("next != message")
                       .select("tree", "message", F.col("next").alias("ancestor")), "jumps")
        reach *= 2
    roots = nodes.join(known.withColumn("known", F.lit(True)).distinct(), ["tree", "parent"], "left").select(
        "tree", "message", "score", F.col("known").isNull().alias("root"))
    ranked = paths.join(roots, ["tree", "message"]).groupBy("tree", "leaf").agg(
        F.avg("score").alias("mean_score"), F.max("up").alias("length"), F.max("root").alias("rooted")).where("rooted")
    order = Window.partitionBy("tree").orderBy(F.desc("mean_score"), "leaf")
    chosen = ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_tree)
    return paths.join(chosen.select("tree", "leaf", "length"), ["tree", "leaf"]).select(
        "tree", "leaf", "message", (F.col("length") - F.col("up")).alias("depth"))


def format_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One row per chosen path: ``tree``, ``leaf``, ``formatted`` and ``mask``. ``messages`` also has ``role`` and ``text``."""

    @F.pandas_udf("struct<formatted: string, mask: array<struct<start: long, end: long>>>")
    def layout(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        done = [format_turns(list(r), list(t)) for r, t in zip(roles, texts, strict=True)]
        return pd.DataFrame({
            "formatted": [text for text, _ in done],
            "mask": [[{"start": start, "end": end} for start, end in mask] for _, mask in done],
        })

    turns = branches(messages, per_tree).join(messages.select("tree", "message", "role", "text"), ["tree", "message"])
    grouped = turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    return grouped.select("tree", "leaf", layout(F.col("turns.role"), F.col("turns.text")).alias("done")).select(
        "tree", "leaf", "done.formatted", "done.mask")


def linear_trees(conversations: DataFrame) -> DataFrame:
    """Conversations stored as numbered turns, as trees of one branch; turns with equal numbers go by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return conversations.select(F.col("conv_id").alias("tree"), place.alias("message"), (place - 1).alias("parent"),
                                F.lit(None).cast("double").alias("score"), "role", "text")


READ_BACK = "struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>"


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations and report what reading the result gives back, one row per ``conv_id``.

    Rows without a ``conv_id`` belong to no conversation and are left out.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the mask.
    """
    @F.pandas_udf(READ_BACK)
    def read_back(formatted: pd.Series, mask: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, mask, strict=True):
            turns = read_turns(text)
            loss = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
            digest = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode())
            rows.append((len(turns), digest.hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    done = format_branches(linear_trees(conversations))
    return done.select(F.col("tree").alias("conv_id"), read_back("formatted", "mask").alias("read")).select("conv_id", "read.*")
