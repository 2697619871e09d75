"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns may be kept, given another role, deleted or
inserted; blank and repeated turns must go, and keeping a truncated one costs
extra (:class:`Costs`).

The turns are aligned with the alternating string of roles by Wagner and
Fischer's table. Strings of different length end alike, so one table over
remaining turns and remaining roles serves every length. A simple repair gives a
first cost, and by Ukkonen's argument no cheaper alignment leaves the band
around the diagonal that this cost pays for. Each cheapest length is traced back
to its audit, the initials of its edits in order, and the audit that comes first
in ASCII order is taken.

Turns are read by number, nulls first; equal numbers go by role and text. Null
roles and texts count as empty. A role is known by its first letter, so a kept
turn keeps its role as written. A conversation is aligned in one task, which
holds its turns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"
SOUND_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
NEVER = 1 << 40


@dataclass(frozen=True)
class Costs:
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5  # added for a truncated turn that stays


def first_faults(roles: list[str], texts: list[str]) -> list[str | None]:
    """The first fault of each turn: ``blank``, ``duplicate`` (of an earlier turn), ``truncated`` or none."""
    seen: set[tuple[str, str]] = set()
    faults: list[str | None] = []
    for turn in zip(roles, texts, strict=True):
        visible = turn[1].rstrip(SPACES)
        if not visible:
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append(None if visible[-1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
    return faults


def _expected(remaining: int) -> str:
    """The role that has ``remaining`` roles from itself to the end of the string."""
    return "a" if remaining % 2 else "u"


def _first_cost(initials: str, cut: str, costs: Costs) -> int:
    """What it costs to delete truncated turns, give the others alternating roles and delete a last odd one."""
    stay = [initial for initial, truncated in zip(initials, cut) if truncated == "0"]
    start = 1 if len(stay) > 2 and stay[0] == "s" else 0
    odd = (len(stay) - start) % 2
    changed = sum(initial != "ua"[k % 2] for k, initial in enumerate(stay[start : len(stay) - odd]))
    return changed * costs.rerole + (len(initials) - len(stay) + odd) * costs.delete


@lru_cache(maxsize=100_000)
def cheapest_edits(initials: str, cut: str, gone: str, costs: Costs = Costs()) -> tuple[int, str]:
    """The lowest cost and its first audit.

    ``initials`` has one letter for each turn; ``cut`` and ``gone`` mark truncated
    turns and those that must be deleted with ``1``.
    """
    open_turns = [k for k in range(len(gone)) if gone[k] == "0"]
    letters = "".join(initials[k] for k in open_turns)
    extra = [costs.truncated * (cut[k] == "1") for k in open_turns]
    n, bound = len(letters), _first_cost(letters, "".join(cut[k] for k in open_turns), costs)
    # Column c stands for c - low more roles than turns left; each missing or surplus turn has its price.
    low, width = bound // costs.delete + 1, bound // costs.delete + bound // costs.insert + 3
    surplus = np.arange(width) - low
    inserted = costs.insert * np.arange(width)
    pairs = np.full((n + 1, width), NEVER, np.int64)  # cheapest ways to end with user and assistant pairs
    whole = np.full((n + 1, width), NEVER, np.int64)  # the same with a system turn before them
    pairs[n, low:] = costs.insert * surplus[low:]
    for i in range(n - 1, -1, -1):
        left = n - i + surplus
        keep = extra[i] + np.where(left % 2, letters[i] != "a", letters[i] != "u") * costs.rerole
        pairs[i] = np.where(left > 0, pairs[i + 1] + keep, NEVER)
        pairs[i, :-1] = np.minimum(pairs[i, :-1], pairs[i + 1, 1:] + costs.delete)
        pairs[i, left < 0] = NEVER
        pairs[i] = np.minimum.accumulate(pairs[i] - inserted) + inserted
        if letters[i] == "s":
            whole[i] = np.where((left > 2) & (left % 2 == 1), pairs[i + 1] + extra[i], NEVER)
        whole[i, :-1] = np.minimum(whole[i, :-1], whole[i + 1, 1:] + costs.delete)

    even = (n + surplus) % 2 == 0
    best = int(min(pairs[0][even & (n + surplus >= 0)].min(), whole[0].min()))

    def audit(column: int, table: np.ndarray) -> str:
        """Trace one length back, taking the first letter in ASCII order that keeps the cost."""
        edits, i = [], 0
        deleted = iter([*open_turns, len(gone)])
        edits.append("D" * next(deleted))
        while i < n or column > low:
            here = table[i, column]
            if i < n and column + 1 < width and table[i + 1, column + 1] + costs.delete == here:
                edits.append("D")
                column += 1
            elif table is pairs and column and table[i, column - 1] + costs.insert == here:
                edits.append("I")
                column -= 1
                continue
            elif table is whole:
                edits.append("K")
                table = pairs
            else:
                edits.append("K" if letters[i] == _expected(n - i + column - low) else "R")
            i += 1
            # Turns that must go are deleted as soon as they are reached.
            edits.append("D" * (next(deleted) - open_turns[i - 1] - 1))
        return "".join(edits)

    cheapest = [(column, pairs) for column in np.flatnonzero((pairs[0] == best) & even & (n + surplus >= 0))]
    cheapest += [(column, whole) for column in np.flatnonzero(whole[0] == best)]
    return best + costs.delete * gone.count("1"), min(audit(int(column), table) for column, table in cheapest)


def apply_edits(audit: str, roles: list[str]) -> list[tuple[str, int | None]]:
    """The repaired turns: the role of each and the place of the turn it comes from, none if inserted."""
    remaining, at = len(audit) - audit.count("D"), 0
    repaired: list[tuple[str, int | None]] = []
    for edit in audit:
        if edit != "D":
            role = roles[at] if edit == "K" else ROLES[_expected(remaining)]
            repaired.append((role, None if edit == "I" else at))
            remaining -= 1
        at += edit != "I"
    return repaired


def repair_turns(roles: list[str], texts: list[str], costs: Costs = Costs()) -> dict:
    """Faults, cost, audit and repaired turns of one conversation."""
    faults = first_faults(roles, texts)
    initials = "".join(role[:1] or "-" for role in roles)
    cost, audit = cheapest_edits(
        initials, "".join("01"[fault == "truncated"] for fault in faults),
        "".join("01"[fault in ("blank", "duplicate")] for fault in faults), costs)
    repaired = apply_edits(audit, roles)
    return {
        "blank": faults.count("blank"), "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"),
        "illegal": sum(initials[k : k + 2] not in SOUND_PAIRS for k in range(len(initials) - 1)),
        "cost": cost, "audit": audit, "roles": [role for role, _ in repaired], "sources": [source for _, source in repaired],
    }


REPAIR = ("struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, "
          "roles: array<string>, sources: array<int>>")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, costs: Costs = Costs()) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with its faults and repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault, ``illegal`` neighbouring roles
    out of order. ``cost`` and ``audit`` describe the edits, ``repaired`` lists the
    resulting turns. Ids of ``conversations`` without turns get a row as well.
    """
    @F.pandas_udf(REPAIR)
    def repair(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        done = [repair_turns(list(r), list(t), costs) for r, t in zip(roles, texts, strict=True)]
        return pd.DataFrame(done, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "roles", "sources"])

    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    # Lists leave nulls out, so an id without turns has an empty one.
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    numbers = F.array_distinct(F.array_compact("said.turn"))
    gaps = F.when(F.size(numbers) > 0, F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)).otherwise(0)
    found = grouped.select("conv_id", "said", gaps.cast("long").alias("gaps"), repair("said.role", "said.text").alias("found"))
    repaired = F.transform(F.arrays_zip("found.roles", "found.sources"), lambda turn: F.struct(
        turn["roles"].alias("role"), F.coalesce(F.get("said", turn["sources"])["text"], F.lit("")).alias("text")))
    return found.select("conv_id", "gaps", *[f"found.{name}" for name in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")],
                        repaired.alias("repaired"))
