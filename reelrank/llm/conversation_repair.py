"""Repair the order of roles in conversations at the least cost.

A conversation is legal if its roles follow the grammar

    Talk -> (nothing) | Pairs | system Pairs        Pairs -> user assistant | Pairs user assistant

Real ones have lost, repeated, empty and cut-off turns.  The repair runs a
generalised LR parser over the turns: every turn may be kept, given another role
or deleted, and an empty turn may be inserted anywhere, each at a price.  All
parses go on side by side.  Their stacks share what lies below the top, and
parses with equal stacks merge into the one of least cost.

A parse sees one letter for the role and one for the fault of each turn, so only
these short strings go to Python, and equal ones are repaired once.  Texts stay in
the JVM.
"""

from __future__ import annotations

from functools import lru_cache
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Price of an edit; a cut-off turn that stays costs ``CUT_OFF`` more.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: Faults of a turn: none, cut off, or such that the turn must go.
SOUND, CUT, GONE = "-", "t", "x"
#: White space at the ends of a text, and the marks that end a sentence.
BLANKS, SENTENCE_ENDS = " \t\n\x0b\x0c\r", [".", "!", "?"]

# The parser's tables.  States: 0 start, 1 system, 2 Pairs, 3 system Pairs, 4 a first user,
# 5 a further user; 6 and 7 have an assistant on top and are reduced at once.
_SHIFT = {(0, "s"): 1, (0, "u"): 4, (1, "u"): 4, (2, "u"): 5, (3, "u"): 5, (4, "a"): 6, (5, "a"): 7}
_POP, _GOTO = {6: 2, 7: 3}, {0: 2, 1: 3}
_ACCEPT = {0, 2, 3}
#: Turns after which the beginning that all parses share is put aside.
_SETTLE = 64


@lru_cache(1024)
def _shift(stack: tuple, role: str) -> tuple | None:
    """The stack ``(state, stack below)`` after a turn of this role, or None if the grammar has none here."""
    state = _SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    if state in _POP:
        for _ in range(_POP[state]):
            stack = stack[1]
        stack = (_GOTO[stack[0]], stack)
    return stack


def _merge(tops: dict, stack: tuple | None, parse: tuple[int, str]) -> bool:
    """Add a parse; of those with equal stacks the least ``(cost, audit)`` stays."""
    if stack is None or stack in tops and tops[stack] <= parse:
        return False
    tops[stack] = parse
    return True


def _with_inserts(tops: dict) -> dict:
    """``tops`` and all that inserted turns make of them."""
    waiting = list(tops)
    while waiting:
        stack = waiting.pop()
        cost, audit = tops[stack]
        for role in "ua":
            moved = _shift(stack, role)
            if _merge(tops, moved, (cost + INSERT, audit + "I")):
                waiting.append(moved)
    return tops


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and edits (K, R, D, I) of the cheapest repair, the alphabetically first among equals."""
    tops, settled = {(0, None): (0, "")}, []
    for i, (role, fault) in enumerate(zip(roles, faults)):
        after: dict = {}
        for stack, (cost, audit) in _with_inserts(tops).items():
            _merge(after, stack, (cost + DELETE, audit + "D"))
            if fault != GONE:
                stays = cost + CUT_OFF * (fault == CUT)
                _merge(after, _shift(stack, role), (stays + KEEP, audit + "K"))
                for other in "ua".replace(role, ""):
                    _merge(after, _shift(stack, other), (stays + REROLE, audit + "R"))
        tops = after
        if i % _SETTLE == _SETTLE - 1:
            shared = commonprefix([audit for _, audit in tops.values()])
            settled.append(shared)
            tops = {stack: (cost, audit[len(shared):]) for stack, (cost, audit) in tops.items()}
    cost, audit = min(parse for stack, parse in _with_inserts(tops).items() if stack[0] in _ACCEPT)
    return cost, "".join(settled) + audit


@lru_cache(50_000)
def _repair(roles: str, faults: str) -> dict:
    """The edits, and for each turn left its role and its place in the conversation (-1: inserted)."""
    cost, audit = cheapest_edits(roles, faults)
    turns, at = [], 0
    for edit in audit:
        if edit != "D":
            expected = "a" if turns and turns[-1]["role"] == ROLES["u"] else "u"
            turns.append({"role": ROLES[roles[at] if edit == "K" else expected], "place": -1 if edit == "I" else at})
        at += edit != "I"
    illegal = sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
    return {"cost": cost, "audit": audit, "illegal": illegal, "turns": turns}


def _repaired(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_repair(*x) for x in zip(roles, faults)], columns=["cost", "audit", "illegal", "turns"])


_REPAIRED = "cost long, audit string, illegal long, turns array<struct<role string, place int>>"


def _letters(field: str) -> Column:
    return F.array_join(F.transform("turns", lambda turn: turn[field]), "").alias(field)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): its faults, the repair and the result.

    ``gaps`` are missing turn numbers.  A turn counts once, by its first fault:
    ``blank``, ``duplicate`` (role and text stood earlier) or ``truncated`` (the
    text does not end a sentence).  ``illegal`` counts neighbours whose roles
    cannot follow each other.  ``cost`` and ``audit`` are those of
    ``cheapest_edits``; ``repaired`` holds role and text of the turns left.

    Turns without a number come first; turns of equal number are taken by role
    and text.  A null text is blank, a null or unknown role fits nowhere, null ids form a
    conversation.  Other columns are ignored.  A conversation must fit into one
    row, as its result is one.
    """
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    # All windows and the aggregation need the same distribution, so the turns are shuffled once.
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(F.length("end") == 0, "blank").when(F.col("duplicate"), "duplicate")
             .when(~F.col("end").isin(SENTENCE_ENDS), "truncated"))
    letter = F.coalesce(*[F.when(F.col("role") == name, initial) for initial, name in ROLES.items()], F.lit("?"))
    judged = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
              .withColumns({"duplicate": F.row_number().over(seen) > 1, "end": F.right(text, F.lit(1))})
              .withColumns({"fault": fault, "letter": letter}))
    state = F.when(F.col("fault") == "truncated", CUT).when(F.col("fault").isNotNull(), GONE).otherwise(SOUND)
    found = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).alias("span"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "duplicate", "letter", state.alias("state")))).alias("turns"))
    edited = (found.withColumns({"letter": _letters("letter"), "state": _letters("state")})
              .withColumn("edited", F.pandas_udf(_repaired, _REPAIRED)("letter", "state")))
    result = F.transform("edited.turns", lambda turn: F.struct(
        turn["role"].alias("role"),
        F.when(turn["place"] < 0, "").otherwise(F.get("turns", turn["place"])["text"]).alias("text")))
    numbers = F.array_compact(F.array_distinct(F.transform("turns", lambda turn: turn["turn"])))
    return edited.select("conv_id", (F.col("span") - F.size(numbers)).alias("gaps"), "blank", "duplicate", "truncated", "edited.illegal", "edited.cost",
                         "edited.audit", result.alias("repaired"))
