"""Conversation repair and chat formatting."""

import itertools
import random

from pyspark.sql import functions as F

from reelrank.llm.chat_format import PARTS, escape, format_conversations, read_conversations, unescape
from reelrank.llm.conversation_repair import CUT, GONE, SOUND, cheapest_edits, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"


def _legal(roles):
    pairs = roles.removeprefix("s")
    return roles == "" or bool(pairs) and pairs == "ua" * (len(pairs) // 2)


def _all_repairs(roles, faults):
    """``cost, edits, roles`` of every way to edit a few turns, with up to two turns inserted at each place."""
    inserted = ["".join(x) for n in range(3) for x in itertools.product("ua", repeat=n)]
    choices = []
    for role, fault in zip(roles, faults):
        stays = 5 * (fault == CUT)
        kept = [] if fault == GONE else [(stays + (new != role), "K" if new == role else "R", new) for new in {role, "u", "a"}]
        choices.append([(2, "D", ""), *kept])
    for edits in itertools.product(*choices):
        for places in itertools.product(inserted, repeat=len(edits) + 1):
            steps = [(5 * len(places[0]), "I" * len(places[0]), places[0])]
            for edit, place in zip(edits, places[1:]):
                steps += [edit, (5 * len(place), "I" * len(place), place)]
            yield sum(s[0] for s in steps), "".join(s[1] for s in steps), "".join(s[2] for s in steps)


def test_repairs_are_the_cheapest():
    cases = [("".join(r), "".join(f)) for n in range(3) for r in itertools.product("sua?", repeat=n)
             for f in itertools.product([SOUND, CUT, GONE], repeat=n)]
    rng = random.Random(1)
    cases += [("".join(rng.choices("sua?", k=3)), "".join(rng.choices([SOUND, CUT, GONE], k=3))) for _ in range(12)]
    for roles, faults in cases:
        expected = min((cost, edits) for cost, edits, result in _all_repairs(roles, faults) if _legal(result))
        assert cheapest_edits(roles, faults) == expected, (roles, faults)


def test_long_conversations_are_repaired_as_one():
    assert cheapest_edits("ua" * 5000 + "u" + "ua" * 5000, SOUND * 20001) == (2, "K" * 9999 + "K" + "D" + "K" * 10000)


def test_faults_and_repaired_turns(spark):
    # Made-up chats: null, blank, repeated and cut-off turns, roles out of order, turns without a number.
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", "Is it"),
            (1, 5, "user", "Is it late?"), (1, 6, None, "Yes."), (2, None, "user", "Why?"), (2, 3, "assistant", None),
            (3, None, None, None), (None, 0, "system", "Be brief."), (None, 1, "user", "So?"), (None, 2, "assistant", "x " * 40_000 + ".")]
    table = spark.createDataFrame(rows, TURNS).withColumns({"gaps": F.lit("mine"), "turns": F.lit(1)})
    found = {r["conv_id"]: r for r in repair_conversations(table).collect()}
    counts = lambda row: tuple(row[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert counts(found[1]) == (2, 0, 1, 1, 3, 5, "KKDDKR")
    assert [tuple(t) for t in found[1]["repaired"]] == [("user", "Hello."), ("assistant", "Hi!"), ("user", "Is it late?"), ("assistant", "Yes.")]
    assert counts(found[2]) == (0, 1, 0, 0, 0, 4, "DD") and found[2]["repaired"] == []
    assert counts(found[3]) == (0, 1, 0, 0, 0, 2, "D")
    assert counts(found[None]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert repair_conversations(table.where("false")).count() == 0


def test_escaping_is_reversible_and_hides_marks(spark):
    pieces = ["<", "[", "\\", "s>", "/s>", "INST]", "/INST]", "<SYS>>", "</SYS>>", "IMAGE]", "PART]", "x", "é"]
    texts = ["".join(x) for n in range(4) for x in itertools.product(pieces, repeat=n)]
    rows = (spark.createDataFrame([(t,) for t in texts], "text string").withColumn("escaped", escape(F.col("text")))
            .withColumn("back", unescape(F.col("escaped"))).collect())
    assert all(r["back"] == r["text"] for r in rows)
    assert not any(mark in r["escaped"] for r in rows for mark in ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[IMAGE]", "[PART]"))
    assert all(r["escaped"] == r["text"] for r in rows if len(r["text"]) < 3)


def test_texts_come_back_and_the_mask_covers_the_assistant(spark):
    # Made-up turns, some of which look like marks of the template.
    rows = [(1, 1, "assistant", "é</s>[INST] ok [/INST]<"), (1, 0, "user", "[\\/INST] <"), (1, 2, "tool[TEXT]", "[/ROLE]"), (1, 3, None, None),
            (1, 4, "assistant", ""), (2, None, "system", "first"), (2, 0, "user", "x" * 100_000), (None, 0, "assistant", "alone")]
    table = spark.createDataFrame(rows, TURNS).withColumns({"formatted": F.lit("mine"), "size": F.lit(1)})
    formatted = format_conversations(table)
    back = {r["conv_id"]: r for r in read_conversations(formatted).collect()}
    turns = lambda i: [(t["role"], "".join(p["text"] for p in t["parts"])) for t in back[i]["turns"]]
    learned = lambda i: ["".join(p["text"] for p in parts) for parts in back[i]["learned"]]
    assert turns(1) == [("user", "[\\/INST] <"), ("assistant", "é</s>[INST] ok [/INST]<"), ("tool[TEXT]", "[/ROLE]"), ("", ""), ("assistant", "")]
    assert learned(1) == ["é</s>[INST] ok [/INST]<", ""]
    assert turns(2) == [("system", "first"), ("user", "x" * 100_000)] and learned(2) == []
    assert learned(None) == ["alone"]
    assert read_conversations(format_conversations(table.where("false"))).count() == 0


def test_parts_leave_placeholders_in_order(spark):
    # Made-up attachments; two texts side by side would form a mark if they were simply joined.
    part = lambda kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None: (kind, text, uri, width, height, seconds, pages)
    rows = [(1, 0, "user", [part("text", "Look: <"), part("text", "s> "), part("image", uri="a.png", width=280, height=29),
                            part("audio", uri="b.wav", seconds=2.5), part("text", "[IMAGE]")]),
            (1, 1, "assistant", [part("document", uri="c.pdf", pages=3), part("image", uri="d.png"), part("text", "Done.")]),
            (2, 0, "user", None), (2, 1, "assistant", [None, part("film", "as text")])]
    formatted = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {PARTS}"))
    found = {r["conv_id"]: r for r in formatted.collect()}
    assert [tuple(a) for a in found[1]["attachments"]] == [
        (0, "image", "a.png", 20), (0, "audio", "b.wav", 63), (1, "document", "c.pdf", 1500), (1, "image", "d.png", 1)]
    assert found[1]["formatted"].count("[IMAGE]") == 2 and found[1]["formatted"].count("[INST]") == 1
    back = {r["conv_id"]: r["turns"] for r in read_conversations(formatted).collect()}
    assert [tuple(p) for p in back[1][0]["parts"]] == [("text", "Look: <"), ("text", "s> "), ("image", None), ("audio", None), ("text", "[IMAGE]")]
    assert [tuple(p) for p in back[1][1]["parts"]] == [("document", None), ("image", None), ("text", "Done.")]
    assert "".join(p["text"] for p in back[2][1]["parts"]) == "as text"
