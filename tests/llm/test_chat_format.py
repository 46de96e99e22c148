"""Chat sequences: exact round trips, shared turns once, positions and attention, on made-up conversations."""

import random

import pytest

from loadwave.llm.chat_format import escape, format_conversations, restore_conversations, unescape

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, path string"


def made_up_conversations():
    """Invented turns: shared beginnings, copies, texts that look like the template's marks, empty ones and NULLs."""
    rng = random.Random(2)
    texts = ["</s>[INST] ok [/INST]", r"<\/s> [\\INST]", "", "été 👩‍👩‍👧 \n", "plain words " * 5, "[INST", "s>", "<", r"\\"]
    roles = ["user", "assistant", "system", "", "[/INST]"]
    rows = [(i, [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, 4))]) for i in range(150)]
    rows += [(500 + i, [("user", "hot"), ("assistant", "same")]) for i in range(60)]
    rows += [(600, [("user", "long"), ("assistant", "turn")] * 200), (601, None), (602, []), (603, [(None, None)]), (604, [("user", "word " * 20000)])]
    return rows


@pytest.mark.parametrize("capacity", [16384, 60])
def test_conversations_read_back_equal(spark, capacity):
    rows = made_up_conversations()
    sequences = format_conversations(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4), capacity)
    want = {i: [(role or "", text or "") for role, text in turns or []] for i, turns in rows}
    got = restore_conversations(sequences).collect()
    assert len(got) == len(rows)
    for r in got:
        turns = want[r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == turns
        assert r["learned"] == [text for role, text in turns if role == "assistant" and text]
        assert r["formatted_chars"] >= sum(len(role) + len(text) for role, text in turns)


def test_shared_turns_stand_once_and_branches_do_not_see_each_other(spark):
    rows = [(1, [("user", "a"), ("assistant", "b"), ("user", "c")]), (2, [("user", "a"), ("assistant", "b"), ("user", "d")]),
            (3, [("user", "a"), ("assistant", "e")]), (4, [("user", "a"), ("assistant", "e")])]
    [s] = format_conversations(spark.createDataFrame([(*r, None) for r in rows], SCHEMA).coalesce(1)).collect()
    assert len(s["turns"]) == 5 and len(s["members"]) == 4
    assert [t["end"] for t in s["turns"]][-1] == len(s["token_ids"]) == len(s["position_ids"]) == len(s["learned"])
    for m in s["members"]:
        last = s["turns"][m["last_turn"]]
        seen = [p for span in [*last["ancestors"], last] for p in range(span["start"], span["end"])]
        assert [s["position_ids"][p] for p in seen] == list(range(len(seen)))
        assert len(seen) < len(s["token_ids"])


def test_a_sequence_keeps_to_its_capacity(spark):
    rows = [(i, [("user", "shared first turn"), ("assistant", f"answer {i}")], None) for i in range(300)]
    got = format_conversations(spark.createDataFrame(rows, SCHEMA), 200).collect()
    assert len(got) > 10 and max(len(s["token_ids"]) for s in got) <= 200
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_escaping_is_reversible_and_leaves_no_mark():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "[", "\\", "/", "s>", "INST]", "x"], k=rng.randint(0, 9)))
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("</s>", "<s>", "[INST]", "[/INST]"))
