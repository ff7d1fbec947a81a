"""Chat formatting with templates that keep, drop or rewrite what they wrote."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from pricetide.llm import chats, jobs

TURNS = "conv_id bigint, turn int, role string, text string, formatted string"


def test_formatted_chats_can_be_read_back(spark):
    rng = random.Random(5)
    # Made-up turns full of control strings and backslashes.
    parts = ["</s>", "[INST]", "[/INST]", " ", "\\", "<", "[", "<s>", "[ROLE]", "[TEXT]", "s>", "INST]", "é", "\n", "𝄞"]
    chat = {
        c: [(rng.choice(["user", "assistant", "system", "[TEXT]", ""]), "".join(rng.choices(parts, k=rng.randrange(9)))) for _ in range(rng.randrange(1, 7))]
        for c in range(80)
    }
    rows = [(c, t, r or None, x or None, "x") for c, turns in chat.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in jobs.formatted_chats(spark.createDataFrame(rows, TURNS)).collect()}
    assert found.keys() == chat.keys()
    for c, turns in chat.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        every = "".join(f"{role}\n{text}\n" for role, text in turns)
        row = found[c]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert row.formatted_chars == len(chats.instruct(turns))


def test_spans_follow_the_template():
    turns = [("user", "ab"), ("assistant", "ba"), ("user", ""), ("assistant", "b")]
    found = chats.locate(chats.instruct, turns, {"assistant"})
    text = found["formatted"]
    assert "".join(text[s["start"] : s["end"]] for s in found["turns"]) == text and found["rewriting"] == []
    assert [text[s["text_start"] : s["text_end"]] for s in found["turns"]] == ["ab", "ba", "", "b"]


def test_templates_that_rewrite_history_are_detected():
    def forgetful(turns):  # writes only the latest answer out
        return "".join(f"<{r}>{t if r == 'user' or k == len(turns) - 1 else '...'}" for k, (r, t) in enumerate(turns))

    found = chats.locate(forgetful, [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")], {"assistant"})
    assert found["rewriting"] == [2]
    assert [span["learned"] for span in found["turns"]] == [False, False, False, True]
    assert [span["start"] is None for span in found["turns"]] == [False, True, False, False]

    def shouting(turns):  # alters texts, so none can be found again
        return "".join(t.upper() if t.isascii() else "" for _, t in turns)

    assert chats.locate(shouting, [("assistant", "a")], {"assistant"})["turns"][0]["text_start"] is None


def test_no_chats(spark):
    assert chats.format_chats(spark.createDataFrame([], TURNS)).count() == 0
    one = spark.createDataFrame([(1, None, None, None, None)], TURNS)
    assert chats.format_chats(one).select(F.size("turns")).first()[0] == 1
