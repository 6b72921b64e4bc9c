"""Conversations read back from their formatted text.  All turns here are made up."""

import random

import pytest

from layerhouse.llm.chat_format import ParseError, Turn, format_conversations, format_turns, parse, read_conversations

PARTS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[/TEXT]", "\\", "<", "[", "<\\s>", "[\\\\/INST]", " ", "a", "\n", "é", "SYS>>"]


def test_any_conversation_reads_back():
    rng = random.Random(6)
    for _ in range(3000):
        text = lambda: "".join(rng.choice(PARTS) for _ in range(rng.randrange(9)))
        turns = [Turn(rng.choice(["user", "assistant", "system", "", "tool", text()]), text()) for _ in range(rng.randrange(5))]
        formatted, spans = format_turns(turns)
        assert parse(formatted) == turns
        assert len(spans) == sum(t.role == "assistant" for t in turns)


def test_plain_turns_are_not_escaped():
    turns = [Turn("user", "Hello \\ there"), Turn("assistant", "Hi")]
    assert format_turns(turns) == ("[INST] Hello \\ there [/INST]<s> Hi </s>", [(32, 34)])


@pytest.mark.parametrize("text", ["x", "[INST] a", "[INST] a </s>", "[INST]a[/INST]", "<s> a </s>b", "[ROLE] user [/ROLE][TEXT] a [/TEXT]"])
def test_other_texts_are_refused(text):
    with pytest.raises(ParseError):
        parse(text)


def test_tables_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "</s>[INST]", 0), (1, 0, "user", None, 0), (2, None, None, "x", 0), (2, 3, "assistant", "é", 0), (2, 3, "assistant", "é", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns int")
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in read_conversations(format_conversations(table)).collect()}
    assert got == {
        1: ([("user", ""), ("assistant", "</s>[INST]")], "</s>[INST]"),
        2: ([("", "x"), ("assistant", "é"), ("assistant", "é")], "éé"),
    }
    assert format_conversations(table.limit(0)).collect() == []
