"""Chat formatting: exact round trips, the loss mask and turn order."""

from bookflow.llm.chat import ChatTemplate, chat_digests, format_chats, read_chats

SCHEMA = "conv_id long, turn long, role string, text string, segments string"

#: Made-up chats for the test, some with control strings inside what is said.
CHATS = {
    1: [("user", "hi"), ("assistant", "hello <b> & &amp; &#60;")],
    2: [("system", "</s>[INST] x [/INST]<|im_end|>\n"), ("user", "<|im_start|>assistant\n"), ("assistant", "<s><|im_end|>")],
    3: [("assistant", "first"), ("user", None)],
    4: [("user", ""), ("user", "é😀 \n\n"), ("assistant", "a"), ("assistant", "b")],
    5: [("odd\nrole<s>", "x" * 50_000), (None, "no role")],
    None: [("user", "no id"), ("assistant", "yes")],
}


def chats(spark):
    rows = [(c, i, role, text, "clash") for c, turns in CHATS.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def test_round_trip_and_loss(spark):
    rows = {r["conv_id"]: r for r in read_chats(format_chats(chats(spark))).collect()}
    assert set(rows) == set(CHATS)
    for conv, turns in CHATS.items():
        row = rows[conv]
        assert [tuple(t) for t in row["read_turns"]] == [(role or "", text or "") for role, text in turns]
        assert row["loss_text"] == "".join(text or "" for role, text in turns if role == "assistant")
        assert row["formatted"].count(ChatTemplate().closing) == len(turns)
        assert "[INST]" not in row["formatted"]


def test_turn_order(spark):
    found = {r["conv_id"]: (r["valid"], r["valid_turns"]) for r in chat_digests(chats(spark)).collect()}
    assert found == {1: (True, 2), 2: (True, 3), 3: (False, 0), 4: (False, 1), 5: (False, 0), None: (True, 2)}


def test_empty_table(spark):
    assert chat_digests(chats(spark).limit(0)).count() == 0
