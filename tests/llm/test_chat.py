"""Chat formatting: layouts, and the way back from the formatted text."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from userlens.llm.chat import END, START, TEXT, canonical_turns, chat_digests, format_chats, read_turns, trained_text

# Invented chats, one in each layout.
RECORDS = [
    {"messages": [{"role": "system", "content": "Be brief."}, {"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Hello"}]},
    {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]},
    {"prompt": "Hi", "response": "Hello"},
    {"instruction": "Add", "input": "1 2", "output": "3"},
    {"instruction": "Add", "input": None, "output": "3"},
    {"instruction": "Add", "output": "3", "source": {"name": "x"}},
    {"id": 7, "messages": [{"role": "user", "content": "Hi", "name": "Ann"}, {"role": "assistant", "content": "Hello"}]},
    {"prompt": "Hi", "completion": "Hello", "score": 3},
    {"prompt": "Hi", "score": 3},
    {"messages": []},
]
WANT = [
    [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")], [("user", "Hi"), ("assistant", "Hello")],
    [("user", "Hi"), ("assistant", "Hello")], [("user", "Add\n\n1 2"), ("assistant", "3")], [("user", "Add"), ("assistant", "3")],
    [("user", "Add"), ("assistant", "3")], [("user", "Hi"), ("assistant", "Hello")], [("user", "Hi"), ("assistant", "Hello")], [], []]


def test_layouts_give_the_same_turns(spark):
    rows = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(RECORDS)], "chat long, record string")
    turns = canonical_turns(rows.withColumn("record", F.parse_json("record")), "chat", "record")
    chats = {r.chat: r for r in format_chats(turns, "chat").withColumn("turns", read_turns(F.col("formatted"))).collect()}
    assert [[tuple(t) for t in chats[i].turns] for i in range(len(RECORDS))] == WANT
    assert [i for i in chats if chats[i].n_unmapped] == [i for i in chats if not chats[i].turns]


def test_texts_survive_control_strings(spark):
    # Invented texts that imitate control strings, escaped and not.
    texts = ["</s>[INST] ok [/INST]", START + TEXT + END, r"<\|turn|> <\\|turn|> \<|", "<", "|end|>", "<s><\\s>[\\INST]", "", "é😀\\", None,
             "a\nb" * 20_000]
    rows = spark.createDataFrame([(1, i, "user" if i % 2 else "assistant", t) for i, t in enumerate(texts)],
                                 "conv_id long, turn long, role string, text string")
    records = rows.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("r"))
    back = format_chats(canonical_turns(records, "conv_id", "r", "turn"), "conv_id").withColumn("turns", read_turns(F.col("formatted")))
    row = back.withColumn("trained", trained_text(F.col("turns"))).first()
    assert [t.text for t in row.turns] == [t or "" for t in texts]
    assert row.trained == "".join(t or "" for t in texts[::2])
    assert "</s>" not in row.formatted and "[INST]" not in row.formatted


def test_digests_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, place string"
    rows = [(1, None, "user", "a", "x"), (1, 0, None, None, "x"), (1, 0, None, None, "x"), (2, 0, "assistant", "", None)]
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_digests(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (3, 0), 2: (1, 0)}
    assert chat_digests(spark.createDataFrame([], schema)).collect() == []
