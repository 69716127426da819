import json
import random

from pyspark.sql import functions as F

from ledgerlens.llm.chat_format import canonical_turns, formatted, gathered_turns, learned_text, turns_of, whole_text

# All chats here are made up for the tests.
RECORDS = [
    ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}], "id": 7}, "messages", [("user", "a"), ("assistant", "")]),
    ({"messages": [{"content": "a", "role": "user", "weight": 1}], "prompt": "a"}, "messages", [("user", "a")]),
    ({"messages": [{"role": "user", "content": [{"type": "text"}]}]}, "messages", [("user", '[{"type":"text"}]')]),
    ({"messages": []}, "messages", []),
    ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}, {"from": "tool", "value": "c"}], "system": "s"},
     "conversations", [("system", "s"), ("user", "a"), ("assistant", "b"), ("tool", "c")]),
    ({"instruction": "a", "input": "", "output": "b"}, "instruction", [("user", "a"), ("assistant", "b")]),
    ({"instruction": "a", "input": "i", "output": "b", "system": "s"}, "instruction", [("system", "s"), ("user", "a\n\ni"), ("assistant", "b")]),
    ({"prompt": "a", "completion": "b"}, "prompt", [("user", "a"), ("assistant", "b")]),
    ({"prompt": None, "response": "b", "score": {"prompt": 1}}, "response", [("user", ""), ("assistant", "b")]),
    ({"question": "a", "context": "c", "answer": "b"}, "question", [("user", "c\n\na"), ("assistant", "b")]),
    ({"prompt": "a"}, None, None), ({"text": "a"}, None, None), ({"messages": "a", "answer": "b"}, None, None), ([1], None, None), (None, None, None),
]


def test_layouts_become_the_same_turns(spark):
    rows = [(i, None if r is None else json.dumps(r)) for i, (r, _, _) in enumerate(RECORDS)] + [(-1, None), (-2, "{broken")]
    df = spark.createDataFrame(rows, "i int, record string").select("i", canonical_turns(F.try_parse_json("record")).alias("found"))
    for row in df.collect():
        layout, turns = RECORDS[row.i][1:] if row.i >= 0 else (None, None)
        assert row.found.layout == layout, RECORDS[row.i]
        assert row.found.turns == turns, RECORDS[row.i]


def test_texts_with_marks_of_their_own_come_back(spark):
    rng = random.Random(1)
    parts = ["<", "|", "\\", "<|im_end|>", "<|im_start|>assistant", "\n", "é😀", " ", "im_end|>", "user", "$1", "<\\|", ""]
    some = lambda n: "".join(rng.choices(parts, k=rng.randrange(n)))
    chats = [[(rng.choice(["user", "assistant", "", some(4)]), some(9)) for _ in range(rng.randrange(5))] for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(chats)), "i int, turns array<struct<role: string, text: string>>")
    df = df.withColumn("pieces", formatted("turns")).withColumn("whole", whole_text("pieces"))
    for row in df.select("i", "whole", turns_of("whole").alias("turns"), learned_text("pieces").alias("learned")).collect():
        assert [tuple(t) for t in row.turns] == chats[row.i]
        assert row.learned == "".join(text for role, text in chats[row.i] if role == "assistant")
        assert row.whole.count("<|im_start|>") == row.whole.count("<|im_end|>") == len(chats[row.i])


def test_rows_are_gathered_by_turn(spark):
    schema = "conv_id long, turn long, role string, text string, record string"
    rows = [(1, 10, "assistant", "c", "x"), (1, 2, "user", None, "x"), (1, None, None, "a", None), (2, 0, "user", "b", ""), (2, 0, "user", "b", ""), (None, 1, "user", "d", "")]
    found = gathered_turns(spark.createDataFrame(rows, schema)).select("conv_id", canonical_turns(F.col("record")).alias("found"))
    assert {r.conv_id: r.found.turns for r in found.collect()} == {1: [("", "a"), ("user", ""), ("assistant", "c")], 2: [("user", "b")] * 2, None: [("user", "d")]}
    assert gathered_turns(spark.createDataFrame([], schema)).count() == 0
