"""Chat layouts and the chat template. All messages here are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tributary.llm import chat

RECORDS = {
    '{"messages": [{"role": "user", "text": "a"}, {"role": "assistant", "text": "b"}], "id": 7}': ("role and text", [("user", "a"), ("assistant", "b")]),
    '{"source": {"role": 1}, "messages": [{"content": "a", "role": "system"}]}': ("role and content", [("system", "a")]),
    '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": null}]}': ("from and value", [("user", "a"), ("assistant", "")]),
    '{"prompt": "a", "completion": "b"}': ("prompt", [("user", "a"), ("assistant", "b")]),
    '{"prompt": "a", "response": ""}': ("prompt and response", [("user", "a"), ("assistant", "")]),
    '{"instruction": "a", "output": "b"}': ("instruction", [("user", "a"), ("assistant", "b")]),
    '{"instruction": "a", "input": "c", "output": "b"}': ("instruction", [("user", "a\n\nc"), ("assistant", "b")]),
    '{"instruction": "a", "input": "", "output": "b"}': ("instruction", [("user", "a"), ("assistant", "b")]),
    '{"question": "a", "response": "b"}': ("question", [("user", "a"), ("assistant", "b")]),
    '{"system_prompt": "s", "question": "a", "response": "b"}': ("question", [("system", "s"), ("user", "a"), ("assistant", "b")]),
    '{"messages": []}': ("role and text", []),
    '{"messages": "a"}': ("role and text", None),
    '{"prompt": "a"}': (None, None),
    "[1]": (None, None),
}


def test_fields_select_the_layout(spark):
    rows = spark.createDataFrame([(j, "x") for j in [*RECORDS, None]], "json string, turns string")
    got = chat.canonical_turns(rows.withColumn("record", F.try_parse_json("json"))).collect()
    assert {r["json"]: (r["layout"], None if r["turns"] is None else [tuple(t) for t in r["turns"]]) for r in got} == {**RECORDS, None: (None, None)}


def _conversations() -> dict[int, list[tuple[int | None, str | None, str | None]]]:
    draw = random.Random(1)
    parts = ["<", "/", "s>", "</s>", "<s>", "<|", "|>", "|", ">", "\n", "\\", "[", "INST]", "/INST]", "[INST]", "é", "😀", "user", " "]
    roles = ["user", "assistant", "system", "", ">\n", "|>\n", "</s>\n", "a|"]
    out = {i: [(t, draw.choice(roles), "".join(draw.choices(parts, k=draw.randrange(9)))) for t in range(draw.randrange(1, 9))] for i in range(300)}
    out[-1] = [(None, None, None), (0, "user", None), (0, "user", None), (0, "assistant", ""), (1, "assistant", "x" * 200_000)]
    return out


def test_formatted_conversations_are_read_back(spark):
    conversations = _conversations()
    rows = [(i, *m, 5) for i, messages in conversations.items() for m in messages]
    random.Random(2).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, segments int")
    formatted = chat.formatted_conversations(table)
    got = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    segments = {r["conv_id"]: r["segments"] for r in formatted.collect()}
    assert set(got) == set(conversations)
    for conv_id, messages in conversations.items():
        turns = [(role or "", text or "") for _, role, text in sorted(messages, key=lambda m: (m[0] is not None, m[0] or 0, m[1] or "", (m[2] or "").encode()))]
        loss = "".join(text for role, text in turns if role == "assistant")
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        row = got[conv_id]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(loss))
        assert row["turns_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        whole = "".join(s["text"] for s in segments[conv_id])
        assert row["formatted_chars"] == len(whole)
        assert whole.count("</s>") == len(turns) and "[INST]" not in whole and "[/INST]" not in whole
    assert chat.conversation_digests(chat.formatted_conversations(table.limit(0))).count() == 0


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\|\\>", "<|>"])
def test_escapes_are_undone(spark, text):
    both = spark.range(1).select(chat.escaped(F.lit(text)).alias("e"), chat.unescaped(chat.escaped(F.lit(text))).alias("u")).first()
    assert both["u"] == text and both["e"] != text


def test_chat_jobs_use_no_python_workers(spark):
    rows = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    plan = chat.conversation_digests(chat.formatted_conversations(rows))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
