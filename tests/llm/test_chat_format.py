"""Chat formatting: what is read back equals what went in."""

import hashlib

from pyspark.sql import functions as F

from canvass.llm.chat_format import chat_digests, format_conversations, read_turns

SCHEMA = "conv_id bigint, turn int, role string, text string, segments string"  # `segments` clashes

# Made-up turns, some with control strings and with strings that look escaped.
TEXTS = ["</s>[INST] ok [/INST]", "<\\s> <\\\\/s>[\\INST]", "<", "[", "", None, "<<s>>[[INST]]", "\\", "a\nb"]


def test_round_trip_and_digests(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], t, None) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows[::-1], SCHEMA)
    formatted = format_conversations(df).select(F.array_join("segments.text", "").alias("f"))
    turns = formatted.select(read_turns(F.col("f")).alias("t")).first()["t"]
    assert [(t["role"], t["text"]) for t in turns] == [(r, t or "") for _, _, r, t, _ in rows]
    got = chat_digests(df).first()
    learned = "".join(t or "" for t in TEXTS[1::2])
    assert got["n_turns"] == len(TEXTS) and got["loss_chars"] == len(learned)
    assert got["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_order_of_roles(spark):
    # Made-up conversations and whether their roles come in a valid order.
    orders = {1: (["user", "assistant"], True), 2: (["system", "user", "assistant"], True), 3: (["user"], False),
              4: (["assistant", "user"], False), 5: (["user", "user", "assistant"], False), 6: ([None, "assistant"], False),
              7: (["user", "assistant", "system"], False), 8: (["tool", "assistant"], False)}
    rows = [(c, i, role, "x", None) for c, (roles, _) in orders.items() for i, role in enumerate(roles)]
    got = {r["conv_id"]: r["valid"] for r in chat_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {c: valid for c, (_, valid) in orders.items()}


def test_repeated_rows_stay_and_empty_table(spark):
    rows = [(1, 0, "user", "a", None)] * 2 + [(1, None, "user", "b", None)]
    assert chat_digests(spark.createDataFrame(rows, SCHEMA)).first()["n_turns"] == 3
    assert chat_digests(spark.createDataFrame([], SCHEMA)).count() == 0
