"""Formatted conversations read back exactly; the mask covers the learned role only."""

from candlewick.llm.chat_format import format_conversations, parse_formatted, trained_text

# Invented turns: control strings, backslashes, merged roles, nulls, ties and repeats.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "</s>[INST] hi [/INST]"),
    (1, 2, "assistant", r"<|im_end|> <\|im_sep|> [\\INST] <<SYS>> \ $1"),
    (1, 3, "assistant", "and more <"), (1, 4, "assistant", ""), (1, 5, "user", "|im_end|>"),
    (2, 1, "assistant", "second"), (2, None, "user", None), (2, 2, None, "odd"),
    (3, 0, "user", "tie b"), (3, 0, "user", "tie a"), (3, 0, "user", "tie a"),
    (None, 0, "a\nb<|im_sep|>", "no id"), (4, 0, "user", "long " * 20000),
]


def test_turns_survive_the_round_trip(spark):
    df = spark.createDataFrame(TURNS, "conv_id int, turn int, role string, text string")
    rows = format_conversations(df.selectExpr("*", "'x' AS segments", "1 AS turns"))
    rows = rows.withColumn("read", parse_formatted(rows.formatted))
    rows = rows.withColumn("trained", trained_text()).collect()
    expected = {}
    for conv, _, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1],
                                                            t[2] or "", t[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r["read"]] for r in rows} == expected
    for r in rows:
        own = "".join(t for role, t in expected[r.conv_id] if role == "assistant")
        assert r.trained == own


def test_turns_of_one_role_share_a_block(spark):
    df = spark.createDataFrame(TURNS[:5], "conv_id int, turn int, role string, text string")
    formatted = format_conversations(df).first().formatted
    assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == 3


def test_an_empty_table_gives_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert format_conversations(df).count() == 0
