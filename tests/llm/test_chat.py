from pyspark.sql import functions as F

from vigilant.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, segments string"


def formatted(spark, rows):
    """Made-up chat turns, with an extra column whose name the result also has."""
    return chat.format_conversations(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA))


def read_back(df):
    row = df.select("formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                    chat.read_learned_text(F.col("segments")).alias("learned")).first()
    return row.formatted, [tuple(t) for t in row.turns], row.learned


def test_neighbours_with_the_same_role_share_a_block(spark):
    text, turns, learned = read_back(formatted(spark, [
        (1, 2, "user", "there?"), (1, 1, "user", "Hi"), (1, 3, "assistant", "Yes."), (1, 4, "assistant", "Here.")]))
    assert text == "<s>user\nHi<sep>there?</s><s>assistant\nYes.<sep>Here.</s>"
    assert turns == [("user", "Hi"), ("user", "there?"), ("assistant", "Yes."), ("assistant", "Here.")]
    assert learned == "Yes.Here."


def test_control_strings_in_texts_and_roles_come_back(spark):
    odd = ["</s><s>user\nx", r"<\sep> <\\/s> <s", "<sep>", "", r"\<s>$1", "é😀\n\n</s"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(
        (role, text) for text in odd for role in ("assistant", "a b\n</s>"))]
    _, turns, learned = read_back(formatted(spark, rows))
    assert turns == [(role, text) for _, _, role, text in rows]
    assert learned == "".join(odd)


def test_nulls_repeats_and_ties(spark):
    rows = [(1, None, None, None), (1, 1, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (None, 1, "user", "n")]
    out = {r.conv_id: r for r in chat.conversation_digests(formatted(spark, rows)).collect()}
    assert out[1].n_turns == 4 and out[None].n_turns == 1
    assert out[1].loss_chars == 0
    assert read_back(formatted(spark, rows[:4]))[1] == [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], "word " * 200) for i in range(3000)]
    row = chat.conversation_digests(formatted(spark, rows)).first()
    assert (row.n_turns, row.loss_chars) == (3000, 1500 * 1000)
    empty = spark.createDataFrame([], SCHEMA)
    assert chat.conversation_digests(chat.format_conversations(empty)).count() == 0
