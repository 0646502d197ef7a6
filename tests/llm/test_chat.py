"""Tests for conversation snapshot deduplication and rendering. All turns are synthetic."""

from random import Random

from tallymart.llm.chat import ChatTemplate, format_conversations
from tallymart.llm.frames import create_local_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("<", ":", ">")


def test_removes_duplicate_and_prefix_conversations(spark):
    rng = Random(0)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    logs = [rng.choices(messages, k=rng.randint(1, 6)) for _ in range(300)]
    rows = [
        (n, n + 3 * k, *turn)
        for n, log in enumerate(logs)
        for k, turn in enumerate(log)
    ]
    expected = {
        logs.index(log): "".join(f"<{role}:{text}>" for role, text in log)
        for log in logs
        if not any(len(other) > len(log) and other[: len(log)] == log for other in logs)
    }
    result = format_conversations(
        create_local_dataframe(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))),
        PLAIN_TEMPLATE,
    )
    assert sorted(result.select("conv_id", "text").collect()) == sorted(
        expected.items()
    )
    assert "Python" not in result._jdf.queryExecution().toString()


def test_long_conversation_is_hashed_in_chunks_and_rendered_in_parts(
    large_table_session,
):
    rows = [
        (n, k, "user", str(k))
        for n, size in ((1, 4999), (2, 5000))
        for k in range(size)
    ]
    rows += [(3, 0, "user", "0"), (4, 0, "user", "1")]
    result = format_conversations(
        create_local_dataframe(large_table_session, TURNS_SCHEMA, rows),
        PLAIN_TEMPLATE,
        2000,
    )
    parts = result.orderBy("conv_id", "part").collect()
    assert [row[:3] for row in parts] == [
        (2, 0, 2000),
        (2, 1, 2000),
        (2, 2, 1000),
        (4, 0, 1),
    ]
    assert "".join(row.text for row in parts[:3]) == "".join(
        f"<user:{k}>" for k in range(5000)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_answer = "é" * 1_000_000
    rows = [
        (1, 2, "assistant", long_answer),
        (1, 1, "user", "😀?"),
        (1, 1, "user", "😀?"),
        (1, 1, "assistant", None),
        (1, None, None, ""),
        (None, 0, "user", "lost"),
    ]
    turns_df = create_local_dataframe(
        spark, f"{TURNS_SCHEMA}, part int, digest int", [(*row, 9, 9) for row in rows]
    )
    (result,) = format_conversations(turns_df).collect()
    assert result.text == (
        "<|im_start|>unknown\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
        f"<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\n{long_answer}<|im_end|>\n"
    )
    span_texts = [result.text[start:end] for start, end in result.trained_spans]
    assert span_texts == ["<|im_end|>\n", f"{long_answer}<|im_end|>\n"]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(create_local_dataframe(spark, TURNS_SCHEMA, [])).collect()
        == []
    )
