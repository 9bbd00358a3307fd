"""Tests for chat template rendering. All chat turns are synthetic."""

from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import is_native, random_text
from tillhouse.llm.chat import ChatTemplate, render_per_speaker

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(
    system="S:", assistant="A:", user="U(%s):", end_of_turn="$", separator="|"
)


def get_masked_spans(row) -> list[str]:
    return [row.text[span.start : span.stop] for span in row.mask]


def test_renders_each_speaker_as_assistant_once(spark):
    messages = [
        ("system", "Be kind."),
        ("Ann", "Hi 🙂"),
        ("Bo", "Yes?"),
        ("Cy", "No."),
        ("Ann", "Bye"),
    ]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(messages)][::-1]
    )
    rendered_df = render_per_speaker(turns_df)
    assert is_native(rendered_df)
    rows_by_speaker = {row.speaker: row for row in rendered_df.collect()}
    assert rows_by_speaker["Bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=Ann\nHi 🙂<|im_end|>\n"
        "<|im_start|>assistant\nYes?<|im_end|>\n"
        "<|im_start|>user name=Cy\nNo.<|im_end|>\n"
        "<|im_start|>user name=Ann\nBye<|im_end|>\n"
    )
    assert {
        speaker: get_masked_spans(row) for speaker, row in rows_by_speaker.items()
    } == {
        "Ann": ["Hi 🙂<|im_end|>", "Bye<|im_end|>"],
        "Bo": ["Yes?<|im_end|>"],
        "Cy": ["No.<|im_end|>"],
    }


def test_chunks_concatenate_to_full_conversation(spark):
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(i // 47, i, "abc"[i % 3], f"t{i}") for i in range(50)]
    )
    chunks = sorted(render_per_speaker(turns_df, turns_per_part=10).collect())
    assert max(chunk.n_turns for chunk in chunks) == 10
    for conversation in render_per_speaker(turns_df).collect():
        matching_chunks = [chunk for chunk in chunks if chunk[:2] == conversation[:2]]
        assert "".join(chunk.text for chunk in matching_chunks) == conversation.text
        assert [
            span for chunk in matching_chunks for span in get_masked_spans(chunk)
        ] == get_masked_spans(conversation)


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 100_000)
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b\n", None),
        (1, 0, "a", "x"),
        (1, 0, "a", "x"),
    ]
    rows += [(2, 0, "system", "5$"), (2, 1, None, "who"), (None, 0, "a", long_text)]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        {"speaker": F.lit(1), "part": F.lit("x")}
    )
    actual = render_per_speaker(turns_df, template=COMPACT_TEMPLATE).collect()
    assert_rows_equal(
        [
            (row.conv_id, row.speaker, row.text, get_masked_spans(row), row.has_markers)
            for row in actual
        ],
        [
            (1, "a", "A:x$|A:x$|U(b%0A):$|A:last$|", ["x$", "x$", "last$"], False),
            (1, "b\n", "U(a):x$|U(a):x$|A:$|U(a):last$|", ["$"], False),
            (2, None, "S:5$$|U():who$|", [], True),
            (None, "a", f"A:{long_text}$|", [f"{long_text}$"], False),
        ],
    )
    assert render_per_speaker(make_df(spark, TURNS_SCHEMA, [])).isEmpty()
