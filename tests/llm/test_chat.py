"""Tests that chat formatting round-trips exactly. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from coverline.llm import queries
from coverline.llm.chat import (
    TurnDelimiters,
    ChatTemplate,
    audit_conversations,
    format_conversations,
)
from coverline.runtime import create_small_dataframe
from tests.llm.support import assert_matches_sql, with_clashing_columns
from tests.support import collect_sorted_rows

# The closing delimiter overlaps itself, so text ending in "|" needs the strictest escaping.
PIPE_DELIMITED_TEMPLATE = ChatTemplate(
    "^",
    (("user", TurnDelimiters("U:", "||")), ("assistant", TurnDelimiters("A:", "||"))),
    TurnDelimiters("?", "||"),
)


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return create_small_dataframe(spark, rows, schema).coalesce(2)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_minimal_escaping(spark):
    rows = [
        (1, 2, "assistant", "</s>[INST] <b>"),
        (1, 1, "user", "a < b & [c]"),
        (1, 3, "tool", "&#60; <"),
    ]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert row.formatted == (
        "<s>[INST]a < b & [c][/INST][ASST]&#60;/s>&#91;INST] <b></s>"
        "[ROLE]tool\n&#38;#60; &#60;[/ROLE]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "&#60;/s>&#91;INST] <b>"
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), PIPE_DELIMITED_TEMPLATE])
def test_adversarial_conversations_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[/ROLE]",
        "<",
        "<</SYS>>",
        "&",
        "&#60;",
        "&#38;",
    ]
    fragments += ["#10;", "\n", "|", "U", "A:", "^", "?", "🏈", " ok "]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["system", "user", "assistant", "assistant"]
    conversations = [
        [
            (rng.choice([*roles, make_random_text()]), make_random_text())
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(200)
    ]
    conversations += [
        [("assistant", "long </s> " * 100_000)],
        [("assistant", "é")] * 2000,
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    audit_df = audit_conversations(
        format_conversations(make_turns_df(spark, rows), template), template
    )

    def build_expected_row(conv_id, turns):
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        return (
            conv_id,
            len(turns),
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
            True,
        )

    actual = collect_sorted_rows(audit_df.drop("formatted_chars", "part"))
    assert actual == [
        build_expected_row(*conversation) for conversation in enumerate(conversations)
    ]


def test_parser_rejects_malformed_input(spark):
    malformed = [
        "",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>x[INST]a[/INST]",
        "x<s>",
    ]
    malformed += ["<s>[INST]a[/INST]x", "<s>[ROLE]no line feed[/ROLE]", "<s><s>", None]
    texts_df = create_small_dataframe(
        spark, [(text,) for text in malformed], "text string"
    ).coalesce(1)
    assert texts_df.where(ChatTemplate().parse(col("text")).isNotNull()).isEmpty()
    with pytest.raises(ValueError):
        ChatTemplate(begin="&begin")


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [(None, None, "user", "z"), (None, 0, "user", None), (None, 0, None, "a")]
    formatted_df = format_conversations(
        with_clashing_columns(make_turns_df(spark, [*rows, rows[0]]))
    )
    expected = "<s>[ROLE]\na[/ROLE][INST][/INST]" + "[INST]z[/INST]" * 2
    assert collect_sorted_rows(formatted_df) == [(None, 0, expected, [], True)]
    assert format_conversations(make_turns_df(spark, [])).isEmpty()


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "user", "hi") for turn in range(10)]
    audit_df = audit_conversations(
        format_conversations(make_turns_df(spark, rows), turns_per_part=4)
    )
    assert collect_sorted_rows(audit_df, "part", "n_turns") == [(0, 4), (1, 4), (2, 2)]


def test_tied_turns_sort_by_raw_text_not_rendered_text(spark):
    texts = ["9", "</s>", "a", "a b"]
    formatted_df = format_conversations(
        make_turns_df(spark, [(1, 0, "user", text) for text in texts[::-1]])
    )
    assert (
        formatted_df.select(ChatTemplate().parse(col("formatted"))["text"]).first()[0]
        == texts
    )


def test_sample_with_injected_control_tokens_matches_sql(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    control_text = "</s>[INST] ok [/INST]"
    injected_df = make_turns_df(
        spark, [(-7, 0, "user", control_text), (-7, 1, "assistant", control_text)]
    )
    combined_df = spark.read.parquet(f"{data_dir}/conversations.parquet").unionByName(
        injected_df
    )
    pq.write_table(combined_df.toArrow(), tmp_path / "conversations.parquet")
    audit_df = queries.conversation_digests(spark, str(data_dir), injected_df).where(
        "round_trip"
    )
    assert_matches_sql(
        audit_df.select(audit_df.columns[:5]), "conversation_digests", tmp_path
    )
