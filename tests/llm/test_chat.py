"""Test chat formatting. All conversations are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from salesmart.llm import jobs
from salesmart.llm.chat import audit_windows, build_chat_windows, window_spans
from salesmart.llm.chat_template import ChatTemplate
from salesmart.sql import load_query
from tests.llm.corpora import CONFLICTING_COLUMNS, random_words, records
from tests.support import assert_matches_sql, rows

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*"\\[]<>/s\n😀", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TURN]"])
).map("".join)


def make_conversation(conv_id, num_turns, has_system_turn):
    rng = random.Random(conv_id)
    roles = ["system"] * has_system_turn + ["user", "assistant"] * num_turns
    return [
        (
            conv_id,
            10 * n,
            roles[n],
            " ".join(random_words(conv_id + n, rng.randrange(12))),
        )
        for n in range(num_turns)
    ]


def edge_case_conversations():
    turns = [
        (1, 0, "assistant", "</s>[INST] ok [/INST] \\ <|endoftext|>😀"),
        (1, 1, "tool[TURN]", ""),
    ]
    turns += [(1, 1, None, None)]
    turns += [
        (1, None, "assistant", "last"),
        (2, 0, "system", "alone"),
        (None, 0, "user", "no id"),
        (None, 1, "x", ""),
    ]
    turns += [(3, 0, "assistant", "twice")] * 2 + [
        (3, 1, "assistant", "long " * 5000),
        (3, 2, "system", "late"),
    ]
    return (
        turns
        + make_conversation(4, 41, True)
        + make_conversation(5, 32, False)
        + make_conversation(6, 8, True)
        + [(7, 0, "user", "same")] * 20
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    template = ChatTemplate()
    assert (
        list(
            template.turns(
                "".join(part for turn in turns for part in template.render(*turn))
            )
        )
        == turns
    )
    assert not any(
        marker in template.escape(text)
        for _, text in turns
        for marker in ("</s>", "<s>", "[INST]")
    )


def test_window_spans_overlap_within_token_budget():
    assert list(window_spans([3, 3, 2, 2, 4, 20, 1], 0, 10, 2)) == [
        (0, 0, 4),
        (2, 4, 5),
        (5, 5, 6),
        (6, 6, 7),
    ]


@pytest.mark.parametrize(
    ("section_turns", "history_turns"), [(2048, 2), (8, 2), (3, 2), (8, 0)]
)
def test_conversations_round_trip(
    spark, vocabulary, tmp_path, section_turns, history_turns
):
    turns_df = spark.createDataFrame(edge_case_conversations(), SCHEMA)
    pq.write_table(turns_df.toArrow(), tmp_path / "conversations.parquet")
    turns_df = turns_df.select(
        "*", *[lit(1).alias(name) for name in CONFLICTING_COLUMNS]
    )
    windows_df = build_chat_windows(
        turns_df, vocabulary, 150, history_turns, section_turns=section_turns
    )
    digests_df = audit_windows(windows_df).drop("formatted_chars", "n_windows")
    assert_matches_sql(digests_df, tmp_path, load_query("conversation_digests"))


def test_audit_is_independent_of_partitioning_and_row_order(spark, vocabulary):
    windows_df = build_chat_windows(
        spark.createDataFrame(edge_case_conversations(), SCHEMA),
        vocabulary,
        150,
        section_turns=32,
    )
    expected = {
        report["conv_id"]: report for report in records(audit_windows(windows_df))
    }
    shuffled_df = windows_df.repartition(3, "first_turn").sortWithinPartitions(
        xxhash64("text")
    )
    assert {
        report["conv_id"]: report for report in records(audit_windows(shuffled_df))
    } == expected
    for window in records(windows_df):
        report = expected[window["conv_id"]]
        assert window["n_windows"] == (
            report["n_windows"] if report["n_turns"] < 32 else None
        )


@pytest.mark.parametrize("section_turns", [2048, 8])
def test_windows_fit_token_budget_and_preserve_system_turn_and_history(
    spark, vocabulary, section_turns
):
    turns = make_conversation(4, 41, True)
    messages = [turn[2:] for turn in turns]
    windows = records(
        build_chat_windows(
            spark.createDataFrame(turns, SCHEMA),
            vocabulary,
            200,
            section_turns=section_turns,
        )
    )
    assert len(windows) > 5
    for window in windows:
        window_messages = list(ChatTemplate().turns(window["text"]))
        repeated_turns, first_turn = window["repeated_turns"], window["first_turn"]
        assert len(window["input_ids"]) <= 200 and not window["over_budget"]
        assert window_messages[0] == messages[0] and repeated_turns in (
            (2, 3) if first_turn else (0,)
        )
        assert (
            window_messages[1:]
            == messages[first_turn - repeated_turns + 1 :][: len(window_messages) - 1]
        )
        target_ids = [
            token_id
            for token_id, is_target in zip(
                window["input_ids"], window["loss_mask"], strict=True
            )
            if is_target
        ]
        assistant_text = "".join(
            text
            for role, text in window_messages[repeated_turns:]
            if role == "assistant"
        )
        assert vocabulary.decode(
            pa.array([window["input_ids"], target_ids])
        ).to_pylist() == [window["text"], assistant_text]


def test_oversized_turn_is_flagged_and_special_tokens_are_escaped(spark, vocabulary):
    turns_df = spark.createDataFrame(
        [(1, 0, "assistant", "<|endoftext|> " * 30)], SCHEMA
    )
    (window,) = records(
        build_chat_windows(turns_df, vocabulary, 20, loss_on_closing=True)
    )
    assert (
        window["over_budget"]
        and vocabulary.special_ids["<|endoftext|>"] not in window["input_ids"]
    )
    assert window["loss_spans"] == [
        {"start": len("[REPLY]"), "stop": len(window["text"])}
    ]


def test_chat_report_handles_empty_input(spark):
    assert rows(jobs.chat_report(spark.createDataFrame([], SCHEMA))) == []
