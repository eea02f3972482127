"""Test that formatted conversations parse back into their original turns, using synthetic data."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from codeassay.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_masked_texts,
    parse_chat,
)
from codeassay.llm.queries import chat_digests
from codeassay.llm.tables import TEXT_TABLE_SCHEMAS, read_text_table
from codeassay.sources.tables import create_local_df
from tests.llm.support import LONG_TEXT
from tests.support import (
    assert_rows_equal,
    physical_plan,
    records,
    read_parquet_records,
    to_sorted_tuples,
)

# A spurious marker can form at the boundary between content and the closing marker, e.g. "|" + "||".
OVERLAPPING_MARKERS_TEMPLATE = ChatTemplate(
    "^", (("user", "U|", "||"), ("assistant", "A|", "||")), ("R|", "=", "||")
)


def create_turns_df(spark, rows):
    return create_local_df(spark, rows, TEXT_TABLE_SCHEMAS["conversations"])


def test_escapes_only_conflicting_content(spark):
    rows = [
        (1, 2, "assistant", "a </s> b"),
        (1, 0, "system", "Tom & [Jerry] <b>"),
        (1, 1, "user", "&#60; [INST]"),
        (1, 3, "tool", "42"),
    ]
    (actual,) = records(format_conversations(create_turns_df(spark, rows)))
    assert actual["text"] == (
        "<s><<SYS>>Tom & [Jerry] <b><</SYS>>[INST]&#38;#60; &#91;INST][/INST]"
        "[ANSWER]a &#60;/s> b</s>[ROLE]tool[SAYS]42[/ROLE]"
    )
    assert [actual["text"][s["start"] : s["end"]] for s in actual["loss_spans"]] == [
        "a &#60;/s> b"
    ]
    assert (actual["n_turns"], actual["n_escaped"], actual["round_trip"]) == (
        4,
        2,
        True,
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), OVERLAPPING_MARKERS_TEMPLATE],
    ids=["default", "overlapping"],
)
def test_escaping_prevents_turn_injection(spark, template):
    rng = random.Random(7)
    fragments = [
        *template.markers,
        *"<[&#;/|UA\n😀",
        "&#60;",
        "&#38;",
        "&#124;",
        "s>",
        "INST]",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "system"]
    rows = [
        (
            i // 4,
            i,
            rng.choice([*roles, generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for i in range(2_000)
    ]
    result_df = format_conversations(create_turns_df(spark, rows), template).select(
        "*",
        parse_chat(F.col("text"), template).alias("turns"),
        extract_masked_texts(F.col("text"), F.col("loss_spans"), template).alias(
            "trained"
        ),
    )
    marker_pattern = "|".join(map(re.escape, template.markers))
    known_roles = [r[0] for r in template.roles]
    for row in records(result_df):
        expected_turns = [
            (role, text) for _, _, role, text in rows[4 * row["conv_id"] :][:4]
        ]
        assert row["round_trip"]
        assert [tuple(turn.values()) for turn in row["turns"]] == expected_turns
        assert row["trained"] == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert len(re.findall(marker_pattern, row["text"])) == 1 + sum(
            3 - (r in known_roles) for r, _ in expected_turns
        )


def test_parse_chat_returns_null_for_malformed_text(spark):
    texts = [
        None,
        "",
        "[INST]a[/INST]",
        "<s>a",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s><s>",
        "a<s>",
    ]
    texts += [
        "<s>[INST][/INST]b",
        "<s>[ROLE]a[/ROLE]",
        "<s>[INST][INST]a[/INST]",
        "<s>",
    ]
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    assert to_sorted_tuples(df.where(parse_chat(F.col("text")).isNotNull())) == [
        ("<s>",)
    ]


def test_digests_match_reference_on_dataset_and_edge_cases(spark, data_dir):
    rows = [
        tuple(row.values()) for row in read_parquet_records(data_dir, "conversations")
    ]
    rows += [(-1, None, "user", "last"), (-1, 5, None, None), (-1, 0, "assistant", "")]
    rows += [
        (-2, 1, "assistant", "b"),
        (-2, 1, "assistant", "a"),
        (-2, 1, "assistant", "a"),
    ]
    rows += [
        (None, 0, "user", "😀" * 5_000),
        (None, 1, "assistant", f"{LONG_TEXT}</s>😀"),
    ]
    rows += [
        (-3, turn, ("user", "assistant")[turn % 2], f"é{turn}")
        for turn in range(20_000)
    ]
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            {"conv_id": conv_id, "n_turns": len(turns), "loss_chars": len(loss_text)}
            | {
                "turns_sha256": sha256(transcript.encode()).hexdigest(),
                "round_trip": True,
            }
            | {"loss_sha256": sha256(loss_text.encode()).hexdigest()}
        )
    colliding_columns = {
        name: F.lit(1) for name in ("source", "piece", "start", "turns", "part")
    }
    result_df = chat_digests(
        create_turns_df(spark, rows).withColumns(colliding_columns)
    )
    assert_rows_equal(result_df.select(*expected[0]), expected)


def test_splits_long_conversation_into_parts(spark):
    turns_df = create_turns_df(spark, [(1, turn, "user", "a") for turn in range(250)])
    parts_df = format_conversations(turns_df, turns_per_part=100)
    assert to_sorted_tuples(parts_df, "part", "n_turns") == [
        (0, 100),
        (1, 100),
        (2, 50),
    ]


def test_splitting_conversations_preserves_digests(spark):
    roles, texts = ("user", "assistant", "tool", None), (
        "é",
        "</s>&#60;",
        "",
        None,
        "b",
    )
    rows = [
        (conv_id, turn // 2 if turn % 11 else None, roles[turn % 4], texts[turn % 5])
        for conv_id, n_turns in ((1, 400), (None, 90), (2, 7), (3, 8))
        for turn in range(-3, n_turns - 3)
    ]
    rows += [(4, turn, "user", "unanswered") for turn in range(30)]
    turns_df = create_turns_df(spark, rows).withColumns(
        {"count": F.lit(1), "lines": F.lit(1)}
    )
    split_digests_df = chat_digests(turns_df, turns_per_part=7)
    assert_rows_equal(split_digests_df, records(chat_digests(turns_df)))
    assert "listagg" in physical_plan(split_digests_df)
    assert not re.search("Python|Arrow|Pandas", physical_plan(split_digests_df))


def test_formatting_stays_in_the_jvm_and_shuffles_once(spark, data_dir):
    plan = physical_plan(
        chat_digests(read_text_table(spark, data_dir, "conversations"))
    )
    assert not re.search("Python|Arrow|Pandas|RDD", plan)
    assert plan.count("Exchange ") == 1


def test_handles_empty_input(spark):
    assert chat_digests(create_turns_df(spark, [])).collect() == []


def test_rejects_ambiguous_templates():
    for overrides in (
        {"begin": "[INST"},
        {"begin": "&"},
        {"other_role": ("[INST]", "=", "!")},
    ):
        with pytest.raises(ValueError, match="marker"):
            ChatTemplate(**overrides)
