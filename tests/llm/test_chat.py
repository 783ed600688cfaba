"""Tests for chat layout detection and template formatting. All conversations are synthetic."""

import hashlib
import json
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from barmill.llm.chat_layouts import (
    normalize_turns,
    detect_layouts,
    records_from_json,
    count_records_by_layout,
    records_from_table,
)
from barmill.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_turns,
)
from barmill.llm.queries import conversation_digests
from tests.llm.corpora import to_multiset

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "q"), ("assistant", "a")]
RECORDS = [
    (
        "messages",
        {
            "id": 1,
            "messages": [
                {"role": "human", "content": "q"},
                {"role": "bot", "content": "a"},
            ],
        },
        EXCHANGE,
    ),
    (
        "messages",
        {"system": "s", "messages": [{"role": "tool", "content": None}]},
        [("system", "s"), ("tool", "")],
    ),
    (
        "authored_messages",
        {"messages": [{"author": {"role": "user"}, "content": {"text": "q"}}]},
        EXCHANGE[:1],
    ),
    (
        "speaker_list",
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        EXCHANGE,
    ),
    (
        "dialog",
        {
            "dialog": {
                "turns": [
                    {"speaker": "user", "text": "q"},
                    {"speaker": "bot", "text": "a"},
                ]
            }
        },
        EXCHANGE,
    ),
    (
        "instruction_output",
        {"output": "a", "input": "", "instruction": "q", "system": None},
        EXCHANGE,
    ),
    (
        "instruction_output",
        {"instruction": "q", "output": "a", "text": "q a", "prompt": "q"},
        EXCHANGE,
    ),
    (
        "instruction_response",
        {"instruction": "q", "context": "c", "response": "a"},
        [("user", "q\n\nc"), EXCHANGE[1]],
    ),
    ("prompt_completion", {"prompt": "q", "completion": "a"}, EXCHANGE),
    (
        "prompt_response",
        {"prompt": "q", "response": "a", "meta": {"prompt": 1}},
        EXCHANGE,
    ),
    (
        "question_answer",
        {"question": "q", "answer": 4},
        [EXCHANGE[0], ("assistant", "4")],
    ),
    (
        "question_response",
        {"system_prompt": "s", "question": "q", "response": "a"},
        [("system", "s"), *EXCHANGE],
    ),
    (None, {"query": "q", "reply": "a"}, []),
    (None, [1, 2], []),
    (None, None, []),
]


def make_edge_case_turns():
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        "\\",
        "\\\\",
        "<",
        "[",
        "s>",
        "/",
        "\n",
        "é😀",
        " ",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "[/ROLE]\\", None]
    rows = [
        (
            rng.choice([*range(30), None]),
            rng.choice([-3000, 0, 1, 2, 5000, None]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            "",
            "long " * 100_000,
            *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
        ]
    ]
    return rows + rows[:40]


def group_turns_by_conversation(rows):
    normalized_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    sorted_rows = sorted(
        normalized_rows, key=lambda row: (str(row[0]), row[1] is None, row[1:])
    )
    return {
        conv_id: [row[2:] for row in turns]
        for conv_id, turns in groupby(sorted_rows, lambda row: row[0])
    }


def test_detects_and_normalizes_each_layout(spark):
    lines = [
        *enumerate(json.dumps(record) for _, record, _ in RECORDS),
        (len(RECORDS), '{"prompt": '),
    ]
    records_df = records_from_json(
        spark.createDataFrame(lines, "conv_id long, json string")
    )
    layouts = [
        layout
        for _, layout in sorted(
            detect_layouts(records_df).select("conv_id", "layout").collect()
        )
    ]
    assert layouts == [*(layout for layout, _, _ in RECORDS), None]
    expected = [
        (conv_id, i, *turn)
        for conv_id, (_, _, turns) in enumerate(RECORDS)
        for i, turn in enumerate(turns)
    ]
    assert sorted(normalize_turns(records_df).collect()) == expected
    assert (
        count_records_by_layout(records_df).where("layout IS NULL").first().records == 4
    )


def test_formats_conversation_text_and_loss_mask(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "é</s>"), (1, 0, "user", "é [INST]")], TURNS_SCHEMA
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.formatted == r"[INST]é [\INST][/INST]<s>é<\/s></s>"
    (span,) = row.loss_mask
    assert row.formatted[span.start :][: span.length] == r"é<\/s>"
    assert (
        row.formatted.encode()[span.byte_start :][: span.byte_length].decode()
        == r"é<\/s>"
    )


def test_edge_case_turns_round_trip(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = make_edge_case_turns()
    conflicting_columns = dict.fromkeys(
        ["record", "prompt", "completion", "part", "formatted"], lit("extra")
    )
    result_df = conversation_digests(
        records_from_table(
            spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(conflicting_columns)
        )
    )
    expected = {}
    for conv_id, turns in group_turns_by_conversation(rows).items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256_hex(transcript),
            len(assistant_text),
            sha256_hex(assistant_text),
        )
    assert {row.conv_id: row[1:5] for row in result_df.collect()} == expected


def test_long_conversation_is_split_into_parts(spark):
    turns_df = spark.range(2500).selectExpr(
        "7L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    parts = sorted(
        format_conversations(turns_df)
        .select("part", parse_turns(col("formatted"))["text"])
        .collect()
    )
    assert [len(texts) for _, texts in parts] == [1024, 1024, 452]
    assert [text for _, texts in parts for text in texts] == list(map(str, range(2500)))


def test_is_whole_is_set_only_for_single_part_conversations(spark):
    turn_numbers = {1: [0, 9], 2: [0, 10], 3: [0, None], 4: [25], None: [3, 3]}
    turns_df = spark.createDataFrame(
        [
            (conv_id, turn, "user", "q")
            for conv_id in turn_numbers
            for turn in turn_numbers[conv_id]
        ],
        TURNS_SCHEMA,
    )
    result_df = format_conversations(turns_df, part_turns=10).select(
        "conv_id", "part", "is_whole"
    )
    expected_partial = [
        (2, 0, False),
        (2, 1, False),
        (3, 0, False),
        (3, None, False),
        (4, 2, False),
    ]
    assert to_multiset(result_df) == to_multiset(
        [(1, 0, True), (None, 0, True), *expected_partial]
    )


def test_query_handles_empty_input_and_uses_no_python_udfs(spark, small_dir, capsys):
    turns_df = spark.read.parquet(f"{small_dir}/conversations.parquet")
    assert conversation_digests(records_from_table(turns_df.where("false"))).isEmpty()
    conversation_digests(records_from_table(turns_df)).explain()
    assert not any(
        map(capsys.readouterr().out.__contains__, ["Python", "Arrow", "Pandas"])
    )


def test_rejects_template_with_overlapping_markers():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate({"user": ("##", "#!")}, INSTRUCT_TEMPLATE.other)
