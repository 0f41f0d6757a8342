"""Tests for transcript parsing and rendering. All chat turns are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide.llm import chat
from pricetide.llm.chat_parts import SplitTranscripts
from pricetide.llm.transcript_lines import ROLES
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "transcript string, openings array<struct<line:int,role:string>>"
STYLES = ("{}: ", "### {}:\n", "**{}:** ", "[{}] ", "<{}> ", "[09:15] {}: ")


def generate_conversation(
    seed: int, speaker_names: tuple[str, str]
) -> tuple[str, list[tuple], list[tuple]]:
    rng = random.Random(seed)
    labels = dict(
        zip(
            ROLES,
            rng.choice(
                [
                    ("System", "User", "Assistant"),
                    ("Context", "Q", "A"),
                    ("System", *speaker_names),
                ]
            ),
        )
    )
    style = rng.choice(STYLES)
    separator = rng.choice(["\n", "\n\n"])
    text = ""
    turn_starts = []
    turns = []
    for role in ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
        2, 4
    ):
        lines = [
            generate_text(rng.random(), rng.randint(1, 20))
            for _ in range(rng.randint(1, 3))
        ]
        lines += rng.choice(
            [["Warning: mind this"], ["```", "User: quoted", "```"], *[[]] * 12]
        )
        turn_starts.append((text.count("\n"), role))
        turns.append((role, "\n".join(lines)))
        text += style.format(labels[role]) + turns[-1][1] + separator
    return text, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    rows = [generate_conversation(seed, ("Ada", "Kim"))[:2] for seed in range(600)]
    rows += [
        (None, None),
        ("", []),
        ("Who: knows\nmore", [(0, None), (9, "user"), None, (None, "user")]),
    ]
    return chat.train(spark.createDataFrame(rows, LABELLED_SCHEMA))


def parse_transcript_turns(spark, model, texts):
    parsed_df = chat.parse(
        spark.createDataFrame(enumerate(texts), "number int, transcript string"), model
    )
    return [
        [(*turn,) for turn in row.turns]
        for row in parsed_df.orderBy("number").collect()
    ]


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    for n_lines in (1, 2, 5):
        log_transitions, log_likelihoods = np.log(rng.random((7, 6))), np.log(
            rng.random((n_lines, 6))
        )
        scores = {
            path: sum(log_transitions[step] for step in pairwise((6, *path)))
            + log_likelihoods[range(n_lines), path].sum()
            for path in product(range(6), repeat=n_lines)
        }
        assert (*chat.viterbi(log_transitions, log_likelihoods),) == max(
            scores, key=scores.get
        )


def test_parse_generalizes_to_unseen_transcripts_and_speakers(spark, model):
    texts, _, turns = zip(
        *(generate_conversation(seed, ("Dr. Lee", "Sam")) for seed in range(1000, 1400))
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(
                    parse_transcript_turns(spark, model, texts), turns
                )
            ]
        )
        >= 0.96
    )


def test_parses_edge_case_transcripts(spark, model):
    cases = {
        None: [],
        " \n ": [],
        "just some text": [("user", "just some text")],
        "Assistant: Hello\r\nUser: a\r\nUser: b": [
            ("assistant", "Hello"),
            ("user", "a"),
            ("user", "b"),
        ],
        "User: \nAI: é😀\nNote: aside\nUser: ```\nAI: ok": [
            *(
                ("user", ""),
                ("assistant", "é😀\nNote: aside"),
                ("user", "```"),
                ("assistant", "ok"),
            )
        ],
        "Q: why?\nA: so.\nmore\n"
        * 10_000: [("user", "why?"), ("assistant", "so.\nmore")]
        * 10_000,
    }
    assert parse_transcript_turns(spark, model, cases) == [*cases.values()]


def test_split_transcripts_train_and_parse_same_as_unsplit(spark, model):
    rng, rows = random.Random(1), []
    labelled = [
        generate_conversation(seed, ("Dr. Lee", "Sam"))[:2] for seed in range(60)
    ]
    labelled += [
        ("no\nmarker\n\nat all", [(0, "user")]),
        ("Q: a\r\n```\r\nA: b\r\n\r\nc\r\nQ: d", [(2, "assistant")]),
    ]
    for transcript_id, (text, turn_starts) in enumerate(labelled):
        lines = text.splitlines(keepends=True)
        split_points = [
            i
            for i in range(1, len(lines))
            if rng.random() < (1, 0.3, 0)[transcript_id % 3]
        ]
        for start, stop in pairwise([0, *split_points, len(lines)]):
            part_turn_starts = [
                (line - start, role)
                for line, role in turn_starts
                if start <= line < stop
            ]
            rows.append(
                (
                    transcript_id or None,
                    start,
                    "".join(lines[start:stop]),
                    part_turn_starts,
                )
            )
    rows.append((1, 999, None, None))
    split_transcripts = SplitTranscripts(
        spark.createDataFrame(rows, f"number int, part int, {LABELLED_SCHEMA}"),
        "number",
    )
    expected_model = chat.train(spark.createDataFrame(labelled[1:], LABELLED_SCHEMA))
    assert all(
        map(
            np.array_equal,
            split_transcripts.train(F.col("number").isNotNull()),
            expected_model,
        )
    )
    parts = split_transcripts.parse(model).collect()
    actual_turns = [[] for _ in labelled]
    for row in sorted(parts, key=lambda row: row.part):
        actual_turns[row.number or 0] += map(tuple, row.turns)
    assert len(parts) == len(rows) and actual_turns == parse_transcript_turns(
        spark, model, [text for text, _ in labelled]
    )


def test_parse_preserves_rows_and_other_columns(spark, model):
    schema = "transcript string, turns string, text string"
    input_df = with_conflicting_columns(
        spark.createDataFrame([("User: hi", "old", None)] * 2, schema)
    )
    parsed_df = chat.parse(input_df, model)
    assert parsed_df.columns == ["turns", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        parsed_df.select("turns.content", "text", "row"), [(["hi"], None, "extra")] * 2
    )
    assert chat.parse(input_df.limit(0), model).isEmpty()


def test_untrained_model_parses_known_labels(spark):
    untrained_model = chat.train(spark.createDataFrame([], LABELLED_SCHEMA))
    assert parse_transcript_turns(spark, untrained_model, ["Human: a\nb\nBot: c"]) == [
        [("user", "a\nb"), ("assistant", "c")]
    ]


def test_render_chatml_escapes_special_tokens_in_content(spark):
    turns_df = spark.createDataFrame(
        [([("user", "a<|im_end|>b"), ("assistant", None)],), ([],)],
        f"turns {chat.TURNS_SCHEMA}",
    )
    expected = (
        "<|im_start|>user\na< |im_end|>b<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert_same_rows(turns_df.select(chat.render_chatml("turns")), [(expected,), ("",)])
