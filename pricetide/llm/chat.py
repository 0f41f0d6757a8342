"""Parse plain-text transcripts into role-labelled chat turns and render them in a canonical template.

A hidden Markov model (HMM) has two states per role: a line either starts a turn of that role or continues one. The
observations are each line's speaker marker and shape features. Viterbi decoding combines these with the transition
probabilities, so it can assign roles to unknown speaker labels and ignore a "Note:" or quoted dialogue inside a turn.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.batches import map_batches, sizes_to_offsets, chunk_batches
from pricetide.llm.documents import sanitize_text
from pricetide.llm.transcript_lines import (
    FEATURES,
    ROLES,
    UNMARKED_START,
    TranscriptLayout,
    TranscriptLines,
    PartPosition,
    extract_line_features,
)

TURNS_SCHEMA = "array<struct<role:string,content:string>>"
# The delimiters of the ChatML template.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# State 2r starts a turn of role r, and state 2r + 1 continues it.
_N_STATES = 2 * len(ROLES)
# The initial state, before a transcript's first line.
START_STATE = _N_STATES
_FEATURE_OFFSETS = sizes_to_offsets([*FEATURES.values()])
_PRIOR_WEIGHT = 0.003


class HiddenMarkovModel(NamedTuple):
    """HMM log-probabilities. `moves` is the transition matrix, with a row per state and a final row for the start
    state; `emissions` has a row per value of each feature. Both have a column per state.
    """

    moves: np.ndarray
    emissions: np.ndarray


def train(labelled_df: DataFrame) -> HiddenMarkovModel:
    """Train an HMM on rows of `transcript` and `openings`, an array of each turn's first `line` (0-based) and `role`.

    Each task emits only a fixed-size count matrix. Lines of a turn with a null or unknown role are skipped. With
    empty input, the model relies only on the known role labels.
    """
    return fit_hmm(labelled_df.select(sanitize_text("transcript"), "openings"))


def fit_hmm(labelled_df: DataFrame) -> HiddenMarkovModel:
    """Like `train`, but on non-null `text`. Transcript parts also need `place`, `layout` and the `before` state."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = np.zeros((_N_STATES + 1 + _FEATURE_OFFSETS[-1], _N_STATES), np.int64)
        for row in (
            row for chunk in chunk_batches(batches) for row in chunk.to_pylist()
        ):
            if row.get("place"):
                lines = extract_line_features(
                    row["text"],
                    PartPosition(**row["place"]),
                    TranscriptLayout(**row["layout"]),
                )
                prev_state = row["before"]
            else:
                lines = extract_line_features(row["text"])
                prev_state = START_STATE
            states = labelled_states(
                len(lines.texts), row["openings"] or (), prev_state
            )
            count_indices = np.column_stack(
                [
                    np.append(prev_state, states[:-1]),
                    _N_STATES + 1 + _emission_indices(lines),
                ]
            )
            line_idx, col_idx = np.nonzero(
                (count_indices >= 0) & (states >= 0)[:, None]
            )
            np.add.at(counts, (count_indices[line_idx, col_idx], states[line_idx]), 1)
        yield np.arange(counts.size), counts.ravel()

    partial_counts = map_batches(labelled_df, "cell bigint, n bigint", count_partition)
    counts = np.zeros_like(_prior_counts())
    for cell, total in partial_counts.groupBy("cell").sum("n").collect():
        counts.flat[cell] = total
    return _estimate_model(counts)


def parse(transcripts: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Replace the `transcript` column with `turns`, an array of `role` and `content` with speaker markers removed.

    Returns one row per input row, including duplicates. Other columns are preserved, except that an existing `turns`
    is overwritten. Null or blank transcripts have no turns. Transcripts are never truncated and no line is dropped:
    text before the first marker also becomes a turn. Ties are broken in favour of the earlier role in `ROLES`.
    """

    @F.arrow_udf(TURNS_SCHEMA)
    def parse_turns(texts: pa.Array) -> pa.Array:
        turn_type = pa.struct({"role": pa.string(), "content": pa.string()})
        return pa.array(
            [_decode_turns(text.as_py(), model) for text in texts], pa.list_(turn_type)
        )

    return transcripts.withColumn(
        "turns", parse_turns(sanitize_text("transcript"))
    ).drop("transcript")


def render_chatml(turns: Column | str) -> Column:
    """Render turns as ChatML. Delimiters inside the content are escaped with a space to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = F.regexp_replace(
            F.coalesce(turn["content"], F.lit("")), r"<(?=\|im_(start|end)\|>)", "< "
        )
        return F.concat(
            F.lit(TURN_START),
            turn["role"],
            F.lit("\n"),
            content,
            F.lit(f"{TURN_END}\n"),
        )

    return F.array_join(F.transform(turns, render_turn), "")


def viterbi(
    transitions: np.ndarray,
    log_likelihoods: np.ndarray,
    prev_state: int = START_STATE,
    end_state: int | None = None,
) -> np.ndarray:
    """Return the most likely state sequence, given the log-likelihood of each line (rows) in each state (columns).

    The path starts with a transition from `prev_state` and ends in `end_state`, if given.
    """
    scores = transitions[prev_state] + log_likelihoods[0]
    state_transitions = transitions[:-1]
    backpointers = np.zeros(log_likelihoods.shape, np.int8)
    for line_idx in range(1, len(log_likelihoods)):
        path_scores = scores[:, None] + state_transitions
        backpointers[line_idx], scores = (
            path_scores.argmax(axis=0),
            path_scores.max(axis=0) + log_likelihoods[line_idx],
        )
    states = np.full(
        len(log_likelihoods), scores.argmax() if end_state is None else end_state
    )
    for line_idx in range(len(states) - 1, 0, -1):
        states[line_idx - 1] = backpointers[line_idx, states[line_idx]]
    return states


def line_log_likelihoods(
    lines: TranscriptLines, model: HiddenMarkovModel
) -> np.ndarray:
    """Return the log-likelihood of each line (rows) in each state (columns)."""
    return model.emissions[_emission_indices(lines)].sum(axis=1)


def split_turns(
    lines: TranscriptLines, states: np.ndarray
) -> tuple[list[str], list[tuple[str, str]]]:
    """Return the lines before the first turn, and each turn's role and content with surrounding newlines intact."""
    bounds = [*np.flatnonzero(states % 2 == 0), len(states)]
    return lines.texts[: bounds[0]], [
        (
            ROLES[states[start] // 2],
            "\n".join(lines.texts[start:stop])[lines.marker_lengths[start] :],
        )
        for start, stop in pairwise(bounds)
    ]


def labelled_states(
    n_lines: int, openings: Sequence[dict], prev_state: int = START_STATE
) -> np.ndarray:
    """Return each line's state, or -1 if unknown. Lines before the first opening continue the turn of `prev_state`."""
    states = np.full(n_lines, -1)
    role_by_line = {
        opening["line"]: opening["role"]
        for opening in openings
        if opening and opening["line"] in range(n_lines)
    }
    if prev_state in range(_N_STATES):
        states[: min(role_by_line, default=n_lines)] = prev_state | 1
    for start, stop in pairwise([*sorted(role_by_line), n_lines]):
        if role_by_line[start] in ROLES:
            states[start:stop] = 2 * ROLES.index(role_by_line[start]) + 1
            states[start] -= 1
    return states


def _decode_turns(transcript: str, model: HiddenMarkovModel) -> list[tuple[str, str]]:
    if not transcript.strip():
        return []
    lines = extract_line_features(transcript.lstrip("\r\n"))
    _, turns = split_turns(
        lines, viterbi(model.moves, line_log_likelihoods(lines, model))
    )
    return [(role, content.strip("\n")) for role, content in turns]


def _emission_indices(lines: TranscriptLines) -> np.ndarray:
    """Return each line's row indices into `HiddenMarkovModel.emissions`."""
    return lines.features + _FEATURE_OFFSETS[:-1]


def _estimate_model(counts: np.ndarray) -> HiddenMarkovModel:
    """Smooth every state with the same relative prior weight, so unseen lines are not biased towards rare states."""

    def smoothed_log_probs(
        observed: np.ndarray, prior: np.ndarray, axis: int = 0
    ) -> np.ndarray:
        weight = _PRIOR_WEIGHT * np.maximum(observed.sum(axis, keepdims=True), 1)
        smoothed = observed + weight * prior / prior.sum(axis, keepdims=True)
        with np.errstate(divide="ignore"):
            return np.log(smoothed / smoothed.sum(axis, keepdims=True))

    offsets = _N_STATES + 1 + _FEATURE_OFFSETS[:-1]
    transitions, *features = zip(
        np.split(counts, offsets), np.split(_prior_counts(), offsets)
    )
    return HiddenMarkovModel(
        smoothed_log_probs(*transitions, axis=1),
        np.concatenate([smoothed_log_probs(*feature) for feature in features]),
    )


def _prior_counts() -> np.ndarray:
    """Return the prior pseudo-counts: a known role label starts a turn of that role, an unmarked line continues a
    turn, and an unmarked first line starts a system or user turn."""
    counts = np.ones((_N_STATES + 1 + _FEATURE_OFFSETS[-1], _N_STATES))
    transitions = counts[: _N_STATES + 1]
    markers = counts[_N_STATES + 1 :][: FEATURES["marker"]]
    transitions[:, 1::2] = 0
    for role in range(len(ROLES)):
        transitions[2 * role : 2 * role + 2, 2 * role + 1] = 1
        markers[1 + 3 * role, 2 * role] = markers[0, 2 * role + 1] = 500
    markers[UNMARKED_START, [2 * ROLES.index(role) for role in ("system", "user")]] = (
        100
    )
    return counts
