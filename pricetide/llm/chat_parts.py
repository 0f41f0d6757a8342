"""Train on and parse multi-part transcripts as if they had not been split.

No task needs a transcript's full text. Its layout, including speaker order, is aggregated from the markers of all
parts. Each part is then reduced to a small matrix of best-path scores between every pair of states. Viterbi over these
matrices determines the states at the part boundaries, and each part is decoded between its two boundary states.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pricetide.llm import chat
from pricetide.llm.documents import wrap_rows_with_key, sanitize_text
from pricetide.llm.transcript_lines import (
    layout_of,
    outline,
    extract_line_features,
    tally_markers,
)
from pricetide.operators.skew import Lookup
from pricetide.session import materialized

_PART_KEY = ["key", "part"]
_udf = partial(F.udf, useArrow=False)


class SplitTranscripts:
    """Transcripts stored as rows of a `key` column, a non-null `part` number unique per key, and `transcript` text.

    Parts must be split after a newline, possibly mid-turn, and the first part must begin with the transcript's first
    non-empty line. Null keys form their own group. A null or empty part has no lines.
    """

    def __init__(self, parts: DataFrame, key: str):
        keyed_rows = wrap_rows_with_key(parts, F.struct(key).alias("key"))
        multipart_keys = Lookup.of(
            keyed_rows.groupBy("key").count().filter(F.col("count") > 1).select("key")
        )
        self._whole, self._parts = parts, None
        if multipart_keys.size:
            self._whole = multipart_keys.join(keyed_rows, ["key"], "left_anti").select(
                "row.*"
            )
            part_texts = multipart_keys.join(keyed_rows, ["key"], "left_semi").select(
                "*", "row.part", sanitize_text("row.transcript")
            )
            self._whole = self._whole.union(
                part_texts.filter(F.col("text") == "").select("row.*")
            )
            self._parts = _with_layouts(
                _with_positions(part_texts.filter(F.col("text") != ""))
            )

    def train(self, condition: Column) -> chat.HiddenMarkovModel:
        """Like `chat.train`, on the transcripts matching `condition`. Line numbers in `openings` are part-relative."""
        labelled_df = self._whole.filter(condition).select(
            sanitize_text("transcript"), "openings"
        )
        if self._parts is None:
            return chat.fit_hmm(labelled_df)

        @_udf("int")
        def get_end_state(
            text: str, position: Row, openings: Sequence[Row] | None
        ) -> int | None:
            return (
                int(
                    chat.labelled_states(
                        len(extract_line_features(text, position).texts), openings
                    )[-1]
                )
                if openings
                else None
            )

        internal_cols = F.struct(
            *_PART_KEY, "text", "place", "layout", "row.openings"
        ).alias("_working")
        parts = (
            self._parts.select("row.*", internal_cols)
            .filter(condition)
            .select("_working.*")
        )
        end_states = materialized(
            parts.select(
                *_PART_KEY, get_end_state("text", "place", "openings").alias("last")
            )
        )
        ordered_window = Window.partitionBy("key").orderBy("part")
        continuation_state = (
            F.last("last", True)
            .over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
            .bitwiseOR(1)
        )
        prev_state = F.coalesce(
            F.lag("last", 1, chat.START_STATE).over(ordered_window),
            continuation_state,
            F.lit(-1),
        ).alias("before")
        parts = parts.join(end_states.select(*_PART_KEY, prev_state), _PART_KEY).drop(
            *_PART_KEY
        )
        return chat.fit_hmm(labelled_df.unionByName(parts, allowMissingColumns=True))

    def parse(self, model: chat.HiddenMarkovModel) -> DataFrame:
        """Like `chat.parse`, with one row per part. `turns` holds the complete turns that start in that part."""
        parsed_unsplit = chat.parse(self._whole, model)
        if self._parts is None:
            return parsed_unsplit

        @_udf(f"struct<lead:array<string>,turns:{chat.TURNS_SCHEMA}>")
        def decode_part(
            text: str, position: Row, layout: Row, prev_state: int, end_state: int
        ) -> tuple:
            lines = extract_line_features(text, position, layout)
            return chat.split_turns(
                lines,
                chat.viterbi(
                    model.moves,
                    chat.line_log_likelihoods(lines, model),
                    prev_state,
                    end_state,
                ),
            )

        decoded_col = decode_part("text", "place", "layout", "before", "last").alias(
            "found"
        )
        parts = self._parts.join(_decode_boundary_states(self._parts, model), _PART_KEY)
        decoded_parts = parts.select(
            *_PART_KEY, F.col("row").dropFields("transcript").alias("row"), decoded_col
        )
        merged_parts = _merge_split_turns(
            materialized(decoded_parts).select(*_PART_KEY, "row", "found.*")
        )
        rows = merged_parts.select(
            F.col("row").withField("turns", F.col("turns")).alias("row")
        )
        return parsed_unsplit.unionByName(rows.select("row.*"))


def _with_positions(parts: DataFrame) -> DataFrame:
    outline_col = _udf(outline, "struct<fences:bigint,ends_blank:boolean>")(
        "text"
    ).alias("outline")
    outlines = materialized(parts.select(*_PART_KEY, outline_col)).select(
        *_PART_KEY, "outline.*"
    )
    transcript_window = Window.partitionBy("key")
    ordered_window = transcript_window.orderBy("part")
    cumulative_fences = F.sum("fences").over(ordered_window)
    position = F.struct(
        F.lag("part").over(ordered_window).isNull().alias("is_first"),
        F.lead("part").over(ordered_window).isNull().alias("is_last"),
        F.lag("ends_blank", 1, True).over(ordered_window).alias("after_blank"),
        (cumulative_fences - F.col("fences")).alias("fences_before"),
        (F.sum("fences").over(transcript_window) - cumulative_fences).alias(
            "fences_after"
        ),
    )
    return Lookup.of(outlines.select(*_PART_KEY, position.alias("place"))).join(
        parts, _PART_KEY, "inner"
    )


def _with_layouts(parts: DataFrame) -> DataFrame:
    count_cols = ("uses", "at_start", "after_blank")
    tally_udf = _udf(
        tally_markers,
        f"array<struct<style:int,label:string,{','.join(f'{n}:bigint' for n in count_cols)}>>",
    )
    layout_udf = _udf(
        layout_of, "struct<style:int,speakers:array<string>,spaced:boolean>"
    )
    sorted_tallies = F.transform(
        F.sort_array("tallies"), lambda tally: tally.dropFields("first")
    )
    marker_tally = F.when(
        F.col("style").isNotNull(), F.struct("first", "style", "label", *count_cols)
    )
    layouts = (
        parts.select(*_PART_KEY, F.posexplode_outer(tally_udf("text", "place")))
        .select(*_PART_KEY, "pos", "col.*")
        .groupBy("key", "style", "label")
        .agg(
            F.min(F.struct("part", "pos")).alias("first"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .groupBy("key")
        .agg(F.collect_list(marker_tally).alias("tallies"))
        .select("key", layout_udf(sorted_tallies).alias("layout"))
    )
    return Lookup.of(layouts).join(parts, ["key"], "inner")


def _decode_boundary_states(
    parts: DataFrame, model: chat.HiddenMarkovModel
) -> DataFrame:
    """Return each part's preceding state (`before`) and end state (`last`) on the full transcript's Viterbi path."""

    @_udf("array<array<double>>")
    def score_best_paths(text: str, position: Row, layout: Row) -> list:
        first_emission, *remaining_emissions = chat.line_log_likelihoods(
            extract_line_features(text, position, layout), model
        )
        scores = model.moves + first_emission
        for emission in remaining_emissions:
            scores = (scores[:, :, None] + model.moves[:-1]).max(axis=1) + emission
        return scores.tolist()

    @_udf("array<struct<part:bigint,before:int,last:int>>")
    def decode_boundaries(part_scores: list[Row]) -> list[tuple]:
        part_numbers, matrices = zip(*sorted(part_scores))
        scores = np.array(matrices[0][chat.START_STATE])
        backpointers = []
        for matrix in matrices[1:]:
            path_scores = scores[:, None] + np.array(matrix[:-1])
            scores = path_scores.max(axis=0)
            backpointers.append(path_scores.argmax(axis=0).tolist())
        end_states = [int(scores.argmax())]
        for prev_states in reversed(backpointers):
            end_states.append(prev_states[end_states[-1]])
        end_states.reverse()
        return [*zip(part_numbers, [chat.START_STATE, *end_states], end_states)]

    scored_parts = materialized(
        parts.select(
            *_PART_KEY, score_best_paths("text", "place", "layout").alias("paths")
        )
    )
    scores_by_key = scored_parts.groupBy("key").agg(
        F.collect_list(F.struct("part", "paths")).alias("scored")
    )
    return materialized(
        scores_by_key.select("key", F.inline(decode_boundaries("scored")))
    )


def _merge_split_turns(decoded_parts: DataFrame) -> DataFrame:
    """Append each part's `lead` (the lines before its first turn) to the turn it continues from an earlier part."""
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    owners = decoded_parts.select(
        *_PART_KEY, F.when(F.size("turns") > 0, F.col("part")).alias("owner")
    )
    continuations = (
        decoded_parts.filter(F.size("lead") > 0)
        .join(
            owners.withColumn("owner", F.max("owner").over(preceding_window)), _PART_KEY
        )
        .groupBy("key", "owner")
        .agg(F.flatten(F.sort_array(F.collect_list(F.struct("part", "lead")))["lead"]))
        .toDF(*_PART_KEY, "rest")
    )

    def append_continuation(turn: Column, turn_idx: Column) -> Column:
        content = F.concat_ws(
            "\n",
            turn["content"],
            F.when(turn_idx == F.size("turns") - 1, F.col("rest")),
        )
        return turn.withField("content", F.btrim(content, F.lit("\n")))

    return decoded_parts.join(continuations, _PART_KEY, "left").withColumn(
        "turns", F.transform("turns", append_continuation)
    )
