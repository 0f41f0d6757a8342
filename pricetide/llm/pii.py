"""Detect and redact PII: email addresses, IP addresses, payment card numbers and phone numbers.

Strict pattern matches are always redacted. Looser patterns generate many more candidate spans, which overlap and are
mostly false positives. Boosted trees score the candidates on format and context features. A candidate is accepted if
its calibrated probability meets the threshold for its kind and no higher-probability span overlaps it.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm import boosting
from pricetide.llm.batches import (
    map_batches,
    map_texts,
    chunk_batches,
    get_string_buffers,
)
from pricetide.llm.documents import top_k_prefilter, doc_id, sanitize_text
from pricetide.llm.pii_candidates import (
    KINDS,
    N_FEATURES,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    certain_spans,
    features,
)

SPANS_SCHEMA = (
    "array<struct<kind:string,start:int,end:int,certain:boolean,probability:double>>"
)
_SCORING_BATCH_SIZE = 4096


class PiiDetector(NamedTuple):
    """A trained PII classifier, a few kilobytes in size. `thresholds` holds one probability per entry in `KINDS`."""

    trees: boosting.TreeEnsemble
    calibration: boosting.Calibration
    thresholds: Sequence[float]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each feature row."""
        return self.calibration.probabilities(self.trees.scores(feature_matrix))


def train_detector(
    labelled_df: DataFrame, max_candidates: int = 60_000, precision: float = 0.98
) -> PiiDetector:
    """Train a detector on rows of `text` and all their ground-truth `spans` (structs of `kind`, `start` and `end`).

    Executors extract labelled candidates, and a hash-based sample of at most `max_candidates` is collected.
    Candidates from 75% of the texts fit the trees. The rest are held out to calibrate the scores and tune each kind's
    threshold to the target `precision`. A kind that misses the target, or has no examples, adds no predicted spans.
    """

    def label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in chunk_batches(batches):
            rows = []
            for text, spans, text_hash in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                true_spans = {
                    (span["start"], span["kind"], span["end"])
                    for span in spans or ()
                    if span
                }
                for span in find_candidate_spans(text):
                    rows.append(
                        (
                            features(text, span),
                            (span.start, KINDS[span.kind], span.end) in true_spans,
                            text_hash,
                        )
                    )
            if rows:
                yield [*zip(*rows)]

    texts = labelled_df.select(
        sanitize_text(), "spans", F.xxhash64("text").alias("draw")
    )
    texts = texts.filter(top_k_prefilter("draw", max_candidates, labelled_df.count()))
    examples = map_batches(
        texts, "features binary, label boolean, draw bigint", label_candidates
    )
    sample = (
        examples.orderBy("draw", "features", "label").limit(max_candidates).toArrow()
    )
    feature_matrix = get_string_buffers(sample["features"].combine_chunks())[0].reshape(
        -1, N_FEATURES
    )
    labels, is_holdout = sample["label"].to_numpy(), sample["draw"].to_numpy() % 4 == 0
    trees = boosting.fit_trees(feature_matrix[~is_holdout], labels[~is_holdout])
    scores, kinds, labels = (
        trees.scores(feature_matrix[is_holdout]),
        feature_matrix[is_holdout, 0],
        labels[is_holdout],
    )
    calibration = boosting.calibrate(scores, labels)
    probabilities = calibration.probabilities(scores)
    kind_masks = (kinds == kind for kind in range(len(KINDS)))
    return PiiDetector(
        trees,
        calibration,
        [
            boosting.find_precision_threshold(
                probabilities[mask], labels[mask], precision
            )
            for mask in kind_masks
        ],
    )


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each document's `doc_id`, sorted `spans` and `redacted` text, with placeholders such as [EMAIL].

    Span offsets are in code points and end-exclusive. Strict matches are flagged `certain` and may overlap, in which
    case they share a placeholder. Ties between overlapping candidates go to the longer span, then the earlier one.

    Returns one row per input row, including null and duplicate ids. Null text is treated as empty, long texts are
    never truncated, and other columns are ignored. Requires no shuffle.
    """

    def redact_batch(batch: pa.RecordBatch) -> Sequence:
        prefilter_mask = pc.match_substring_regex(batch["text"], PREFILTER_PATTERN)
        texts = batch["text"].filter(prefilter_mask).to_pylist()
        spans = [
            *map(
                _resolve_overlaps,
                map(certain_spans, texts),
                _predict_spans(texts, detector),
                map(len, texts),
            )
        ]
        redacted = pa.array([*map(_mask_spans, texts, spans)], batch["text"].type)
        spans_iter = iter(spans)
        return (
            [
                next(spans_iter) if matched else []
                for matched in prefilter_mask.to_pylist()
            ],
            pc.replace_with_mask(batch["text"], prefilter_mask, redacted),
        )

    return map_texts(
        docs.select(doc_id(), sanitize_text()),
        f"spans {SPANS_SCHEMA}, redacted string",
        redact_batch,
    )


def _predict_spans(
    texts: Sequence[str], detector: PiiDetector
) -> list[dict[Span, float]]:
    """Return, for each text, the candidates that meet their threshold, mapped to their probabilities."""
    accepted = [{} for _ in texts]
    candidates = (
        (row, span)
        for row, text in enumerate(texts)
        for span in find_candidate_spans(text)
    )
    for batch in batched(candidates, _SCORING_BATCH_SIZE):
        flat_features = np.frombuffer(
            b"".join(features(texts[row], span) for row, span in batch), np.uint8
        )
        for (row, span), probability in zip(
            batch,
            detector.probabilities(flat_features.reshape(-1, N_FEATURES)).tolist(),
        ):
            if probability >= detector.thresholds[span.kind]:
                accepted[row][span] = probability
    return accepted


def _resolve_overlaps(
    certain: Sequence[Span], proposals: dict[Span, float], length: int
) -> list[tuple]:
    """Keep all `certain` spans, then greedily add non-overlapping `proposals` that cover new text, most probable first.

    A proposal may fully contain a certain span, e.g. when an email address starts with a non-ASCII letter.
    """
    selected = dict.fromkeys(certain, (True, 1.0))
    if proposals:
        certain_mask, interior_mask, accepted_mask = np.zeros((3, length + 1), bool)
        for start, _, end in certain:
            certain_mask[start:end] = interior_mask[start + 1 : end] = True
        for span in sorted(
            proposals, key=lambda span: (-proposals[span], span.start - span.end, span)
        ):
            start, _, end = span
            if not (
                certain_mask[start:end].all()
                or interior_mask[start]
                or interior_mask[end]
                or accepted_mask[start:end].any()
            ):
                selected[span], accepted_mask[start:end] = (
                    False,
                    proposals[span],
                ), True
    return [
        (KINDS[span.kind], span.start, span.end, *selected[span])
        for span in sorted(selected)
    ]


def _mask_spans(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
