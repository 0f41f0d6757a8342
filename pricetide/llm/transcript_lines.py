"""Extract per-line transcript features: an optional speaker marker and a few categorical features."""

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

ROLES = ("system", "user", "assistant")
# Common labels for each role in English, German, French and Spanish.
ROLE_LABELS = (
    "system sys instructions context setup anweisung système sistema",
    "user human q question customer me prompt client nutzer benutzer frage kunde utilisateur usuario pregunta",
    "assistant ai a answer bot agent model response support assistent antwort réponse asistente respuesta",
)
# Marker encoding: 0 for no marker, then 7 label classes x 3 match levels, then this value for an unmarked first line.
UNMARKED_START = 1 + 7 * 3
# Line features and their cardinalities.
FEATURES = {"marker": UNMARKED_START + 1, "after_blank": 3, "length": 6, "ending": 4}

# In transcripts with fewer markers than this, a speaker may plausibly have only one turn.
_SHORT_TRANSCRIPT = 6
_ROLE_BY_LABEL = {
    label: role for role, labels in enumerate(ROLE_LABELS) for label in labels.split()
}
_SPEAKER_NAME = r"([^\W\d_][\w.'-]{0,23}(?: \w[\w.'-]{0,23})?)"
_MARKER_STYLES = (
    rf"#{{1,4}} {_SPEAKER_NAME}(?::|$)",
    rf"\*\*{_SPEAKER_NAME}(?::\*\*|\*\*:)",
    rf"\[{_SPEAKER_NAME}\]:?",
    rf"<\|?{_SPEAKER_NAME}\|?>",
    rf"{_SPEAKER_NAME} ?:",
)
_MARKER = re.compile(
    rf"(\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:{'|'.join(_MARKER_STYLES)})(?: |$)"
)


class TranscriptLines(NamedTuple):
    """The text, leading marker length (0 if none) and `FEATURES` row of each line in a transcript."""

    texts: list[str]
    marker_lengths: list[int]
    features: np.ndarray


class PartPosition(NamedTuple):
    """Position of a part (a run of complete lines) in its transcript. The defaults describe a whole transcript."""

    is_first: bool = True
    is_last: bool = True
    after_blank: bool = True
    fences_before: int = 0
    fences_after: int = 0


class TranscriptLayout(NamedTuple):
    """The dominant marker `style`, named `speakers` in order of appearance, and whether blank lines separate turns."""

    style: int | None
    speakers: Sequence[str]
    spaced: bool


class _LineScan(NamedTuple):
    texts: list[str]
    markers: list[re.Match | None]
    fenced: np.ndarray
    after_blank: list[bool]


def extract_line_features(
    transcript: str,
    place: PartPosition = PartPosition(),
    layout: TranscriptLayout | None = None,
) -> TranscriptLines:
    """Split a transcript on line feeds and extract each line's features. For a part, pass `place` and `layout`.

    A marker is encoded by its label class and how well it matches the layout. The label is a known role label, one of
    the first two other recurring names, a later recurring name, or a name used once. The match is strongest for
    markers in the dominant style and weakest for markers inside a code fence.
    """
    lines, markers, fenced, after_blank = scan = _scan(transcript, place)
    dominant_style, speaker_names, blank_separated = layout or layout_of(
        _count_markers(scan, place)
    )
    speaker_indices = {name: index for index, name in enumerate(speaker_names)}

    def featurize_line(
        line_index: int, text: str, marker: re.Match | None
    ) -> tuple[int, ...]:
        marker_code = UNMARKED_START if place.is_first and not line_index else 0
        if marker:
            label = _marker_label(marker)
            label_class = _ROLE_BY_LABEL.get(
                label,
                3 + min(speaker_indices[label], 2) if label in speaker_indices else 6,
            )
            marker_code = (
                1
                + 3 * label_class
                + (2 if fenced[line_index] else _marker_style(marker) != dominant_style)
            )
        length_bucket = min(len(text.strip()).bit_length() // 2, 5)
        ending = "?.:".find(text.rstrip()[-1:] or " ") + 1
        return (
            marker_code,
            1 + after_blank[line_index] if blank_separated else 0,
            length_bucket,
            ending,
        )

    rows = [*map(featurize_line, range(len(lines)), lines, markers)]
    return TranscriptLines(
        lines,
        [marker.end() if marker else 0 for marker in markers],
        np.array(rows, np.int64),
    )


def outline(part: str) -> tuple[int, bool]:
    """Return the context other parts need: this part's code fence count and whether its last line is blank."""
    lines = part.removesuffix("\n").split("\n")
    return sum(map(_toggles_code_fence, lines)), not lines[-1].strip()


def tally_markers(part: str, place: PartPosition) -> list[tuple]:
    """Count markers outside code fences by style and label, in order of appearance. Each tuple holds the style, the
    label, the total count, the count on the transcript's first line, and the count after a blank line.
    """
    return _count_markers(_scan(part, place), place)


def layout_of(tallies: Sequence[tuple]) -> TranscriptLayout:
    """Infer the layout from the `tally_markers` counts of a whole transcript."""
    style_scores = Counter()
    for style, label, count, first_line_count, _ in tallies:
        style_scores[style] += (
            count * (1 + (label in _ROLE_BY_LABEL)) + 2 * first_line_count
        )
    dominant_style = max(style_scores, key=style_scores.get, default=None)
    label_counts = Counter(
        {
            label: count
            for style, label, count, _, _ in tallies
            if style == dominant_style
        }
    )
    name_counts = Counter(
        {
            label: count
            for label, count in label_counts.items()
            if label not in _ROLE_BY_LABEL
        }
    )
    total = label_counts.total()
    speaker_names = [
        name
        for name, count in name_counts.items()
        if count > 1 or total < _SHORT_TRANSCRIPT
    ]
    after_blank_count = sum(
        after_blank for style, *_, after_blank in tallies if style == dominant_style
    )
    return TranscriptLayout(
        dominant_style,
        speaker_names if 2 * name_counts.total() > total else [],
        2 * after_blank_count > total + 1,
    )


def _scan(text: str, place: PartPosition) -> _LineScan:
    text = text.replace("\r\n", "\n")
    lines = (text if place.is_last else text.removesuffix("\n")).split("\n")
    fence_counts = np.cumsum([place.fences_before, *map(_toggles_code_fence, lines)])
    # An unclosed fence does not start a code block.
    fenced = (fence_counts % 2 == 1) & (
        fence_counts < fence_counts[-1] + place.fences_after
    )
    after_blank = [place.after_blank, *(not text.strip() for text in lines)]
    return _LineScan(lines, [*map(_MARKER.match, lines)], fenced, after_blank)


def _count_markers(scan: _LineScan, place: PartPosition) -> list[tuple]:
    marker_counts = {}
    for line_index, marker in enumerate(scan.markers):
        if marker and not scan.fenced[line_index]:
            counts = marker_counts.setdefault(
                (_marker_style(marker), _marker_label(marker)),
                [0, int(place.is_first and not line_index), 0],
            )
            counts[0] += 1
            counts[2] += scan.after_blank[line_index]
    return [(*key, *counts) for key, counts in marker_counts.items()]


def _toggles_code_fence(text: str) -> int:
    return text.count("```") % 2


def _marker_label(marker: re.Match) -> str:
    return marker[marker.lastindex].lower()


def _marker_style(marker: re.Match) -> int:
    return 2 * marker.lastindex + (marker[1] is not None)
