"""Tokenization with word-level caching that produces exactly the same ids as the underlying tokenizer library."""

import hashlib
import json
import os
import re
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from pricetide.llm.batches import sizes_to_offsets, get_string_buffers

ENCODE_BYTES = 2 << 20
_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 40
# Latin-1 and Cyrillic letters, which are normalized per character and never split by the pre-tokenizer.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")
_PUNCTUATION = '.,!?;:#$%&*")-'
_IS_LETTER, _IS_PUNCTUATION, _IS_VISIBLE = (
    np.isin(np.arange(256), [*map(ord, characters)])
    for characters in (
        string.ascii_letters,
        _PUNCTUATION,
        string.ascii_letters + string.digits + string.punctuation,
    )
)

# Pre-tokenizer regex of word-level BPE vocabularies. Like the byte-level regex, it never matches across a boundary
# from `_word_boundary_mask`.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizer for use in Spark tasks. Does not add special tokens, truncate or pad.

    The file is only needed on the driver; the fixed-size vocabulary is broadcast. If the tokenizer is known never to
    merge across word boundaries, texts are split into words and each worker keeps a bounded cache of their token ids.
    Otherwise, texts are encoded whole.
    """

    def __init__(self, spark: SparkSession, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        tokenizer = tokenizers.Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.version = hashlib.sha256(
            f"{tokenizers.__version__}\n{config_json}".encode()
        ).hexdigest()
        self.normalizes = tokenizer.normalizer is not None
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = _splits_at_word_boundaries(json.loads(config_json))
        self._spelling = _spelling(tokenizer) if self._by_word else {}
        self._in_worker = spark.sparkContext.broadcast((tokenizer, {}))

    def normalized(self, text: str) -> str:
        """Return a normalized key that two texts share only if they encode to the same ids.

        Text containing added tokens is left as is, because those are matched before normalization.
        """
        tokenizer, _ = self._in_worker.value
        if any(token in text for token in self._added):
            return f"raw:{text}"
        return f"normal:{tokenizer.normalizer.normalize_str(text)}"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, offsets = get_string_buffers(texts)
        is_boundary = (
            _word_boundary_mask(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        packed = self._packed_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_offsets = get_string_buffers(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        tokenizer, cache = self._in_worker.value
        model = tokenizer.model
        packed = [*map(cache.get, words)]
        for index in [index for index, ids in enumerate(packed) if ids is None]:
            word = words[index]
            if self._by_word and _PLAIN_WORD.fullmatch(word):
                ids = [
                    token.id for token in model.tokenize(word.translate(self._spelling))
                ]
            else:
                ids = tokenizer.encode(word, add_special_tokens=False).ids
            packed[index] = array("I", ids).tobytes()
            if len(word) <= _MAX_CACHED_WORD_LENGTH and len(cache) < _MAX_CACHED_WORDS:
                cache[word] = packed[index]
        return packed


class SentencePieceEncoder:
    """SentencePiece tokenizer for use in Spark tasks. Encodes whole texts without adding BOS or EOS tokens."""

    normalizes = False

    def __init__(self, spark: SparkSession, path: str):
        model_proto = Path(path).read_bytes()
        self.version = hashlib.sha256(
            f"{sentencepiece.__version__}\n".encode() + model_proto
        ).hexdigest()
        self._in_worker = spark.sparkContext.broadcast(
            sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        ids = [
            np.array(self._in_worker.value.encode(text.as_py()), np.uint32)
            for text in texts
        ]
        return np.concatenate(ids), sizes_to_offsets([*map(len, ids)])


def load_encoder(spark: SparkSession, path: str) -> Encoder | SentencePieceEncoder:
    """Load an encoder from a SentencePiece `.model` file or, for any other extension, a `tokenizers` JSON file."""
    return (
        SentencePieceEncoder(spark, path)
        if path.endswith(".model")
        else Encoder(spark, path)
    )


def _spelling(tokenizer: tokenizers.Tokenizer) -> dict[int, str]:
    """Build a translation table from plain-word characters to their normalized, pre-tokenized form.

    This bypasses the normalizer and pre-tokenizer, which cost several times as much as the model itself.
    """

    def preprocess(word: str) -> str:
        word = (
            tokenizer.normalizer.normalize_str(word)
            if tokenizer.normalizer is not None
            else word
        )
        return tokenizer.pre_tokenizer.pre_tokenize_str(word)[0][0]

    letters = [chr(code) for code in range(0x500) if _PLAIN_WORD.fullmatch(chr(code))]
    return str.maketrans(
        {" ": preprocess(" a")[:-1] or None}
        | {letter: preprocess(letter) for letter in letters}
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries: before a space or around a single line feed that follows a visible character,
    and before common punctuation that follows a letter."""
    mask = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[2:-1] <= ord("?")) + 2
    lead_byte, prev_byte, current_byte = (
        data.take(candidates - lag) for lag in (2, 1, 0)
    )
    # All two-byte UTF-8 characters with lead byte C3 are letters, except for the symbols × and ÷.
    after_letter = _IS_LETTER[prev_byte] | (
        (lead_byte == 0xC3) & (prev_byte | 0x20 != 0xB7)
    )
    after_visible = (
        after_letter
        | _IS_VISIBLE[prev_byte]
        | ((lead_byte > 0xC3) & (lead_byte <= 0xDF))
    )
    newlines = candidates[after_visible & (current_byte == ord("\n"))]
    mask[candidates] = (after_visible & (current_byte == ord(" "))) | (
        after_letter & _IS_PUNCTUATION[current_byte]
    )
    mask[newlines] = mask[
        newlines[_IS_LETTER[data[newlines + 1]] | (data[newlines + 1] == 0xC3)] + 1
    ] = True
    return mask


def _splits_at_word_boundaries(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            is_supported_split = True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            is_supported_split = pattern == _WORD_SPLIT
        case _:
            is_supported_split = False
    return (
        is_supported_split
        and not config["model"].get("dropout")
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            {*token["content"]} & {*f" \n{_PUNCTUATION}"}
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )
