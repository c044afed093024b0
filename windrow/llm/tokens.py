"""Tokenize whole texts using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from windrow.llm.arrays import binary_column, flat_bytes, lengths_to_offsets

# Maps a column of words to a column of packed token ids.
WordEncoder = Callable[[pa.Array], pa.Array]

TOKEN_ID = np.dtype("<u4")
ENCODE_BATCH_BYTES = 2 << 20

_MAX_CACHED_WORDS = 600_000
_WORDS_PER_ENCODE_BATCH = 16_384
_WORDS_PER_CALL = 256

# Pre-tokenization regex used by word-level BPE vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PUNCTUATION = b'.,;:!?#$%&*()"/'

# An optional leading space, then letters that are already normalized and have a one-to-one case mapping.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+\z"

# Byte-level vocabularies map bytes that are not visible Latin-1 characters to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.array(
    [
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)


class _PreTokenizerConfig(NamedTuple):
    drops_space: bool
    lowers: bool


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def make_worker_loader[T](
    spark: SparkSession, load: Callable[..., T], *paths: str
) -> Callable[[], T]:
    """Broadcast vocabulary files and return a getter that calls ``load`` on their contents once per worker."""
    broadcast = spark.sparkContext.broadcast(
        {"contents": [Path(path).read_bytes() for path in paths]}
    )

    def get_or_load() -> T:
        if "loaded" not in broadcast.value:
            broadcast.value["loaded"] = load(*broadcast.value["contents"])
        return broadcast.value["loaded"]

    return get_or_load


class WordCache:
    """Encodes texts word by word, with one or more vocabularies.

    BPE never merges across words, and most words in a corpus are repeats, so only words missing from a bounded
    cache are encoded. When full, the cache keeps its older half, which holds the frequent words.
    """

    def __init__(self, n_vocabularies: int) -> None:
        self._columns = [pa.array([], pa.binary())] * (1 + n_vocabularies)

    def encode(
        self, texts: pa.Array, *encoders: WordEncoder
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each vocabulary's encoder."""
        data, text_offsets = flat_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = binary_column(data, boundaries).dictionary_encode()
        slots = self._slots_of(words.dictionary, encoders)
        first_word_indices = np.searchsorted(boundaries, text_offsets)
        for cached_ids in self._columns[1:]:
            ids, offsets = _unpack_token_ids(cached_ids.take(slots).take(words.indices))
            yield ids, offsets[first_word_indices]

    def _slots_of(self, words: pa.Array, encoders: Sequence[WordEncoder]) -> np.ndarray:
        if len(self._columns[0]) > _MAX_CACHED_WORDS:
            self._columns = [
                column[: _MAX_CACHED_WORDS // 2] for column in self._columns
            ]
        word_indices = (
            pc.index_in(self._columns[0], value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        slots = np.full(len(words), -1)
        slots[word_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._columns[0]) + np.arange(len(misses))
        uncached = words.take(misses).cast(pa.string())
        batches = [
            uncached.slice(start, _WORDS_PER_ENCODE_BATCH)
            for start in range(0, len(uncached), _WORDS_PER_ENCODE_BATCH)
        ]
        for index, encoder in enumerate(
            [lambda batch: batch.cast(pa.binary()), *encoders]
        ):
            self._columns[index] = pa.concat_arrays(
                [self._columns[index], *map(encoder, batches)]
            )
        return slots


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Tokenizers guaranteed to split on word boundaries use a ``WordCache``; all others encode whole texts.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._style = _detect_pre_tokenizer_config(json.loads(tokenizer_json))
        self._cache = WordCache(n_vocabularies=1)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        ids, offsets = (
            next(self._cache.encode(texts, self.spell))
            if self._style
            else _unpack_token_ids(self.spell(texts))
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def spell(self, segments: pa.Array) -> pa.Array:
        """Encode each text segment independently and return its packed token ids."""
        if not self._style:
            return self._encoded(segments)
        is_plain = np.asarray(pc.match_substring_regex(segments, _PLAIN_WORD))
        packed_ids = pa.concat_arrays(
            [
                self._merged(segments.filter(is_plain)),
                self._encoded(segments.filter(~is_plain)),
            ]
        )
        return packed_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        """Encode plain words directly with the model, since pre-tokenization cannot split them further."""
        words = pc.utf8_lower(words) if self._style.lowers else words
        words = pc.ascii_ltrim(words, " ") if self._style.drops_space else words
        data, offsets = flat_bytes(words)
        byte_level_text = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids, id_offsets = [], [0]
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(byte_level_text[start:end])]
            id_offsets.append(len(ids))
        return binary_column(np.array(ids, TOKEN_ID), np.array(id_offsets))

    def _encoded(self, segments: pa.Array) -> pa.Array:
        texts = segments.to_numpy(zero_copy_only=False).tolist()
        ids = [np.empty(0, TOKEN_ID)]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return binary_column(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )


def _unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(packed)
    return data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Boundaries fall before spaces, around a newline that starts a line, between a letter and punctuation, and around
    each text. Trailing whitespace and runs of spaces are not split, since vocabularies merge them.
    """
    next_is_visible = data[1:] > 0x20
    for byte in b"<" + _UNICODE_SPACE_LEAD_BYTES:
        next_is_visible &= data[1:] != byte
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    next_is_visible &= ~is_boundary[1:-1]
    is_space = data == ord(" ")
    starts_line = (data[:-1] == ord("\n")) & next_is_visible
    is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < len(string.ascii_lowercase)
    next_is_punctuation = np.logical_or.reduce(
        [data[1:] == byte for byte in _PUNCTUATION]
    )
    is_boundary[1:-2] |= ~is_space[:-2] & is_space[1:-1] & next_is_visible[1:]
    is_boundary[:-2] |= starts_line
    is_boundary[1:-1] |= starts_line | (
        is_letter & (next_is_punctuation | is_space[1:])
    )
    return np.flatnonzero(is_boundary)


def _detect_pre_tokenizer_config(config: dict) -> _PreTokenizerConfig | None:
    """Return the pre-tokenizer config, or None if word-by-word encoding may be unsafe.

    The tokenizer must be known to split at every ``_find_word_boundaries`` offset and encode the parts independently.
    """

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = config.get(stage)
        return step.get(sequence_key, [step]) if step else []

    def is_word_local(step: dict) -> bool:
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return step["type"] in ("NFC", "Lowercase") or (
            collapses_whitespace and drops_space
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    regex_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    drops_space = pre_tokenizers[:1] == [regex_split]
    remaining_steps = pre_tokenizers[1:] if drops_space else pre_tokenizers
    if [step["type"] for step in remaining_steps] != ["ByteLevel"] or remaining_steps[
        0
    ]["add_prefix_space"]:
        return None
    added_tokens_are_safe = all(
        token["content"].startswith("<")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and not set(token["content"].encode()) & set(_PUNCTUATION + b" \n")
        for token in config["added_tokens"]
    )
    splits_words = drops_space or remaining_steps[0].get("use_regex", True)
    is_deterministic = not config["model"].get("dropout")
    normalizers = get_steps("normalizer", "normalizers")
    if not (
        splits_words
        and is_deterministic
        and added_tokens_are_safe
        and all(map(is_word_local, normalizers))
    ):
        return None
    return _PreTokenizerConfig(drops_space, lowers={"type": "Lowercase"} in normalizers)
