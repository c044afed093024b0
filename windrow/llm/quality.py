"""Quality filters based on word counts, repetition, and metrics from public tokenizers.

Tokenizer fertility exposes low-quality text. All-caps text, tables and noise have too few or too many characters per
token, broken encodings trigger byte fallback, and repetitive text has low token entropy. Typical values vary by
language, so each document is checked against tolerance bands around the median for its language and script.

Words are delimited by ASCII whitespace. Each input row is evaluated on its own text and produces one output row,
regardless of its id. Null or empty text has no words, so it fails and its tokenizer metrics are null. If ``lang`` is
null or rare, the script's bands are used instead; if the script is also rare, only the fixed thresholds apply.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)
from sentencepiece import SentencePieceProcessor

from windrow.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    slice_batches_by_size,
    run_start_mask,
)
from windrow.llm.corpus import (
    deduplicate_by_id,
    join_by_key,
    text_or_empty,
    exclude_ids,
)
from windrow.llm.shingles import shingle_hashes
from windrow.llm.tokens import (
    ENCODE_BATCH_BYTES,
    TOKEN_ID,
    Encoder,
    WordCache,
    make_worker_loader,
)
from windrow.sources.workspace import checkpointed

# Unicode scripts with their own tolerance bands. Each text is assigned its most frequent script.
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Armenian",
    "Georgian",
    "Hebrew",
    "Arabic",
    "Ethiopic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Telugu",
    "Thai",
    "Khmer",
    "Myanmar",
    "Hangul",
    "Hiragana",
    "Katakana",
    "Han",
)

_SCRIPT_CODE_POINTS = 0x34000
_ENTROPY_WINDOW = 64
_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class ToleranceBand:
    """Minimum tolerance ``below`` and ``above`` a metric's median. None leaves that side unbounded."""

    measure: str
    below: float | None
    above: float | None


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A text needs ``min_words`` words, with at most ``max_repeat_percent`` in repeated trigrams.

    A band widens to ``spreads`` times the distance from the median to the nearer quartile, if that is larger. Metrics
    are noisy for short texts, so the band is also scaled by sqrt(1 + ``noise_tokens`` / tokens).
    A language or script needs ``min_documents`` documents to get its own bands. ``min_entropy`` applies to all texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_entropy: float = 3.0
    bands: tuple[ToleranceBand, ...] = (
        ToleranceBand("chars_per_token", 0.4, 0.4),
        ToleranceBand("chars_per_byte_token", 0.3, 0.4),
        ToleranceBand("byte_fallback_share", None, 0.05),
        ToleranceBand("token_entropy", 0.25, None),
    )
    spreads: float = 6.0
    noise_tokens: int = 300
    min_documents: int = 20


def evaluate_quality(
    docs: DataFrame,
    sentencepiece_file: str,
    byte_vocab_file: str,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns plus ``base_failed``, the ``out_of_band`` metrics, and ``kept``."""
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics = checkpointed(
        compute_text_metrics(docs, sentencepiece_file, byte_vocab_file).withColumns(
            {
                "base_failed": (col("n_words") < max(1, rules.min_words))
                | too_repetitive,
                "language": concat("script", lit("/"), "lang"),
            }
        )
    )
    with_baselines = metrics
    for group_col in ("language", "script"):
        baselines = _compute_group_quartiles(
            metrics.filter("NOT base_failed"), group_col, rules
        ).toDF(group_col, f"{group_col}_norm")
        with_baselines = join_by_key(with_baselines, checkpointed(baselines), group_col)
    baseline = coalesce("language_norm", "script_norm")
    violations = [
        when(_is_out_of_band(band, baseline[band.measure], rules), band.measure)
        for band in rules.bands
    ]
    low_entropy = when(col("token_entropy") < rules.min_entropy, "token_entropy")
    return with_baselines.select(
        *metrics.drop("language").columns,
        array_distinct(array_compact(array(*violations, low_entropy))).alias(
            "out_of_band"
        ),
    ).withColumn("kept", ~col("base_failed") & (size("out_of_band") == 0))


def drop_low_quality(
    docs: DataFrame,
    sentencepiece_file: str,
    byte_vocab_file: str,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return documents that pass ``evaluate_quality``, with all columns. Applies ``corpus.deduplicate_by_id`` first."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        evaluate_quality(docs, sentencepiece_file, byte_vocab_file, rules).filter(
            "NOT kept"
        ),
    )


def compute_text_metrics(
    docs: DataFrame, sentencepiece_file: str, byte_vocab_file: str
) -> DataFrame:
    """Compute counts and tokenizer metrics over each document's full text. Also requires a ``lang`` column.

    ``sentencepiece_file`` is a SentencePiece model with byte fallback, used for ``n_tokens``, ``chars_per_token``,
    ``byte_fallback_share`` and ``token_entropy``. Entropy, in bits, is averaged over 64-token windows to make it
    independent of text length. ``byte_vocab_file`` is a byte-level vocabulary, used for ``chars_per_byte_token``.
    Both tokenizers get a leading space so that the first word is tokenized like any other.
    """
    get_tokenizers = make_worker_loader(
        docs.sparkSession, _Tokenizers, sentencepiece_file, byte_vocab_file
    )
    script_table = _build_script_table()

    def compute_batch_metrics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "text", ENCODE_BATCH_BYTES):
            texts = batch["text"].to_pylist()
            n_chars = np.array([len(text) for text in texts])
            n_tokens, n_byte_tokens, n_fallbacks, total_bits = get_tokenizers().count(
                texts
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **dict(
                        zip(
                            _COUNT_COLUMNS,
                            np.array([_count_words(text) for text in texts]).T,
                        )
                    ),
                    "lang": batch["lang"],
                    "script": [_dominant_script(text, script_table) for text in texts],
                    "n_tokens": n_tokens,
                    "chars_per_token": _safe_divide(n_chars, n_tokens),
                    "chars_per_byte_token": _safe_divide(n_chars, n_byte_tokens),
                    "byte_fallback_share": _safe_divide(n_fallbacks, n_tokens),
                    "token_entropy": _safe_divide(total_bits, n_tokens),
                }
            )

    schema = (
        f"doc_id bigint, {' bigint, '.join(_COUNT_COLUMNS)} bigint, lang string, script string, n_tokens bigint, "
        "chars_per_token double, chars_per_byte_token double, byte_fallback_share double, token_entropy double"
    )
    inputs = docs.select(
        col("doc_id").cast("bigint"), col("lang").cast("string"), text_or_empty()
    )
    return inputs.mapInArrow(compute_batch_metrics, schema)


def _compute_group_quartiles(
    metrics: DataFrame, group_col: str, rules: QualityRules
) -> DataFrame:
    """Compute each metric's quartiles per group. Rounding keeps the aggregated histograms small for any group size."""
    quartiles = [
        percentile(F.round(band.measure, 3), [0.25, 0.5, 0.75]).alias(band.measure)
        for band in rules.bands
    ]
    group_stats = metrics.groupBy(group_col).agg(
        struct(*quartiles).alias("norm"), F.count("*").alias("n")
    )
    return group_stats.filter(col("n") >= rules.min_documents).drop("n")


def _is_out_of_band(
    band: ToleranceBand, quartiles: Column, rules: QualityRules
) -> Column:
    spread = rules.spreads * least(
        quartiles[1] - quartiles[0], quartiles[2] - quartiles[1]
    )
    noise_factor = sqrt(1 + try_divide(lit(rules.noise_tokens), "n_tokens"))
    deviation = (col(band.measure) - quartiles[1]) / noise_factor
    is_outlier = lit(False)
    for sign, tolerance in ((-1, band.below), (1, band.above)):
        if tolerance is not None:
            is_outlier |= sign * deviation > greatest(spread, lit(tolerance))
    return is_outlier


def _count_words(text: str) -> tuple[int, ...]:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    trigrams = shingle_hashes(words, 3)
    sorted_trigrams = np.sort(trigrams)
    duplicates = sorted_trigrams[1:][sorted_trigrams[1:] == sorted_trigrams[:-1]]
    n_repeat_words = 0
    if len(duplicates):
        is_repeated = duplicates[duplicates[:-1].searchsorted(trigrams)] == trigrams
        n_repeat_words = np.count_nonzero(np.convolve(is_repeated, np.ones(3)))
    n_spaces, n_symbols = (
        len(raw) - len(raw.translate(None, chars)) for chars in (_WHITE_SPACE, _SYMBOLS)
    )
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


class _Tokenizers:
    def __init__(self, sentencepiece_model: bytes, byte_vocab: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=sentencepiece_model)
        self._is_fallback = np.array(self._model.is_byte(list(range(len(self._model)))))
        # Line breaks and tabs have no dedicated pieces, so their byte fallback does not indicate low quality.
        self._is_fallback[
            [self._model.piece_to_id(f"<0x{byte:02X}>") for byte in _WHITE_SPACE]
        ] = False
        self._byte_level = Encoder(byte_vocab)
        self._cache = WordCache(n_vocabularies=2)

    def count(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Return each text's piece count, byte-level token count, fallback count, and piece count times entropy."""
        prefixed = pa.array([text and f" {text}" for text in texts])
        (ids, offsets), (_, byte_offsets) = self._cache.encode(
            prefixed, self._spell, self._byte_level.spell
        )
        n_tokens = np.diff(offsets)
        fallback_positions = np.flatnonzero(self._is_fallback[ids])
        entropies = [
            len(text_ids) and _window_entropy(text_ids)
            for text_ids in np.split(ids, offsets[1:-1])
        ]
        return (
            n_tokens,
            np.diff(byte_offsets),
            np.diff(fallback_positions.searchsorted(offsets)),
            n_tokens * entropies,
        )

    def _spell(self, words: pa.Array) -> pa.Array:
        """Tokenize words. A newline isolates each word from the model's dummy prefix space; both are then stripped."""
        prefix_ids, *encoded = self._model.encode(
            [f"\n{word}" for word in ("", *words.to_numpy(False))], num_threads=1
        )
        encoded = [ids[len(prefix_ids) :] for ids in encoded]
        return binary_column(
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID),
            lengths_to_offsets(list(map(len, encoded))),
        )


def _window_entropy(ids: np.ndarray) -> float:
    """Return the mean entropy over fixed-size windows of token ids. The last window may overlap the previous one."""
    width = min(_ENTROPY_WINDOW, len(ids))
    windows = np.sort(
        np.append(ids[: (len(ids) - 1) // width * width], ids[-width:]).reshape(
            -1, width
        )
    )
    is_run_start = run_start_mask(windows.ravel())
    is_run_start[::width] = True
    probabilities = np.diff(np.flatnonzero(is_run_start), append=windows.size) / width
    return float(-probabilities @ np.log2(probabilities)) / len(windows)


def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to 1-based index in ``SCRIPTS``, or 0 for any other script."""
    table = np.zeros(_SCRIPT_CODE_POINTS, np.uint8)
    characters = "".join(map(chr, range(_SCRIPT_CODE_POINTS)))
    for script_id, script in enumerate(SCRIPTS, 1):
        for match in regex.finditer(rf"\p{{Script={script}}}+", characters):
            table[match.start() : match.end()] = script_id
    return table


def _dominant_script(text: str, script_table: np.ndarray) -> str:
    counts = np.bincount(
        script_table.take(np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip")
    )[1:]
    return SCRIPTS[counts.argmax()] if len(counts) else "Other"


def _safe_divide(dividends: np.ndarray, divisors: np.ndarray) -> pa.Array:
    return pa.array(dividends / np.maximum(divisors, 1), mask=divisors == 0)
