"""Test word counts against a reference implementation, and quality thresholds on synthetic and labelled data."""

import random
import re
from collections import Counter

from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    collect_by_doc_id,
    prose,
    sample_dir,
    sample_texts,
)
from tests.llm.test_tokens import TEXT_FRAGMENTS, reference_token_ids
from windrow.llm import defaults, queries
from windrow.llm.quality import drop_low_quality, evaluate_quality, compute_text_metrics

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TO_CYRILLIC = str.maketrans("abdehilnorstuy", "абдехилнорстуы")


def brute_force(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_match_reference_on_edge_cases(spark):
    texts = [
        "a a a a",
        "a b c\na b c\n \n \na b c\r",
        "x y z 1 x y z é#<>",
        prose(random.Random(0), 40_000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    quality_df = evaluate_quality(
        documents(spark, rows), *defaults.quality_vocabularies()
    )
    expected = Counter(
        (doc_id, *brute_force(text or ""), doc_id == 3) for doc_id, text in rows
    )
    assert (
        Counter(
            map(tuple, quality_df.select("doc_id", *COUNT_COLUMNS, "kept").collect())
        )
        == expected
    )
    assert (
        evaluate_quality(documents(spark, []), *defaults.quality_vocabularies()).count()
        == 0
    )


def test_text_metrics_match_tokenizer(spark):
    sentencepiece_file, byte_bpe_file = defaults.quality_vocabularies()
    long_text = prose(random.Random(1), 30_000)
    rows = [
        (1, "the cat the cat"),
        (2, "\U00013000\n"),
        (3, None),
        (4, long_text),
        (5, "x слово"),
    ]
    metrics_df = compute_text_metrics(
        documents(spark, rows), sentencepiece_file, byte_bpe_file
    )
    actual = collect_by_doc_id(
        metrics_df,
        "script",
        "n_tokens",
        "chars_per_token",
        "byte_fallback_share",
        "token_entropy",
    )
    assert actual[1] == ("Latin", 4, 15 / 4, 0.0, 1.0)
    assert actual[2][:4] == ("Other", 6, 2 / 6, 4 / 6)
    assert actual[3] == ("Other", 0, None, None, None)
    assert actual[4][1] == len(
        SentencePieceProcessor(model_file=sentencepiece_file).encode(long_text)
    )
    assert actual[5][0] == "Cyrillic"


def test_per_word_token_counts_match_full_text_encoding(spark):
    sentencepiece_file, byte_bpe_file = defaults.quality_vocabularies()
    rng = random.Random(4)
    model = SentencePieceProcessor(model_file=sentencepiece_file)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))))
        for doc_id in range(3000)
    ]
    metrics_df = compute_text_metrics(
        documents(spark, rows), sentencepiece_file, byte_bpe_file
    )
    expected = {
        doc_id: (
            len(model.encode(text)),
            len(text) / len(reference_token_ids(f" {text}")[:-1]),
        )
        for doc_id, text in rows
    }
    assert collect_by_doc_id(metrics_df, "n_tokens", "chars_per_byte_token") == expected


def test_quality_thresholds_apply_per_language_or_script(cramped_spark):
    rng = random.Random(10)

    def make_uppercase_text() -> str:
        return "!! ".join(prose(rng, 300).upper().split())

    normal = [(prose(rng, 300), "en") for _ in range(80)] + [
        (make_uppercase_text(), "loud") for _ in range(25)
    ]
    normal += [(prose(rng, 300).translate(TO_CYRILLIC), None) for _ in range(25)] + [
        (prose(rng, 300), "rare")
    ]
    garbled = " ".join(
        word + chr(0x13000 + rng.randrange(900)) for word in prose(rng, 300).split()
    )
    low_quality = [
        (make_uppercase_text(), "en"),
        (make_uppercase_text(), None),
        (make_uppercase_text(), "rare"),
        (garbled, "en"),
        (prose(rng, 49), "en"),
    ]
    docs_df = documents(
        cramped_spark,
        [(doc_id, *row) for doc_id, row in enumerate(normal + low_quality)]
        + EDGE_CASE_ROWS,
    )
    filtered_df = drop_low_quality(docs_df, *defaults.quality_vocabularies())
    assert filtered_df.dtypes == docs_df.dtypes
    assert set(collect_by_doc_id(filtered_df)) == set(range(len(normal)))


def test_quality_query_keeps_good_documents_and_rejects_most_bad_ones(spark):
    quality_df = queries.quality_verdicts(spark, sample_dir())
    assert collect_by_doc_id(quality_df, *COUNT_COLUMNS) == {
        doc_id: brute_force(text) for doc_id, text in sample_texts(spark).items()
    }
    labelled_df = quality_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir()}/labels.parquet"), "doc_id"
    )
    pass_rate = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.35
    assert quality_df.filter("base_failed AND kept").count() == 0
