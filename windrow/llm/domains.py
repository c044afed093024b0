"""Domain classifier, trained on a labels table, that predicts each document's probability for every domain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    xxhash64,
)

from windrow.llm.corpus import text_or_empty
from windrow.settings import ceil_div, require_positive
from windrow.sources.workspace import checkpointed

_N_TERMS = 1024
_MAX_TERM_LENGTH = 100
_EXAMPLES_PER_TASK = 2_500


def domain_posteriors(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 10_000,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``n_tokens`` (word count) and the ``posterior`` over ``domains`` for each row.

    ``labels`` has ``doc_id`` and ``domain``; rows with a null or unlisted domain are ignored. A softmax regression is
    fitted on the full-text words of at most ``max_examples`` examples, sampled by hash. A domain without examples
    gets zero probability. If there are no examples at all, the posterior is uniform.
    """
    require_positive(max_examples=max_examples)
    docs = docs.select(
        col("doc_id").cast("bigint"), col("source").cast("string"), text_or_empty()
    )
    valid_labels = (
        labels.select("doc_id", "domain")
        .filter(col("domain").isin(*domains))
        .join(docs, "doc_id", "semi")
    )
    sample = checkpointed(
        valid_labels.orderBy(xxhash64("doc_id"), "domain").limit(max_examples)
    )
    counts = dict(sorted(sample.groupBy("domain").count().collect()))
    scored = _with_terms(docs)
    if len(counts) < 2:
        posterior = lit(
            [
                float(domain in counts) if counts else 1 / len(domains)
                for domain in domains
            ]
        )
    else:
        examples = _with_terms(docs.join(broadcast(sample), "doc_id")).select(
            "doc_id", "domain", "terms"
        )
        scored = (
            _fit_classifier(examples, counts)
            .transform(scored)
            .withColumn("shares", vector_to_array("probability"))
        )
        probability_by_domain = {
            domain: col("shares")[label] for label, domain in enumerate(counts)
        }
        posterior = array(
            *(probability_by_domain.get(domain, lit(0.0)) for domain in domains)
        )
    return scored.select("doc_id", "source", "n_tokens", posterior.alias("posterior"))


def _with_terms(docs: DataFrame) -> DataFrame:
    """Add ``terms``: the text's distinct words plus synthetic terms for its length and lexical diversity.

    Synthetic terms contain a space, so they cannot collide with words.
    """
    return (
        docs.withColumn("words", regexp_extract_all("text", lit(r"\S+"), 0))
        .withColumns(
            {"n_tokens": size("words").cast("bigint"), "words": array_distinct("words")}
        )
        .withColumn("length", expr("concat('length ', floor(log2(n_tokens + 1)))"))
        .withColumn(
            "variety", expr("concat('variety ', 10 * size(words) div (n_tokens + 1))")
        )
        .withColumn(
            "terms",
            expr("concat(words, array(length, variety, concat(length, variety)))"),
        )
    )


def _fit_classifier(examples: DataFrame, counts: Mapping[str, int]) -> PipelineModel:
    """Fit an L1-regularised logistic regression on terms chosen by chi-squared feature selection."""
    n_examples = sum(counts.values())
    n_tasks = ceil_div(n_examples, _EXAMPLES_PER_TASK)
    partition_id = pmod("doc_id", lit(n_tasks)).cast("int")
    examples = checkpointed(
        examples.repartitionById(n_tasks, partition_id).sortWithinPartitions(
            "doc_id", "domain"
        )
    )
    chi_squared = -F.count("*")
    for domain, count in counts.items():
        chi_squared += F.pow(count_if(col("domain") == domain), 2) / (
            F.count("*") * (count / n_examples)
        )
    terms = examples.select("domain", explode("terms").alias("term")).filter(
        length("term") <= _MAX_TERM_LENGTH
    )
    top_terms = (
        terms.groupBy("term")
        .agg(chi_squared.alias("score"))
        .orderBy(desc("score"), "term")
        .limit(_N_TERMS)
    )

    vocabulary = [row.term for row in top_terms.collect()]
    vectoriser = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features", binary=True
    )
    label = (array_position(lit(list(counts)), col("domain")) - 1).alias("label")
    estimator = LogisticRegression(
        family="multinomial", maxIter=25, regParam=0.003, elasticNetParam=1.0
    )
    return PipelineModel(
        [
            vectoriser,
            estimator.fit(vectoriser.transform(examples).select(label, "features")),
        ]
    )
