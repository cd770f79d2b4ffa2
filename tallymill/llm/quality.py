"""Quality filtering by perplexity under a model of trusted text, with per-language thresholds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log10,
    struct,
    when,
    xxhash64,
)

from tallymill.llm import kneser_ney
from tallymill.llm.frames import (
    nest_documents,
    materialize_lookup,
    row_key,
    materialize,
    unnest_documents,
)
from tallymill.operators.skew import prepare_skew_join_lookup

# Resolution of the log10 perplexity histogram used to estimate quantiles.
_BINS_PER_DECADE = 1000


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for rejecting documents whose perplexity exceeds their language's threshold.

    The threshold is the `trusted_quantile` of the held-out trusted texts, regardless of how much
    of the corpus exceeds it. With fewer than `min_held_out_texts` of them the estimate is
    unreliable, so the threshold is at least the `corpus_quantile` of all texts in the language.
    Duplicate texts count once in both quantiles.

    The model trains on at most half of the trusted documents, capped at
    `max_training_documents` (None for no cap) and sampled by a hash of their id.
    """

    order: int = 3
    corpus_quantile: float = 0.85
    trusted_quantile: float = 0.995
    max_training_documents: int | None = 2500
    min_held_out_texts: int = 200


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the `doc_id`s labelled as good quality and not labelled as toxic."""
    return labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def classify(
    docs: DataFrame, trusted_ids: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Classify each (`doc_id`, `text`, `lang`) row by quality, given the trusted `doc_id`s.

    Returns `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold` and `kept`. A text that is null
    or has no words gets a null perplexity and is rejected. A null `lang` is a separate language.
    The threshold is inclusive. If there are no trusted documents, every text with words is kept.
    Duplicate rows and rows with a null id each get their own output row.
    """
    classified = _apply_quality_policy(docs, trusted_ids, policy)
    return classified.select(
        "doc_id", "lang", "n_tokens", "perplexity", "threshold", "kept"
    )


def filter_by_quality(
    docs: DataFrame, trusted_ids: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that `classify` keeps, with all their columns."""
    rejected = (
        _apply_quality_policy(docs, trusted_ids, policy)
        .where("NOT kept")
        .select("row_key")
    )
    keyed_docs = nest_documents(docs, row_key("lang", "text"))
    return unnest_documents(
        keyed_docs.join(
            materialize_lookup(rejected, "rejected"), "row_key", "left_anti"
        )
    )


def _apply_quality_policy(
    docs: DataFrame, trusted_ids: DataFrame, policy: QualityPolicy
) -> DataFrame:
    trusted_ids = (
        trusted_ids.select("doc_id")
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    train_ids = trusted_ids.where(xxhash64("doc_id") < 0)
    if policy.max_training_documents is not None:
        train_ids = train_ids.orderBy(xxhash64("doc_id")).limit(
            policy.max_training_documents
        )
    train_ids = materialize_lookup(train_ids, "training-ids")
    train_docs = docs.select("doc_id", "text").join(train_ids, "doc_id", "left_semi")
    model = kneser_ney.train(train_docs, policy.order)

    held_out_flags = trusted_ids.join(
        train_ids.withColumn("held_out", lit(False)), "doc_id", "left"
    )
    held_out_flags = held_out_flags.fillna(True, "held_out")
    scored = kneser_ney.score(
        docs.select(row_key("lang", "text"), "doc_id", "lang", "text"), model
    )
    scored = scored.join(
        prepare_skew_join_lookup(held_out_flags), "doc_id", "left"
    ).withColumn("perplexity", when(col("n_tokens") > 1, col("perplexity")))
    scored = materialize(scored, "perplexities").withColumns(
        {
            "language": struct("lang"),
            "bar": ceil(log10("perplexity") * _BINS_PER_DECADE),
        }
    )
    return scored.join(
        materialize_lookup(_compute_language_thresholds(scored, policy), "limits"),
        "language",
        "left",
    ).withColumns(
        {
            "threshold": F.pow(10.0, col("last_bar") / _BINS_PER_DECADE),
            "kept": coalesce(col("bar") <= col("last_bar"), lit(False)),
        }
    )


def _compute_language_thresholds(scored: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Return each language's highest accepted bin. Window partitions hold bins, not documents."""
    histogram = (
        scored.where(col("bar").isNotNull())
        .groupBy("language", "row_key.digest")
        .agg(F.max("bar").alias("bar"), bool_and("held_out").alias("held_out"))
        .groupBy("language", "bar")
        .agg(count("*").alias("corpus"), count_if("held_out").alias("trusted"))
    )
    window = Window.partitionBy("language")

    def mask_below_quantile(count_col: str, quantile: float) -> Column:
        cumulative = F.sum(count_col).over(window.orderBy("bar"))
        total = F.sum(count_col).over(window)
        return when(cumulative >= quantile * total, col("bar")).alias(count_col)

    quantile_bins = histogram.select(
        "language",
        mask_below_quantile("corpus", policy.corpus_quantile),
        mask_below_quantile("trusted", policy.trusted_quantile),
        (F.sum("trusted").over(window) < policy.min_held_out_texts).alias(
            "few_trusted"
        ),
    )
    max_bin = greatest(F.min(when(col("few_trusted"), col("corpus"))), F.min("trusted"))
    return quantile_bins.groupBy("language").agg(max_bin.alias("last_bar"))
