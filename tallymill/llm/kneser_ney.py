"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), stored as a table.

    p(w | h) = (c(hw) - D(c(hw))) / c(h) + gamma(h) * p(w | h without its first word)

The highest order uses raw counts and lower orders use continuation counts (distinct predecessors).
Each order has three discounts D, and the backoff weight gamma(h) is the discounted probability
mass. Unigrams are interpolated with a uniform distribution over the vocabulary plus one unknown
word.

The table stores how much each context and each n-gram adds to log10 p relative to the next lower
order. A text's log probability is then a sum over its n-grams found in the table, so it can be
computed with a single join, without grouping the orders by token position.
"""

import math
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log10, when
from xxhash import xxh3_64_intdigest

from tallymill.llm.batches import aggregate_batches
from tallymill.llm.frames import materialize
from tallymill.llm.key_tables import MAX_BROADCAST_KEYS, sum_weights
from tallymill.llm.ngrams import ngram_key, ngram_keys, word_keys
from tallymill.llm.ragged import RaggedArray

# Conventional defaults, used when the corpus is too small to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: a (`key`, `weight`, `frequency`) table plus a per-token `unknown_weight`."""

    order: int
    table: DataFrame
    unknown_weight: float


def train(corpus: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train the model on the entire `text` column, treating each row as one sequence."""
    if order < 1:
        raise ValueError("order must be positive.")
    word_columns = [f"w{i}" for i in range(order)]
    counts = {
        order: materialize(
            _extract_ngrams(corpus, word_columns).groupBy(word_columns).count(),
            "ngram-counts",
        )
    }
    for n in range(order - 1, 0, -1):
        counts[n] = materialize(
            counts[n + 1].groupBy(word_columns[-n:]).count(), "ngram-counts"
        )

    ngrams, unknown_probability = _estimate_unigrams(counts[1])
    entries = []
    for n in range(2, order + 1):
        context_columns = word_columns[-n:-1]
        suffix_columns = word_columns[1 - n :]
        lower_order = _build_ngram_entries(
            ngrams,
            suffix_columns,
            *suffix_columns,
            _interpolated_probability().alias("lower"),
        )
        lower_order = materialize(lower_order, "lower-order")
        discount = _discount(counts[n])
        contexts = counts[n].groupBy(context_columns)
        contexts = contexts.agg(
            F.sum("count").alias("total"), F.sum(discount).alias("freed")
        )
        contexts = materialize(contexts, "contexts")
        ngrams = (
            counts[n]
            .join(contexts, context_columns)
            .join(lower_order.select(*suffix_columns, "lower"), suffix_columns)
        )
        ngrams = ngrams.withColumn("discount", discount)

        backoff = log10(col("freed") / col("total"))
        entries.append(
            lower_order.select("key", "weight", "frequency")
            .union(
                contexts.select(ngram_key(context_columns), backoff, lit(1 / order**2))
            )
            .groupBy("key")
            .agg(F.sum("weight").alias("weight"), F.max("frequency").alias("frequency"))
        )
    table = reduce(DataFrame.union, entries, _build_ngram_entries(ngrams, word_columns))
    return KneserNeyModel(
        order, materialize(table, "kneser-ney"), math.log10(unknown_probability)
    )


def score(
    docs: DataFrame, model: KneserNeyModel, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Replace `text` with `n_tokens` (including EOS), `log10_probability` and `perplexity`."""
    order = model.order

    def extract_keys(texts: pa.Array) -> tuple:
        tokens = _tokens(texts, order)
        return tokens.lengths - (order - 1), [
            ngram_keys(tokens, n + 1) for n in range(order)
        ]

    log10_probability = col("weight") + col("n_tokens") * model.unknown_weight
    weight_sums = sum_weights(docs, extract_keys, model.table, max_broadcast_keys)
    perplexity = F.pow(10.0, -log10_probability / col("n_tokens"))
    scored = weight_sums.withColumns(
        {"log10_probability": log10_probability, "perplexity": perplexity}
    )
    return scored.drop("weight", "n_matches")


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1-4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _tokens(texts: pa.Array, order: int) -> RaggedArray:
    """Hash words and add BOS and EOS markers, which contain a space so no word can match them."""
    *bos_tokens, eos_token = [
        xxh3_64_intdigest(f"marker {i}".encode()) >> 1 for i in range(order)
    ]
    return word_keys(texts).framed(bos_tokens, [eos_token])


def _extract_ngrams(corpus: DataFrame, word_columns: list[str]) -> DataFrame:
    def extract_batch_ngrams(texts: pa.Array) -> list:
        tokens = _tokens(texts, len(word_columns))
        (end_indices,) = (tokens.places >= len(word_columns) - 1).nonzero()
        return [
            tokens.values[end_indices - offset]
            for offset in reversed(range(len(word_columns)))
        ]

    return aggregate_batches(
        corpus,
        "text",
        extract_batch_ngrams,
        ", ".join(f"{name} long" for name in word_columns),
    )


def _discount(counts: DataFrame) -> Column:
    counts_of_counts = counts.agg(
        *[count_if(col("count") == n) for n in (1, 2, 3, 4)]
    ).first()
    d1, d2, d3_plus = estimate_discounts(*counts_of_counts)
    return when(col("count") == 1, d1).when(col("count") == 2, d2).otherwise(d3_plus)


def _estimate_unigrams(counts: DataFrame) -> tuple[DataFrame, float]:
    """Return the unigram statistics (for the empty context) and the unknown-word probability."""
    discounted = counts.withColumn("discount", _discount(counts))
    vocab_size, total_count, total_discount = discounted.agg(
        count("*"), F.sum("count"), F.sum("discount")
    ).first()
    constants = {
        "total": total_count or 1,
        "freed": total_discount or 1.0,
        "lower": 1 / (vocab_size + 1),
    }
    unigrams = discounted.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    return unigrams, constants["freed"] / constants["total"] * constants["lower"]


def _interpolated_probability() -> Column:
    return (col("count") - col("discount") + col("freed") * col("lower")) / col("total")


def _build_ngram_entries(
    ngrams: DataFrame, word_columns: list[str], *extra_columns: Column | str
) -> DataFrame:
    """Build model table entries. `frequency` only ranks keys by their expected lookup rate."""
    gain = (col("count") - col("discount")) / (col("freed") * col("lower"))
    return ngrams.select(
        ngram_key(word_columns).alias("key"),
        log10(1 + gain).alias("weight"),
        ((col("count") + F.pow("lower", 0.1)) / len(word_columns) ** 2).alias(
            "frequency"
        ),
        *extra_columns,
    )
