"""Score documents with a causal self-attention language model over subword ids.

    p(token | context) = p(class of token | context) * p(token | its class)

The network predicts the first factor. The classes and the second factor come from token counts over
the training set (Goodman, "Classes for Fast Maximum Entropy Training", 2001). Training runs for one
epoch, split into rounds: replicas start from the same weights, each trains on its own shard, and
their weights are averaged. Rows are sharded by hash, so the model does not depend on how the input
is partitioned. A word unigram model serves as the baseline.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, pmod, xxhash64, zeroifnull

from tallymill.llm import attention
from tallymill.llm.batches import (
    split_batches_by_bytes,
    map_column_batches,
    aggregate_batches,
)
from tallymill.llm.frames import row_key, materialize
from tallymill.llm.key_tables import MAX_BROADCAST_KEYS, sum_weights
from tallymill.llm.ngrams import normalize_word_spacing, word_keys
from tallymill.llm.optimizer import Adam, Weights
from tallymill.llm.ragged import RaggedArray
from tallymill.llm.vocabularies import SubwordTokenizer
from tallymill.operators.skew import prepare_skew_join_lookup

SMOOTHING = 0.1

_WINDOWS_PER_STEP = 64
# Without weight decay, odds diverge until their products are subnormal floats, which are very slow.
_WEIGHT_DECAY = 0.05
_REPLICAS_PER_SUM = 32
_HASH_RANGE = 2**40


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language model.

    `round_ends` are cumulative fractions of the training data. Early rounds are short so that
    replicas converge on a shared representation before training independently for longer. The most
    frequent subwords get dedicated embeddings in three quarters of the `embedding_rows`; all other
    subwords share the remaining rows.
    """

    classes: int = 64
    embedding_rows: int = 1024
    round_ends: tuple[float, ...] = (0.01, 0.1, 0.5, 1.0)
    tokens_per_replica: int = 4_000_000
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Model:
    """A class-based language model whose lookup arrays are indexed by token id.

    The last two ids are the end-of-sequence (EOS) and padding tokens.
    """

    embedding_row: np.ndarray
    token_class: np.ndarray
    log10_in_class: np.ndarray
    weights: Weights

    @classmethod
    def untrained(cls, counts: np.ndarray, config: TrainingConfig) -> Self:
        """Initialise a model from token counts.

        Tokens are binned by descending count into classes of equal total square-root frequency.
        """
        token_probs = (counts + SMOOTHING) / (counts + SMOOTHING).sum()
        order = np.argsort(-counts, kind="stable")
        rank = np.argsort(order)
        sqrt_counts = np.sqrt(counts[order])
        bins = (
            (np.cumsum(sqrt_counts) - sqrt_counts)
            * config.classes
            // (sqrt_counts.sum() + 1)
        )
        token_class = np.unique(bins, return_inverse=True)[1][rank]
        class_probs = np.bincount(token_class, token_probs)
        dedicated_rows = config.embedding_rows * 3 // 4
        rows = np.minimum(
            rank, dedicated_rows + rank % (config.embedding_rows - dedicated_rows)
        )
        rng = np.random.default_rng(config.seed)
        return cls(
            np.append(rows, 0).astype(np.min_scalar_type(config.embedding_rows)),
            np.append(token_class, 0).astype(np.min_scalar_type(config.classes)),
            np.append(np.log10(token_probs / class_probs[token_class]), 0),
            attention.init_weights(config.embedding_rows, class_probs, rng),
        )

    def log10_probabilities(self, packed_ids: pa.Array) -> np.ndarray:
        """Return the log10 probability of each text's packed token ids, including EOS."""
        windows, row_indices = self._windows(packed_ids)
        inputs, classes, target_mask = self._step_inputs(windows)
        log_probs = self.log10_in_class[windows[:, -attention.STRIDE :]]
        network = attention.AttentionNetwork(self.weights)
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch = slice(start, start + _WINDOWS_PER_STEP)
            log_probs[batch] += network.log10_probabilities(
                inputs[batch], classes[batch]
            )
        log_probs[~target_mask] = 0
        return np.bincount(row_indices, np.einsum("ij->i", log_probs), len(packed_ids))

    def learn(self, batches: Iterable[pa.Array], lr: float) -> tuple[int, Weights]:
        """Train for one pass over batches of packed ids; return the window count and new weights."""
        network = attention.AttentionNetwork(self.weights)
        optimizer = Adam(network.weights, _WEIGHT_DECAY)
        n_windows = 0
        for packed_ids in batches:
            windows, _ = self._windows(packed_ids)
            steps = math.ceil(len(windows) / _WINDOWS_PER_STEP)
            inputs = self._step_inputs(windows)
            for step in range(steps):
                optimizer.step(
                    network.gradients(*[array[step::steps] for array in inputs]), lr
                )
            n_windows += len(windows)
        return n_windows, network.weights

    def _windows(self, packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Build sliding context windows, left-padding each text with EOS as its initial context."""
        end = len(self.token_class) - 2
        pad = len(self.token_class) - 1
        n_prefix = attention.CONTEXT_LENGTH + 1 - attention.STRIDE
        tokens = RaggedArray.of_bytes(packed_ids, _smallest_id_dtype(end)).framed(
            [end] * n_prefix, [end]
        )
        return tokens.windows(attention.CONTEXT_LENGTH + 1, attention.STRIDE, pad)

    def _step_inputs(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        targets = windows[:, -attention.STRIDE :]
        target_mask = targets != len(self.token_class) - 1
        return (
            self.embedding_row[windows[:, :-1]],
            self.token_class[targets],
            target_mask,
        )


def score(
    docs: DataFrame,
    held_out: Column,
    tokenizer_file: str,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the rows of (`doc_id`, `text`) that are not `held_out`, then score every row.

    Output columns: `doc_id`, `held_out`, those of `unigram_scores`, `score` (the model's log10
    probability of the text) and `n_subwords` (including EOS). Text is ASCII-lowercased and its
    whitespace normalised first. Null or blank text is just the EOS token. A null `held_out` is
    treated as false. Duplicate rows and rows with a null id are trained on and scored like any
    other. With no training data, all tokens are equally likely.
    """
    docs = docs.select(
        row_key("text"), held_out.eqNullSafe(True).alias("held_out"), "text"
    )
    tokenizer = SubwordTokenizer.from_file(tokenizer_file)
    end = tokenizer.size
    encoded = materialize(_encode(docs, tokenizer, end), "subwords")
    model = train(encoded.where("NOT held_out"), end, config)

    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    scores = map_column_batches(
        encoded.drop("held_out"),
        "ids",
        lambda packed_ids: [model_bc.value.log10_probabilities(packed_ids)],
        "score double",
    ).dropDuplicates(["row_key"])
    scored = unigram_scores(docs, docs.where("NOT held_out")).join(
        prepare_skew_join_lookup(scores), "row_key"
    )
    baseline_columns = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scored.select(
        "row_key.doc_id", "held_out", *baseline_columns, "score", "n_subwords"
    )


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Replace `text` with its score under a smoothed word unigram model fitted on `train_docs`.

    `n_tokens` counts the text's words plus EOS, `n_known` those seen in training, and
    `train_tokens` all training tokens. `base_score` sums
    log10((count + 0.1) / (train_tokens + 0.1 * (vocab_size + 1))) over the text's tokens.
    """

    def count_batch(texts: pa.Array) -> tuple:
        return np.unique(_word_keys_with_eos(texts).values, return_counts=True)

    def extract_keys(texts: pa.Array) -> tuple:
        tokens = _word_keys_with_eos(texts)
        return tokens.lengths, [tokens]

    counts = aggregate_batches(
        train_docs, "text", count_batch, "key long, frequency long"
    )
    counts = materialize(
        counts.groupBy("key").agg(F.sum("frequency").alias("frequency")), "word-counts"
    )
    vocab_size, total = counts.agg(count("*"), zeroifnull(F.sum("frequency"))).first()
    oov_log_prob = math.log10(SMOOTHING / (total + SMOOTHING * (vocab_size + 1)))
    word_weights = counts.withColumn("weight", log10(1 + col("frequency") / SMOOTHING))
    return (
        sum_weights(docs, extract_keys, word_weights, max_broadcast_keys)
        .withColumnRenamed("n_matches", "n_known")
        .withColumn("train_tokens", lit(total).cast("long"))
        .withColumn("base_score", col("weight") + col("n_tokens") * oov_log_prob)
        .drop("weight")
    )


def train(
    encoded: DataFrame, end: int, config: TrainingConfig = TrainingConfig()
) -> Model:
    """Fit the model to a materialized table of packed `ids`, all less than the EOS id `end`."""
    counts = _count_subwords(encoded, end)
    model = Model.untrained(counts, config)
    hash_fraction = pmod("draw", _HASH_RANGE) / _HASH_RANGE
    for start, stop in pairwise((0.0, *config.round_ends)):
        n_replicas = math.ceil(
            (stop - start) * (counts.sum() + 1) / config.tokens_per_replica
        )
        round_rows = encoded.where(
            (hash_fraction >= start) & (hash_fraction < stop)
        ).select("draw", "ids")
        shards = (
            round_rows.repartition(n_replicas, "draw")
            .sortWithinPartitions("draw")
            .select("ids")
        )
        model = _train_and_average_replicas(
            shards, n_replicas, model, config.learning_rate * (1 - start) ** 2
        )
    return model


def _train_and_average_replicas(
    shards: DataFrame, n_replicas: int, model: Model, lr: float
) -> Model:
    """Train one replica per partition and average their weights in proportion to window count.

    Tree aggregation limits the number of partial sums collected to the driver.
    """
    model_bc = shards.sparkSession.sparkContext.broadcast(model)

    def train_replica(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_windows, weights = model_bc.value.learn(
            (batch["ids"] for batch in split_batches_by_bytes(batches, "ids")), lr
        )
        if n_windows:
            yield _vector_to_record_batch(
                n_windows * np.concatenate([[1.0], *map(np.ravel, weights.values())])
            )

    def sum_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(buffer)
            for batch in batches
            for buffer in batch["vector"].tolist()
        )
        if np.ndim(total):
            yield _vector_to_record_batch(total)

    partial_sums = shards.mapInArrow(train_replica, "vector binary")
    n_partitions = n_replicas
    while n_partitions > _REPLICAS_PER_SUM:
        n_partitions = math.ceil(n_partitions / _REPLICAS_PER_SUM)
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            sum_vectors, "vector binary"
        )
    collected = partial_sums.collect()
    if not collected:
        return model
    total = sum(np.frombuffer(row.vector) for row in collected)
    end_offsets = np.cumsum([array.size for array in model.weights.values()])
    means = np.split((total[1:] / total[0]).astype(np.float32), end_offsets[:-1])
    weight_pairs = zip(model.weights.items(), means, strict=True)
    return replace(
        model,
        weights={name: mean.reshape(old.shape) for (name, old), mean in weight_pairs},
    )


def _vector_to_record_batch(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"vector": [vector.tobytes()]})


def _encode(docs: DataFrame, tokenizer: SubwordTokenizer, end: int) -> DataFrame:
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> tuple:
        ids = tokenizer_bc.value.encode(normalize_word_spacing(texts))
        return (
            RaggedArray(
                ids.values.astype(_smallest_id_dtype(end)), ids.offsets
            ).to_bytes(),
            ids.lengths + 1,
        )

    hashed_docs = docs.withColumn("draw", xxhash64("row_key"))
    return map_column_batches(
        hashed_docs, "text", encode_batch, "ids binary, n_subwords long"
    )


def _count_subwords(encoded: DataFrame, end: int) -> np.ndarray:
    """Count occurrences of each token, including EOS, collecting at most one row per token."""

    def count_batch(packed_ids: pa.Array) -> tuple:
        counts = np.bincount(
            RaggedArray.of_bytes(packed_ids, _smallest_id_dtype(end)).values,
            minlength=end + 1,
        )
        counts[end] = len(packed_ids)
        return np.flatnonzero(counts), counts[counts > 0]

    partial_counts = aggregate_batches(
        encoded, "ids", count_batch, "token long, n long"
    )
    tokens, totals = partial_counts.groupBy("token").sum("n").toArrow().columns
    return np.bincount(tokens.to_numpy(), totals.to_numpy(), end + 1)


def _word_keys_with_eos(texts: pa.Array) -> RaggedArray:
    return word_keys(texts).framed(after=[0])


def _smallest_id_dtype(end: int) -> np.dtype:
    """Return the smallest dtype that fits all token ids, including EOS and padding."""
    return np.min_scalar_type(end + 1)
