"""A quality classifier: a factorisation machine over words, structure and metadata (Rendle, 2010).

Every feature has a weight and a short vector of latent factors, and two features interact through
the dot product of their vectors. The sum over all pairs equals half of (square of the sum - sum of
the squares), so a document is scored in time linear in its number of features.
"""

import math
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.batches import encode_utf8
from shelfprice.scaling.rows import first_per_key
from shelfprice.sources.storage import store

THRESHOLD = 0.3
HASHED_FEATURES = 1 << 15

_BYTE_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
    "#*$%&|<>=+~^_@/\\[]{}`",
)
_GROUP_OF_BYTE = np.full(256, len(_BYTE_GROUPS))
for _number, _members in enumerate(_BYTE_GROUPS):
    _GROUP_OF_BYTE[list(_members.encode())] = _number
# One ratio per byte group, one for all other bytes, and seven word and line statistics.
STRUCTURE_FEATURES = len(_BYTE_GROUPS) + 1 + 7
_STRUCTURE_SCALE = 2.0
_METADATA_SCALE = 0.3

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their ids. They are
    partitioned into shards of about ``shard_examples``. In each epoch every shard runs ``steps``
    steps of stochastic gradient descent from the current model, and the results are averaged.
    """

    max_examples: int = 30_000
    shard_examples: int = 2_500
    passes: int = 3
    steps: int = 5_000
    factors: int = 8
    learning_rate: float = 0.03
    shrinkage: float = 1e-3
    seed: int = 0


def _duplicate_ratio(values: Sequence | np.ndarray, num_distinct: int) -> float:
    return 1 - num_distinct / len(values) if len(values) else 0.0


def _extract_structure_features(
    text: bytes, words: np.ndarray, num_distinct_words: int
) -> np.ndarray:
    """Return language-independent structural features of a text, each from 0 to about 1."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    byte_group_ratios = np.bincount(_GROUP_OF_BYTE, byte_counts) / max(len(text), 1)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    trigram_hashes = np.sort((words[:-2] * 31 + words[1:-1]) * 31 + words[2:])
    num_words = max(len(words), 1)
    text_stats = [
        _duplicate_ratio(lines, len(set(lines))),
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]) / num_words,
        np.count_nonzero(words[1:] == words[:-1]) / num_words,
        _duplicate_ratio(words, num_distinct_words),
        sum(line[-1] not in b".!?\"'" for line in lines) / max(len(lines), 1),
        min(len(text) / num_words / 20, 1.0),
        min(math.log1p(len(words)) / 20, 1.0),
    ]
    return np.concatenate([np.sqrt(byte_group_ratios), text_stats])


def features(text: bytes, metadata: Sequence[str]) -> Features:
    """Return the sparse features of a full text and its metadata, as unique indices and values."""
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
    distinct_hashes, counts = np.unique(word_hashes, return_counts=True)
    tag_hashes = np.array([zlib.crc32(tag.encode()) for tag in metadata], np.int64)
    # Word features are L2-normalised, so their scale does not depend on the text length.
    squares = np.concatenate(
        [
            counts / max(len(word_hashes), 1),
            np.full(len(tag_hashes), _METADATA_SCALE**2),
        ]
    )
    buckets = np.concatenate([distinct_hashes, tag_hashes]) % HASHED_FEATURES
    distinct_buckets, inverse = np.unique(buckets, return_inverse=True)
    indices = np.concatenate(
        [np.arange(STRUCTURE_FEATURES), STRUCTURE_FEATURES + distinct_buckets]
    )
    structure = _STRUCTURE_SCALE * _extract_structure_features(
        text, word_hashes, len(distinct_hashes)
    )
    values = np.concatenate([structure, np.sqrt(np.bincount(inverse, squares))])
    return indices.astype(np.int32), values.astype(np.float32)


class FactorisationMachine(NamedTuple):
    """Row 0 of ``parameters`` holds the bias; later rows hold a feature's weight, then factors."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls, num_factors: int, seed: int) -> "FactorisationMachine":
        """Initialise with zero weights and small random factors, so all scores are close to 0.5."""
        shape = (1 + STRUCTURE_FEATURES + HASHED_FEATURES, 1 + num_factors)
        parameters = np.random.default_rng(seed).normal(0, 0.01, shape)
        parameters[:, 0] = 0
        return cls(parameters)

    def _forward(
        self, rows: np.ndarray, values: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the probability and, per feature, the summed scaled factors of all the others."""
        scaled_factors = rows[:, 1:] * values[:, None]
        factor_sum = scaled_factors.sum(axis=0)
        interactions = (
            factor_sum @ factor_sum - np.vdot(scaled_factors, scaled_factors)
        ) / 2
        logit = self.parameters[0, 0] + rows[:, 0] @ values + interactions
        return (1 + math.tanh(logit / 2)) / 2, factor_sum - scaled_factors

    def score(self, example: Features) -> float:
        """Return the predicted probability of label 1."""
        indices, values = example
        return self._forward(self.parameters[1 + indices], values)[0]

    def learn(
        self, example: Features, label: float, learning_rate: float, weight_decay: float
    ) -> None:
        """Apply one gradient descent step on the logistic loss."""
        indices, values = example
        rows = self.parameters[1 + indices]
        probability, other_factor_sums = self._forward(rows, values)
        step = learning_rate * (probability - label)
        rows *= 1 - learning_rate * weight_decay
        rows[:, 0] -= step * values
        rows[:, 1:] -= step * values[:, None] * other_factor_sums
        self.parameters[1 + indices] = rows
        self.parameters[0, 0] -= step


class QualityModel(NamedTuple):
    """A fitted factorisation machine and the names of its metadata columns."""

    machine: FactorisationMachine
    metadata: Sequence[str]


def _metadata_tags(metadata_columns: Sequence[str]) -> Column:
    """Build string tags for a document's size bucket, ASCII-only flag and metadata columns."""
    text = F.coalesce("text", F.lit(""))
    values = [
        F.floor(F.log2(F.octet_length(text) + 1.0)),
        F.octet_length(text) == F.length(text),
        *map(F.col, metadata_columns),
    ]
    # The space ensures that a tag never equals a word.
    return F.array(
        *(
            F.concat_ws(" ", F.lit(f"tag {i}"), tag.cast("string"))
            for i, tag in enumerate(values)
        )
    )


def _prepare_examples(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str],
    config: TrainingConfig,
) -> tuple[DataFrame, int]:
    """Return the materialised features of the training documents and the number of shards."""
    targets = labels.select(
        "doc_id", F.col("quality").cast("double").alias("label")
    ).dropna()
    targets = targets.groupBy("doc_id").agg(F.avg("label").alias("label"))
    # Drop labels with no matching document so they do not count towards max_examples.
    targets = targets.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sample_key = F.xxhash64(F.lit(config.seed), "doc_id")
    sampled = store(targets.orderBy(sample_key, "doc_id").limit(config.max_examples))
    num_shards = -(-sampled.count() // config.shard_examples)

    def featurise(texts: pa.Array, tags: pa.Array) -> pa.Array:
        vectors = [
            features(text.as_py(), doc_tags.as_py())
            for text, doc_tags in zip(texts, tags)
        ]
        return pa.StructArray.from_arrays(
            list(map(pa.array, zip(*vectors))), ["numbers", "values"]
        )

    inputs = docs.select(
        "doc_id",
        encode_utf8("text").alias("text"),
        _metadata_tags(metadata_columns).alias("tags"),
    )
    vector = F.arrow_udf(featurise, "numbers array<int>, values array<float>")(
        "text", "tags"
    )
    examples = inputs.join(F.broadcast(sampled), "doc_id").select(
        "doc_id",
        "label",
        F.xxhash64("text", "tags").alias("content"),
        vector.alias("vector"),
    )
    shard = F.pmod(F.hash("doc_id"), F.lit(max(num_shards, 1))).alias("shard")
    deduplicated = first_per_key(examples, ["doc_id"], ["content"])
    return store(deduplicated.select(shard, "doc_id", "label", "vector.*")), num_shards


def _train_shard(
    machine: FactorisationMachine, shard: pa.Table, epoch: int, config: TrainingConfig
) -> FactorisationMachine:
    """Train a copy of the model on one shard, in a seeded order so retries are deterministic."""
    shard = shard.sort_by("doc_id")
    examples = [
        (indices.values.to_numpy(), values.values.to_numpy())
        for indices, values in zip(shard["numbers"], shard["values"])
    ]
    labels = shard["label"].to_pylist()
    rng = np.random.default_rng([config.seed, epoch, shard["shard"][0].as_py()])
    machine = FactorisationMachine(machine.parameters.copy())
    learning_rate = config.learning_rate / (1 + epoch)
    for i in np.resize(rng.permutation(len(labels)), config.steps):
        machine.learn(examples[i], labels[i], learning_rate, config.shrinkage)
    return machine


def _train_epoch(
    machine: FactorisationMachine,
    examples: DataFrame,
    num_shards: int,
    epoch: int,
    config: TrainingConfig,
) -> FactorisationMachine:
    def train(shard: pa.Table) -> pa.Table:
        trained = _train_shard(machine, shard, epoch, config)
        return pa.table(
            {"parameters": [trained.parameters.astype(np.float32).tobytes()]}
        )

    by_shard = examples.repartition(num_shards, "shard").groupBy("shard")
    results = sorted(
        row[0] for row in by_shard.applyInArrow(train, "parameters binary").collect()
    )
    mean = np.mean(
        [np.frombuffer(result, np.float32) for result in results], axis=0, dtype=float
    )
    return FactorisationMachine(mean.reshape(machine.parameters.shape))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = (),
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model to predict ``labels.quality`` (1 good, 0 bad) from documents with matching ids.

    ``metadata_columns`` names columns of ``docs`` to use as categorical features; no other extra
    column is used. Labels without an id, a value or a document are ignored, and multiple labels for
    one id are averaged. Documents sharing an id are deduplicated, with a content hash as the
    tiebreaker. With no training examples, all scores are close to 0.5.
    """
    examples, num_shards = _prepare_examples(docs, labels, metadata_columns, config)
    machine = FactorisationMachine.untrained(config.factors, config.seed)
    for epoch in range(config.passes if num_shards else 0):
        machine = _train_epoch(machine, examples, num_shards, epoch, config)
    return QualityModel(machine, tuple(metadata_columns))


def quality_score(model: QualityModel) -> Column:
    """Return the probability that a row's full ``text`` is good. Null is scored as empty text."""

    def score(texts: pa.Array, tags: pa.Array) -> pa.Array:
        vectors = (
            features(text.as_py(), doc_tags.as_py())
            for text, doc_tags in zip(texts, tags)
        )
        return pa.array(map(model.machine.score, vectors), pa.float64())

    return F.arrow_udf(score, "double")(
        encode_utf8("text"), _metadata_tags(model.metadata)
    )


def filter_by_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns.

    Rows are scored independently, so duplicates are all kept or all dropped, and ids may be null.
    Empty input returns an empty DataFrame. No shuffle is required.
    """
    return docs.filter(quality_score(model) >= threshold)
