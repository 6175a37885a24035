"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a binary codeword. Each bit splits the languages into two classes and is
predicted by a logistic classifier over hashed character n-grams. Codewords are far apart in Hamming
distance, so a few bit errors are tolerated. Decoding is loss-weighted (Escalera, Pujol and Radeva,
2008): the distance to a codeword is the mean loss of its bits, each weighted by its accuracy for
that language.

Training uses a bounded sample of each language. Shards of the sample are fitted in parallel and
their weights are averaged after each epoch, so only the averaged model is collected to the driver.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfprice.llm.batches import WorkerSingleton, map_text_batches, encode_utf8
from shelfprice.scaling.rows import get_top_n_per_key
from shelfprice.sources.storage import store

UNDETERMINED = "und"
LONGEST_GRAM, BUCKET_BITS = 4, 17
# A prediction is ambiguous unless it is at least this many times as likely as the runner-up.
MIN_CONFIDENT_ODDS = 3.0
# More distinct labels than this suggests the wrong column was passed, so the input is rejected.
MAX_LANGUAGES = 2048

_LETTER = r"\p{L}"
_LETTER_CODE_POINT_LIMIT = 0x34000
# The golden ratio as a 32-bit fraction, the usual factor for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_CHARACTERS = 1 << 17
_TEXTS_PER_STEP = 8
_LONGEST_FULL_CODE, _RANDOM_CODES = 31, 100
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "runner_up": pa.string(),
        "ambiguous": pa.bool_(),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, sharding and optimizer settings for training.

    ``examples_per_language`` caps the distinct training texts per language, sampled by text hash.
    Each text is augmented with ``snippets`` spans of a few words to improve accuracy on short texts.
    A task holds one shard of about ``shard_examples`` texts or ``shard_bytes``, whichever is smaller.
    """

    examples_per_language: int = 2000
    shard_examples: int = 1000
    shard_bytes: int = 32 << 20
    epochs: int = 2
    snippets: int = 8
    learning_rate: float = 0.5
    seed: int = 0


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in COO format, with one row per text and entries sorted by row."""

    texts: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-odds for each text and bit, given one row of ``weights`` per bit."""
        margins = np.zeros((self.texts, len(weights)))
        for bit, bit_weights in enumerate(weights):
            margins[:, bit] = np.bincount(
                self.rows, bit_weights[self.buckets] * self.values, self.texts
            )
        return margins


class NgramVectorizer:
    """Counts hashed n-grams of lower-cased letters, treating other characters as word boundaries."""

    def __init__(self):
        self._folded = np.zeros(_LETTER_CODE_POINT_LIMIT + 1, np.uint32)
        for code_point, character in enumerate(
            map(chr, range(_LETTER_CODE_POINT_LIMIT))
        ):
            if unicodedata.category(character)[0] in "LM":
                self._folded[code_point] = ord(character.lower()[0])

    def features(self, texts: Sequence[str]) -> SparseFeatures:
        """Return the square roots of relative n-gram frequencies, giving each text unit L2 norm."""
        padding = " " * (LONGEST_GRAM - 1)
        joined_text = padding.join(["", *texts, ""])
        end_offsets = np.cumsum([len(text + padding) for text in texts])
        keys, counts = np.empty(0, np.int64), np.empty(0)
        for start in range(0, len(joined_text) - len(padding), _BATCH_CHARACTERS):
            chunk = joined_text[start : start + _BATCH_CHARACTERS + len(padding)]
            sizes = np.diff(
                np.clip(end_offsets - start, 0, len(chunk) - len(padding)), prepend=0
            )
            new_keys, new_counts = self._count(
                chunk, np.repeat(np.arange(len(texts)), sizes)
            )
            if start:
                new_keys, inverse = np.unique(
                    np.concatenate([keys, new_keys]), return_inverse=True
                )
                new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
            keys, counts = new_keys, new_counts
        rows = keys >> BUCKET_BITS
        values = np.sqrt(counts / np.bincount(rows, counts)[rows])
        return SparseFeatures(len(texts), rows, keys & (1 << BUCKET_BITS) - 1, values)

    def _count(self, chunk: str, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row, bucket) keys and counts of the n-grams starting in a chunk."""
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        letters = self._folded.take(code_points, mode="clip")
        hashes = np.ones(len(rows), np.uint32)
        has_letter = np.zeros(len(rows), bool)
        rows, keys = rows << BUCKET_BITS, []
        for offset in range(LONGEST_GRAM):
            last_chars = letters[offset : offset + len(rows)]
            hashes = (hashes ^ hashes >> 15 ^ last_chars << 1) * _HASH_MULTIPLIER
            has_letter = has_letter | (last_chars > 0)
            keys.append((rows | hashes >> 32 - BUCKET_BITS)[has_letter])
        return np.unique(np.concatenate(keys), return_counts=True)


def _pairwise_hamming_distances(codewords: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each pair of distinct codewords."""
    return (codewords.shape[1] - codewords @ codewords.T)[
        np.triu_indices(len(codewords), 1)
    ] / 2


def generate_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Generate a code matrix with one row of +1 and -1 values per language.

    With few languages, use the exhaustive code of all binary splits. Otherwise, generate random
    balanced codes of about ``10 * log2(num_languages)`` bits and pick the one with the largest
    minimum Hamming distance.
    """
    num_splits = 2 ** max(num_languages - 1, 0) - 1
    if num_splits <= _LONGEST_FULL_CODE:
        return (
            np.arange(1, num_splits + 1) >> np.arange(num_languages)[:, None] & 1
        ) * 2.0 - 1
    rng = np.random.default_rng(seed)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_splits = np.tile(np.arange(num_languages)[:, None] % 2 * 2.0 - 1, num_bits)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(_RANDOM_CODES))
    return max(
        candidates, key=lambda codewords: _pairwise_hamming_distances(codewords).min()
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier based on error-correcting output codes.

    ``code`` (codewords) and ``trust`` (bit reliability) have one row per language. ``weights`` has
    one row per bit.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted mean logistic loss of each text's margins against each codeword."""
        loss_weights = self.trust / self.trust.sum(axis=1, keepdims=True)
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        return (
            positive_loss @ (loss_weights * (self.code > 0)).T
            + negative_loss @ (loss_weights * (self.code < 0)).T
        )

    def decode(
        self, margins: np.ndarray, min_confident_odds: float = MIN_CONFIDENT_ODDS
    ) -> pa.StructArray:
        """Decode margins into the top language, its probability, runner-up and ambiguity flag."""
        if len(self.languages) < 2:
            has_language = bool(self.languages)
            prediction = (
                self.languages[0] if has_language else UNDETERMINED,
                float(has_language),
                None,
                not has_language,
            )
            return pa.array([prediction] * len(margins), _PREDICTION_TYPE)
        # The bits in which two codewords differ carry the same evidence; rescale to count it once.
        logits = (
            -self.distances(margins)
            * len(self.weights)
            / _pairwise_hamming_distances(self.code).mean()
        )
        order = np.argsort(-logits, axis=1, kind="stable")
        sorted_logits = np.take_along_axis(logits, order, axis=1)
        odds = np.exp(sorted_logits - sorted_logits[:, :1])
        best, runner_up = (
            pa.array(self.languages).take(order[:, rank]) for rank in (0, 1)
        )
        columns = [
            best,
            1 / odds.sum(axis=1),
            runner_up,
            odds[:, 1] * min_confident_odds > 1,
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _sample_examples(
    docs: DataFrame, config: TrainingConfig
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the sorted languages and a stratified sample of texts with ``key`` and ``shard``."""
    labelled_docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    labelled_docs = labelled_docs.select(
        "lang", encode_utf8("text").alias("text"), F.xxhash64("text").alias("key")
    )
    lang_counts = labelled_docs.groupBy("lang").agg(
        F.approx_count_distinct("key").alias("size")
    )
    lang_counts = lang_counts.limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} different values")

    # Downsample first to keep most texts out of the shuffle, with headroom for approximation error.
    max_examples = config.examples_per_language
    uniform_hash = F.pmod("key", F.lit(1 << 52)) / (1 << 52)
    docs_with_counts = labelled_docs.join(
        F.broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    candidates = docs_with_counts.where(
        uniform_hash * F.col("size") < 1.5 * max_examples + 50
    ).dropDuplicates(["lang", "key"])
    sample = get_top_n_per_key(candidates, ["lang"], [uniform_hash], max_examples)
    sample = store(sample.withColumn("size", F.length("text")))
    num_texts, total_bytes = sample.agg(F.count("*"), F.sum("size")).first()
    num_shards = max(
        num_texts // config.shard_examples,
        math.ceil((total_bytes or 1) / config.shard_bytes),
    )
    examples = sample.select(
        "lang", "text", "key", (F.col("place") % num_shards).alias("shard")
    )
    return tuple(sorted(lang_counts["lang"].to_pylist())), examples


def _iter_minibatches(
    rows: pa.Table, model: LanguageModel, config: TrainingConfig, epoch: int
) -> Iterator[tuple[list[str], np.ndarray]]:
    """Yield deterministic mini-batches of a shard's texts and snippets with language indices."""
    rows = rows.sort_by([("key", "ascending"), ("lang", "ascending")])
    rng = np.random.default_rng([config.seed, rows["shard"][0].as_py(), epoch])
    rows = rows.take(rng.permutation(len(rows)))
    for offset in range(0, len(rows), _TEXTS_PER_STEP):
        batch, texts = rows.slice(offset, _TEXTS_PER_STEP), []
        for text in _decode_texts(batch["text"]):
            words = text.split()
            starts = rng.integers(len(words), size=config.snippets)
            ends = starts + rng.geometric(0.25, config.snippets)
            texts += [
                text,
                *(" ".join(words[start:end]) for start, end in zip(starts, ends)),
            ]
        labels = [model.languages.index(lang) for lang in batch["lang"].to_pylist()]
        yield texts, np.repeat(labels, 1 + config.snippets)


def _shared(docs: DataFrame, model: LanguageModel) -> WorkerSingleton:
    # Broadcasts pickle classes by reference rather than by value, so send only the plain fields.
    return WorkerSingleton(
        docs.sparkSession,
        lambda fields: (LanguageModel(**fields), NgramVectorizer()),
        vars(model),
    )


def _group_by_shard(examples: DataFrame) -> GroupedData:
    # The data is small but compute-heavy, so Spark would otherwise coalesce it into too few tasks.
    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    return examples.repartitionById(num_partitions, "shard").groupBy("shard")


def _train_epoch(
    examples: DataFrame, model: LanguageModel, config: TrainingConfig, epoch: int
) -> np.ndarray:
    """Run one AdaGrad pass over each shard and return the weights averaged across shards."""
    worker_state = _shared(examples, model)

    def train_shard(rows: pa.Table) -> pa.Table:
        worker_model, vectorizer = worker_state.get()
        weights = worker_model.weights.copy()
        squared_grad_sum = np.full(worker_model.weights.shape[1], 1e-3)
        for texts, labels in _iter_minibatches(rows, worker_model, config, epoch):
            features, targets = vectorizer.features(texts), worker_model.code[labels]
            residuals = targets * np.exp(
                -np.logaddexp(0, targets * features.margins(weights))
            )
            active_buckets, inverse = np.unique(features.buckets, return_inverse=True)
            neg_grads = [
                np.bincount(inverse, residual[features.rows] * features.values)
                for residual in residuals.T
            ]
            squared_grad_sum[active_buckets] += np.mean(np.square(neg_grads), axis=0)
            weights[:, active_buckets] += (
                config.learning_rate
                / np.sqrt(squared_grad_sum[active_buckets])
                * neg_grads
            )
        shard = rows["shard"][0].as_py()
        weight_rows = [
            (bit, shard, bit_weights.tobytes())
            for bit, bit_weights in enumerate(weights)
        ]
        return pa.table(list(zip(*weight_rows)), names=["bit", "shard", "weights"])

    def average_weights(rows: pa.Table) -> pa.Table:
        serialized_weights = rows.sort_by("shard")["weights"]
        mean = sum(
            np.frombuffer(blob.as_buffer(), np.float32) for blob in serialized_weights
        ) / len(rows)
        return pa.table({"bit": rows["bit"][:1], "weights": [mean.tobytes()]})

    shard_weights = _group_by_shard(examples).applyInArrow(
        train_shard, "bit long, shard long, weights binary"
    )
    mean_weights = (
        shard_weights.groupBy("bit")
        .applyInArrow(average_weights, "bit long, weights binary")
        .collect()
    )
    return np.stack(
        [np.frombuffer(row.weights, np.float32) for row in sorted(mean_weights)]
    )


def _estimate_bit_reliability(
    examples: DataFrame, model: LanguageModel, config: TrainingConfig
) -> np.ndarray:
    """Estimate each bit's accuracy per language on the training texts and resampled snippets."""
    worker_state = _shared(examples, model)

    def evaluate_shard(rows: pa.Table) -> pa.Table:
        worker_model, vectorizer = worker_state.get()
        correct, total = np.zeros((2, *worker_model.code.shape))
        for texts, labels in _iter_minibatches(
            rows, worker_model, config, config.epochs
        ):
            margins = vectorizer.features(texts).margins(worker_model.weights)
            np.add.at(correct, labels, margins * worker_model.code[labels] > 0)
            np.add.at(total, labels, 1)
        return pa.table(
            {
                "cell": range(correct.size),
                "right": correct.ravel(),
                "tried": total.ravel(),
            }
        )

    shard_counts = _group_by_shard(examples).applyInArrow(
        evaluate_shard, "cell long, right double, tried double"
    )
    smoothed_accuracy = ((F.sum("right") + 1) / (F.sum("tried") + 2)).alias("share")
    accuracies = (
        shard_counts.groupBy("cell").agg(smoothed_accuracy).toArrow().sort_by("cell")
    )
    return accuracies["share"].to_numpy().reshape(model.code.shape)


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a language classifier using only the ``text`` and ``lang`` columns of ``docs``.

    Rows with no language or no letters are ignored, and texts are deduplicated within each
    language. If no rows remain, the model has no languages.
    """
    languages, examples = _sample_examples(docs, config)
    codewords = generate_codewords(len(languages), config.seed)
    weights = np.zeros((codewords.shape[1], 1 << BUCKET_BITS), np.float32)
    model = LanguageModel(languages, codewords, np.ones(codewords.shape), weights)
    if len(languages) < 2:
        return model
    for epoch in range(config.epochs):
        model = replace(model, weights=_train_epoch(examples, model, config, epoch))
    return replace(model, trust=_estimate_bit_reliability(examples, model, config))


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write a model to a new directory as a single Parquet row, for reuse on later crawls."""
    row = {
        name: [getattr(model, name).ravel()] for name in ("code", "trust", "weights")
    }
    row["languages"] = pa.array([model.languages], pa.list_(pa.string()))
    row["features"] = [[LONGEST_GRAM, BUCKET_BITS]]
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a saved model. Raise ``ValueError`` if its n-gram or bucket settings do not match."""
    table = spark.read.parquet(path).toArrow()
    row = {name: table[name][0].values for name in table.column_names}
    if row["features"].to_pylist() != [LONGEST_GRAM, BUCKET_BITS]:
        raise ValueError(f"The model in {path} was fitted on other features")
    languages = tuple(row["languages"].to_pylist())
    weights = row["weights"].to_numpy().reshape(-1, 1 << BUCKET_BITS)
    shape = len(languages), len(weights)
    codewords, bit_reliability = (
        row[name].to_numpy().reshape(shape) for name in ("code", "trust")
    )
    return LanguageModel(languages, codewords, bit_reliability, weights)


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    min_confident_odds: float = MIN_CONFIDENT_ODDS,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, the ``runner_up`` and an ``ambiguous`` flag.

    Each full text is classified independently, without a shuffle, so duplicate rows get the same
    prediction. Ties go to the language that sorts first. Null texts and texts with no letters get
    ``und`` with score 0 and are flagged as ambiguous, as are all texts if the model has no
    languages. Existing columns are preserved unless they share a name with an output column. Empty
    input is supported.
    """
    worker_state = _shared(docs, model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        worker_model, vectorizer = worker_state.get()
        return worker_model.decode(
            vectorizer.features(_decode_texts(texts)).margins(worker_model.weights),
            min_confident_odds,
        )

    def get_field_or_default(name: str, default: object) -> Column:
        return F.when(F.col("text").rlike(_LETTER), prediction[name]).otherwise(default)

    prediction = map_text_batches(
        predict_batch, from_arrow_type(_PREDICTION_TYPE), "text", _BATCH_CHARACTERS // 2
    )
    defaults = {
        "lang_pred": UNDETERMINED,
        "score": 0.0,
        "runner_up": None,
        "ambiguous": True,
    }
    return docs.withColumns(
        {name: get_field_or_default(name, value) for name, value in defaults.items()}
    )
