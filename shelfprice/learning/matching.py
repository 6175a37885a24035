"""Predict whether two listing names refer to the same wine and size, using labelled pairs.

The features capture whether the sizes match and which words have no match in the other name. This
lets the model learn that a missing "botella" is irrelevant but a different grape is a mismatch.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.expressions import bind
from shelfprice.functions.text import tokenize_name, normalize_text
from shelfprice.functions.volumes import parse_volume
from shelfprice.learning.validation import TrainingResult, cross_fit, with_prior
from shelfprice.scaling.rows import with_costly_columns

# Regex replacements that normalise alternative size formats for the volume parser.
SIZE_REPLACEMENTS = {
    r"([0-9]+) ?cl\b": r"$1\0 ml",
    r"([0-9])[.,]([0-9]{3}) ?ml\b": "$1$2 ml",
    r"([0-9]+) ?x ?(?=[0-9])": "$1 unidades / ",
    r"(?<=[0-9]) ?(?:lts?|litros?)\b": " l",
}
# Size tokens are excluded from word matching because sizes are compared separately.
SIZE_WORDS = "^(?:[0-9]+|ml|cl|l|lts?|litros?|unidades|x)$"
# Fuzzy matching allows one edit per this many letters.
LETTERS_PER_TYPO = 4


def _parse_size(name: Column) -> Column:
    for pattern, replacement in SIZE_REPLACEMENTS.items():
        name = F.regexp_replace(name, pattern, replacement)
    return bind(name, parse_volume)


def _is_abbreviation(abbrev: Column, word: Column) -> Column:
    """Check if ``abbrev`` is a 2-5 letter subsequence of ``word`` with the same first letter."""
    return F.length(abbrev).between(2, 5) & F.like(
        word, F.regexp_replace(abbrev, ".", "$0%")
    )


def _unmatched_words(words: Column, other_words: Column) -> Column:
    def is_match(word: Column, other: Column) -> Column:
        max_edits = F.greatest(F.length(word), F.length(other)) / LETTERS_PER_TYPO
        is_typo = F.levenshtein(word, other) <= max_edits
        return is_typo | _is_abbreviation(word, other) | _is_abbreviation(other, word)

    return F.filter(
        words, lambda word: ~F.exists(other_words, lambda other: is_match(word, other))
    )


def _longest(words: Column) -> Column:
    """Return the length of the longest word, capped at nine."""
    return F.least(
        F.coalesce(F.array_max(F.transform(words, F.length)), F.lit(0)), F.lit(9)
    )


def _with_diff_features(pairs: DataFrame) -> DataFrame:
    """Add an ``evidence`` column of feature tokens describing how the two names differ."""
    names = {f"name_{side}": normalize_text(F.col(f"producto_{side}")) for side in "ab"}
    words_a, words_b = (
        F.filter(tokenize_name(F.col(name)), lambda word: ~word.rlike(SIZE_WORDS))
        for name in names
    )
    diff_columns = {
        "only_a": F.array_except("words_a", "words_b"),
        "only_b": F.array_except("words_b", "words_a"),
    }
    only_a, only_b, unmatched_a, unmatched_b = map(
        F.col, ("only_a", "only_b", "odd_a", "odd_b")
    )
    diffs = (
        with_costly_columns(pairs, names)
        .withColumns({"words_a": words_a, "words_b": words_b})
        .transform(with_costly_columns, diff_columns)
        .withColumns(
            {
                "odd_a": _unmatched_words(only_a, only_b),
                "odd_b": _unmatched_words(only_b, only_a),
            }
        )
    )
    summary = F.array(
        F.format_string(
            "same size: %s",
            _parse_size(F.col("name_a")) == _parse_size(F.col("name_b")),
        ),
        F.format_string("odd words: %d", F.size(unmatched_a) + F.size(unmatched_b)),
        F.format_string(
            "odd words on both sides: %d",
            F.least(F.size(unmatched_a), F.size(unmatched_b)),
        ),
        F.format_string(
            "odd letters on both sides: %d",
            F.least(_longest(unmatched_a), _longest(unmatched_b)),
        ),
    )
    return diffs.select(
        *pairs.columns, F.concat(summary, unmatched_a, unmatched_b).alias("evidence")
    )


def _fit(examples: DataFrame) -> PipelineModel:
    stages = [
        HashingTF(inputCol="evidence", outputCol="features", numFeatures=2**13),
        LogisticRegression(
            weightCol="weight", regParam=0.001, standardization=False, maxIter=25
        ),
    ]
    return Pipeline(stages=stages).fit(
        with_prior(examples, [0.0, 1.0], evidence=F.array())
    )


def _prediction_columns() -> list[Column]:
    probability = vector_to_array(F.col("probability"))[1]
    return [
        probability.alias("match_probability"),
        (probability >= 0.5).alias("predicted_same"),
    ]


def train(pairs: DataFrame, num_folds: int = 3) -> TrainingResult:
    """Train on the pairs with a ``same_product`` label and score all pairs out of fold."""
    examples = _with_diff_features(pairs).withColumn(
        "label", F.col("same_product").cast("double")
    )
    pair_key = F.array_sort(F.array("producto_a", "producto_b"))
    model, scored = cross_fit(examples, pair_key, _fit, num_folds)
    return TrainingResult(
        model, scored.select("pair_id", "same_product", *_prediction_columns())
    )


def predict_matches(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Add the match probability and predicted label for ``producto_a`` and ``producto_b``."""
    return model.transform(_with_diff_features(pairs)).select(
        *pairs.columns, *_prediction_columns()
    )
