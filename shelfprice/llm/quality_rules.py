"""Heuristic quality rules, applied as a short-circuit cascade in native expressions.

Every rule is profiled on a random sample. The rules are then chained in one CASE expression, in
descending order of rejections per nanosecond, so evaluation stops at the first rule that rejects
a document. The order affects only the cost, never the result. No text is shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.expressions import bind

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WORD_WITHOUT_LETTER = r"(?<!\S)[^\s\p{L}]++(?!\S)"
NGRAM_SIZE = 8
SAMPLE_ROWS = 2000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Measures(NamedTuple):
    """Text measures available to rules. Each expression is computed only when a rule uses it."""

    text: Column
    words: Column
    n_lines: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column


class SampleOutcome(NamedTuple):
    """Count and per-rule timings of the sampled documents rejected by the same set of rules."""

    rejecting: frozenset[str]
    documents: int
    nanoseconds: Mapping[str, int]


Rule = Callable[[Measures], Column]
_MeasureStrategy = Callable[[Callable[[Measures], Column]], Column]


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _count(values: Column) -> Column:
    return F.size(values).cast("long")


def _count_duplicates(values: Column) -> Column:
    return _count(values) - _count(F.array_distinct(values))


def _count_consecutive_duplicates(words: Column) -> Column:
    return _count(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


# Each rule is true for the documents it rejects. All rules are language-independent.
BASE_RULES: Mapping[str, Rule] = {
    "too_short": lambda doc: doc.n_words < 20,
    "repeated_passages": lambda doc: 100 * doc.n_repeat_words > 30 * doc.n_words,
}
ADDITIONAL_RULES: Mapping[str, Rule] = {
    "odd_word_length": lambda doc: ~doc.word_chars.between(
        3 * doc.n_words, 12 * doc.n_words
    ),
    "symbol_heavy": lambda doc: 10 * doc.n_symbols > doc.n_words,
    "repeated_lines": lambda doc: 5 * doc.n_dup_lines > 2 * doc.n_lines,
    "shouting": lambda doc: 2 * _count_matches(doc.text, r"\p{Lu}") > doc.word_chars,
    "few_real_words": lambda doc: 2 * _count_matches(doc.text, WORD_WITHOUT_LETTER)
    > doc.n_words,
    "stuttering": lambda doc: 4 * _count_consecutive_duplicates(doc.words)
    > doc.n_words,
}


def _word_ngrams(words: Column) -> Column:
    """Return every n-gram of ``NGRAM_SIZE`` words as a space-separated string."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - NGRAM_SIZE + 1, F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.concat_ws(
            " ", word, *(words[i + n] for n in range(1, NGRAM_SIZE))
        ),
    )


def _duplicate_ngram_positions(windows: Column) -> Column:
    """Return the positions of the n-grams that occur more than once, in ascending order."""

    def keep_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram.window == F.get(sorted_ngrams, i - 1).window)
            | (ngram.window == F.get(sorted_ngrams, i + 1).window),
        )

    indexed = F.transform(
        windows, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
    )
    return F.sort_array(bind(F.sort_array(indexed), keep_duplicates).start)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by n-grams at these ascending positions, counting overlaps once."""
    ngram_size = F.lit(NGRAM_SIZE)
    increments = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), ngram_size)
    )
    return F.aggregate(increments, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _count_duplicate_ngram_words(windows: Column) -> Column:
    # Most texts have no duplicate n-grams, so a hash-based check lets them skip the sort.
    num_covered = bind(_duplicate_ngram_positions(windows), _count_covered_words)
    return F.when(_count_duplicates(windows) > 0, num_covered).otherwise(0)


def _build_measures(text: Column, words: Column) -> Measures:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return Measures(
        text=text,
        words=words,
        n_lines=_count(lines),
        n_words=_count(words),
        word_chars=F.length(F.array_join(words, "")).cast("long"),
        n_symbols=_count_matches(text, SYMBOL),
        n_dup_lines=bind(lines, _count_duplicates),
        n_repeat_words=bind(_word_ngrams(words), _count_duplicate_ngram_words),
    )


def _with_lazy_measures(use: Callable[[Measures], Column]) -> Column:
    """Apply ``use`` to a row's measures. Words are split once; the rest is evaluated lazily."""
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    return bind(words, lambda bound_words: use(_build_measures(text, bound_words)))


def _with_precomputed_measures(use: Callable[[Measures], Column]) -> Column:
    """Like ``_with_lazy_measures``, but precompute all ``COUNTS`` so that rules can reuse them."""

    def with_counts(doc: Measures) -> Column:
        counts = F.array(*(getattr(doc, name) for name in COUNTS))
        return bind(
            counts,
            lambda bound_counts: use(
                doc._replace(**{n: bound_counts[i] for i, n in enumerate(COUNTS)})
            ),
        )

    return _with_lazy_measures(with_counts)


def _nano_time() -> Column:
    return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")


def _time_rule(rejects: Column) -> Column:
    """Return a rule's result and duration. Fields evaluate in order, so the clock is read last."""
    result = F.coalesce(rejects, F.lit(False)).alias("rejects")
    return bind(
        _nano_time(),
        lambda start_ns: F.struct(
            result, (_nano_time() - start_ns).alias("nanoseconds")
        ),
    )


def profile_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule],
    sample_rows: int = SAMPLE_ROWS,
    measure_strategy: _MeasureStrategy = _with_lazy_measures,
) -> list[SampleOutcome]:
    """Run and time every rule on about ``sample_rows`` documents sampled from the whole input."""
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    timed_results = measure_strategy(
        lambda doc: F.array(*(_time_rule(rule(doc)) for rule in rules.values()))
    )
    total_times = F.array(
        *(F.sum(F.col("trials")[i].nanoseconds) for i in range(len(rules)))
    )
    by_outcome = sample.select(timed_results.alias("trials")).groupBy("trials.rejects")
    return [
        SampleOutcome(
            frozenset(name for name, rejects in zip(rules, reject_flags) if rejects),
            num_docs,
            dict(zip(rules, nanoseconds)),
        )
        for reject_flags, num_docs, nanoseconds in by_outcome.agg(
            F.count("*"), total_times
        ).collect()
    ]


def cascade_order(
    rule_names: Sequence[str], outcomes: Sequence[SampleOutcome]
) -> list[str]:
    """Order rules by rejections per unit cost, measured on documents that pass the earlier rules.

    Rules that reject none of those come last, cheapest first.
    """

    def get_priority(name: str) -> tuple[float, int]:
        num_rejected = sum(
            group.documents for group in outcomes if name in group.rejecting
        )
        cost = sum(group.nanoseconds[name] for group in outcomes)
        return num_rejected / max(cost, 1), -cost

    order = []
    while remaining := [name for name in rule_names if name not in order]:
        order.append(max(remaining, key=get_priority))
        outcomes = [group for group in outcomes if order[-1] not in group.rejecting]
    return order


def _build_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule],
    sample_rows: int,
    measure_strategy: _MeasureStrategy,
) -> Rule:
    """Build a predicate that is true for documents that pass the base rules and ``rules``."""
    rules = {**rules, **BASE_RULES}
    first, *rest = cascade_order(
        list(rules), profile_rules(docs, rules, sample_rows, measure_strategy)
    )

    def passes_rules(doc: Measures) -> Column:
        case_expr = F.when(rules[first](doc), False)
        for name in rest:
            case_expr = case_expr.when(rules[name](doc), False)
        return case_expr.otherwise(True)

    return passes_rules


def filter_by_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = ADDITIONAL_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows whose ``text`` passes the base rules and ``rules``, preserving all columns.

    Each row is evaluated independently on its full text, so duplicates are all kept or all dropped,
    and no other column affects the result. Null and empty texts are rejected as too short. Empty
    input returns an empty DataFrame.
    """
    return docs.filter(
        _with_lazy_measures(
            _build_cascade(docs, rules, sample_rows, _with_lazy_measures)
        )
    )


def with_rule_verdicts(
    docs: DataFrame,
    rules: Mapping[str, Rule] = ADDITIONAL_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add each full text's ``COUNTS``, ``base_failed``, and ``kept`` as in ``filter_by_rules``.

    ``word_chars`` counts code points in words, ``n_dup_lines`` non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` words in 8-grams that occur more than once. Null and empty
    texts have zero counts and fail. Every row is returned, including duplicates, and input columns
    that share a name with an output column are replaced. Empty input returns an empty DataFrame.
    """
    passes_rules = _build_cascade(docs, rules, sample_rows, _with_precomputed_measures)

    def build_report(doc: Measures) -> Column:
        counts = (getattr(doc, name).alias(name) for name in COUNTS)
        base_failed = F.greatest(*(rule(doc) for rule in BASE_RULES.values()))
        flags = base_failed.alias("base_failed"), passes_rules(doc).alias("kept")
        return F.array(F.struct(*counts, *flags))

    return docs.drop(*COUNTS, "base_failed", "kept").select(
        "*", F.inline(_with_precomputed_measures(build_report))
    )
