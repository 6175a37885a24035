"""Group the spelling variants of a word under the most frequent one.

Every prefix of a word is a node in the vocabulary's trie, and every suffix is a node in the trie of
reversed words. Splitting a word therefore gives a (prefix, suffix) pair of node ids. A split is
either a *skip*, which omits one letter between prefix and suffix, or a *gap*, where one could be
inserted. Two words have edit distance 1 if and only if a skip of one has the same pair as a skip or
gap of the other (Belazzougui, "Faster and Space-Optimal Edit Distance 1 Dictionary", 2009).

No hashing is involved, so matches need no verification, and the cost per word is linear in its
length. Words that share a pair are aggregated rather than self-joined.
"""

import string
from collections.abc import Iterator
from itertools import count, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.expressions import bind
from shelfprice.llm.batches import WorkerSingleton, batch_by_size
from shelfprice.scaling.joins import salted_join
from shelfprice.sources.storage import iterate, materialize, store

# ASCII letters and the upper quarter of Latin-1.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 5, 3
FORM_RATIO = 2

# Each partition of the sorted words assigns trie node ids from its own range of this size.
_NODE_IDS_PER_PARTITION = 1 << 40
# Assigning node ids takes about 50 bytes per letter, so batches are limited by size in bytes.
_BYTES_AT_ONCE = 1 << 18


def extract_word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return one row per ``word`` occurrence with its ``doc_id``. Only A-Z is lowercased.

    Null and empty texts produce no rows, and duplicate rows each count. Other columns are ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(pattern), 0)
    raw_word = F.col("run")
    # translate() is slow, so use it only where lower() could change non-ASCII letters.
    lowercased = F.when(
        F.octet_length(raw_word) == F.length(raw_word), F.lower(raw_word)
    ).otherwise(F.translate(raw_word, string.ascii_uppercase, string.ascii_lowercase))
    exploded = docs.select("doc_id", F.explode(matches).alias("run"))
    return exploded.select("doc_id", lowercased.alias("word"))


def count_words(
    occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the count ``n`` of each ``word`` that meets the minimum length and frequency."""
    n = F.count_if(F.length("word") >= min_letters).alias("n")
    return occurrences.groupBy("word").agg(n).filter(F.col("n") >= max(min_count, 1))


class _TriePath:
    """Tracks the node ids along the current trie path, root first, as sorted paths are visited."""

    def __init__(self, start_id: int, path: str = "", nodes: tuple[int, ...] = ()):
        self._numbers = count(start_id)
        self._path = path
        self._nodes = nodes

    def move_to(self, path: str, known_nodes: tuple[int, ...] = ()) -> tuple[int, ...]:
        """Advance to ``path``, reusing common-prefix or known node ids and assigning the rest."""
        reused = max(
            self._nodes[: len(commonprefix([self._path, path]))], known_nodes, key=len
        )
        self._path, self._nodes = path, (
            *reused,
            *islice(self._numbers, len(path) - len(reused)),
        )
        return self._nodes


def _compute_partition_boundaries(firsts: list[tuple[int, str]]) -> dict[int, tuple]:
    """Map each partition to its first path and the next partition's, each with its node ids."""
    trie_path = _TriePath(0)
    starts = [(path, trie_path.move_to(path)) for _, path in firsts]
    next_starts = [*starts[1:], ("", ())]
    return {
        partition_id: pair
        for (partition_id, _), pair in zip(firsts, zip(starts, next_starts))
    }


def build_trie_nodes(words: DataFrame) -> DataFrame:
    """Return the node ids of each word's ``prefixes`` and ``suffixes``, shortest first, by ``id``.

    Words are sorted into evenly sized partitions, regardless of any common prefix. A node shared
    across partitions always lies on the first path of some partition. Every task assigns the same
    ids to those few paths and takes the ids of its other nodes from its own range.
    """
    # The ">" and "<" markers are the roots of the two tries: the empty prefix and the empty suffix.
    word_paths = F.array(
        F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word"))
    )
    paths = words.select("id", F.explode(word_paths).alias("path")).orderBy("path")
    partitioned = materialize(paths.withColumn("slice", F.spark_partition_id()))
    first_paths = sorted(
        map(tuple, partitioned.groupBy("slice").agg(F.min("path")).collect())
    )
    boundaries = WorkerSingleton(
        words.sparkSession, _compute_partition_boundaries, first_paths
    )

    def assign_node_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie_path = None
        for batch in (
            b[span]
            for b in batches
            for span in batch_by_size(b["path"], _BYTES_AT_ONCE)
        ):
            partition_id, paths = batch["slice"][0].as_py(), batch["path"].to_pylist()
            start, (next_path, next_nodes) = boundaries.get()[partition_id]
            trie_path = trie_path or _TriePath(
                (partition_id + 1) * _NODE_IDS_PER_PARTITION, *start
            )
            nodes = [
                trie_path.move_to(p, next_nodes[: len(commonprefix([p, next_path]))])
                for p in paths
            ]
            is_forward = [path.startswith(">") for path in paths]
            yield pa.record_batch(
                {"id": batch["id"], "forward": is_forward, "nodes": nodes}
            )

    path_nodes = partitioned.mapInArrow(
        assign_node_ids, "id long, forward boolean, nodes array<long>"
    )
    return path_nodes.groupBy("id").agg(
        F.max_by("nodes", "forward").alias("prefixes"),
        F.min_by("nodes", "forward").alias("suffixes"),
    )


def _generate_prefix_suffix_pairs(words: DataFrame) -> DataFrame:
    """Return each word's (``prefix``, ``suffix``) pairs, flagging those that skip a letter.

    Deleting any letter from a run of identical letters gives the same word, so ``is_drop`` is set
    only for the first skip in the run.
    """
    prefixes = F.col("prefixes")
    suffixes = F.col("suffixes")

    def build_splits(letters: Column, n_skipped: int) -> Column:
        def split_at(prefix: Column, pos: Column) -> Column:
            suffix = F.get(suffixes, F.size(letters) - pos - n_skipped)
            is_skip = F.lit(n_skipped > 0)
            is_drop = is_skip & ~F.get(letters, pos).eqNullSafe(F.get(letters, pos - 1))
            fields = {
                "prefix": prefix,
                "suffix": suffix,
                "is_skip": is_skip,
                "is_drop": is_drop,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return F.transform(prefixes, split_at)

    splits = bind(
        F.split("word", ""),
        lambda letters: F.concat(*(build_splits(letters, n) for n in (0, 1))),
    )
    word_nodes = words.join(build_trie_nodes(words), "id")
    return word_nodes.select("id", F.inline(splits)).filter(F.col("suffix").isNotNull())


def _neighbours(words: DataFrame) -> DataFrame:
    """For each ``id`` with neighbours, return their count ``n_near`` and lowest id ``nearest``."""
    splits = store(_generate_prefix_suffix_pairs(words))
    join_keys = ["prefix", "suffix"]
    is_skip = F.col("is_skip")
    is_drop = F.col("is_drop")
    word_id = F.col("id")
    conditions = {"skip": is_skip, "drop": is_drop, "gap": ~is_skip}
    # A pair has at most one gap, and at most one skip per letter of the alphabet.
    pair_stats = splits.groupBy(join_keys).agg(
        *(F.count_if(cond).alias(f"{kind}s") for kind, cond in conditions.items()),
        *(
            F.min(F.when(cond, word_id)).alias(f"first_{kind}")
            for kind, cond in conditions.items()
        ),
    )
    shorter_id = F.when(is_drop, F.col("first_gap"))
    # The top-ranked word among a pair's skips gets no same-length candidate. This is safe because
    # the second-ranked word is no more frequent and cannot be its form.
    same_length_id = F.nullif("first_skip", word_id)
    n_matches = F.when(is_skip, F.col("skips") - 1 + shorter_id.isNotNull().cast("int"))
    min_id = F.when(is_skip, F.least(same_length_id, shorter_id)).otherwise(
        F.col("first_drop")
    )
    by_word = splits.join(pair_stats.filter("skips + gaps > 1"), join_keys).groupBy(
        "id"
    )
    return by_word.agg(
        F.sum(F.coalesce(n_matches, "drops")).alias("n_near"),
        F.min(min_id).alias("nearest"),
    )


def _jump_pointers(words: DataFrame) -> DataFrame:
    """Run one pointer-jumping step for words whose root is unresolved.

    Counts increase along a chain, so chains are short.
    """
    parents = words.select("id", "nearest", "root").toDF("nearest", "further", "root")
    updated = salted_join(
        words.filter("root IS NULL").drop("root"), parents, ["nearest"]
    )
    updated = updated.drop("nearest").withColumnRenamed("further", "nearest")
    return words.filter("root IS NOT NULL").unionByName(updated)


def group_spellings(counts: DataFrame, ratio: float = FORM_RATIO) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    Neighbours differ by one inserted, deleted or substituted code point. A word's form is its most
    frequent neighbour, with ties broken by code point order, if that neighbour is at least
    ``ratio`` times as frequent; otherwise it is null. The root is the end of the chain of forms.
    Counts of duplicate words are summed. Null or empty words and words without a positive count are
    dropped. Other columns are ignored, and the input may be empty.
    """
    if ratio <= 1:
        raise ValueError("The ratio must be above 1, or forms could lead in a circle")
    totals = counts.groupBy("word").agg(
        F.sum(F.when(F.col("word") != "", F.col("n"))).alias("n")
    )
    # Ids are assigned in order of preference, so the best neighbour has the lowest id.
    ranked = totals.filter("n > 0").orderBy(F.desc("n"), "word")
    words = store(ranked.withColumn("id", F.monotonically_increasing_id()))

    candidates = words.join(_neighbours(words), "id", "left").fillna(0, "n_near")
    candidates = candidates.withColumn("nearest", F.coalesce("nearest", "id"))
    candidates = candidates.join(words.toDF("form", "form_n", "nearest"), "nearest")
    has_form = F.col("form_n") >= ratio * F.col("n")
    form_cols = {name: F.when(has_form, F.col(name)) for name in ("form", "form_n")}
    with_forms = candidates.withColumns(
        {**form_cols, "root": F.when(~has_form, F.col("word"))}
    )
    resolved = iterate(
        with_forms, _jump_pointers, until=lambda df: df.filter("root IS NULL").isEmpty()
    )
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


def find_spelling_variants(docs: DataFrame) -> DataFrame:
    """Count words across the full corpus and apply ``group_spellings`` to the frequent ones."""
    return group_spellings(count_words(extract_word_occurrences(docs)))
