"""Near-duplicate detection with SimHash (Charikar, 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the
search, so any number of identical texts contributes a single entry.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfprice.llm.batches import map_text_batches, row_hash
from shelfprice.llm.pigeonhole import BITS, bit_matrix, find_hamming_links
from shelfprice.scaling.components import find_component_roots
from shelfprice.scaling.joins import salted_join
from shelfprice.scaling.rows import first_per_key
from shelfprice.sources.storage import store

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle A-Z and ASCII whitespace.
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += bit_matrix(batch).sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view(np.int64)[0]
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    A-Z is lowercased, and every occurrence of a shingle counts. A text shorter than one shingle is
    treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_text_batches(hash_batch, LongType(), text)


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add each fingerprint's connected component ``root``. Expects stored, distinct input."""
    roots = find_component_roots(find_hamming_links(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    joined = fingerprints.join(roots, "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, ignoring other columns.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Texts without words are matched
    like any other. Duplicate rows are preserved, and sharing an id does not connect rows. Rows with
    a null id can still connect others; a component with only null ids has a null ``component_id``.
    Empty input returns an empty DataFrame.
    """
    hashed = store(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    fingerprints = store(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    )
    members = store(_with_component_roots(fingerprints, max_distance))
    component_ids = store(
        members.groupBy("root").agg(F.min("least").alias("component_id"))
    )
    labeled = salted_join(members, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return salted_join(hashed, labeled, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per component of ``find_near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept, with nulls ordered last. Ties are broken by row
    hash, and identical rows are deduplicated. ``docs`` is read twice.
    """
    rank = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", row_hash().alias("content")
    )
    ranked = docs.select(rank.alias("rank"), F.struct("*").alias("row"))
    hashed = ranked.select(
        "rank", simhash("row.text", shingle_words).alias("fingerprint")
    )
    fingerprints = store(first_per_key(hashed, ["fingerprint"], ["rank"]))
    canonical = first_per_key(
        _with_component_roots(fingerprints, max_distance), ["root"], ["rank"]
    )
    # A plain column as the join key lets the join reuse the deduplication shuffle.
    join_key = F.col("rank").cast("string").alias("key")
    deduplicated = first_per_key(ranked.select(join_key, "row"), ["key"], ["key"])
    return deduplicated.join(store(canonical.select(join_key)), "key", "semi").select(
        "row.*"
    )
