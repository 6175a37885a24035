"""Merkle manifests: a root hash that commits to a corpus, and an inclusion proof per document.

Each source has a tree over its documents, and a top-level tree combines the sources' *subroots*. At
each level, groups of ``arity`` consecutive nodes are hashed into a parent until one node remains.
Hashes are SHA-256 in lower-case hexadecimal, and a parent hashes its children's hex strings.

Each node is stored in the row of its first leaf, so its siblings are at fixed row offsets and can
be read with ``lag`` and ``lead``. A window partition covers one block of a tree rather than a whole
source, and several levels share its shuffle. The block roots become the rows of the next tier.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.scaling.joins import apply_bloom_filter, salted_join
from shelfprice.scaling.ordering import with_preceding_total
from shelfprice.scaling.rows import first_per_key
from shelfprice.sources.storage import store

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
# A block is the largest full subtree of at most this many rows. Its size does not affect the hashes.
BLOCK_ROWS = 4096

_PROOF_SCHEMA = "array<struct<left: string, right: string>>"


class _Forest(NamedTuple):
    """Merkle trees built tier by tier. ``tops`` holds the root ``node`` of each ``tree``."""

    tiers: list[DataFrame]
    tops: DataFrame


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<text>``, or as ``-`` if null.

    The length prefix makes field boundaries unambiguous and distinguishes empty strings from null.
    """
    texts = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    prefixed_fields = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return _digest(*(F.coalesce(field, F.lit("-")) for field in prefixed_fields))


def _build_block_subtrees(nodes: DataFrame, arity: int, num_levels: int) -> DataFrame:
    """Add each row's ``block`` and in-block proof ``steps``; a block's first row holds its root."""
    block_size = arity**num_levels
    block_window = Window.partitionBy("tree", "block").orderBy("position")
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    df = nodes.withColumn("block", F.expr(f"position div {block_size}"))
    df = df.withColumn("size", F.count("*").over(full_window))

    for level in range(num_levels):
        stride, row_index = arity**level, F.col("position") % block_size
        node_index = F.floor(row_index / stride)
        child_index = node_index % arity
        num_children = F.least(
            F.ceil(F.col("size") / stride) - (node_index - child_index), F.lit(arity)
        )
        offsets = range(1, arity)
        left = [
            F.when(
                child_index >= offset, F.lag("node", offset * stride).over(block_window)
            )
            for offset in offsets
        ]
        right = [
            F.when(
                child_index + offset < num_children,
                F.lead("node", offset * stride).over(block_window),
            )
            for offset in offsets
        ]
        siblings = F.struct(
            F.concat_ws("", *reversed(left)).alias("left"),
            F.concat_ws("", *right).alias("right"),
        )
        # Only a tree's first block can contain its root.
        is_below_root = (F.col("block") > 0) | (F.col("size") > stride)
        df = df.withColumn(
            f"step_{level}", F.when(is_below_root & (row_index % stride == 0), siblings)
        )
        is_first_child = row_index % (stride * arity) == 0
        parent_hash = F.when(is_first_child, _digest("node", f"step_{level}.right"))
        df = df.withColumn(
            "node", F.when(is_below_root, parent_hash).otherwise(F.col("node"))
        )

    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    steps = (
        F.last(f"step_{level}", ignorenulls=True).over(running_window)
        for level in range(num_levels)
    )
    return df.select(
        *nodes.columns, "block", F.array_compact(F.array(*steps)).alias("steps")
    )


def _build_forest(
    nodes: DataFrame, order_by: Sequence[str], arity: int, block_rows: int
) -> _Forest:
    """Build each ``tree`` from the ``node`` hashes of materialized rows, sorted by ``order_by``."""
    max_nodes = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
    nodes = with_preceding_total(nodes, "position", F.lit(1), order_by, ["tree"])
    tiers = []
    while max_nodes > 1 or not tiers:
        num_levels = 1
        while arity**num_levels < max_nodes and arity ** (num_levels + 1) <= block_rows:
            num_levels += 1
        tiers.append(_build_block_subtrees(nodes, arity, num_levels))
        block_roots = tiers[-1].filter(F.col("position") % arity**num_levels == 0)
        nodes = store(
            block_roots.select("tree", F.col("block").alias("position"), "node")
        )
        max_nodes = -(-max_nodes // arity**num_levels)
    return _Forest(tiers, nodes)


def _propagate_proofs(forest: _Forest, roots: DataFrame) -> DataFrame:
    """Propagate the columns of ``roots`` to the leaves, prepending each tier's steps to ``proof``."""
    propagated_cols = [name for name in roots.columns if name != "tree"]
    df = roots.withColumn("position", F.lit(0).cast("long"))
    for tier in reversed(forest.tiers):
        parents = store(
            df.select("tree", F.col("position").alias("block"), *propagated_cols)
        )
        df = tier.join(parents, ["tree", "block"]).withColumn(
            "proof", F.concat("steps", "proof")
        )
    return df


def with_proofs(
    leaves: DataFrame, arity: int = ARITY, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with ``doc_id``, ``source`` and ``leaf``.

    A proof lists the ``left`` and ``right`` sibling hashes at each level, from the leaf up. Leaves
    are sorted by id (nulls first), then by hash; sources are sorted bytewise (nulls first).
    Duplicate rows become separate leaves. Existing columns are preserved unless they share a name
    with an output column. Empty input produces empty output.
    """
    if arity < 2:
        raise ValueError("A parent needs room for at least two children")
    # Wrapping source in a struct makes it a null-safe key. The copy id lets duplicate rows be split
    # across partitions.
    nodes = leaves.drop("subroot", "root", "proof").select(
        F.struct("source").alias("tree"),
        F.col("leaf").alias("node"),
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("copy"),
    )
    source_forest = _build_forest(
        store(nodes), ["row.doc_id", "node", "copy"], arity, block_rows
    )
    subroots = source_forest.tops.select(
        F.lit(0).alias("tree"),
        "node",
        F.col("tree").alias("own"),
        F.col("node").alias("subroot"),
    )
    corpus_tree = _build_forest(subroots, ["own"], arity, block_rows)

    root = corpus_tree.tops.select("tree", "node", F.array().cast(_PROOF_SCHEMA)).toDF(
        "tree", "root", "proof"
    )
    subroot_proofs = _propagate_proofs(corpus_tree, root).select(
        F.col("own").alias("tree"), "subroot", "root", "proof"
    )
    return _propagate_proofs(source_forest, subroot_proofs).select(
        "row.*", "subroot", "root", "proof"
    )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, arity: int = ARITY
) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``leaf``, plus the ``with_proofs`` columns.

    Full texts are hashed in the scan stage. The hashes do not cover columns outside ``fields``.
    """
    return with_proofs(
        docs.select("doc_id", "source", leaf_hash(fields).alias("leaf")), arity
    )


def fold_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root hash from a leaf and its proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step["left"], node, step["right"])
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash a proof's siblings, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return _digest(F.array_join(siblings, ""))


def with_verification_results(manifest: DataFrame, leaf: Column | str) -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf``, and ``verified``, true if it equals ``root``."""
    recomputed_roots = manifest.withColumn("folded_root", fold_proof(leaf))
    matches_root = F.col("folded_root") == F.col("root")
    return recomputed_roots.withColumn(
        "verified", F.coalesce(matches_root, F.lit(False))
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Verify each document against ``root`` and return its ``doc_id`` and a ``verified`` flag.

    Only the root has to be trusted, not the manifest. ``docs`` may be any subset of the corpus.
    Altered and added documents fail verification, and each duplicate row is verified separately.
    """
    leaves = store(docs.select("doc_id", leaf_hash(fields).alias("leaf")))
    proofs = first_per_key(manifest.select("leaf", "proof"), ["leaf"], ["proof"])
    leaves_with_proofs = salted_join(leaves, proofs, ["leaf"], "left").withColumn(
        "root", F.lit(root)
    )
    return with_verification_results(leaves_with_proofs, "leaf").select(
        "doc_id", "verified"
    )


def diff_manifests(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each ``doc_id`` whose rows differ between two stored manifests, without reading text.

    ``change`` is ``added``, ``removed`` or ``altered``, based on ``rows_gained`` and ``rows_lost``.
    An extra duplicate of a row counts as an addition, and null ids are grouped as one id. A source
    with the same subroot on both sides is unchanged, and a Bloom filter drops most such leaves
    before the shuffle. Other columns are ignored, and either manifest may be empty.
    """
    columns = ["doc_id", "leaf", "subroot"]
    old_rows = before.select(*columns, F.lit(-1))
    new_rows = after.select(*columns, F.lit(1))
    signed_rows = old_rows.union(new_rows).toDF(*columns, "net")
    net_count = F.sum("net").alias("net")
    changed_subroots = signed_rows.groupBy("subroot").agg(net_count).filter("net != 0")
    leaf_deltas = (
        apply_bloom_filter(signed_rows, changed_subroots, "subroot")
        .groupBy("doc_id", "leaf")
        .agg(net_count)
    )

    rows_gained, rows_lost = (
        F.sum(F.greatest(sign * F.col("net"), F.lit(0))) for sign in (1, -1)
    )
    change_type = (
        F.when(rows_lost == 0, "added")
        .when(rows_gained == 0, "removed")
        .otherwise("altered")
    )
    agg_exprs = (
        change_type.alias("change"),
        rows_gained.alias("rows_gained"),
        rows_lost.alias("rows_lost"),
    )
    return leaf_deltas.filter("net != 0").groupBy("doc_id").agg(*agg_exprs)
