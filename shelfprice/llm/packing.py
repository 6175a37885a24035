"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Pieces are ranked by length and assigned round-robin to pools of bounded size, so every pool has
the length distribution of the whole corpus. Each pool is packed by an island-model genetic
algorithm. An island is a Spark group; between epochs a shuffle migrates its best packing to the
next island in its pool. The search uses only lengths and is seeded, so retries are deterministic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfprice.functions.expressions import bind
from shelfprice.llm.grouping import Island
from shelfprice.llm.token_ids import ID_TYPE, DocumentEncoder
from shelfprice.scaling.ordering import with_row_number
from shelfprice.scaling.rows import first_per_key
from shelfprice.sources.storage import store

SEQUENCE_TOKENS = 2048

_PACKINGS_SCHEMA = pa.schema(
    {
        "pool": pa.int64(),
        "island": pa.int32(),
        "elite": pa.bool_(),
        "cost": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "bins": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. Each pool wastes about one sequence, so larger pools pack tighter.

    An island's epoch ends after about ``patience`` consecutive offspring fail to reduce the
    sequence count.
    """

    pool_pieces: int = 16_384
    islands: int = 3
    population: int = 4
    epochs: int = 3
    patience: int = 80
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it every ``sequence_tokens`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, ``length`` and
    ``token_bytes``. A null or empty text yields one piece containing only the end id. Every row
    yields its own pieces, even with a null or duplicate id. Other columns are ignored, and the
    input may be empty.
    """
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_path, end_id)
    encoded = docs.select("doc_id", encoder.token_bytes("text").alias("whole"))
    bytes_per_piece = F.lit(sequence_tokens * ID_TYPE.itemsize)

    def split_into_pieces(token_bytes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(token_bytes), bytes_per_piece)
        return F.transform(
            starts, lambda start: F.substring(token_bytes, start, bytes_per_piece)
        )

    pieces = bind(F.col("whole"), split_into_pieces)
    return encoded.select(
        "doc_id", F.posexplode(pieces).alias("piece", "token_bytes")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * sequence_tokens).alias("start"),
        (F.length("token_bytes") / ID_TYPE.itemsize).cast("long").alias("length"),
        "token_bytes",
    )


def _assign_pools(piece_lengths: DataFrame, num_pools: int) -> DataFrame:
    ranked = with_row_number(
        piece_lengths, "rank", [F.desc("length"), "doc_id", "piece", "key"]
    )
    members = F.sort_array(F.collect_list(F.struct("rank", "key", "length")))
    pools = ranked.groupBy((F.col("rank") % num_pools).alias("pool")).agg(
        members.alias("members")
    )
    lengths = F.col("members.length").cast("array<int>")
    return pools.select(
        "pool", F.col("members.key").alias("keys"), lengths.alias("lengths")
    )


def _run_epoch(
    packings: DataFrame, epoch: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Evolve every island for one epoch. Only each island's elite row stores the pool's lengths."""

    def evolve_island(group: pa.Table) -> pa.Table:
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        if epoch == 0:
            population = island.founders(config.population)
        else:
            # Sort for determinism, as row order within a group is not guaranteed.
            population = sorted(
                (bins.values.to_numpy() for bins in group["bins"]), key=bytes
            )
        best = island.evolve(population, config.population, config.patience)
        survivors = [
            (
                pool_id,
                island_id,
                rank == 0,
                island.cost(bins),
                None if rank else lengths,
                bins,
            )
            for rank, bins in enumerate(bins.astype(np.int32) for bins in best)
        ]
        return pa.table(list(zip(*survivors)), schema=_PACKINGS_SCHEMA)

    return packings.groupBy("pool", "island").applyInArrow(
        evolve_island, from_arrow_schema(_PACKINGS_SCHEMA)
    )


def _migrate(packings: DataFrame, num_islands: int) -> DataFrame:
    """Copy each island's elite to the next island in its pool's ring."""
    current_and_next = F.array("island", (F.col("island") + 1) % num_islands)
    target_islands = F.when(F.col("elite"), current_and_next).otherwise(
        F.array("island")
    )
    return packings.withColumn("island", F.explode(target_islands))


def _find_best_packings(
    pools: DataFrame, num_pools: int, capacity: int, config: SearchConfig
) -> DataFrame:
    island_ids = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias(
        "island"
    )
    packings = pools.select("pool", "lengths", island_ids)
    # The rows are small but expensive to process, so Spark would coalesce them into too few tasks.
    max_partitions = int(pools.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(num_pools * config.islands, max_partitions)
    for epoch in range(config.epochs):
        if epoch:
            packings = _migrate(packings, config.islands)
        packings = _run_epoch(
            packings.repartition(num_partitions, "pool", "island"),
            epoch,
            capacity,
            config,
        )
    best_packings = first_per_key(packings.where("elite"), ["pool"], ["cost", "island"])
    return best_packings.select("pool", "bins")


def pack_pieces(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    No pool uses more sequences than best-fit decreasing would. Pieces require ``doc_id``,
    ``piece`` and a ``length`` from 1 to ``sequence_tokens``; other lengths raise ``ValueError``.
    Length ties are broken by id, and duplicate pieces are each packed. Other columns are preserved
    unless they share a name with an output column. Empty input returns an empty DataFrame.
    """
    row = F.struct("*").alias("row")
    keyed = pieces.drop("sequence_id", "offset").select(
        row, F.monotonically_increasing_id()
    )
    stored = store(keyed.toDF("row", "key"))
    piece_lengths = stored.select("key", "row.doc_id", "row.piece", "row.length")
    has_valid_length = F.col("length").between(1, sequence_tokens)
    num_pieces, num_valid = piece_lengths.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces do not have 1 to {sequence_tokens} tokens"
        )

    num_pools = max(1, -(-num_pieces // config.pool_pieces))
    pools = store(_assign_pools(piece_lengths, num_pools))
    packed = pools.join(
        _find_best_packings(pools, num_pools, sequence_tokens, config), "pool"
    )
    members = F.posexplode(F.arrays_zip("keys", "lengths", "bins")).alias(
        "rank", "member"
    )
    assignments = packed.select("pool", members).select(
        "rank",
        F.col("member.keys").alias("key"),
        F.col("member.lengths").alias("length"),
        (F.col("pool") * config.pool_pieces + F.col("member.bins")).alias(
            "sequence_id"
        ),
    )
    end_offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("rank"))
    offsets = assignments.select(
        "key", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )
    return stored.join(offsets, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``token_bytes`` with the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_bytes")))
    concatenated = F.aggregate(
        "pieces.token_bytes", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated.alias("token_bytes"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
