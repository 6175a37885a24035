"""Stateful streaming operators that keep per-key state in Spark's state store.

A batch looks up only its own keys, so its cost does not depend on the length of the history.
There is no watermark: late rows are always processed, and state is never evicted.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.expressions import shipped
from shelfprice.operators.history import ITEM_KEY

# A pack holds one record per day for one item and micro-batch. Days count from the Unix epoch.
_DAILY_PRICE_DTYPE = np.dtype([("day", "<i4"), ("row_seq", "<i8"), ("price", "<f8")])
_NO_DAY, _NO_ROW_SEQ = -(1 << 31), -(1 << 63)
# The items of a micro-batch are hashed into this many groups and packed one group at a time.
_PACKING_GROUPS = 1024
_PACKED_PRICES_SCHEMA = "retailer string, product string, prices binary"
_CHANGES_SCHEMA = """
    retailer string, product string, valid_from date, valid_to date, price double,
    previous_day date, previous_price double, observations bigint"""


def _deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the first row per key within each Arrow batch, ordered by ``order_by``.

    Stateful operators do no map-side combine before their shuffle. This prevents a hot key in a
    micro-batch from overloading a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name] for name in (*keys, order_by)}
            indexed = pa.table(columns | {"_place": np.arange(len(batch))}).sort_by(
                order_by
            )
            first_rows = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("_place", "first")]
            )
            yield batch.take(first_rows["_place_first"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit each key once, in its first micro-batch. Assumes rows sharing a key are duplicates."""
    return _deduplicate_within_batches(stream, [key], key).dropDuplicates([key])


def _change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any given column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return differs


def _deduplicate_daily_prices(
    items: np.ndarray, prices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the price with the lowest ``row_seq`` per item and day, sorted by item index and day."""
    order = np.lexsort((prices["row_seq"], prices["day"], items))
    first_indices = order[_change_mask(items[order], prices["day"][order])]
    return items[first_indices], prices[first_indices]


def _pack_prices(observations: pa.Table) -> pa.Table:
    """Return one row per item, with its daily ``prices`` serialized as bytes."""
    aggregations = [(name, "list") for name in _DAILY_PRICE_DTYPE.names]
    grouped = observations.group_by(list(ITEM_KEY), use_threads=False).aggregate(
        aggregations
    )
    prices = np.empty(len(observations), _DAILY_PRICE_DTYPE)
    for name in _DAILY_PRICE_DTYPE.names:
        prices[name] = pc.list_flatten(grouped[f"{name}_list"]).to_numpy()
    items = pc.list_parent_indices(grouped["day_list"].combine_chunks()).to_numpy()
    items, prices = _deduplicate_daily_prices(items, prices)
    offsets = (
        np.searchsorted(items, np.arange(len(grouped) + 1))
        * _DAILY_PRICE_DTYPE.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(prices.tobytes())]
    packs = pa.Array.from_buffers(pa.large_binary(), len(grouped), buffers)
    return grouped.select(list(ITEM_KEY)).append_column(
        "prices", packs.cast(pa.binary())
    )


def _build_intervals(items: np.ndarray, prices: np.ndarray) -> dict[str, np.ndarray]:
    """Build the constant-price intervals of multiple items, as column arrays."""
    items, prices = _deduplicate_daily_prices(items, prices)
    days, amounts = prices["day"], prices["price"]
    bounds = np.flatnonzero(np.append(_change_mask(items, amounts), True))
    starts = bounds[:-1]
    ends = bounds[1:]
    is_item_boundary = np.append(_change_mask(items), True)
    return {
        "item": items[starts],
        "valid_from": days[starts],
        "valid_to": np.where(
            is_item_boundary[ends], _NO_DAY, days.take(ends, mode="clip")
        ),
        "price": amounts[starts],
        "previous_day": np.where(is_item_boundary[starts], _NO_DAY, days[starts - 1]),
        "previous_price": np.where(is_item_boundary[starts], 0.0, amounts[starts - 1]),
        "observations": ends - starts,
    }


def _diff_intervals(
    old: dict[str, np.ndarray], new: dict[str, np.ndarray]
) -> dict[str, pa.Array]:
    """Return inserted and updated intervals, plus a key-only tombstone for each deleted one."""
    combined = {name: np.concatenate([old[name], new[name]]) for name in new}
    order = np.lexsort((combined["valid_from"], combined["item"]))
    combined, is_old = {
        name: values[order] for name, values in combined.items()
    }, order < len(old["item"])
    is_last_version = np.roll(
        _change_mask(combined["item"], combined["valid_from"]), -1
    )
    is_changed = is_last_version & _change_mask(*combined.values())
    has_no_previous = is_old | (combined["previous_day"] == _NO_DAY)
    null_masks = {
        "valid_to": is_old | (combined["valid_to"] == _NO_DAY),
        "price": is_old,
        "previous_day": has_no_previous,
        "previous_price": has_no_previous,
        "observations": is_old,
    }
    columns = {
        name: pa.array(combined[name], mask=null_masks.get(name)).filter(is_changed)
        for name in combined
    }
    date_columns = ("valid_from", "valid_to", "previous_day")
    return columns | {name: columns[name].cast(pa.date32()) for name in date_columns}


def _compute_batch_changes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Diff each item's intervals with and without the pack of the current ``micro_batch``."""
    for batch in filter(len, batches):
        packs = batch["packs"].flatten()
        parent_indices = pc.list_parent_indices(batch["packs"])
        is_prior_pack = pc.not_equal(
            packs.field("micro_batch"), batch["micro_batch"].take(parent_indices)
        )
        sizes = (
            pc.binary_length(packs.field("prices")).to_numpy()
            // _DAILY_PRICE_DTYPE.itemsize
        )
        prices = np.frombuffer(
            b"".join(packs.field("prices").to_pylist()), _DAILY_PRICE_DTYPE
        )
        items = np.repeat(parent_indices.to_numpy(), sizes)
        is_prior = np.repeat(is_prior_pack.to_numpy(zero_copy_only=False), sizes)
        changes = _diff_intervals(
            _build_intervals(items[is_prior], prices[is_prior]),
            _build_intervals(items, prices),
        )
        row_indices = changes.pop("item")
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in ITEM_KEY} | changes
        )


def compute_interval_changes(observations: DataFrame) -> DataFrame:
    """Return the constant-price intervals changed by each micro-batch of price observations.

    Each row is keyed by item and ``valid_from`` and holds the interval's current ``valid_to``,
    ``price`` and ``observations``, plus the ``previous_day`` and ``previous_price`` before it. All
    of these are null (a tombstone) if a late observation has deleted the interval.

    An item's state is a native aggregate: one *pack* of serialized daily prices per micro-batch it
    appeared in, regardless of duplicate rows. Interval computation is vectorized across items.
    """
    row_seq = F.coalesce("row_seq", F.lit(_NO_ROW_SEQ)).alias("row_seq")
    prices = observations.select(
        *ITEM_KEY, F.unix_date("price_day").alias("day"), row_seq, "price"
    )
    # In a stream this is the micro-batch timestamp, which is checkpointed and stable on retry.
    batch_timestamp = F.unix_micros(F.current_timestamp())
    return (
        _deduplicate_within_batches(prices, [*ITEM_KEY, "day"], "row_seq")
        .withColumn("group", F.pmod(F.xxhash64(*ITEM_KEY), F.lit(_PACKING_GROUPS)))
        .groupBy("group")
        .applyInArrow(shipped(_pack_prices), _PACKED_PRICES_SCHEMA)
        .withColumn("micro_batch", batch_timestamp)
        .groupBy(*ITEM_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("micro_batch", "prices"))).alias(
                "packs"
            )
        )
        .withColumn("micro_batch", batch_timestamp)
        .mapInArrow(shipped(_compute_batch_changes), _CHANGES_SCHEMA)
    )
