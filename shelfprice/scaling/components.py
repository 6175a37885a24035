"""Connected components by alternating large-star and small-star steps.

The number of iterations is logarithmic in the component size, so long chains are cheap
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.scaling.joins import HotKeys
from shelfprice.sources.storage import iterate


def _unpivot_endpoints(edges: DataFrame) -> DataFrame:
    return edges.unpivot([], ["high", "low"], "end", "node")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    by_low = edges.withColumnRenamed("low", "node")
    joined = hot_keys.join(by_low, _get_min_neighbours(edges), "left")
    return joined.select("high", F.coalesce("least", "node").alias("low")).distinct()


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    by_high = edges.withColumnRenamed("high", "node")
    high = F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low"))
    joined = hot_keys.join(by_high, _get_min_neighbours(edges))
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _contract(edges: DataFrame) -> DataFrame:
    hot_keys = HotKeys(_unpivot_endpoints(edges), ["node"])
    return _small_star(_large_star(edges, hot_keys), hot_keys)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _unpivot_endpoints(edges).groupBy("node")
    degrees = nodes.agg(
        F.count("*").alias("all"), F.count_if(F.col("end") == "high").alias("down")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("all") > 1)).isEmpty()


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each ``id`` in the edges (``id_a``, ``id_b``) to its component's minimum ID, ``root``.

    Root nodes themselves are excluded from the result.
    """
    edges = pairs.filter("id_a != id_b").select(
        F.greatest("id_a", "id_b").alias("high"), F.least("id_a", "id_b").alias("low")
    )
    return iterate(edges, _contract, until=_is_star_forest).toDF("id", "root")
