"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join
from codestrata.runtime import iterate_until_converged


def find_connected_components(links_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. The smallest node itself is omitted.

    ``links_df`` holds undirected edges between ``node`` and ``other``. The steps never increase the edge count,
    converge in roughly logarithmically many iterations even on a chain, and only take the minimum of a node's
    neighbours rather than collecting them into a list.
    """
    edges_df = links_df.where("node <> other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    stars_df = iterate_until_converged(
        edges_df, lambda df: _small_star(_large_star(df))
    )
    return stars_df.selectExpr("high AS node", "low AS component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup_join(
        edges_df, min_neighbours_df.hint("merge"), ["low"], "left"
    ).selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS changed"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    return (
        lookup_join(edges_df, _find_min_neighbours(edges_df).hint("merge"), ["high"])
        .selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "changed OR low <> lowest AS changed",
        )
        .groupBy("high", "low")
        .agg(F.max("changed").alias("changed"))
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
