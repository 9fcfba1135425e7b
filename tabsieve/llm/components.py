"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step reconnects nodes to the smallest node in a neighbourhood, until every component is a star around its
smallest node. The edge count never grows, and the edges stay distributed and are materialised after every step.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, greatest, least

from tabsieve.llm.tables import look_up, materialise


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given pairs of integer node ids, return each ``node`` with its component's smallest id as ``component``.

    The smallest node of each component has no row of its own.
    """
    src_col, dst_col = pairs.columns
    edges = pairs.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    for step in cycle((_large_star, _small_star)):
        edges = materialise(edges.filter("high > low").distinct(), "edges")
        nodes = materialise(_compute_neighbourhood_stats(edges), "nodes")
        if nodes.filter("smallest < node AND degree > 1").isEmpty():
            break
        edges = step(edges, nodes)
    return edges.toDF("node", "component")


def _compute_neighbourhood_stats(edges: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and the ``smallest`` id among the node and its neighbours."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("smallest"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return look_up(edges.toDF("high", "node"), nodes, "node", "degree").selectExpr(
        "high", "smallest AS low"
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node in its neighbourhood."""
    joined_df = look_up(edges.toDF("node", "low"), nodes, "node", "degree")
    return joined_df.selectExpr(
        "if(low = smallest, node, low) AS high", "smallest AS low"
    )
