"""Connected components that scale to long chains and high-degree nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from quotemill.operators.joins import skew_join
from quotemill.sources.scratch import materialize


def _contraction_labels(edges: DataFrame, step: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours under this step's ordering.

    The first ordering is by node ID; later ones are pseudorandom. Each is used for two steps, which collapses any star.
    """

    def sort_key(node_col: str) -> Column:
        return xxhash64(node_col, lit(step // 2)) if step >= 2 else col(node_col)

    min_endpoint = when(sort_key("a") <= sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("near")
    )
    return candidates.groupBy("node").agg(
        min_by("near", sort_key("near")).alias("label")
    )


def _relabel(df: DataFrame, col_name: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(
        col("node").alias(col_name), col("label").alias("merged_into")
    )
    return (
        skew_join(df, mapping, [col_name], "left")
        .withColumn(col_name, coalesce("merged_into", col_name))
        .drop("merged_into")
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return materialize(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` (minimum node ID) and component `size` of each non-isolated `node` in edges (`a`, `b`).

    The graph is contracted until no edges remain (Bögeholz, Brand and Todor, 2020). Each randomised step removes
    a constant fraction of the nodes on average and adds no edges, so O(log n) steps are expected.
    """
    edges = _distinct_edges(edges)
    label_stack = []
    while not edges.isEmpty():
        label_stack.append(materialize(_contraction_labels(edges, len(label_stack))))
        edges = _distinct_edges(
            _relabel(_relabel(edges, "a", label_stack[-1]), "b", label_stack[-1])
        )
    labels = label_stack.pop() if label_stack else edges.toDF("node", "label")
    while label_stack:
        labels = _relabel(label_stack.pop(), "label", labels)
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_join(labels, components, ["label"]).drop("label")


def connected_groups(symbols: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct `symbol` with the minimum symbol and the size of its connected component."""
    joined = (
        symbols.select("symbol")
        .distinct()
        .join(connected_components(edges), col("symbol") == col("node"), "left")
    )
    return joined.select(
        "symbol",
        coalesce("component", "symbol").alias("group_symbol"),
        coalesce("size", lit(1)).alias("group_size"),
    )
