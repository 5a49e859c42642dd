"""Distributed connected components, computed by repeatedly contracting task-local subgraphs."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightmill.operators.joins import salted_join
from insightmill.sources import materialize

LINK_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the smallest node in its `component`.

    In each iteration, tasks contract their local edges into stars, and stars that share a node are
    connected for the next iteration. Each batch emits a node once regardless of its degree, so
    high-degree nodes do not cause skew. Every iteration is materialized to truncate the lineage and
    tolerate executor loss.
    """
    parent_mappings = []
    for iteration in count():
        stars = materialize(_contract(edges, iteration), "components")
        parent_mappings.append(stars.select("node", "parent"))
        edges = stars.select(F.explode("others"), "parent")
        if edges.isEmpty():
            break
    labels = parent_mappings.pop().toDF("node", "component")
    for parents in reversed(parent_mappings):
        joined = salted_join(
            parents, labels.toDF("parent", "component"), ["parent"], ["node"]
        )
        labels = joined.select(
            "node", F.coalesce("component", "parent").alias("component")
        )
    return labels


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of `left[i]` and `right[i]` in place; `roots` maps indices to set minimums."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node with one star root as its `parent` and its remaining roots as `others`.

    Parents are chosen by a different hash in each iteration, so no node ordering is a worst case.
    Rows are clustered by parent so that the next iteration sees each new star in a single batch.
    """
    stars = edges.toDF("node", "root").mapInArrow(_build_local_stars, LINK_SCHEMA)
    hashed_roots = F.transform(
        "roots",
        lambda root: F.struct(F.xxhash64(root, F.lit(iteration)), root.alias("root")),
    )
    return (
        stars.groupBy("node")
        .agg(F.collect_set("root").alias("roots"))
        .withColumn("parent", F.array_min(hashed_roots)["root"])
        .select(
            "node", "parent", F.array_remove("roots", F.col("parent")).alias("others")
        )
        .hint("rebalance", "parent")
        .sortWithinPartitions("parent")
    )


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *np.split(node_indices, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
