"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    xxhash64,
)

from wheelsdown.llm.skew import salted_join
from wheelsdown.llm.tasks import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each vertex (``member``) to the smallest vertex in its component (``root``).

    ``pairs`` is a two-column edge list. Each round relabels every vertex with the minimum of itself
    and its neighbours, then drops self-loops. Vertex IDs should be hashes, because random ordering
    halves even a long chain in each round. Labels are then propagated back from the last round, so
    each step joins only that round's vertices.
    """
    edges = _stage_edges(pairs.toDF("low", "high"))
    labels_by_round = [_min_neighbour_labels(edges)]
    while not (edges := _contract_edges(edges, labels_by_round[-1])).isEmpty():
        labels_by_round.append(_min_neighbour_labels(edges))
    return reduce(
        _propagate_roots,
        (labels.drop("degree") for labels in reversed(labels_by_round)),
    )


def _stage_edges(pairs: DataFrame) -> DataFrame:
    endpoints = least("low", "high").alias("low"), greatest("low", "high").alias("high")
    return materialize(
        pairs.filter("low != high").select(*endpoints).distinct(), "edges"
    )


def _min_neighbour_labels(edges: DataFrame) -> DataFrame:
    """Return each ``member``, its ``degree`` and the minimum of it and its neighbours as ``root``."""
    by_vertex = edges.select(
        explode(array("low", "high")).alias("member"), "low"
    ).groupBy("member")
    return materialize(
        by_vertex.agg(F.min("low").alias("root"), count("*").alias("degree")), "names"
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    edges = edges.withColumn("edge", xxhash64("low", "high"))
    for endpoint in ("low", "high"):
        endpoint_labels = labels.withColumnRenamed("member", endpoint)
        labelled_edges = salted_join(
            edges, endpoint_labels, endpoint, count="degree", spread_by="edge"
        )
        edges = labelled_edges.withColumn(endpoint, col("root")).drop("root", "degree")
    return _stage_edges(edges)


def _propagate_roots(roots: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve each vertex in the ``earlier`` round to its final root via its label in ``roots``."""
    vertices = earlier.withColumnRenamed("root", "name")
    labels = vertices.groupBy("name").count()
    labels = materialize(
        labels.join(roots.withColumnRenamed("member", "name"), "name", "left"), "traced"
    )
    resolved_df = salted_join(
        vertices, labels, "name", count="count", spread_by="member"
    )
    return resolved_df.select("member", coalesce("root", "name").alias("root"))
