"""Connected components by iterative graph contraction, using only joins and aggregations.

The method follows Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions" (2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from clickledger.llm.corpus import (
    join_salted_aggregates,
    with_salt,
    materialize,
    aggregate_salted,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with its component's representative as `label`.

    Each round draws a new random ordering and maps every node to the minimum of itself and its
    neighbours. This shrinks even a long chain by a constant factor, so the number of rounds is
    logarithmic. Each round is written to shared storage, so losing an executor costs at most one
    round. All joins are salted to avoid skew from high-degree nodes and large components.
    """
    labels = edges.select(col("a").alias("node"), col("b").alias("label")).limit(0)
    edges, mappings = _normalize_edges(edges), []
    while not edges.isEmpty():
        edges = with_salt(edges, "a", "b")
        mappings.append(
            materialize(_contraction_targets(edges, seed=len(mappings)), "contraction")
        )
        edges = _normalize_edges(_contract_edges(edges, mappings[-1]))
    for mapping_df in reversed(mappings):
        labels = _propagate_labels(mapping_df, labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter("a < b").distinct(), "links")


def _contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its contraction `target` and the `salts` of its incident edges."""
    a_is_min = xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b")
    min_node = when(a_is_min, col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_node.alias("first"), "salt"
    )
    return aggregate_salted(
        endpoints, ["node"], target=min_by("first", xxhash64(lit(seed), "first"))
    )


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace both endpoints of each salted edge with their contraction targets."""
    # Force a sort-merge join: Spark would estimate the broadcast size from the unexploded mapping.
    replicated_df = mapping_df.select(
        "node", "target", explode("salts").alias("salt")
    ).hint("merge")
    for endpoint in ("a", "b"):
        edges = edges.join(
            replicated_df.withColumnRenamed("node", endpoint), [endpoint, "salt"]
        )
        edges = edges.drop(endpoint).withColumnRenamed("target", endpoint)
    return edges


def _propagate_labels(mapping_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each node its target's label. A target with no remaining edges is its own label."""
    mapping_df = with_salt(mapping_df.select("node", "target"), "node")
    targets = aggregate_salted(mapping_df, ["target"]).join(
        labels.toDF("target", "label"), "target", "left"
    )
    label = coalesce("label", "target").alias("label")
    return join_salted_aggregates(mapping_df, targets, ["target"]).select("node", label)
