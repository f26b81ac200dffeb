"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to the minimum node in its neighbourhood. Ordering by node id contracts a star
graph in one step, but barely shortens a chain. Once an iteration fails to halve the edge count, later ones
order by a newly seeded hash, which removes a constant fraction of the nodes regardless of graph topology.
The number of iterations is logarithmic, and each has fewer edges than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with a representative of its ``component``, ignoring self-loops."""
    edges = materialize(edges.toDF("a", "b").filter("a != b"))
    mappings = []
    edge_counts = [edges.count()]
    use_hash = False
    while edge_counts[-1] or not mappings:
        mappings.append(
            materialize(_moves(edges, seed=len(mappings) if use_hash else None))
        )
        edges = materialize(_contract_edges(edges, mappings[-1]))
        edge_counts.append(edges.count())
        use_hash |= 2 * edge_counts[-1] > edge_counts[-2]
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels, "node", mapping)
    return labels


def _moves(edges: DataFrame, seed: int | None) -> DataFrame:
    def sort_key(column: str) -> Column:
        return F.col(column) if seed is None else F.xxhash64(column, F.lit(seed))

    min_endpoint = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", sort_key("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges.withColumn("edge", F.xxhash64("a", "b"))
    for endpoint in ("a", "b"):
        remapped = _relabel_nodes(remapped, endpoint, mapping, "edge", edges)
    return (
        remapped.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, spread_by: str, stats_df: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives in ``mapping``. Unmapped nodes are unchanged."""
    joined = lookup_join(
        df,
        mapping.toDF(column, "_moved"),
        [column],
        "left",
        spread_by=spread_by,
        census=stats_df,
    )
    return joined.withColumn(column, F.coalesce("_moved", column)).select(*df.columns)
