"""Cluster customer records that are transitively linked by shared customer codes, emails or phones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.contacts import standard_phone
from tallyhouse.functions.text import present
from tallyhouse.operators.columns import drop_null_rows
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime.scratch import materialize


def cluster_identities(raw_customers: DataFrame) -> DataFrame:
    """Return each feed row's ``cluster_id`` (the lowest ``row_no`` in its cluster) and ``cluster_size``.

    Each row is linked only to the first row that shares each of its identifiers, so the edge count stays linear
    rather than quadratic when many rows share a value, such as a placeholder email.
    """
    identifiers = {
        "code": present("customer_id"),
        "email": F.lower(present("email")),
        "phone": standard_phone("phone"),
    }
    occurrences = raw_customers.withColumns(identifiers).unpivot(
        "row_no", list(identifiers), "kind", "value"
    )
    occurrences = materialize(drop_null_rows(occurrences, ["value"]))
    shared_ids = (
        occurrences.groupBy("kind", "value")
        .agg(F.min("row_no").alias("first_row_no"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = lookup_join(
        occurrences, shared_ids, ["kind", "value"], spread_by="row_no"
    ).select("row_no", "first_row_no")
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "row_no")
    )
    clusters = members.groupBy("component").agg(
        F.min("row_no").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments = lookup_join(members, clusters, ["component"], spread_by="row_no")
    return raw_customers.join(assignments, "row_no", "left").select(
        "row_no",
        F.coalesce("cluster_id", "row_no").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
