"""Group documents by the connected components of their fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.graphs import connected_components
from daybook.operators.joins import lookup_join
from daybook.scratch import materialize


def with_groups(fingerprints: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each (doc_id, fingerprint) row with its connected component.

    `edges` (source, target) connect fingerprints. `group` is the component's minimum fingerprint,
    and `component_id` is its minimum `doc_id`.
    """
    components = connected_components(edges).toDF("fingerprint", "group")
    grouped = lookup_join(fingerprints, components, ["fingerprint"])
    grouped = materialize(
        grouped.withColumn("group", F.coalesce("group", "fingerprint"))
    ).rows
    group_stats = grouped.groupBy("group").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n")
    )
    return lookup_join(
        grouped, group_stats.filter("n > 1").drop("n"), ["group"]
    ).select(
        "doc_id",
        "fingerprint",
        "group",
        F.coalesce("least", "doc_id").alias("component_id"),
    )
