"""Analyse the network of patient handovers between resources (staff and devices)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
)

from wardflow.operators.graph import connected_components, pagerank
from wardflow.operators.skew import skew_join
from wardflow.operators.staging import filter_not_null
from wardflow.operators.timelines import summarise_transitions, transitions
from wardflow.sources.scratch import materialize

# A link is strong if it accounts for at least 1/N of each of its two resources' handovers.
STRONG_LINK_SHARE_DENOMINATOR = 20


def handover_network(events: DataFrame) -> DataFrame:
    """Return the handover count, distinct patient count and mean wait per ordered resource pair."""
    renames = {"source": "from_resource", "target": "to_resource", "times": "handovers"}
    return summarise_transitions(_get_handovers(events)).withColumnsRenamed(renames)


def rank_resources(events: DataFrame) -> DataFrame:
    """Score each resource's centrality in patient flow with PageRank weighted by handover count."""
    edges = (
        _get_handovers(events)
        .groupBy("source", "target")
        .agg(F.sum("times").alias("weight"))
    )
    return pagerank(edges).withColumnRenamed("node", "resource")


def find_strong_links(
    events: DataFrame, share_denominator: int = STRONG_LINK_SHARE_DENOMINATOR
) -> DataFrame:
    """Return pairs whose two-way handovers reach 1/`share_denominator` of each resource's total."""
    pair = [
        least("source", "target").alias("low"),
        greatest("source", "target").alias("high"),
    ]
    edges = materialize(
        _get_handovers(events).groupBy(pair).agg(F.sum("times").alias("times"))
    )
    endpoints = edges.withColumn("resource", explode(array("low", "high")))
    totals = endpoints.groupBy("resource").agg(F.sum("times").alias("total"))
    # At most `share_denominator` neighbours can reach that share, so a top-k filter loses no links.
    # Spark applies the limit per task before the shuffle, reducing shuffle size for hub nodes.
    rank_window = Window.partitionBy("resource").orderBy(desc("times"), "low", "high")
    return (
        endpoints.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= share_denominator)
        .join(totals, "resource")
        .filter(col("times") * share_denominator >= col("total"))
        .groupBy(col("low").alias("source"), col("high").alias("target"))
        .agg(count("*").alias("agreeing_sides"))
        .filter(col("agreeing_sides") == 2)
        .drop("agreeing_sides")
    )


def care_teams(events: DataFrame) -> DataFrame:
    """Group resources into teams connected by strong links, labelled by minimum resource name."""
    labels = connected_components(find_strong_links(events)).withColumnRenamed(
        "node", "resource"
    )
    teams = labels.groupBy("component").agg(
        F.min("resource").alias("team"), count("*").alias("team_size")
    )
    resources = filter_not_null(
        events, "patient_id", "resource", "event_datetime"
    ).select("resource")
    members = resources.distinct().join(
        skew_join(labels, teams, ["component"]), "resource", "left"
    )
    return members.select(
        "resource",
        coalesce("team", "resource").alias("team"),
        coalesce("team_size", lit(1)).alias("team_size"),
    )


def _get_handovers(events: DataFrame) -> DataFrame:
    return transitions(events, "resource").filter(col("source") != col("target"))
