"""Run the network analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.network import contacts, handovers
from wardflow.sources.dataset import Dataset


def resource_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return handover counts and mean wait times between resources."""
    return handovers.handover_network(Dataset(spark, data_dir).events())


def resource_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score staff and devices by their centrality in patient flow."""
    return handovers.rank_resources(Dataset(spark, data_dir).events())


def care_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group resources into teams connected by strong handover links."""
    return handovers.care_teams(Dataset(spark, data_dir).events())


def contact_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable patient's hop distance to the nearest patient placed in isolation."""
    return contacts.contact_hops(Dataset(spark, data_dir).events())
