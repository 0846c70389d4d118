"""Cluster patients into care segments by their action distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructField, StructType

from wardflow.operators.numbering import add_row_numbers
from wardflow.operators.skew import skew_join
from wardflow.operators.staging import filter_not_null
from wardflow.sources.scratch import materialize, materialize_and_count, release
from wardflow.sources.warehouse import Warehouse

PROFILES_TABLE = "mart_segment_profiles"
NUM_SEGMENTS = 6


def segment_patients(
    warehouse: Warehouse, events: DataFrame, segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Cluster patients with k-means on their action shares and publish the segment profiles.

    The published table has one row per `segment` and `action`, with the segment's number of
    `patients` and their `mean_share` of that action.
    """
    valid_events = filter_not_null(events, "patient_id", "event_name")
    counts = materialize(valid_events.groupBy("patient_id", "event_name").count())
    features = materialize(_build_patient_features(counts))
    if features.isEmpty():
        clustered = features.withColumn("segment", lit(0))
    else:
        # The block solver fails if there are fewer distinct feature vectors than segments.
        kmeans = KMeans(k=segments, seed=seed, maxIter=100, tol=1e-3, solver="row")
        clustered = kmeans.setPredictionCol("segment").fit(features).transform(features)
    patients = materialize(clustered.select("patient_id", "events", "segment"))

    segment_sizes = patients.groupBy("segment").agg(F.count("*").alias("patients"))
    warehouse.mart(PROFILES_TABLE).publish(
        skew_join(counts, patients, ["patient_id"])
        .groupBy("segment", col("event_name").alias("action"))
        .agg(F.sum(col("count") / col("events")).alias("shares"))
        .join(broadcast(segment_sizes), "segment")
        .withColumn("mean_share", col("shares") / col("patients"))
        .select("segment", "patients", "action", "mean_share")
    )
    release(counts, features)
    return patients


def _build_patient_features(counts: DataFrame) -> DataFrame:
    """Return each patient's `events` count and a sparse `features` vector of action shares."""
    actions = counts.select("event_name").distinct()
    action_index, size = materialize_and_count(
        add_row_numbers(actions, ["event_name"], "dimension")
    )
    indexed_counts = skew_join(counts, action_index, ["event_name"])
    patients = indexed_counts.groupBy("patient_id").agg(
        F.sum("count").alias("events"),
        sort_array(collect_list(struct("dimension", "count"))).alias("cells"),
    )
    shares = transform("cells.count", lambda count: count / col("events"))
    features = _sparse_vector(size, col("cells.dimension"), shares)
    return patients.select("patient_id", "events", features.alias("features"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    # Spark has no function to build a sparse vector, but it can parse one from JSON in the JVM.
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector)), schema)["vector"]
