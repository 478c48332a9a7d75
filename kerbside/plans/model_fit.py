"""Fit and drift metrics for the saved clustering models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import fit
from kerbside.plans.shared_sql import (
    HAVERSINE_KM,
    LABELLED_PICKUPS,
    HAS_VALID_COORDINATES,
    SQUARED_DISTANCE,
    TIMESTAMPED_PICKUPS,
    VALID_PICKUPS,
    build_nearest_center_sql,
)
from kerbside.sources.dataset import Dataset


def assign_fine_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pickup count and cost for each zone of the 1,000-centre model.

    ``cost`` is the sum of squared distances in degrees. Zones with no pickups report zeros.
    """
    data = Dataset(spark, folder)
    return fit.compute_center_loads(data.pickups(), data.fine_model())


FINE_ZONE_LOADS_SQL = f"""
SELECT cid, clat, clon, count(lat) AS pickups, coalesce(sum({SQUARED_DISTANCE}), 0) AS cost
FROM fine_centers LEFT JOIN {build_nearest_center_sql(VALID_PICKUPS, "fine_centers")} USING (cid, clat, clon)
GROUP BY ALL
"""


def cluster_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's size, mean location, k-means cost and mean and max radius in km."""
    data = Dataset(spark, folder)
    return fit.compute_cluster_spread(data.pickups(), data.model())


CLUSTER_SPREAD_SQL = f"""
SELECT cid, count(lat) AS pickups, avg(lat) AS mean_lat, avg(lon) AS mean_lon,
    coalesce(sum({SQUARED_DISTANCE}), 0) AS cost, avg(km) AS mean_km, max(km) AS max_km
FROM centers LEFT JOIN (SELECT *, {HAVERSINE_KM} AS km FROM {LABELLED_PICKUPS}) USING (cid, clat, clon)
GROUP BY cid
"""


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the silhouette score of each cluster, without sampling.

    A score near 1 means that a cluster's pickups are much closer to each other than to those of any
    other cluster. A score near 0 means that the cluster is poorly separated.
    """
    data = Dataset(spark, folder)
    return fit.compute_silhouette_scores(data.pickups(), data.model())


def farthest_pickup_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cluster's 20 farthest locations to reveal GPS errors or uncovered demand."""
    data = Dataset(spark, folder)
    return fit.find_farthest_locations(data.pickups(), data.model())


FARTHEST_LOCATIONS_SQL = f"""
SELECT cid, row_number() OVER (PARTITION BY cid ORDER BY km DESC, lat, lon)::INT AS place,
    lat, lon, km, pickups
FROM (SELECT cid, lat, lon, {HAVERSINE_KM} AS km, count(*) AS pickups FROM {LABELLED_PICKUPS} GROUP BY ALL)
QUALIFY place <= 20
"""


def model_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips by their stored cluster and their cluster under the current model.

    This previews the effect of relabelling the table. Shares sum to 1 for each old cluster.
    """
    data = Dataset(spark, folder)
    return fit.compute_cluster_transitions(data.trips(), data.model())


_VALID_LOCATION_TRIPS = (
    f"(SELECT cid AS old_cid, lat, lon FROM stored_trips WHERE {HAS_VALID_COORDINATES})"
)
TRANSITIONS_SQL = f"""
SELECT old_cid, cid AS new_cid, count(*) AS trips,
    trips / sum(trips) OVER (PARTITION BY old_cid) AS share
FROM {build_nearest_center_sql(_VALID_LOCATION_TRIPS)}
GROUP BY 1, 2
"""


def weekly_cluster_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure weekly drift in each cluster's share and mean location to show when to retrain.

    ``share_ratio`` is the weekly share divided by the cluster's share over all weeks. ``shift`` is
    the distance in degrees from the weekly mean location to the centre.
    """
    data = Dataset(spark, folder)
    return fit.compute_weekly_drift(data.pickups(), data.model())


WEEKLY_DRIFT_SQL = f"""
SELECT date_trunc('week', dt)::DATE AS week_start, cid, count(*) AS pickups,
    pickups / sum(pickups) OVER (PARTITION BY week_start) AS share,
    share / (sum(pickups) OVER (PARTITION BY cid) / sum(pickups) OVER ()) AS share_ratio,
    sqrt(pow(avg(lat) - clat, 2) + pow(avg(lon) - clon, 2)) AS shift
FROM {TIMESTAMPED_PICKUPS}
GROUP BY week_start, cid, clat, clon
"""
