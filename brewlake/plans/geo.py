"""Geographic jobs over the clean layer: density grid, nearby pairs,
nearest neighbour and regional clusters.

Eligible listings have an id and coordinates that parse and lie in range
(the rule of the coordinate validation report).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.geo import haversine_km
from brewlake.operators import spatial
from brewlake.plans.quality import COORDINATE_VALIDATION_SQL, coordinates
from brewlake.plans.reports import silver_from
from brewlake.session import checkpoint_root

NEARBY_KM = 0.5


def eligible_points(silver_df: DataFrame) -> DataFrame:
    """``id, latitude, longitude`` of listings with an id and valid
    coordinates."""
    return (
        coordinates(silver_df)
        .where(F.col("valid") & F.col("BREWERY_ID").isNotNull())
        .select(F.col("BREWERY_ID").alias("id"), "latitude", "longitude")
    )


def density_grid(points: DataFrame) -> DataFrame:
    """Listings per whole-degree (latitude, longitude) cell."""
    return points.groupBy(
        F.floor("latitude").cast("int").alias("lat_cell"), F.floor("longitude").cast("int").alias("lon_cell")
    ).agg(F.count(F.lit(1)).alias("breweries"))


def brewery_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per one-degree cell, for a density map."""
    return density_grid(eligible_points(silver_from(spark, folder)))


_POINTS_SQL = f"""points AS (
  SELECT BREWERY_ID AS id, latitude, longitude FROM ({COORDINATE_VALIDATION_SQL})
  WHERE valid AND BREWERY_ID IS NOT NULL
)"""

BREWERY_DENSITY_GRID_SQL = f"""WITH {_POINTS_SQL}
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
  count(*) AS breweries FROM points GROUP BY ALL"""


def _haversine_sql(a: str, b: str) -> str:
    return (
        f"2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians({b}.latitude) - radians({a}.latitude)) / 2), 2)"
        f" + cos(radians({a}.latitude)) * cos(radians({b}.latitude))"
        f" * pow(sin((radians({b}.longitude) - radians({a}.longitude)) / 2), 2)))))"
    )


def nearby_brewery_pairs(spark: SparkSession, folder: str, km: float = NEARBY_KM) -> DataFrame:
    """All pairs of clean listings within half a kilometre."""
    return spatial.pairs_within(eligible_points(silver_from(spark, folder)), km)


NEARBY_BREWERY_PAIRS_SQL = f"""WITH {_POINTS_SQL},
d AS (SELECT a.id AS left_id, b.id AS right_id, {_haversine_sql("a", "b")} AS distance_km
      FROM points a JOIN points b ON a.id < b.id)
SELECT * FROM d WHERE distance_km <= {NEARBY_KM}"""


def nearest_brewery_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's nearest other listing and the distance to it."""
    checkpoint_root(spark)
    near = spatial.nearest_neighbours(eligible_points(silver_from(spark, folder)))
    return near.select(F.col("id").alias("BREWERY_ID"), "nearest_id", "distance_km")


NEAREST_BREWERY_DISTANCE_SQL = f"""WITH {_POINTS_SQL},
d AS (SELECT a.id AS aid, b.id AS bid, {_haversine_sql("a", "b")} AS dist
      FROM points a LEFT JOIN points b ON a.id <> b.id)
SELECT aid AS BREWERY_ID, arg_min(bid, (dist, bid)) AS nearest_id, min(dist) AS distance_km
FROM d GROUP BY aid"""


def regional_clusters(points: DataFrame, k: int = 12, seed: int = 11, max_iter: int = 40) -> DataFrame:
    """K-means on the unit vectors of the points (so distances respect the
    sphere), with each point's cluster, its centre as latitude and
    longitude, and the great-circle distance to it."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = spatial.with_unit_vector(points)
    feats = VectorAssembler(inputCols=["__x", "__y", "__z"], outputCol="__features").transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="__features", predictionCol="cluster").fit(feats)
    centres = [
        (i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())
    ]
    centre_df = points.sparkSession.createDataFrame(centres, "cluster int, cx double, cy double, cz double")
    centre_df = centre_df.select(
        "cluster",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_latitude"),
        F.degrees(F.atan2("cy", "cx")).alias("center_longitude"),
    )
    assigned = model.transform(feats).select("id", "latitude", "longitude", F.col("cluster").cast("int"))
    return assigned.join(F.broadcast(centre_df), "cluster").select(
        F.col("id").alias("BREWERY_ID"),
        "cluster",
        "center_latitude",
        "center_longitude",
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("center_latitude"), F.col("center_longitude")).alias(
            "distance_to_center_km"
        ),
    )


def geo_clusters_kmeans(spark: SparkSession, folder: str, k: int = 12) -> DataFrame:
    """Regional groups of listings by coordinates, for territory planning."""
    return regional_clusters(eligible_points(silver_from(spark, folder)), k)


BENCH_JOBS = ["brewery_density_grid", "nearby_brewery_pairs", "nearest_brewery_distance"]
