"""Spatial hotspot queries over real (reported, in-box) case coordinates.

Filled coordinates never enter: a point must have both reported coordinates
inside the state box.  Districts are clustered separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.functions.geo import in_box
from beatline.operators import spatial as sp
from beatline.operators.cases import case_frame, reports
from beatline.operators.lineage import written
from beatline.plans.sql_base import CASE_BASE_SQL
from beatline.sources.sinks import write_table

NOISE_FLOOR = 0.70
SMALL_CLUSTER = 30
MODEL_ORDER = ["DBSCAN", "HDBSCAN", "KMeans"]


def real_points(c: DataFrame) -> DataFrame:
    return c.where(in_box(F.col("latitude"), F.col("longitude"))
                   & F.col("district_name").isNotNull()).select(
        "fir_id", "district_name", "latitude", "longitude", "crime_group_name")


def located_cases(spark: SparkSession, base: str) -> DataFrame:
    """Real points with only the located reports moved; copies of a report agree in their place."""
    return real_points(case_frame(reports(spark, base), in_box(F.col("latitude"), F.col("longitude"))))


def real_hotspot_points(spark: SparkSession, base: str) -> DataFrame:
    return located_cases(spark, base).drop("crime_group_name")


REAL_POINTS_SQL = CASE_BASE_SQL + """,
pts AS (SELECT fir_id, district_name, latitude, longitude, crime_group_name FROM c
        WHERE latitude BETWEEN 11 AND 19 AND longitude BETWEEN 73 AND 79
          AND district_name IS NOT NULL)
"""

REAL_HOTSPOT_POINTS_SQL = REAL_POINTS_SQL + "SELECT fir_id, district_name, latitude, longitude FROM pts"


def top_geo_districts(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    p = located_cases(spark, base)
    g = p.groupBy("district_name").agg(F.count(F.lit(1)).alias("points"))
    order = [F.desc("points"), F.asc("district_name")]
    w = Window.orderBy(*order)
    return (g.orderBy(*order).limit(k)
            .select(F.row_number().over(w).cast("int").alias("rank"), "district_name", "points"))


TOP_GEO_DISTRICTS_SQL = REAL_POINTS_SQL + """
SELECT row_number() OVER (ORDER BY count(*) DESC, district_name)::INT AS rank, district_name,
       count(*) AS points
FROM pts GROUP BY district_name ORDER BY rank LIMIT 5
"""


def dbscan_points(spark: SparkSession, base: str) -> DataFrame:
    return written(sp.dbscan_cells(located_cases(spark, base)))


def dbscan_hotspots(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Density clusters (200 m, 25 points) of real case locations per district."""
    out = dbscan_points(spark, base).select("fir_id", "district_name", "latitude", "longitude",
                                            "cluster_id", F.lit("DBSCAN").alias("model"))
    if out_dir:
        from beatline.sources.sinks import publish
        return publish(out, out_dir, "dbscan_clusters", partition_by=["district_name"])
    return out


def cluster_summary(labelled: DataFrame, model: str) -> DataFrame:
    c = labelled.where(F.col("cluster_id") != -1)
    per_group = c.groupBy("district_name", "cluster_id", "crime_group_name").agg(
        F.count(F.lit(1)).alias("g"))
    main = per_group.groupBy("district_name", "cluster_id").agg(F.min_by(
        "crime_group_name", F.struct(-F.col("g"), F.col("crime_group_name").isNull(),
                                     F.col("crime_group_name"))).alias("primary_crime_group"))
    s = c.groupBy("district_name", "cluster_id").agg(
        F.count(F.lit(1)).alias("real_coord_case_count"),
        F.avg("latitude").alias("centroid_latitude"), F.avg("longitude").alias("centroid_longitude"))
    return s.join(main, on=["district_name", "cluster_id"]).select(
        "district_name", F.lit(model).alias("model"), "cluster_id", "real_coord_case_count",
        "centroid_latitude", "centroid_longitude",
        (F.col("real_coord_case_count") < SMALL_CLUSTER).alias("low_confidence_review_flag"),
        "primary_crime_group")


def dbscan_cluster_summary(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = cluster_summary(dbscan_points(spark, base), "DBSCAN")
    if out_dir:
        from beatline.sources.sinks import publish
        return publish(out, out_dir, "dbscan_summary")
    return out


def dbscan_benchmark(spark: SparkSession, base: str) -> DataFrame:
    q = sp.cluster_quality(dbscan_points(spark, base))
    return q.select("district_name", F.lit("DBSCAN").alias("model"), "num_clusters",
                    "noise_ratio", "silhouette", "num_points")


def largest_dbscan_clusters(spark: SparkSession, base: str, district: str | None = None,
                            k: int = 10) -> DataFrame:
    """The k largest density clusters of a district (default: the one with most real points)."""
    pts = located_cases(spark, base)
    if district is None:
        busiest = top_geo_districts(spark, base, k=1).select("district_name")
        pts = pts.join(busiest, on="district_name", how="left_semi")
    else:
        pts = pts.where(F.col("district_name") == district)
    p = sp.dbscan_cells(pts)
    c = p.where(F.col("cluster_id") != -1).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.avg("latitude").alias("centroid_latitude"),
        F.avg("longitude").alias("centroid_longitude"))
    order = [F.desc("size"), F.asc("cluster_id")]
    w = Window.orderBy(*order)
    return (c.orderBy(*order).limit(k)
            .select(F.row_number().over(w).cast("int").alias("rank"), "cluster_id", "size",
                    "centroid_latitude", "centroid_longitude"))


def hdbscan_points(spark: SparkSession, base: str) -> DataFrame:
    return written(sp.hdbscan_ladder(located_cases(spark, base)))


def hdbscan_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Hierarchical density clusters (minimum size 25, great-circle distance) per district."""
    return hdbscan_points(spark, base).select("fir_id", "district_name", "latitude", "longitude",
                                              "cluster_id", F.lit("HDBSCAN").alias("model"))


def kmeans_labelled(spark: SparkSession, base: str, ks=(5, 10, 15, 20)) -> DataFrame:
    """k-means labels with k chosen per district by best silhouette (first k on ties)."""
    pts = located_cases(spark, base)
    km = written(sp.kmeans(pts, ks))
    per_point = pts.join(km.drop("pid", "w"), on=["district_name", "latitude", "longitude"])
    keyed = per_point.withColumn("dk", F.struct("district_name", "k"))
    sil = sp.silhouette(keyed, scope="dk").select(
        F.col("dk.district_name").alias("district_name"), F.col("dk.k").alias("k"),
        F.round("silhouette", 3).alias("sil"))
    best = sil.groupBy("district_name").agg(
        F.min_by("k", F.struct(-F.col("sil"), F.col("k"))).alias("k"))
    return per_point.join(best, on=["district_name", "k"])


def kmeans_hotspots(spark: SparkSession, base: str) -> DataFrame:
    k = kmeans_labelled(spark, base)
    return k.select("fir_id", "district_name", "latitude", "longitude", "cluster_id", "k",
                    F.lit("KMeans").alias("model"))


def hotspot_benchmark(spark: SparkSession, base: str):
    """(benchmark of every model with the winner flagged, labelled points of all models)."""
    db = dbscan_points(spark, base).withColumn("model", F.lit("DBSCAN"))
    hd = hdbscan_points(spark, base).withColumn("model", F.lit("HDBSCAN"))
    km = kmeans_labelled(spark, base).drop("k").withColumn("model", F.lit("KMeans"))
    labelled = written(db.unionByName(hd).unionByName(km))
    q = sp.cluster_quality(labelled.withColumn("dm", F.struct("district_name", "model"))
                           .drop("district_name", "model").withColumnRenamed("dm", "scope_dm"),
                           scope="scope_dm")
    q = q.select(F.col("scope_dm.district_name").alias("district_name"),
                 F.col("scope_dm.model").alias("model"), "num_clusters", "noise_ratio",
                 "silhouette", "num_points")
    order = F.create_map(*[F.lit(x) for i, m in enumerate(MODEL_ORDER) for x in (m, i)])
    eligible = F.col("noise_ratio") <= NOISE_FLOOR
    w = Window.partitionBy("district_name").orderBy(
        F.desc(eligible.cast("int")), F.desc("silhouette"), F.element_at(order, F.col("model")))
    bench = q.withColumn("is_selected_model", F.row_number().over(w) == 1)
    return bench, labelled


def hotspot_model_selection(spark: SparkSession, base: str) -> DataFrame:
    """Per district the model with the best rounded silhouette among noise <= 0.70."""
    return hotspot_benchmark(spark, base)[0]


def selected_hotspots(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The benchmark of all models, and points and summaries of each district's selected one."""
    bench, labelled = hotspot_benchmark(spark, base)
    bench = written(bench)
    winners = bench.where("is_selected_model").select("district_name", "model")
    clusters = labelled.join(winners, on=["district_name", "model"], how="left_semi")
    summary = cluster_summary(clusters.drop("model"), "selected").drop("model").join(
        winners, on="district_name")
    return {"hotspot_model_benchmark": bench,
            "hotspot_clusters": clusters.select("fir_id", "latitude", "longitude", "cluster_id",
                                                "model", "district_name"),
            "hotspot_summary": summary}


def hotspot_detection_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Cluster, score, select; write clusters, summaries and benchmark when given a folder."""
    tables = selected_hotspots(spark, base)
    if out_dir:
        root = out_dir.rstrip("/")
        for name, df in tables.items():
            keys = ["district_name"] if name == "hotspot_clusters" else []
            write_table(df, f"{root}/{name}", partition_by=keys)
        return spark.read.parquet(f"{root}/hotspot_summary")
    return tables["hotspot_summary"]


def clusters_api(spark: SparkSession, base: str, district: str = "Varunapura City",
                 k: int = 20) -> DataFrame:
    """The 20 largest clusters of the district's selected model, with its quality figures."""
    bench, labelled = hotspot_benchmark(spark, base)
    win = bench.where(F.col("is_selected_model") & (F.col("district_name") == district))
    pts = labelled.join(win.select("district_name", "model"), on=["district_name", "model"],
                        how="left_semi")
    summ = cluster_summary(pts.drop("model"), "selected").drop("model")
    order = [F.desc("real_coord_case_count"), F.asc("cluster_id")]
    w = Window.orderBy(*order)
    top = summ.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(w).cast("int"))
    return top.join(win.select("district_name", "model", "num_clusters",
                               (F.col("noise_ratio") * 100).alias("noise_pct"), "silhouette"),
                    on="district_name").select(
        "rank", "district_name", "model", "cluster_id", "real_coord_case_count",
        "centroid_latitude", "centroid_longitude", "low_confidence_review_flag",
        "primary_crime_group", "num_clusters", "noise_pct", "silhouette")
