"""Models over the delay history, built with Spark ML (training runs in the
JVM across the cluster; no data is collected to the driver)."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.columns import local_hour, ntz_epoch
from transitlake.session import job_folder

log = logging.getLogger(__name__)
HOURS = list(range(24))


def route_delay_clusters(arr: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Group routes by their 24-hour delay profile with k-means.

    A route's profile is its mean arrival delay per local hour of predicted
    arrival; hours without predictions take the route's overall mean, so
    only the shape of the day drives the clustering.
    """
    rows = arr.where(F.col("t_route_id").isNotNull()).select(
        F.col("t_route_id").alias("route_id"), local_hour("arrival_time").alias("hour"), "arrival_delay")
    prof = rows.groupBy("route_id").pivot("hour", HOURS).agg(F.avg("arrival_delay"))
    overall = rows.groupBy("route_id").agg(F.avg("arrival_delay").alias("_mean"),
                                           F.count(F.lit(1)).alias("n_predictions"))
    filled = prof.join(overall, "route_id").select(
        "route_id", "n_predictions",
        *[F.coalesce(F.col(str(h)), F.col("_mean")).cast("double").alias(f"h{h}") for h in HOURS])
    vec = VectorAssembler(inputCols=[f"h{h}" for h in HOURS], outputCol="features").transform(filled)
    n_routes = vec.count()
    model = KMeans(k=max(1, min(k, n_routes)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    return model.transform(vec).select("route_id", F.col("cluster").cast("int").alias("cluster"), "n_predictions")


def delay_examples(arr: DataFrame) -> DataFrame:
    """Training examples for :func:`arrival_delay_model`.

    Per trip row, the current delay ``c`` is the delay at its first predicted
    stop ``s0`` (smallest sequence, then oid); every other arrival row of the
    trip row is an example whose label is its own delay.  Features use only
    ``c``, ``s0``, the stops still to go and the local hour of the trip
    snapshot, never the row's own arrival or departure values.
    """
    first = (arr.groupBy("trip_update_id")
             .agg(F.min_by(F.struct("oid", "stop_sequence", "arrival_delay"),
                           F.struct(F.col("stop_sequence").isNull(), "stop_sequence", "oid")).alias("f")))
    return (arr.join(first, "trip_update_id")
            .where(F.col("oid") != F.col("f.oid"))
            .select("oid", F.col("t_trip_start_date").alias("trip_start_date"),
                    F.col("arrival_delay").cast("double").alias("label"),
                    F.col("f.arrival_delay").cast("double").alias("c"),
                    F.col("f.stop_sequence").cast("double").alias("s0"),
                    (F.col("stop_sequence") - F.col("f.stop_sequence")).cast("double").alias("ahead"),
                    local_hour(ntz_epoch("t_timestamp")).cast("double").alias("hour"))
            .fillna(0.0, ["s0", "ahead", "hour"]))


def _mae(df: DataFrame, pred: str) -> float:
    return df.agg(F.avg(F.abs(F.col(pred) - F.col("label")))).first()[0] or 0.0


def arrival_delay_model(arr: DataFrame, split_date: str = "20240307",
                        model_path: str | None = None) -> tuple[DataFrame, dict]:
    """Learn how a delay changes from a trip's current stop to a later one on
    service dates before ``split_date``, and predict every example after.

    The label is the change from the current delay, which grows with the stops in
    between; how fast may depend on the delay itself, on where the trip is and on
    the hour.  The Huber loss keeps rare large delays from steering the fit.  The
    fitted model is saved to ``model_path``; ``report`` holds its error on the
    later dates and that of predicting no change.  Without training rows the
    change is 0.
    """
    root = job_folder(arr.sparkSession, "delay-examples")
    ahead = F.col("ahead")
    delay_examples(arr).select(
        "*", (F.col("label") - F.col("c")).alias("change"), (ahead * F.col("c")).alias("ahead_c"),
        (ahead * F.col("s0")).alias("ahead_s0"), (ahead * F.cos(F.col("hour") * 0.2618)).alias("ahead_cos"),
        (ahead * F.sin(F.col("hour") * 0.2618)).alias("ahead_sin")).write.parquet(root)
    ex = VectorAssembler(inputCols=["ahead", "ahead_c", "ahead_s0", "ahead_cos", "ahead_sin"], outputCol="features").transform(
        arr.sparkSession.read.parquet(root))
    train, test = ex.where(F.col("trip_start_date") < split_date), ex.where(F.col("trip_start_date") >= split_date)
    if train.isEmpty():
        scored = test.withColumn("predicted_delay", F.col("c"))
    else:
        model = LinearRegression(loss="huber", regParam=0.001, featuresCol="features", labelCol="change", predictionCol="predicted_change").fit(train)
        if model_path:
            model.write().overwrite().save(model_path)
        scored = model.transform(test).withColumn("predicted_delay", F.col("c") + F.col("predicted_change"))
    report = {"test_mae": _mae(scored, "predicted_delay"), "baseline_mae": _mae(scored, "c")}
    log.info("arrival delay model: %s", report)
    return scored.select("oid", "predicted_delay"), report
