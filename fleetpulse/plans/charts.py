"""Chart payloads and region-analysis messages for the fleet dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timefmt import utc_hour
from fleetpulse.operators.charts import (
    analysis_message,
    encode_analysis_message,
    scalar_chart,
    series_chart,
    time_series,
)
from fleetpulse.operators.decode import decoded
from fleetpulse.plans.jobs import car_feed, extract_rows
from fleetpulse.plans.regional import regional_extract_decode
from fleetpulse.sources.topic import write_messages


def _eu_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_rows(car_feed(spark, tables_dir), "eu")


def _mean_not_nan(column: str):
    return F.avg(F.when(~F.isnan(column), F.col(column)).cast("double"))


def consumption_by_fuel_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar chart of mean consumption per fuel type over the eu extract."""
    points = _eu_extract(spark, tables_dir).groupBy("fuel").agg(
        _mean_not_nan("consumptionKm").alias("y")
    )
    return series_chart(points, "fuel", "y", "Average consumption by fuel", "fuel", "consumption")


def co2_by_model_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar chart of mean CO2 emission per model over the eu extract."""
    points = _eu_extract(spark, tables_dir).groupBy("model").agg(
        _mean_not_nan("co2Km").alias("y")
    )
    return series_chart(points, "model", "y", "Average CO2 by model", "model", "co2")


def fleet_totals_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scalar chart: extract records and distinct vehicles."""
    rows = _eu_extract(spark, tables_dir)
    return rows.agg(
        *scalar_chart(
            F.count(F.lit(1)),
            F.count_distinct("id"),
            "Fleet totals",
            "records",
            "vehicles",
            "indicator",
        )
    )


def hourly_records_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line chart of decoded records per hour, labelled in the chart time format."""
    rows = decoded(car_feed(spark, tables_dir), ["id"])
    return time_series(
        rows,
        utc_hour(F.col("timestamp")),
        F.count(F.lit(1)),
        "Records per hour",
        "time",
        "records",
    )


def _model_mix(rows: DataFrame, region: F.Column, group: list[str]) -> DataFrame:
    """One model-count analysis message per group of ``rows`` (model, id, timestamp)."""
    pairs = rows.groupBy(*group, "model", "id").agg(F.count(F.lit(1)).alias("_n"), F.max("timestamp").alias("_latest"))
    # A vehicle that reported several models counts with the first.
    counts = F.row_number().over(Window.partitionBy(*group, "id").orderBy("model")) == 1
    per_model = pairs.withColumn("_counts", counts.cast("int")).groupBy(*group, "model").agg(
        F.sum("_n").alias("_n"), F.max("_latest").alias("_latest"), F.sum("_counts").alias("_vehicles")
    )
    joined = per_model.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct(F.col("model").alias("x"), F.col("_n").alias("y")))).alias("_pairs"),
        F.sum("_n").alias("_records"),
        F.max("_latest").alias("_latest"),
        F.sum("_vehicles").alias("_vehicles"),
    )
    results = F.create_map(
        F.lit("records"), F.col("_records").cast("string"),
        F.lit("vehicles"), F.col("_vehicles").cast("string"),
    )
    key = F.struct(region.alias("region"), F.lit("model-count").alias("type"))
    return joined.select(
        *analysis_message(
            key,
            results,
            F.col("_pairs.x"),
            F.col("_pairs.y"),
            "Amount",
            "Model",
            "bar",
            "Vehicles by model",
            F.unix_millis("_latest"),
        )
    )


def model_mix_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-analysis message for eu: model-count bar chart, totals and latest time."""
    rows = _eu_extract(spark, tables_dir).select(
        F.lit("eu").alias("region"), "model", "id", "timestamp"
    )
    return _model_mix(rows, F.col("region"), ["region"])


def regional_model_mix_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model-count analysis message per region of the mirrored extracts."""
    rows = regional_extract_decode(spark, tables_dir).where(F.col("model").isNotNull())
    return _model_mix(rows.select("region", "model", "id", "timestamp"), F.col("region"), ["region"])


def regional_fuel_mix_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, a bar chart of distinct vehicles per fuel type."""
    rows = regional_extract_decode(spark, tables_dir).where(F.col("fuel").isNotNull())
    points = rows.groupBy("region", "fuel").agg(F.count_distinct("id").alias("vehicles"))
    return series_chart(
        points, "fuel", "vehicles", "Vehicles by fuel", "fuel", "vehicles", group=["region"]
    ).select("region", "x", "y", "type", "layout")


def publish_model_mix(spark: SparkSession, tables_dir: str, sink: str) -> None:
    """Publish the eu and per-region model-count messages to the region-analysis topic.

    ``sink`` is a Kafka address (``kafka://servers``) or a folder of topic partitions.
    """
    messages = model_mix_message(spark, tables_dir).unionByName(
        regional_model_mix_messages(spark, tables_dir)
    )
    write_messages(encode_analysis_message(messages), sink)
