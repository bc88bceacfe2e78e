"""Mirrored regional extract topics (``<region>.region-filter``) for the fleet-wide view.

Each region publishes the 14-field extract; outside ``eu`` the per-km names hold per-mile
figures, which are kept as sent. Null values are deletion markers and delete nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.coerce import finite
from fleetpulse.operators.decode import STATUS_OK, parse_members, parse_telemetry, utf8_text
from fleetpulse.operators.status import latest_per_key
from fleetpulse.schema import EXTRACT_FIELDS, HEALTH_FIELDS

EXTRACT_VALUES = EXTRACT_FIELDS[:-1]
KM_PER_MILE = 1.609344


def region_of(topic) -> F.Column:
    """Region name: the topic text before the first dot."""
    return F.substring_index(topic, ".", 1)


def decode_regional(wire: DataFrame, once: bool = True) -> DataFrame:
    """One typed row per distinct log position whose value decodes (an object with an id).

    ``once=False`` keeps repeated deliveries, for callers that they don't affect.

    Columns: region, partition, offset, timestamp, id and the 13 extract fields. Members
    under other names (an older producer's ``latitude``) are not read. The decode runs
    before the de-duplication, so only the small typed rows are shuffled.
    """
    typed = parse_telemetry(wire, ["id", *EXTRACT_VALUES]).where(F.col("status") == STATUS_OK)
    return (typed.dropDuplicates(["topic", "partition", "offset"]) if once else typed).select(
        region_of(F.col("topic")).alias("region"),
        "partition",
        "offset",
        "timestamp",
        "id",
        *EXTRACT_VALUES,
    )


def feed_quality(wire: DataFrame) -> DataFrame:
    """Per topic: rows, null values, undecodable values, surplus copies and decodable rows
    without a non-null lat or lon member."""
    parsed = parse_telemetry(wire, ["id"])
    position = parse_members(utf8_text(F.col("value")), ["lat", "lon"])
    parsed = parsed.withColumn("_pos", position)
    decodable = F.col("status") == STATUS_OK
    return parsed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("value").isNotNull() & ~decodable).alias("undecodable"),
        (F.count(F.lit(1)) - F.count_distinct("partition", "offset")).alias("surplus"),
        F.count_if(
            decodable & (F.col("_pos.lat").isNull() | F.col("_pos.lon").isNull())
        ).alias("missing_position"),
    )


def latest_regional_status(decoded_rows: DataFrame) -> DataFrame:
    """Latest extract per (region, id): greatest (timestamp, offset, partition)."""
    latest = latest_per_key(decoded_rows, ["region", "id"], EXTRACT_VALUES)
    return latest.select("region", "id", F.col("timestamp").alias("ts"), *EXTRACT_VALUES)


def emissions_summary(decoded_rows: DataFrame) -> DataFrame:
    """Per region: volume, vehicles, mean consumption and CO2 in the region's own units,
    the lowest part health seen and the share of records with a position chip."""
    def not_nan(c):
        return F.when(F.col(c).isNotNull() & ~F.isnan(c), F.col(c))

    lowest = F.least(*[F.min(not_nan(c)) for c in HEALTH_FIELDS])
    return decoded_rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("vehicles"),
        F.avg(not_nan("consumptionKm").cast("double")).alias("avg_consumption"),
        F.avg(not_nan("co2Km").cast("double")).alias("avg_co2"),
        lowest.alias("min_health"),
        (
            F.count_if(F.col("geoChip")) / F.count(F.col("geoChip"))
        ).cast("double").alias("geo_share"),
    )


def emissions_per_km(decoded_rows: DataFrame) -> DataFrame:
    """Per region: volume, vehicles and mean CO2 per kilometre, with per-mile figures converted.

    Only region ``eu`` sends figures per kilometre. Missing, NaN and infinite ones are left out.
    """
    per_km = F.col("co2Km").cast("double") / F.when(F.col("region") == "eu", 1.0).otherwise(KM_PER_MILE)
    measured = finite(F.col("co2Km"))
    return decoded_rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("vehicles"),
        F.count_if(measured).alias("measured"),
        F.avg(F.when(measured, per_km)).alias("avg_co2_per_km"),
    )
