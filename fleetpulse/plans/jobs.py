"""The application's own jobs over a tables folder, as batch plans.

Each function takes ``(spark, tables_dir)`` and returns the rows the job publishes, so a
whole period can be recomputed or checked in batch. The same operators run on streams in
:mod:`fleetpulse.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.alerts import with_driver_alerts
from fleetpulse.operators.decode import decode_telemetry as decode_records
from fleetpulse.operators.decode import decoded, quarantine, require_fields
from fleetpulse.operators.extract import extract_inputs, with_extract
from fleetpulse.operators.messages import car_analysis_messages, fan_out_messages
from fleetpulse.operators.recommendations import low_range, recommendation_columns, with_recommendations
from fleetpulse.schema import (
    ALERT_COLUMNS,
    ALERT_INPUTS,
    ANALYSIS_TOPIC,
    EXTRACT_FIELDS,
    EXTRACT_TOPIC,
    RECOMMENDATION_INPUTS,
)
from fleetpulse.session import table
from fleetpulse.sources.topic import read_topic


def car_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table(tables_dir, "car_feed"))


def read_telemetry_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The car topic's wire records, unchanged, with the declared wire schema."""
    return car_feed(spark, tables_dir)


def decode_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed telemetry rows of every record that decodes, with its log position."""
    return decode_records(car_feed(spark, tables_dir))


def alert_rows(wire: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Records with their driver warnings, carrying log position and timestamp."""
    return with_driver_alerts(decoded(wire, ["id", *ALERT_INPUTS]), keep_empty)


def recommendation_rows(wire: DataFrame, temperature_key: str = "oilLevel") -> DataFrame:
    """Records with their recommendations, carrying log position and timestamp."""
    return with_recommendations(decoded(wire, ["id", *RECOMMENDATION_INPUTS]), temperature_key)


def extract_rows(wire: DataFrame, region: str = "eu") -> DataFrame:
    """Records valid for the extract of ``region``, with the 14 fields and log position."""
    return with_extract(decoded(wire, extract_inputs(region)), region)


def driver_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One car-analysis row per valid record with its four driver warnings (null if not fired)."""
    return alert_rows(car_feed(spark, tables_dir)).select(
        F.lit(ANALYSIS_TOPIC).alias("topic"), "id", *ALERT_COLUMNS
    )


def driver_alerts_fired_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert job's rows in which at least one warning fired."""
    return alert_rows(car_feed(spark, tables_dir), keep_empty=False).select(
        F.lit(ANALYSIS_TOPIC).alias("topic"), "id", *ALERT_COLUMNS
    )


def vehicle_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One car-analysis row per valid record with its recommendations; the cabin-temperature
    text overwrites the low-oil text under ``oilLevel``, as on the wire."""
    return recommendation_rows(car_feed(spark, tables_dir)).select(
        F.lit(ANALYSIS_TOPIC).alias("topic"), "id", *recommendation_columns()
    )


def vehicle_recommendations_both_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations with the cabin-temperature text under its own ``temperatureInside`` key."""
    key = "temperatureInside"
    return recommendation_rows(car_feed(spark, tables_dir), key).select(
        F.lit(ANALYSIS_TOPIC).alias("topic"), "id", *recommendation_columns(key)
    )


def _extract_job(spark: SparkSession, tables_dir: str, region: str) -> DataFrame:
    return extract_rows(car_feed(spark, tables_dir), region).select(
        F.lit(EXTRACT_TOPIC).alias("topic"), "id", *EXTRACT_FIELDS[:-1]
    )


def global_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eu extract: 14 consumption, emission, wear and position fields per valid record."""
    return _extract_job(spark, tables_dir, "eu")


def global_extract_other_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract as a non-eu region runs it: per-mile figures under the per-km names."""
    return _extract_job(spark, tables_dir, "na")


def car_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every car-analysis message (alerts and recommendations) as key and value JSON text."""
    return car_analysis_messages(car_feed(spark, tables_dir))


def fleet_messages(spark: SparkSession, tables_dir: str, region: str = "eu") -> DataFrame:
    """Every message the whole application publishes, routed by topic."""
    return fan_out_messages(car_feed(spark, tables_dir), region).select("topic", "key", "value")


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that do not decode, with the reason, kept as received."""
    return quarantine(car_feed(spark, tables_dir))


def low_range_records(wire: DataFrame) -> DataFrame:
    """Records, each log position once, whose car needs fuel soon and says where it is.

    They are valid for the recommendations and for the eu extract."""
    inputs = list(dict.fromkeys([*extract_inputs("eu"), *RECOMMENDATION_INPUTS]))
    rows = require_fields(decoded(wire, inputs), inputs).where(low_range())
    return rows.select("partition", "offset", "id", "fuel", "lat", "lon", "estimatedRange").dropDuplicates(["partition", "offset"])
