"""Fleet-wide view over the mirrored regional extract topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators.regional import (
    decode_regional,
    emissions_per_km,
    emissions_summary,
    feed_quality,
    latest_regional_status,
)
from fleetpulse.session import table
from fleetpulse.sources.topic import read_topic


def region_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table(tables_dir, "region_extracts"))


def regional_extract_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed, de-duplicated extract row per log position, with its region."""
    return decode_regional(region_extracts(spark, tables_dir))


def regional_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per regional topic: volume, deletion markers, undecodable values, repeats and
    decodable rows without a position under the current field names."""
    return feed_quality(region_extracts(spark, tables_dir))


def regional_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest extract per region and vehicle."""
    return latest_regional_status(decode_regional(region_extracts(spark, tables_dir), once=False))


def regional_emissions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption, emissions and wear per region, in each region's own units."""
    return emissions_summary(regional_extract_decode(spark, tables_dir))


def regional_unit_normalised_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CO2 emissions per region in one unit, per kilometre."""
    return emissions_per_km(regional_extract_decode(spark, tables_dir))
