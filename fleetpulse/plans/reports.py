"""Fleet reports over the car topic: per-vehicle, per-model, per-hour and per-cell rollups.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Inputs are the rows of
the application's own branches (alerts, recommendations, extract), so a report counts
exactly what the jobs publish. Aggregates combine map-side; the busiest vehicle adds one
partial row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.coerce import finite
from fleetpulse.functions.geo import haversine_km
from fleetpulse.functions.timefmt import chart_time_label, utc_day, utc_hour
from fleetpulse.operators.alerts import (
    ALERT_RULES,
    aggressive,
    any_set,
    impaired,
    poor_air,
    sleepy,
    with_driver_alerts,
)
from fleetpulse.operators.analytics import (
    approx_distinct,
    approx_quantiles,
    fit_parts_classifier,
    kmeans_fixed_point,
    least_squares_slope,
    model_z_scores,
    score,
    top_counts,
)
from fleetpulse.operators.charts import time_series
from fleetpulse.operators.decode import (
    STATUS_NO_ID,
    STATUS_NOT_OBJECT,
    STATUS_NULL,
    STATUS_OK,
    all_valid,
    decoded,
    parse_telemetry,
)
from fleetpulse.operators.extract import extract_inputs
from fleetpulse.operators.recommendations import (
    low_oil,
    low_range,
    odd_cabin_temperature,
    parts_fault,
    with_recommendations,
)
from fleetpulse.operators.sequences import (
    assign_sessions,
    changes,
    prior_maximum,
    sessions,
    trailing_counts,
)
from fleetpulse.operators.status import latest_per_key
from fleetpulse.plans.jobs import alert_rows, car_feed, extract_rows, recommendation_rows
from fleetpulse.schema import (
    ALERT_COLUMNS,
    ALERT_INPUTS,
    EXTRACT_FIELDS,
    HEALTH_FIELDS,
    RECOMMENDATION_INPUTS,
)
from fleetpulse.session import checkpoint_root

EXTRACT_VALUES = EXTRACT_FIELDS[:-1]
WARNING_COUNTS = dict(zip(["drugged", "sleepy", "aggressive", "air"], ALERT_COLUMNS))
HEALTH_NAMES = dict(
    zip(["brakes", "engine", "tires", "muffler", "gears", "battery"], HEALTH_FIELDS)
)


def _count_set(column: str):
    return F.count(F.col(column))


def _distinct_records(df: DataFrame) -> DataFrame:
    """One row per log position (copies of a record are identical)."""
    return df.dropDuplicates(["topic", "partition", "offset"])


def _mean_finite(column: str):
    return F.avg(F.when(finite(F.col(column)), F.col(column)).cast("double"))


def _mean_not_nan(column: str):
    return F.avg(F.when(~F.isnan(column), F.col(column)).cast("double"))


def _min_not_nan(column: str):
    return F.min(F.when(~F.isnan(column), F.col(column)))


# --- driver warnings -------------------------------------------------------------------


def alert_counts_by_vehicle_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver warning counted per vehicle and UTC day, with records and any warning."""
    rows = alert_rows(car_feed(spark, tables_dir))
    return rows.groupBy("id", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        *[_count_set(c).alias(n) for n, c in WARNING_COUNTS.items()],
        F.count_if(any_set(ALERT_COLUMNS)).alias("any_warning"),
    )


def alert_rate_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of records raising each driver warning per model (exact text, null a group)."""
    wire = car_feed(spark, tables_dir)
    rows = with_driver_alerts(decoded(wire, ["id", "model", *ALERT_INPUTS]))
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("records"),
        *[(_count_set(c) / F.count(F.lit(1))).alias(f"{n}_rate") for n, c in WARNING_COUNTS.items()],
    )


def warning_rate_trend_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of records raising each driver warning per model, to watch whether the
    rules drift for a model over time. Weeks start on Monday, in UTC."""
    wire = car_feed(spark, tables_dir)
    rows = with_driver_alerts(decoded(wire, ["id", "model", *ALERT_INPUTS]))
    day = utc_day(F.col("timestamp"))
    monday = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
    return rows.groupBy("model", monday.alias("week_start")).agg(
        F.count(F.lit(1)).alias("records"),
        *[(_count_set(c) / F.count(F.lit(1))).alias(f"{n}_rate") for n, c in WARNING_COUNTS.items()],
    )


def alert_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with each driver warning per one-degree map cell."""
    wire = car_feed(spark, tables_dir)
    rows = with_driver_alerts(decoded(wire, ["id", "lat", "lon", *ALERT_INPUTS]))
    rows = rows.where(finite(F.col("lat")) & finite(F.col("lon")))
    return rows.groupBy(
        F.floor("lat").cast("int").alias("cell_lat"), F.floor("lon").cast("int").alias("cell_lon")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        *[_count_set(c).alias(n) for n, c in WARNING_COUNTS.items()],
    )


def alerts_per_hour_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line chart of records with at least one driver warning per hour."""
    rows = alert_rows(car_feed(spark, tables_dir))
    return time_series(
        rows,
        utc_hour(F.col("timestamp")),
        F.count_if(any_set(ALERT_COLUMNS)),
        "Driver warnings per hour",
        "time",
        "records with a warning",
    )


def aggressive_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggressive-driving warnings raised at least three times by a vehicle within ten minutes."""
    rows = _distinct_records(alert_rows(car_feed(spark, tables_dir)))
    rows = rows.where(F.col("aggressiveWarning").isNotNull()).select(
        "id", "timestamp", "partition", "offset"
    )
    counted = trailing_counts(rows, span_seconds=600)
    return counted.where(F.col("burst") >= 3).select(
        "id", F.col("timestamp").alias("ts"), "partition", "offset", "burst"
    )


def alert_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An event whenever the set of active driver warnings of a vehicle changes."""
    rows = _distinct_records(alert_rows(car_feed(spark, tables_dir)))
    names = F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in ALERT_COLUMNS])
    )
    rows = rows.select("id", "timestamp", "partition", "offset", F.sort_array(names).alias("warnings"))
    paired = changes(rows, "warnings", ["timestamp", "partition", "offset"], only_changes=True)
    empty = F.array().cast("array<string>")
    previous = F.coalesce(F.col("previous"), empty)
    return paired.where(F.col("previous").isNotNull() | (F.size("warnings") > 0)).select(
        "id", F.col("timestamp").alias("ts"), "partition", "offset", "warnings",
        previous.alias("previous"),
    )


# --- recommendations -------------------------------------------------------------------


def recommendation_counts_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recommendation counted per vehicle, low-oil and cabin-temperature separately."""
    rows = recommendation_rows(car_feed(spark, tables_dir), "temperatureInside")
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        _count_set("partsWarning").alias("parts"),
        _count_set("estimatedRange").alias("low_range"),
        _count_set("oilLevel").alias("low_oil"),
        _count_set("temperatureInside").alias("odd_temperature"),
    )


def parts_warning_share_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of records with a workshop recommendation per model and fuel."""
    wire = car_feed(spark, tables_dir)
    rows = with_recommendations(decoded(wire, ["id", "model", "fuel", *RECOMMENDATION_INPUTS]))
    return rows.groupBy("model", "fuel").agg(
        F.count(F.lit(1)).alias("records"),
        (_count_set("partsWarning") / F.count(F.lit(1))).alias("parts_share"),
        F.count_distinct("id").alias("vehicles"),
    )


def latest_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommendation message of each vehicle's most recent valid record."""
    rows = recommendation_rows(car_feed(spark, tables_dir))
    latest = latest_per_key(rows, ["id"], ["partsWarning", "estimatedRange", "oilLevel"])
    return latest.select(
        "id", F.col("timestamp").alias("ts"), "partsWarning", "estimatedRange", "oilLevel"
    )


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each driver and vehicle rule fires, and over how many valid records."""
    parsed = parse_telemetry(
        car_feed(spark, tables_dir), ["id", *ALERT_INPUTS, *RECOMMENDATION_INPUTS]
    ).where(F.col("status") == STATUS_OK)
    alerts_ok = all_valid(ALERT_INPUTS)
    recos_ok = all_valid(RECOMMENDATION_INPUTS)
    rules = {
        "H1": (alerts_ok, impaired()),
        "H2": (alerts_ok, sleepy()),
        "H3": (alerts_ok, aggressive()),
        "H4": (alerts_ok, poor_air()),
        "R1": (recos_ok, parts_fault()),
        "R2": (recos_ok, low_range()),
        "R3": (recos_ok, low_oil()),
        "R4": (recos_ok, odd_cabin_temperature()),
        "R3R4": (recos_ok, low_oil() & odd_cabin_temperature()),
    }
    totals = parsed.agg(
        *[F.count_if(valid & fired).alias(f"f_{r}") for r, (valid, fired) in rules.items()],
        F.count_if(alerts_ok).alias("alerts_checked"),
        F.count_if(recos_ok).alias("recos_checked"),
    )
    stack = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(r).alias("rule"),
                    F.col(f"f_{r}").alias("fired"),
                    F.col("alerts_checked" if r.startswith("H") else "recos_checked").alias("checked"),
                )
                for r in rules
            ]
        )
    )
    return totals.select(stack)


# --- extract ---------------------------------------------------------------------------


def _eu_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_rows(car_feed(spark, tables_dir), "eu")


def fleet_health_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average part health per model over the eu extract (finite values only)."""
    rows = _eu_extract(spark, tables_dir)
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("vehicles"),
        *[_mean_finite(c).alias(n) for n, c in HEALTH_NAMES.items()],
    )


def count_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract records and distinct vehicles per model."""
    rows = _eu_extract(spark, tables_dir)
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("vehicles")
    )


def latest_status(rows: DataFrame) -> DataFrame:
    """Latest extract row per vehicle: id, ts and the 13 extract fields."""
    latest = latest_per_key(rows, ["id"], EXTRACT_VALUES)
    return latest.select("id", F.col("timestamp").alias("ts"), *EXTRACT_VALUES)


def latest_vehicle_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent eu extract per vehicle; late records never replace newer ones."""
    return latest_status(_eu_extract(spark, tables_dir))


def weakest_vehicles_topk(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` vehicles whose currently weakest part is in the worst state."""
    latest = latest_vehicle_status(spark, tables_dir)
    values = [F.when(finite(F.col(c)), F.col(c)) for c in HEALTH_FIELDS]
    weakest = F.least(*values)
    part = F.lit(None).cast("string")
    for c, v in reversed(list(zip(HEALTH_FIELDS, values))):
        part = F.when(v == weakest, F.lit(c)).otherwise(part)
    ranked = latest.select("id", "ts", weakest.alias("weakest"), part.alias("part")).where(
        F.col("weakest").isNotNull()
    )
    top = ranked.orderBy("weakest", "id").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy("weakest", "id")).alias("rank"),
        "id",
        "weakest",
        "part",
        "ts",
    )


def position_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract records and vehicles per one-degree map cell."""
    rows = _eu_extract(spark, tables_dir).where(finite(F.col("lat")) & finite(F.col("lon")))
    return rows.groupBy(
        F.floor("lat").cast("int").alias("cell_lat"), F.floor("lon").cast("int").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("vehicles"))


def daily_consumption_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean consumption and CO2 per vehicle from the eu extract, one copy per record."""
    rows = _distinct_records(_eu_extract(spark, tables_dir))
    return rows.groupBy("id", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        _mean_finite("consumptionKm").alias("avg_consumption"),
        _mean_finite("co2Km").alias("avg_co2"),
    )


def vehicle_daily_health_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lowest reading of each part per vehicle (NaN readings ignored)."""
    rows = _eu_extract(spark, tables_dir)
    return rows.groupBy("id", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        *[_min_not_nan(c).alias(n) for n, c in HEALTH_NAMES.items()],
    )


def wear_trend_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of engine health per day for each vehicle."""
    rows = _distinct_records(_eu_extract(spark, tables_dir)).where(finite(F.col("engineHealth")))
    days = F.unix_micros("timestamp").cast("double") / F.lit(86_400_000_000.0)
    return least_squares_slope(rows, "id", "engineHealth", days, "timestamp")


def approx_health_quantiles_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th percentile and median of engine and battery health per model."""
    rows = _eu_extract(spark, tables_dir)
    return approx_quantiles(rows, "model", {"engineHealth": "engine", "batteryHealth": "battery"})


def consumption_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles grouped into four consumption/CO2 profiles by k-means."""
    rows = _eu_extract(spark, tables_dir)
    points = (
        rows.groupBy("id")
        .agg(
            _mean_finite("consumptionKm").alias("avg_consumption"),
            _mean_finite("co2Km").alias("avg_co2"),
        )
        .where(F.col("avg_consumption").isNotNull() & F.col("avg_co2").isNotNull())
    )
    checkpoint_root(spark)
    points = points.checkpoint()
    clustered = kmeans_fixed_point(spark, points, "avg_consumption", "avg_co2", k=4)
    return clustered.select(
        "id", "avg_consumption", "avg_co2", "cluster", "center_avg_consumption", "center_avg_co2"
    ).withColumnsRenamed(
        {"center_avg_consumption": "center_consumption", "center_avg_co2": "center_co2"}
    )


def parts_warning_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a workshop recommendation from the six part-health scores.

    Records whose offset is divisible by 5 are held out for testing; the model learns from
    the rest only, and one scored row is returned per held-out record.
    """
    rows = decoded(car_feed(spark, tables_dir), ["id", *HEALTH_FIELDS, "engineWarning", "breaksWarning", "lightingSystemFailure"])
    examples = rows.where(
        F.col("engineWarning").isNotNull()
        & F.col("breaksWarning").isNotNull()
        & F.col("lightingSystemFailure").isNotNull()
    )
    for c in HEALTH_FIELDS:
        examples = examples.where(finite(F.col(c)))
    examples = examples.withColumn(
        "label",
        (F.col("engineWarning") | F.col("breaksWarning") | F.col("lightingSystemFailure")).cast("int"),
    ).select("partition", "offset", "id", "label", *HEALTH_FIELDS)
    checkpoint_root(spark)
    examples = examples.checkpoint()
    held_out = F.col("offset") % 5 == 0
    model = fit_parts_classifier(examples.where(~held_out))
    return score(model, examples.where(held_out)).select(
        "partition", "offset", "id", "label", "score"
    )


def health_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each vehicle's latest wear readings are against vehicles of its model:
    z-score per part against the model's mean and spread, and their root mean square."""
    latest = latest_vehicle_status(spark, tables_dir).select("id", "ts", "model", *HEALTH_FIELDS)
    return model_z_scores(latest, "model", HEALTH_FIELDS)


# --- feed, decode and delivery quality -------------------------------------------------


def _decodes(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    return decoded(car_feed(spark, tables_dir), names)


def vehicle_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per vehicle and day with the first and last time it was heard from."""
    rows = _distinct_records(_decodes(spark, tables_dir, ["id"]))
    return rows.groupBy("id", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def driving_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driving sessions per vehicle, split where the feed is silent for over 30 minutes."""
    rows = _distinct_records(_decodes(spark, tables_dir, ["id"]))
    return sessions(rows, gap_seconds=1800)


def session_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driving session: its span, records, records with a position, and the distance
    travelled as the sum of great-circle legs between consecutive positions.

    Sessions are those of :func:`driving_sessions`. A leg joins two consecutive records
    of the same session that both carry a finite position; records without one are
    skipped when measuring.
    """
    rows = _distinct_records(_decodes(spark, tables_dir, ["id", "lat", "lon"])).select(
        "id", "timestamp", "partition", "offset", "lat", "lon"
    )
    assigned = assign_sessions(rows, gap_seconds=1800)
    placed = finite(F.col("lat")) & finite(F.col("lon"))
    position = F.struct(
        "session_start",
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
    )
    positioned = assigned.where(placed).withColumn("_pos", position)
    paired = changes(positioned, "_pos", ["timestamp", "partition", "offset"])
    same_session = F.col("previous.session_start") == F.col("session_start")
    leg = F.when(
        same_session,
        haversine_km(
            F.col("previous.lat"), F.col("previous.lon"), F.col("_pos.lat"), F.col("_pos.lon")
        ),
    )
    distance = paired.groupBy("id", "session_start").agg(F.sum(leg).alias("_km"))
    summary = assigned.groupBy("id", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(placed).alias("positions"),
    )
    return summary.join(distance, ["id", "session_start"], "left").select(
        "id",
        "session_start",
        "session_end",
        "records",
        "positions",
        F.coalesce(F.col("_km"), F.lit(0.0)).alias("distance_km"),
    )


def daily_co2_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and CO2 per vehicle and UTC day, summed over the legs between its positions.

    A leg leads from the vehicle's previous position to the record's own, on a sphere of
    6,371 km radius, and emits the record's own CO2 per kilometre. It counts on the day of
    its record. Records without a usable position or CO2 figure are skipped.
    """
    rows = extract_rows(car_feed(spark, tables_dir)).select(
        "id", "timestamp", "partition", "offset", "co2Km", "lat", "lon"
    )
    usable = finite(F.col("co2Km")) & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    position = F.struct(F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))
    placed = rows.where(usable).dropDuplicates(["partition", "offset"]).withColumn("_pos", position)
    legs = changes(placed, "_pos", ["timestamp", "partition", "offset"]).where(F.col("previous").isNotNull())
    km = haversine_km(
        F.col("previous.lat"), F.col("previous.lon"), F.col("_pos.lat"), F.col("_pos.lon"), radius_km=6371.0
    )
    return legs.withColumn("_km", km).groupBy("id", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("_km").alias("distance_km"),
        F.sum(F.col("_km") * F.col("co2Km").cast("double")).alias("co2"),
    )


def data_quality_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: records each branch had to drop for missing or unusable fields."""
    rows = _decodes(spark, tables_dir, None)
    extract_bad = ~all_valid(extract_inputs("eu"))
    alerts_bad = ~all_valid(ALERT_INPUTS)
    recos_bad = ~all_valid(RECOMMENDATION_INPUTS)
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(extract_bad).alias("extract_dropped"),
        F.count_if(alerts_bad).alias("alerts_dropped"),
        F.count_if(recos_bad).alias("recommendations_dropped"),
        F.count_if(extract_bad | alerts_bad | recos_bad).alias("any_dropped"),
    )


def decode_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records lost at each stage by reason, all six reasons present."""
    parsed = parse_telemetry(car_feed(spark, tables_dir))
    ok = F.col("status") == STATUS_OK
    totals = parsed.agg(
        F.count_if(F.col("status") == STATUS_NULL).alias(STATUS_NULL),
        F.count_if(F.col("status") == STATUS_NOT_OBJECT).alias(STATUS_NOT_OBJECT),
        F.count_if(F.col("status") == STATUS_NO_ID).alias(STATUS_NO_ID),
        F.count_if(ok & ~all_valid(extract_inputs("eu"))).alias("extract_incomplete"),
        F.count_if(ok & ~all_valid(ALERT_INPUTS)).alias("alerts_incomplete"),
        F.count_if(ok & ~all_valid(RECOMMENDATION_INPUTS)).alias("recommendations_incomplete"),
    )
    reasons = [
        STATUS_NULL,
        STATUS_NOT_OBJECT,
        STATUS_NO_ID,
        "extract_incomplete",
        "alerts_incomplete",
        "recommendations_incomplete",
    ]
    return totals.select(
        F.inline(
            F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("records")) for r in reasons])
        )
    )


def key_consistency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records by whether the message key equals the payload id."""
    rows = _decodes(spark, tables_dir, ["id"])
    key_text = F.make_valid_utf8(F.col("key").cast("string"))
    cls = (
        F.when(F.col("key").isNull(), F.lit("no_key"))
        .when(key_text == F.col("id"), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    counts = rows.groupBy(cls.alias("key_class")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("vehicles")
    )
    classes = rows.sparkSession.createDataFrame(
        [("no_key",), ("same",), ("different",)], "key_class string"
    )
    return classes.join(counts, "key_class", "left").select(
        "key_class",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("vehicles", F.lit(0)).alias("vehicles"),
    )


def hourly_fleet_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: rows, decoded rows, active vehicles, rows with a warning and rows with a
    recommendation."""
    parsed = parse_telemetry(car_feed(spark, tables_dir), ["id", *ALERT_INPUTS, *RECOMMENDATION_INPUTS])
    ok = F.col("status") == STATUS_OK
    any_alert = F.lit(False)
    for rule, _ in ALERT_RULES.values():
        any_alert = any_alert | F.coalesce(rule(), F.lit(False))
    any_reco = (
        F.coalesce(parts_fault(), F.lit(False))
        | F.coalesce(low_range(), F.lit(False))
        | F.coalesce(low_oil(), F.lit(False))
        | F.coalesce(odd_cabin_temperature(), F.lit(False))
    )
    return parsed.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("decoded"),
        F.count_distinct(F.when(ok, F.col("id"))).alias("vehicles"),
        F.count_if(ok & all_valid(ALERT_INPUTS) & any_alert).alias("alert_rows"),
        F.count_if(ok & all_valid(RECOMMENDATION_INPUTS) & any_reco).alias("recommendation_rows"),
    )


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: rows, distinct offsets, offsets delivered more than once, surplus."""
    wire = car_feed(spark, tables_dir).select("partition", "offset")
    per_offset = wire.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    return per_offset.groupBy("partition").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("offsets"),
        F.count_if(F.col("_n") > 1).alias("repeated_offsets"),
        (F.sum("_n") - F.count(F.lit(1))).alias("surplus"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: records whose time is older than that of a record logged before them,
    and by how much.

    The latest earlier time comes from :func:`prior_maximum`, which cuts each log partition
    into offset ranges, so a partition holding a large share of the log is still spread over
    many tasks.
    """
    rows = _distinct_records(car_feed(spark, tables_dir)).select("partition", "offset", "timestamp")
    rows = prior_maximum(rows, "partition", "offset", "timestamp")
    lag = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    late = F.coalesce(F.col("prior_max") > F.col("timestamp"), F.lit(False))
    return rows.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0.0)).alias("max_lag_seconds"),
        F.count_if(late & (lag > 3600)).alias("late_over_hour"),
    )


def approx_distinct_vehicles_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active vehicles per hour (HyperLogLog++, about 1% error)."""
    rows = _decodes(spark, tables_dir, ["id"])
    return approx_distinct(rows, [utc_hour(F.col("timestamp")).alias("hour")], "id")


def approx_top_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most active vehicles by decoded record count."""
    return top_counts(_decodes(spark, tables_dir, ["id"]), "id", 10)


def time_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record time (whole milliseconds) with its chart label."""
    ms = car_feed(spark, tables_dir).select(F.unix_millis("timestamp").alias("ts_ms")).distinct()
    return ms.select("ts_ms", chart_time_label(F.col("ts_ms")).alias("label"))
