"""Chart payloads and analysis messages built from distributed aggregates.

A chart is ``{x[], y[], type, layout{title, labelX, labelY}}``; a scalar chart has scalar
``x`` and ``y``. Series are always aggregated first (one row per x value, with map-side
partial aggregation), and only that small result is folded into the arrays, sorted by x so
that x and y stay aligned. Keep x of low cardinality: a chart is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.timefmt import chart_time_label


def layout(title: str | Column, label_x: str, label_y: str) -> Column:
    return F.struct(
        F.lit(title).alias("title"), F.lit(label_x).alias("labelX"), F.lit(label_y).alias("labelY")
    )


def thin(points: DataFrame, order: str, y: str, most: int, group: list[str] | None = None) -> DataFrame:
    """At most ``most`` (an even number) of each group's points, with its lows and highs.

    ``order`` is a whole number, different for every point of a group. Groups that are small
    enough stay whole. Others are cut into ``most / 2`` equal spans from the first to the last
    point, and each span keeps its lowest and highest point, the earliest among equals. A point
    between two spans belongs to the later one. Adds ``points``, the size of the full group.
    """
    if most < 2 or most % 2:
        raise ValueError("a chart needs an even number of points")
    group, others = group or [], [c for c in points.columns if c not in (order, y, *(group or []))]
    ends = points.groupBy(*group).agg(F.count(F.lit(1)).alias("points"), F.min(order).alias("_first"), F.max(order).alias("_last"))
    placed = points.join(ends, group) if group else points.join(F.broadcast(ends))  # a single row
    span = F.least(F.lit(most // 2 - 1), F.expr(f"(`{order}` - _first) * {most // 2} div (_last - _first)"))
    placed = placed.withColumn("_span", F.when(F.col("points") <= most, F.col(order)).otherwise(span))
    low = F.struct(F.col(y).alias("y"), F.col(order).alias("o"), *others)
    high = F.struct(F.col(y).alias("y"), (-F.col(order)).alias("o"), *others)
    kept = placed.groupBy(*group, "points", "_span").agg(F.min(low).alias("low"), F.max(high).alias("high"))
    point = lambda end, at: F.struct(at.alias(order), F.col(f"{end}.y").alias(y), *(F.col(f"{end}.{c}").alias(c) for c in others))
    both = F.array_distinct(F.array(point("low", F.col("low.o")), point("high", -F.col("high.o"))))
    return kept.select(*group, "points", F.inline(both))


def series_chart(
    points: DataFrame,
    x: str,
    y: str,
    title: str,
    label_x: str,
    label_y: str,
    kind: str = "bar",
    group: list[str] | None = None,
    sort_by: str | None = None,
    max_points: int | None = None,
) -> DataFrame:
    """Fold ``(x, y)`` points into aligned arrays sorted by ``sort_by`` (default ``x``).

    With ``group`` there is one chart per group value, else one chart. ``max_points`` thins
    longer series (see :func:`thin`); ``sort_by`` is then a whole number.
    """
    if max_points:
        points = thin(points.select(*(group or []), *dict.fromkeys([sort_by or x, x, y])), sort_by or x, y, max_points, group)
    group = group or []
    order = sort_by or x
    pairs = F.sort_array(
        F.collect_list(F.struct(F.col(order).alias("k"), F.col(x).alias("x"), F.col(y).alias("y")))
    )
    grouped = points.groupBy(*group) if group else points.groupBy()
    return grouped.agg(pairs.alias("_pairs")).select(
        *group,
        F.col("_pairs.x").alias("x"),
        F.col("_pairs.y").alias("y"),
        F.lit(kind).alias("type"),
        layout(title, label_x, label_y).alias("layout"),
    )


def scalar_chart(x: Column, y: Column, title: str, label_x: str, label_y: str, kind: str):
    """Columns of a scalar chart over an aggregate row: x, y, type, layout."""
    return [
        x.alias("x"),
        y.alias("y"),
        F.lit(kind).alias("type"),
        layout(title, label_x, label_y).alias("layout"),
    ]


def time_series(
    df: DataFrame,
    time: Column,
    y: Column,
    title: str,
    label_x: str,
    label_y: str,
    kind: str = "line",
    max_points: int | None = None,
) -> DataFrame:
    """Chart with one point per distinct ``time``, labelled in the chart time format and
    ordered by time (the labels themselves do not sort in time order). ``max_points`` thins
    long series but keeps their lows and highs."""
    points = df.groupBy(F.unix_millis(time).alias("_ms")).agg(y.alias("_y"))
    points = points.select("_ms", chart_time_label(F.col("_ms")).alias("_label"), "_y")
    return series_chart(points, "_label", "_y", title, label_x, label_y, kind, sort_by="_ms", max_points=max_points)


def analysis_message(
    key: Column,
    results: Column,
    x: Column,
    y: Column,
    label_x: str,
    label_y: str,
    kind: str,
    title: str,
    timestamp: Column,
) -> list[Column]:
    """Columns of a region-analysis message: ``key`` and the value parts ``results`` and
    ``jsonGraph`` (with an empty ``layout`` and the caller's timestamp)."""
    graph = F.struct(
        x.alias("x"),
        y.alias("y"),
        F.lit(label_x).alias("labelX"),
        F.lit(label_y).alias("labelY"),
        F.lit(kind).alias("type"),
        F.lit(title).alias("title"),
        F.create_map().cast("map<string,string>").alias("layout"),
        timestamp.alias("timestamp"),
    )
    return [key.alias("key"), results.alias("results"), graph.alias("jsonGraph")]


def encode_analysis_message(messages: DataFrame) -> DataFrame:
    """Analysis messages as ``(topic, key, value)`` JSON text for the region-analysis topic."""
    return messages.select(
        F.lit("region-analysis").alias("topic"),
        F.to_json("key").alias("key"),
        F.to_json(F.struct("results", "jsonGraph")).alias("value"),
    )
