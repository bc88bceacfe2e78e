"""A map of emissions in which every cell covers several vehicles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import stored

#: Sides of the cells in degrees, each a multiple of the one before.
CELL_SIZES = (0.125, 1.0, 8.0)


def anonymous_map(readings: DataFrame, least: int = 5, sizes: tuple[float, ...] = CELL_SIZES) -> tuple[DataFrame, DataFrame]:
    """Published cells, and the vehicles and records withheld from the map.

    ``readings`` has vehicle, lat, lon and co2, none of them null. A cell with readings of at
    least ``least`` vehicles is published; readings of the others move on to the next size, where
    they are judged without those already published. Cells have size, lat and lon (south-west
    corner), records, vehicles and avg_co2; the second frame has vehicle, records and co2 (a sum)
    for each cell of the last size that stayed too small.

    Only cells below the limit pass on their vehicles, so no task gathers a crowded cell.
    """
    if any(large % small for small, large in zip(sizes, sizes[1:])):
        raise ValueError("each cell size must be a multiple of the one before")
    left = readings.select("vehicle", "lat", "lon", F.lit(1).cast("long").alias("records"), F.col("co2").cast("double").alias("co2"))
    published = []
    for size in sizes:
        corner = [(F.floor(F.col(c) / size) * size).alias(c) for c in ("lat", "lon")]
        cells = stored(left.groupBy(*corner, "vehicle").agg(F.sum("records").alias("records"), F.sum("co2").alias("co2")))
        whole = cells.groupBy("lat", "lon").agg(F.sum("records").alias("records"), F.count("*").alias("vehicles"), F.sum("co2").alias("co2"))
        published.append(whole.where(F.col("vehicles") >= least).select(F.lit(float(size)).alias("size"), "lat", "lon", "records", "vehicles", (F.col("co2") / F.col("records")).alias("avg_co2")))
        # The first vehicles of a cell are all it has, if they are fewer than the limit.
        rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("vehicle"))
        first = cells.withColumn("rank", rank).where(F.col("rank") <= least)
        small = first.groupBy("lat", "lon").agg(F.collect_list(F.struct("vehicle", "records", "co2")).alias("all")).where(F.size("all") < least)
        left = small.select("lat", "lon", F.inline("all"))
    return reduce(DataFrame.union, published), left.drop("lat", "lon")
