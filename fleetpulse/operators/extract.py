"""Regional extract: consumption, emissions, wear and position of each record for fleet-wide use.

Region exactly ``eu`` reads ``consumptionKm`` and ``co2Km``. Any other region reads the
per-mile fields ``consumptionMile`` and ``co2Mile`` into the per-km names *without
converting them*: the units are not stated anywhere, so no factor is applied. The region is
resolved when the plan is built, so the choice costs nothing per row.

A record lacking any input is dropped from the extract. Position is sent even when the
vehicle reports ``geoChip`` false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.decode import require_fields
from fleetpulse.schema import EXTRACT_FIELDS, HEALTH_FIELDS


def extract_inputs(region: str) -> list[str]:
    """Payload fields the extract of a region needs, including the id."""
    if region == "eu":
        metrics = ["consumptionKm", "co2Km"]
    else:
        metrics = ["consumptionMile", "co2Mile"]
    return [*metrics, "geoChip", *HEALTH_FIELDS, "model", "fuel", "lat", "lon", "id"]


def with_extract(decoded: DataFrame, region: str = "eu", on_invalid: str = "drop") -> DataFrame:
    """Keep records valid for the extract of ``region`` with the 14 fields under wire names.

    ``on_invalid`` is as in :func:`fleetpulse.operators.decode.require_fields`.
    """
    inputs = extract_inputs(region)
    out = require_fields(decoded, inputs, on_invalid)
    if region != "eu":
        out = out.withColumns(
            {"consumptionKm": F.col("consumptionMile"), "co2Km": F.col("co2Mile")}
        )
    return out


def extract_fields() -> list[str]:
    """The 14 extract fields in wire order (the id last)."""
    return list(EXTRACT_FIELDS)
