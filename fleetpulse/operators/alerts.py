"""Driver-safety warnings.

Four independent rules, each adding one nullable message column. Comparisons are strict and
in 32-bit floats, and NaN compares false. A record must carry all eight inputs valid, else
it is dropped from this branch only (other branches still see it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.coerce import greater, less
from fleetpulse.operators.decode import require_fields
from fleetpulse.schema import (
    AGGRESSIVE_TEXT,
    AIR_TEXT,
    ALERT_COLUMNS,
    ALERT_INPUTS,
    DRUGGED_TEXT,
    SLEEPY_TEXT,
)


def impaired() -> Column:
    """Fires on ``drugged``."""
    return F.col("drugged")


def sleepy(minutes: float = 200) -> Column:
    """Fires on markers crossed with rapid steering after more than ``minutes`` of travel."""
    return (
        F.col("drivingOnMarkers")
        & F.col("rapidSteeringWheelMovement")
        & greater(F.col("travelTimeTotal"), minutes)
    )


def aggressive(volume: float = 80) -> Column:
    """Fires on a forward-collision warning with the infotainment louder than ``volume``."""
    return F.col("forwardCollisionWarning") & greater(F.col("infotainmentVolume"), volume)


def poor_air(warm: float = 25, oxygen: float = 20) -> Column:
    """Fires when the cabin is warmer than ``warm`` or the oxygen level below ``oxygen``."""
    return greater(F.col("temperatureInside"), warm) | less(F.col("oxygenLevel"), oxygen)


ALERT_RULES = {
    "druggedWarning": (impaired, DRUGGED_TEXT),
    "sleepyWarning": (sleepy, SLEEPY_TEXT),
    "aggressiveWarning": (aggressive, AGGRESSIVE_TEXT),
    "airWarning": (poor_air, AIR_TEXT),
}


def with_driver_alerts(
    decoded: DataFrame, keep_empty: bool = True, on_invalid: str = "drop"
) -> DataFrame:
    """Keep records valid for the alert branch and add the four warning columns.

    With ``keep_empty=False`` only records where at least one warning fired remain;
    ``on_invalid`` is as in :func:`require_fields`.
    """
    out = require_fields(decoded, ALERT_INPUTS, on_invalid).withColumns(
        {name: F.when(rule(), F.lit(text)) for name, (rule, text) in ALERT_RULES.items()}
    )
    if not keep_empty:
        out = out.where(any_set(ALERT_COLUMNS))
    return out


def any_set(columns: list[str]) -> Column:
    """True when at least one of the message columns is not null."""
    return F.coalesce(*[F.col(c) for c in columns]).isNotNull()
