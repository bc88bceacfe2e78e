"""Compare warning rules under present and new limits over a stored history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.alerts import aggressive, poor_air, sleepy
from fleetpulse.operators.decode import all_valid
from fleetpulse.operators.recommendations import low_oil, low_range, odd_cabin_temperature
from fleetpulse.schema import ALERT_INPUTS, RECOMMENDATION_INPUTS


@dataclass(frozen=True)
class Limits:
    """Limits of the warning rules; the defaults are those in force."""

    travel_minutes: float = 200
    volume: float = 80
    warm: float = 25
    cold: float = 15
    oxygen: float = 20
    reach: float = 100
    fuel: float = 20
    oil: float = 20


def limited_rules(limits: Limits) -> dict[str, Column]:
    """Every rule that has a limit, by its short name (H: driver, R: vehicle)."""
    return {
        "H2": sleepy(limits.travel_minutes),
        "H3": aggressive(limits.volume),
        "H4": poor_air(limits.warm, limits.oxygen),
        "R2": low_range(limits.reach, limits.fuel),
        "R3": low_oil(limits.oil),
        "R4": odd_cabin_temperature(limits.warm, limits.cold),
    }


def backtest(rows: DataFrame, new: Limits, now: Limits = Limits()) -> DataFrame:
    """Per rule, how often it fires on typed telemetry ``rows`` under the limits ``now`` and ``new``.

    Columns: rule, checked (rows valid for the rule's branch), fired_now, fired_new, gained and
    lost (rows on which only the new or only the present limits fire), and vehicles with a gained
    or lost row. All rules are listed, with zeros if there are no rows. Rows are counted per
    vehicle first, so vehicles are told apart without a pass for each rule.
    """
    valid = {"H": all_valid(ALERT_INPUTS), "R": all_valid(RECOMMENDATION_INPUTS)}
    after, counts = limited_rules(new), {}
    for rule, fires in limited_rules(now).items():
        checked = valid[rule[0]]
        counts |= {
            f"{rule}_checked": checked,
            f"{rule}_fired_now": checked & fires,
            f"{rule}_fired_new": checked & after[rule],
            f"{rule}_gained": checked & after[rule] & ~fires,
            f"{rule}_lost": checked & fires & ~after[rule],
        }
    vehicles = rows.groupBy("id").agg(*(F.count_if(c).alias(name) for name, c in counts.items()))
    totals = vehicles.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts),
        *(F.count_if(F.col(f"{rule}_gained") + F.col(f"{rule}_lost") > 0).alias(f"{rule}_vehicles") for rule in after),
    )
    columns = ["checked", "fired_now", "fired_new", "gained", "lost", "vehicles"]
    return totals.select(F.inline(F.array(*(F.struct(F.lit(rule).alias("rule"), *(F.col(f"{rule}_{c}").alias(c) for c in columns)) for rule in after))))
