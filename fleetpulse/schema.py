"""Wire format, payload fields and message texts of the connected-car telemetry feed.

Everything that must match the car application byte for byte lives here: field names
(case-sensitive, with the wire's own spelling ``breaks`` for brakes), the input list of
each branch, and the fixed warning texts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a message-log record, as Spark's Kafka source yields them.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

WIRE_COLUMNS = [f.name for f in WIRE_SCHEMA.fields]

# Archive table as read back from the data lake: one stored line and its hourly folder.
ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("bucket", T.StringType())]
)

TEXT, FLOAT, FLAG = "text", "float", "flag"

# Telemetry payload: field name and kind, in the order decoded rows carry them.
PAYLOAD_FIELDS: list[tuple[str, str]] = [
    ("id", TEXT),
    ("model", TEXT),
    ("fuel", TEXT),
    ("consumptionKm", FLOAT),
    ("co2Km", FLOAT),
    ("consumptionMile", FLOAT),
    ("co2Mile", FLOAT),
    ("geoChip", FLAG),
    ("breaksHealth", FLOAT),
    ("engineHealth", FLOAT),
    ("tireHealth", FLOAT),
    ("mufflerHealth", FLOAT),
    ("gearsHealth", FLOAT),
    ("batteryHealth", FLOAT),
    ("lat", FLOAT),
    ("lon", FLOAT),
    ("drugged", FLAG),
    ("drivingOnMarkers", FLAG),
    ("rapidSteeringWheelMovement", FLAG),
    ("forwardCollisionWarning", FLAG),
    ("infotainmentVolume", FLOAT),
    ("oxygenLevel", FLOAT),
    ("temperatureInside", FLOAT),
    ("travelTimeTotal", FLOAT),
    ("engineWarning", FLAG),
    ("breaksWarning", FLAG),
    ("lightingSystemFailure", FLAG),
    ("fuelLevel", FLOAT),
    ("oilLevel", FLOAT),
    ("estimatedRange", FLOAT),
]

PAYLOAD_NAMES = [name for name, _ in PAYLOAD_FIELDS]
FIELD_KIND = dict(PAYLOAD_FIELDS)

SQL_TYPES = {TEXT: "string", FLOAT: "float", FLAG: "boolean"}

HEALTH_FIELDS = [
    "breaksHealth",
    "engineHealth",
    "tireHealth",
    "mufflerHealth",
    "gearsHealth",
    "batteryHealth",
]

# Extract message fields in wire order; the last one is the vehicle id.
EXTRACT_FIELDS = [
    "consumptionKm",
    "co2Km",
    "geoChip",
    *HEALTH_FIELDS,
    "model",
    "fuel",
    "lat",
    "lon",
    "id",
]

ALERT_INPUTS = [
    "drugged",
    "drivingOnMarkers",
    "rapidSteeringWheelMovement",
    "forwardCollisionWarning",
    "infotainmentVolume",
    "oxygenLevel",
    "temperatureInside",
    "travelTimeTotal",
]

RECOMMENDATION_INPUTS = [
    "engineWarning",
    "breaksWarning",
    "lightingSystemFailure",
    "fuelLevel",
    "oilLevel",
    "estimatedRange",
    "temperatureInside",
]

ALERT_COLUMNS = ["druggedWarning", "sleepyWarning", "aggressiveWarning", "airWarning"]
RECOMMENDATION_COLUMNS = ["partsWarning", "estimatedRange", "oilLevel"]

# Fixed message texts sent to the car, by rule; they are output data and must match
# exactly (the aggressive-driving and low-range texts have no final period).
DRUGGED_TEXT = "Seems like you had one too much. Please pull over and stop driving!"
SLEEPY_TEXT = "Seems like you are tired. Take a break or stop driving!"
AGGRESSIVE_TEXT = (
    "Seems like you are in a hurry or bad mood. "
    "Please drive consciously to avoid harm to yourself and others"
)
AIR_TEXT = (
    "Seems like you have low quality air. "
    "Please consider airing your car or turn down the heat."
)
PARTS_TEXT = "Please look for a workshop to check your car."
LOW_RANGE_TEXT = (
    "Your estimated range is low. "
    "Here is a list of gas stations with cheap prices for your fuel type"
)
LOW_OIL_TEXT = "Seems like your oil level is low. Please refill as soon as possible."
CABIN_TEMPERATURE_TEXT = "Seems your temperature inside is odd."

# Topic names of the application.
CAR_TOPIC = "car"
EXTRACT_TOPIC = "region-filter"
ANALYSIS_TOPIC = "car-analysis"
REGION_ANALYSIS_TOPIC = "region-analysis"
