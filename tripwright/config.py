"""Fixed vocabulary of the trip warehouse: field names, rule labels and calendar labels.

These values define the published tables, so they are stated once here and imported everywhere.
"""

from __future__ import annotations

# Raw record keys (source spelling) mapped to typed Silver columns, with the target kind:
# "id" = 64-bit whole number, "amount" = decimal(12,2). Order is the source order.
NUMERIC_FIELDS: list[tuple[str, str, str]] = [
    ("VendorID", "vendor_id", "id"),
    ("passenger_count", "passenger_count", "id"),
    ("trip_distance", "trip_distance_miles", "amount"),
    ("RatecodeID", "rate_code_id", "id"),
    ("PULocationID", "pickup_location_id", "id"),
    ("DOLocationID", "dropoff_location_id", "id"),
    ("payment_type", "payment_type_id", "id"),
    ("fare_amount", "fare_amount", "amount"),
    ("extra", "extra_amount", "amount"),
    ("mta_tax", "mta_tax_amount", "amount"),
    ("tip_amount", "tip_amount", "amount"),
    ("tolls_amount", "tolls_amount", "amount"),
    ("improvement_surcharge", "improvement_surcharge_amount", "amount"),
    ("total_amount", "total_amount", "amount"),
    ("congestion_surcharge", "congestion_surcharge_amount", "amount"),
    ("airport_fee", "airport_fee_amount", "amount"),
    ("cbd_congestion_fee", "cbd_congestion_fee_amount", "amount"),
]

# The airport fee was renamed between years; the capitalised spelling wins when both are present.
AIRPORT_FEE_KEYS = ["Airport_fee", "airport_fee"]

PICKUP_KEY = "tpep_pickup_datetime"
DROPOFF_KEY = "tpep_dropoff_datetime"
STORE_FLAG_KEY = "store_and_fwd_flag"

# Charges that are additive parts of the total: absent means not charged, so null becomes 0.
ZERO_DEFAULT_CHARGES = [
    "extra_amount",
    "mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge_amount",
    "congestion_surcharge_amount",
    "airport_fee_amount",
    "cbd_congestion_fee_amount",
]

# Rate code meaning "not reported", used when the source leaves the rate code out.
RATE_CODE_NOT_REPORTED = 99

# Member of every code dimension that stands for a missing or unlisted code.
UNKNOWN_MEMBER = -1

AMOUNT_TYPE = "decimal(12,2)"
DURATION_TYPE = "decimal(18,6)"
SUM_TYPE = "decimal(22,2)"

# Columns hashed, in this order, into the content identity trip_id.
TRIP_ID_COLUMNS = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance_miles",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "fare_amount",
    "extra_amount",
    "mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge_amount",
    "total_amount",
    "congestion_surcharge_amount",
    "airport_fee_amount",
    "cbd_congestion_fee_amount",
    "is_store_and_forward",
]

# The ten quality rules, in the order they are tested; a row gets the first label that holds.
QUALITY_LABELS = [
    "invalid_numeric",
    "missing_timestamp",
    "pickup_outside_source_month",
    "non_positive_duration",
    "duration_over_24h",
    "invalid_location",
    "invalid_distance",
    "distance_over_500_miles",
    "missing_amount",
    "negative_amount",
]

MIN_ZONE_ID, MAX_ZONE_ID = 1, 265
MAX_DURATION_MINUTES = 24 * 60
MAX_DISTANCE_MILES = 500

# The 29 columns of staged, Silver and rejected trips, in order.
STAGED_COLUMNS = [
    "trip_id",
    "source_record_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance_miles",
    "rate_code_id",
    "is_store_and_forward",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "fare_amount",
    "extra_amount",
    "mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge_amount",
    "total_amount",
    "congestion_surcharge_amount",
    "airport_fee_amount",
    "cbd_congestion_fee_amount",
    "trip_duration_minutes",
    "has_invalid_numeric",
    "source_month",
    "source_file",
    "file_row_number",
    "loaded_at",
    "dq_issue",
]

# The 29 columns of the trip fact, in order.
FACT_COLUMNS = [
    "trip_id",
    "pickup_date_key",
    "pickup_time_key",
    "dropoff_date_key",
    "dropoff_time_key",
    "pickup_location_id",
    "dropoff_location_id",
    "vendor_id",
    "payment_type_id",
    "rate_code_id",
    "pickup_datetime",
    "dropoff_datetime",
    "is_store_and_forward",
    "passenger_count",
    "trip_distance_miles",
    "trip_duration_minutes",
    "fare_amount",
    "extra_amount",
    "mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge_amount",
    "congestion_surcharge_amount",
    "airport_fee_amount",
    "cbd_congestion_fee_amount",
    "total_amount",
    "source_month",
    "source_file",
    "loaded_at",
]

BRONZE_COLUMNS = ["source_month", "source_file", "file_row_number", "loaded_at", "raw_record"]

# Default trip months of the landed files and the default calendar of the date dimension.
DEFAULT_START_MONTH = "2025-01"
DEFAULT_END_MONTH = "2026-08"
DEFAULT_CALENDAR_START = "2025-01-01"
DEFAULT_CALENDAR_END = "2026-12-31"

# Spanish month names, January first.
MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]

# Spanish day names, Monday (ISO day 1) first.
DAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

# Periods of the day by hour: 0-5, 6-11, 12-17 and 18-23.
DAY_PERIODS = [(0, 5, "Madrugada"), (6, 11, "Mañana"), (12, 17, "Tarde"), (18, 23, "Noche")]

# Hours counted as rush hour, on every day of the week.
RUSH_HOURS = [7, 8, 9, 16, 17, 18, 19]

# ISO weekdays that are weekend days.
WEEKEND_DAYS = [6, 7]

# Zone ids of the airports.
AIRPORT_ZONE_IDS = [1, 132, 138]

# Zone lookup labels that mean "not known"; compared after trimming, case-sensitive.
ZONE_PLACEHOLDERS = ["N/A", "Unknown"]
ZONE_UNKNOWN_LABEL = "Unknown"

# Earliest possible load mark, used when an incremental target is empty.
EMPTY_MARK = "1900-01-01 00:00:00"

CODE_SETS = ["vendor", "payment_type", "rate_code"]
