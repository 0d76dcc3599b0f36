"""Declared schemas of the trip warehouse: raw inputs, warehouse tables and model inputs.

Raw files are read with these schemas instead of inferring one, so a file whose writer
changed a column's physical type fails loudly or is widened by Spark, never silently
retyped downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty trip columns of a monthly delivery, in delivery order.
TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

_TRIP_TYPES = {
    "VendorID": T.IntegerType(),
    "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(),
    "passenger_count": T.LongType(),
    "trip_distance": T.DoubleType(),
    "RatecodeID": T.LongType(),
    "store_and_fwd_flag": T.StringType(),
    "PULocationID": T.IntegerType(),
    "DOLocationID": T.IntegerType(),
    "payment_type": T.LongType(),
}

TRIP_SCHEMA = T.StructType(
    [T.StructField(c, _TRIP_TYPES.get(c, T.DoubleType()), True) for c in TRIP_COLUMNS]
)

# Raw trip records as stored: the trip columns plus the delivery (monthly file) they came in.
RAW_TRIP_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("delivery_id", T.LongType(), True)])

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("source_month", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
        T.StructField("file_name", T.StringType(), True),
    ]
)

# Column that tells stored rows apart by where they are stored.
ROW_PLACE = "row_place"

ZONE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("passenger_count", T.DoubleType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("pickup_hour", T.IntegerType(), True),
        T.StructField("pickup_dayofweek", T.IntegerType(), True),
        T.StructField("VendorID", T.IntegerType(), True),
        T.StructField("PULocationID", T.IntegerType(), True),
        T.StructField("DOLocationID", T.IntegerType(), True),
        T.StructField("RatecodeID", T.IntegerType(), True),
        T.StructField("payment_type", T.IntegerType(), True),
    ]
)

# Fact table columns without the surrogate key.
FACT_COLUMNS = [
    "vendor_id",
    "pickup_date_key",
    "pickup_time_key",
    "dropoff_date_key",
    "dropoff_time_key",
    "pickup_location_id",
    "dropoff_location_id",
    "rate_code_id",
    "payment_type_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]

FACT_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType(), True)]
    + [
        T.StructField(c, T.IntegerType() if i < 10 else T.DoubleType(), True)
        for i, c in enumerate(FACT_COLUMNS)
    ]
)

# Warehouse text columns and their length limits in characters.
TEXT_LIMITS = [
    ("dim_zones", "zone_name", 255),
    ("dim_zones", "borough_name", 25),
    ("dim_date", "weekday_name", 20),
    ("dim_time", "time_of_day", 20),
    ("dim_payment_types", "payment_name", 50),
    ("dim_rate_codes", "rate_description", 100),
]

# Warehouse columns declared NOT NULL, apart from primary keys.
NOT_NULL_COLUMNS = [
    ("dim_date", "full_date"),
    ("dim_date", "day"),
    ("dim_date", "month"),
    ("dim_date", "year"),
    ("dim_date", "weekday_name"),
    ("dim_date", "is_weekend"),
    ("dim_time", "full_time"),
    ("dim_time", "hour"),
    ("dim_time", "minute"),
    ("dim_payment_types", "payment_name"),
]

# Primary key of every warehouse table.
PRIMARY_KEYS = [
    ("fact_trips", "trip_id"),
    ("dim_zones", "location_id"),
    ("dim_date", "date_key"),
    ("dim_time", "time_key"),
    ("dim_payment_types", "payment_type_id"),
    ("dim_rate_codes", "rate_code_id"),
]

# Foreign keys of the fact table: (fact column, dimension table, dimension key).
FOREIGN_KEYS = [
    ("pickup_date_key", "dim_date", "date_key"),
    ("dropoff_date_key", "dim_date", "date_key"),
    ("pickup_time_key", "dim_time", "time_key"),
    ("dropoff_time_key", "dim_time", "time_key"),
    ("pickup_location_id", "dim_zones", "location_id"),
    ("dropoff_location_id", "dim_zones", "location_id"),
    ("rate_code_id", "dim_rate_codes", "rate_code_id"),
    ("payment_type_id", "dim_payment_types", "payment_type_id"),
]

WAREHOUSE_TABLES = ["dim_zones", "dim_date", "dim_time", "dim_payment_types", "dim_rate_codes", "fact_trips"]
