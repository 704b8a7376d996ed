"""Declared schemas of the messages, records and tables the pipelines read and write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of a message read from a topic: the streaming message-source layout.
MESSAGE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# An order event as the producer publishes it; timestamp is epoch milliseconds.
ORDER_EVENT = StructType(
    [
        StructField("orderId", StringType()),
        StructField("userId", StringType()),
        StructField("productId", StringType()),
        StructField("amount", DoubleType()),
        StructField("timestamp", LongType()),
    ]
)

# A flat user record on the users topic, in column order; dob travels on the topic but is not stored.
USER_FIELDS = [
    "id",
    "first_name",
    "last_name",
    "gender",
    "address",
    "post_code",
    "email",
    "username",
    "dob",
    "registered_date",
    "phone",
    "picture",
]
USER_TABLE_FIELDS = [f for f in USER_FIELDS if f != "dob"]
USER_RECORD = StructType([StructField(f, StringType()) for f in USER_TABLE_FIELDS])

# A vehicle position message; timestamp is zone-less text.
POSITION_EVENT = StructType(
    [
        StructField("busId", StringType()),
        StructField("key", StringType()),
        StructField("timestamp", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

# The part of a GeoJSON FeatureCollection a route needs: the line of each feature.
ROUTE_DOC = StructType(
    [
        StructField(
            "features",
            ArrayType(
                StructType(
                    [
                        StructField(
                            "geometry",
                            StructType([StructField("coordinates", ArrayType(ArrayType(DoubleType())))]),
                        )
                    ]
                )
            ),
        )
    ]
)

# Daily price quotes as typed by the quote reader.
QUOTE_COLUMNS = ["quote_date", "open", "high", "low", "close", "adj_close", "volume"]
