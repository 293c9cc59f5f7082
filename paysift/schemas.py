"""Schemas of the inputs, the stored tables and the exports."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feed lines as landed: every source field is text.
FEED_SOURCE_COLUMNS = [
    "transaction_id", "customer_id", "customer_name", "gender", "merchant_id",
    "transaction_type", "transaction_amount", "transaction_date",
]
FEED_LANDING_COLUMNS = ["chunk_id", "line_no", "landed_at"]
FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_SOURCE_COLUMNS]
    + [T.StructField("terminal_ref", T.StringType()),
       T.StructField("chunk_id", T.LongType()),
       T.StructField("line_no", T.IntegerType()),
       T.StructField("landed_at", T.TimestampNTZType())]
)

# CSV header names of a transactions file, in source column order.
FEED_CSV_HEADER = [
    "TransactionId", "CustomerId", "CustomerName", "Gender", "MerchantId",
    "TransactionType", "TransactionAmount", "TransactionDate",
]

IMPORTANCE_COLUMNS = ["customer_id", "transaction_type", "weightage", "load_no", "line_no"]
# CSV header names of a weights file.
IMPORTANCE_CSV_HEADER = ["CustomerId", "TransactionType", "Weightage"]

AMOUNT_TYPE = T.DecimalType(15, 2)
WEIGHT_TYPE = T.DecimalType(5, 2)
SUM_TYPE = T.DecimalType(25, 2)

TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id", "customer_name", "gender", "merchant_id",
    "transaction_type", "transaction_amount", "transaction_date", "processed_at",
]
TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("transaction_amount", AMOUNT_TYPE),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("processed_at", T.TimestampNTZType()),
])

SUMMARY_KEYS = ["merchant_id", "customer_id", "customer_name", "gender", "transaction_type"]
SUMMARY_COLUMNS = SUMMARY_KEYS + ["rows", "amount_count", "amount_sum"]

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("weightage", WEIGHT_TYPE),
])

FINDING_KEY = ["pattern_id", "customer_name", "merchant_id"]
FINDING_COLUMNS = ["pattern_id", "action_type", "customer_name", "merchant_id"]
FINDING_LOG_COLUMNS = [
    "id", "y_start_time", "detection_time", "pattern_id", "action_type",
    "customer_name", "merchant_id", "uploaded_to_s3", "created_at",
]
FINDING_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("y_start_time", T.TimestampNTZType()),
    T.StructField("detection_time", T.TimestampNTZType()),
    T.StructField("pattern_id", T.StringType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("uploaded_to_s3", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

PROGRESS_COLUMNS = ["id", "last_processed_row", "updated_at"]
PROGRESS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("last_processed_row", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

# Header of a detection export file, in column order.
DETECTION_CSV_HEADER = [
    "YStartTime(IST)", "DetectionTime(IST)", "PatternId", "ActionType",
    "CustomerName", "MerchantId",
]

# Rule identifiers and the action each one asks for.
UPGRADE = ("PatId1", "UPGRADE")
CHILD = ("PatId2", "CHILD")
DEI_NEEDED = ("PatId3", "DEI-NEEDED")

IDS_SCHEMA = T.StructType([T.StructField("id", T.LongType())])
