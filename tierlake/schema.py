"""Column names and schemas shared across the lake's layers."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Bronze event columns.
USER_ID = "user_id"
TIER = "subscription_tier"
DATE = "transaction_date"
LANDED_AT = "landed_at"
CORRUPT_RECORD = "corrupt_record"
SENT_FIELDS = "sent_fields"

# Silver SCD Type 2 columns. A version is valid from DATE (inclusive) to END_DATE (exclusive).
IS_ACTIVE = "is_active"
END_DATE = "end_date"

# Columns for raw lines from landing files.
FILE_NAME = "file_name"
LINE_NO = "line_no"
RAW_LINE = "raw_line"

EVENT_SCHEMA = StructType(
    [
        StructField(USER_ID, StringType()),
        StructField(TIER, StringType()),
        StructField(DATE, DateType()),
    ]
)
BRONZE_SCHEMA = StructType(
    [*EVENT_SCHEMA.fields, StructField(CORRUPT_RECORD, StringType())]
)
HISTORY_SCHEMA = StructType(
    [
        *EVENT_SCHEMA.fields,
        StructField(IS_ACTIVE, BooleanType()),
        StructField(END_DATE, DateType()),
    ]
)
REPORT_SCHEMA = StructType(
    [
        StructField(TIER, StringType()),
        StructField("total_active_users", LongType()),
        StructField("tier_price", DoubleType()),
        StructField("total_mrr", DoubleType()),
        StructField("report_date", DateType()),
    ]
)

EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
HISTORY_COLUMNS = tuple(HISTORY_SCHEMA.names)
