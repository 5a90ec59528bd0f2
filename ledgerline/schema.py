"""Names, reasons and schemas shared by every job."""

from pyspark.sql import types as T

# The three header names a transaction file must carry, in sorted order.
REQUIRED_HEADERS = ("amount", "currency", "transaction_id")

# Reasons a line is rejected, in the order the checks run.
INVALID_ID = "invalid_transaction_id"
INVALID_AMOUNT = "invalid_amount"
INVALID_CURRENCY = "invalid_currency"
DUPLICATE_ID = "duplicate_transaction_id"
REASONS = (INVALID_ID, INVALID_AMOUNT, INVALID_CURRENCY, DUPLICATE_ID)

# Column order of the clean and rejected outputs and stored tables.
CLEAN_FIELDS = ("transaction_id", "amount", "currency", "run_id")
REJECT_FIELDS = ("transaction_id", "amount", "currency", "error_reason", "run_id")

# Keys the stored tables are unique on; the first row written wins.
CLEAN_KEY = ("transaction_id", "run_id")
REJECT_KEY = ("transaction_id", "error_reason", "run_id")

CLEAN_TABLE = "clean_transactions"
REJECT_TABLE = "rejected_transactions"

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in REJECT_FIELDS]
)

CLEAN_DDL = "transaction_id STRING, amount DOUBLE, currency STRING, run_id STRING"
REJECT_DDL = (
    "transaction_id STRING, amount STRING, currency STRING, "
    "error_reason STRING, run_id STRING"
)
