"""Declared schemas of the lake's tables (Spark DDL strings)."""

RAW_TRANSACTIONS = ("sequence_number bigint, partition_id int, offset string, "
                    "enqueued_time_utc string, body binary, capture_file string, "
                    "_loaded_at timestamp_ntz")

# The nine event fields a transaction body carries, with their typed form.
EVENT_FIELDS = [
    ("transaction_id", "string"),
    ("account_id", "string"),
    ("customer_name", "string"),
    ("amount", "double"),
    ("currency", "string"),
    ("country", "string"),
    ("merchant", "string"),
    ("is_high_risk_country", "boolean"),
    ("event_timestamp", "timestamp_ntz"),
]

BRONZE_COLUMNS = (["sequence_number", "partition_id", "enqueued_at"]
                  + [f for f, _ in EVENT_FIELDS] + ["_loaded_at"])

SILVER_COLUMNS = [f for f, _ in EVENT_FIELDS] + ["_loaded_at", "is_flagged"]

ACCOUNT = "account_id string, customer_name string, country string, updated_at timestamp_ntz"
ACCOUNT_COLUMNS = ["account_id", "customer_name", "country", "updated_at"]

ACCOUNT_CHANGES = ("change_seq bigint, account_id string, customer_name string, country string, "
                   "updated_at timestamp_ntz, action string, is_update boolean, changed_at timestamp_ntz")

SNAPSHOT_COLUMNS = ["account_id", "customer_name", "country", "valid_from", "valid_to", "scd_id"]

FACT_COLUMNS = ["transaction_id", "account_id", "customer_name", "amount", "currency", "country",
                "merchant", "is_flagged", "event_timestamp", "account_version_valid_from"]

STAGE_FILES = "file_path string, size_bytes bigint, modified_at timestamp_ntz, content string"

BOOKMARKS = ("source_name string, last_loaded_value string, last_updated_at timestamp_ntz, "
             "last_run_status string")

LANDING_FILES = "file_path string, source_name string, size_bytes bigint, modified_at timestamp_ntz"

BACKUP_RATES = "quote_currency string, rate_date date, rate double"

RUN_PAYLOADS = "payload_id bigint, received_at timestamp_ntz, payload string"

# The six currencies the lake accepts.
ACCEPTED_CURRENCIES = ["GBP", "USD", "EUR", "KES", "NGN", "ZAR"]

# Countries on the high-risk watch list.
WATCH_LIST = ["Nigeria"]

# Amount above which a transaction is flagged (strictly greater).
FLAG_THRESHOLD = 10000
