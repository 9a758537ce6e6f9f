"""Column names and business constants shared across the library."""

# Literal values in the source data: "unknown", "refunded", "partially refunded", "electronics".
UNKNOWN = "未知"
REFUND_STATUSES = ("已退款", "部分退款")
ELECTRONICS = "电子产品"

# Row lineage. These columns are ingestion metadata, so they are never profiled or cleaned.
LINEAGE_COLUMNS = ("row_order", "source_file")

# Deduplication key: rows that match on all three columns belong to the same user.
IDENTITY_COLUMNS = ("user_name", "fullname", "email")

HISTORY_COLUMNS = ("login_history", "purchase_history")
DATE_COLUMNS = ("last_login", "registration_date")
REQUIRED_COLUMNS = ("income", *HISTORY_COLUMNS)
SENSITIVE_COLUMNS = ("fullname", "email", "address")

# Columns whose missing-value ratio exceeds this threshold are too sparse to use.
MAX_MISSING_RATIO = 0.1

LOGIN_MEASURES = ("avg_session_duration", "login_count")
PURCHASE_MEASURES = ("purchase_items_count", "avg_price")
VALUE_MEASURES = ("income", *LOGIN_MEASURES, *PURCHASE_MEASURES)

# Schemas of the user export and the subsequent daily feed.
USER_SCHEMA = (
    "row_order bigint, source_file string, id bigint, user_name string, fullname string, "
    "email string, age int, income double, gender string, country string, address string, "
    "is_active boolean, phone_number string, registration_date string, last_login string, "
    "login_history string, purchase_history string"
)
FEED_SCHEMA = f"{USER_SCHEMA}, exported_at timestamp_ntz"
