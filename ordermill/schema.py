"""Column names and schemas of the library's input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = "operational_view_date"
USER = "user_uuid"
CITY = "customer_city"
COUNTRY = "customer_country"
ORDER = "order_uuid"
PARENT_ORDER = "parent_order_uuid"
PLATFORM = "platform"
FX_RATE = "fx_rate_loc_to_usd_fxn"
LIST_PRICE = "list_price_operational"
DISCOUNT = "deal_discount_operational"
GROSS = "gross_bookings_operational"
MARGIN = "margin_1_operational"
VFM = "vfm_operational"
PROMO = "incentive_promo_code"
STATUS = "last_status"

SOURCE = "source_file"
DELIVERY_ID = "delivery_id"
LOADED_AT = "loaded_at"
CHANGED_AT = "changed_at"

NUMERIC_COLUMNS = (FX_RATE, LIST_PRICE, DISCOUNT, GROSS, MARGIN, VFM)
ORDER_COLUMNS = (
    DATE,
    USER,
    CITY,
    COUNTRY,
    ORDER,
    PARENT_ORDER,
    PLATFORM,
    *NUMERIC_COLUMNS,
    PROMO,
    STATUS,
)
PUBLISHED_COLUMNS = (*ORDER_COLUMNS, SOURCE)
AUDIT_COLUMNS = ("country_was_null", "platform_unknown", "platform_raw")

# Lineage tags in source_file.
HISTORICAL = "historical"
RECENT = "2024_2025"
INCREMENTAL = "incremental"

REFUNDED = "refunded"

# The two tables that analysts query.
ORDER_TABLE = "orders"
CUSTOMER_TABLE = "master_customer"

# Audit log of the corrections applied to each row of the order table.
QUALITY_LOG = "quality_log"

# The order table after incremental loads have been appended or merged.
APPENDED_TABLE = "orders_appended"
MERGED_TABLE = "orders_merged"


def _build_schema(column_types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_RAW_TYPES = dict.fromkeys(ORDER_COLUMNS, StringType())
_PARSED_TYPES = (
    _RAW_TYPES | {DATE: DateType()} | dict.fromkeys(NUMERIC_COLUMNS, DoubleType())
)

FEED_SCHEMA = _build_schema(_RAW_TYPES)
ORDER_LINES_SCHEMA = _build_schema(
    {ORDER: StringType()} | _PARSED_TYPES | {SOURCE: StringType()}
)
UPDATES_SCHEMA = _build_schema(
    {DELIVERY_ID: LongType(), LOADED_AT: TimestampType(), CHANGED_AT: TimestampType()}
    | _PARSED_TYPES
)
CSV_LINES_SCHEMA = _build_schema(
    {"file_name": StringType(), "line_no": LongType(), "line_text": StringType()}
)
CITIES_SCHEMA = _build_schema({"city": StringType(), "country": StringType()})
NOTES_SCHEMA = _build_schema(
    {
        "note_id": LongType(),
        "table_name": StringType(),
        "column_name": StringType(),
        "description": StringType(),
        "revised_on": DateType(),
    }
)
