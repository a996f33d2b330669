"""Table schemas and column lists shared by the jobs.

Keys and counts are ``bigint``; money keeps exact decimals (sums are
``decimal(38,2)``) so totals never depend on the order of addition; ratios are
``decimal(38,6)``; validity bounds of history rows are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 2)
RATIO = T.DecimalType(38, 6)

# Raw stock-count rows, in the column order of the landed files.
INVENTORY = T.StructType(
    [
        T.StructField("inv_date_sk", T.LongType()),
        T.StructField("inv_item_sk", T.LongType()),
        T.StructField("inv_warehouse_sk", T.LongType()),
        T.StructField("inv_quantity_on_hand", T.LongType()),
    ]
)

DAILY_SALES = T.StructType(
    [
        T.StructField("warehouse_sk", T.LongType()),
        T.StructField("item_sk", T.LongType()),
        T.StructField("sold_date_sk", T.LongType()),
        T.StructField("sold_wk_num", T.LongType()),
        T.StructField("sold_yr_num", T.LongType()),
        T.StructField("daily_qty", T.LongType()),
        T.StructField("daily_sales_amt", MONEY),
        T.StructField("daily_net_profit", MONEY),
    ]
)

WEEKLY_SALES_INVENTORY = T.StructType(
    [
        T.StructField("warehouse_sk", T.LongType()),
        T.StructField("item_sk", T.LongType()),
        T.StructField("sold_wk_sk", T.LongType()),
        T.StructField("sold_wk_num", T.LongType()),
        T.StructField("sold_yr_num", T.LongType()),
        T.StructField("sum_qty_wk", T.LongType()),
        T.StructField("sum_amt_wk", MONEY),
        T.StructField("sum_profit_wk", MONEY),
        T.StructField("avg_qty_dy", RATIO),
        T.StructField("inv_qty_wk", T.LongType()),
        T.StructField("wks_sply", RATIO),
        T.StructField("low_stock_flg_wk", T.BooleanType()),
    ]
)

# Customer history: the 17 tracked attributes and the key, in table order.
CUSTOMER_SNAPSHOT = T.StructType(
    [
        T.StructField("salutation", T.StringType()),
        T.StructField("preferred_cust_flag", T.StringType()),
        T.StructField("first_sales_date_sk", T.LongType()),
        T.StructField("customer_sk", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("current_cdemo_sk", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("current_hdemo_sk", T.LongType()),
        T.StructField("current_addr_sk", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("last_review_date_sk", T.LongType()),
        T.StructField("birth_month", T.LongType()),
        T.StructField("birth_country", T.StringType()),
        T.StructField("birth_year", T.LongType()),
        T.StructField("birth_day", T.LongType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("first_shipto_date_sk", T.LongType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
    ]
)

CUSTOMER_KEY = "customer_sk"
SNAPSHOT_COLUMNS = [f.name for f in CUSTOMER_SNAPSHOT.fields]
CUSTOMER_COLUMNS = SNAPSHOT_COLUMNS[:-2]
CUSTOMER_ATTRIBUTES = [c for c in CUSTOMER_COLUMNS if c != CUSTOMER_KEY]

# Attributes the legacy merge compared through COALESCE(x, 0); the rest used plain '='.
ZERO_DEFAULTED_ATTRIBUTES = [
    "first_sales_date_sk",
    "current_cdemo_sk",
    "current_hdemo_sk",
    "last_review_date_sk",
    "birth_month",
    "birth_year",
    "birth_day",
    "first_shipto_date_sk",
]

# Lookup columns added by the customer dimension: (lookup table, source column, output name).
ADDRESS_COLUMNS = [
    ("ca_street_name", "street_name"),
    ("ca_suite_number", "suite_number"),
    ("ca_state", "state"),
    ("ca_location_type", "location_type"),
    ("ca_country", "country"),
    ("ca_address_id", "address_id"),
    ("ca_county", "county"),
    ("ca_street_number", "street_number"),
    ("ca_zip", "zip"),
    ("ca_city", "city"),
    ("ca_gmt_offset", "gmt_offset"),
]
DEMOGRAPHICS_COLUMNS = [
    ("cd_dep_employed_count", "dep_employed_count"),
    ("cd_dep_count", "dep_count"),
    ("cd_credit_rating", "credit_rating"),
    ("cd_education_status", "education_status"),
    ("cd_purchase_estimate", "purchase_estimate"),
    ("cd_marital_status", "marital_status"),
    ("cd_dep_college_count", "dep_college_count"),
    ("cd_gender", "gender"),
]
HOUSEHOLD_COLUMNS = [
    ("hd_buy_potential", "buy_potential"),
    ("hd_dep_count", "hd_dep_count"),
    ("hd_vehicle_count", "vehicle_count"),
    ("hd_income_band_sk", "income_band_sk"),
]
INCOME_BAND_COLUMNS = [
    ("ib_lower_bound", "lower_bound"),
    ("ib_upper_bound", "upper_bound"),
]

CUSTOMER_DIM_COLUMNS = (
    CUSTOMER_COLUMNS
    + [name for _, name in ADDRESS_COLUMNS]
    + [name for _, name in DEMOGRAPHICS_COLUMNS]
    + [name for _, name in HOUSEHOLD_COLUMNS]
    + [name for _, name in INCOME_BAND_COLUMNS]
    + ["start_date", "end_date"]
)

_WHOLE_LOOKUPS = {
    "dep_employed_count", "dep_count", "purchase_estimate", "dep_college_count", "hd_dep_count", "vehicle_count",
    "income_band_sk", "lower_bound", "upper_bound",
}


def _dimension_type(column: str) -> T.DataType:
    if column in SNAPSHOT_COLUMNS:
        return CUSTOMER_SNAPSHOT[column].dataType
    return T.LongType() if column in _WHOLE_LOOKUPS else T.DoubleType() if column == "gmt_offset" else T.StringType()


CUSTOMER_DIM = T.StructType([T.StructField(c, _dimension_type(c)) for c in CUSTOMER_DIM_COLUMNS])

# A sales line of either channel as delivered to a stream, channel-tagged and unprefixed.
SALES_LINE = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("order_number", T.LongType()),
        T.StructField("sold_date_sk", T.LongType()),
        T.StructField("bill_customer_sk", T.LongType()),
        T.StructField("item_sk", T.LongType()),
        T.StructField("warehouse_sk", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("list_price", T.DecimalType(7, 2)),
        T.StructField("sales_price", T.DecimalType(7, 2)),
        T.StructField("net_profit", T.DecimalType(7, 2)),
        T.StructField("load_ts", T.TimestampNTZType()),
    ]
)
