"""Sales channels mapped to one line shape.

Catalog and web sales carry the same columns under ``cs_`` and ``ws_``
prefixes. ``unify_channels`` strips the prefixes, tags each line with its
channel and stacks the two (UNION ALL: identical lines both count). Because the
projection and filters are declared, not executed, Catalyst pushes them into
both parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.measures import sales_amount
from shelfwise.schemas import MONEY

CHANNEL_PREFIXES = {"catalog": "cs_", "web": "ws_"}

LINE_FIELDS = (
    "order_number",
    "sold_date_sk",
    "bill_customer_sk",
    "item_sk",
    "warehouse_sk",
    "quantity",
    "list_price",
    "sales_price",
    "net_profit",
    "load_ts",
)


def channel_lines(df: DataFrame, channel: str, fields=LINE_FIELDS) -> DataFrame:
    """One channel's lines with the prefix removed and a ``channel`` column."""
    prefix = CHANNEL_PREFIXES[channel]
    return df.select(
        F.lit(channel).alias("channel"),
        *[F.col(prefix + f).alias(f) for f in fields],
    )


def unify_channels(catalog: DataFrame, web: DataFrame, fields=LINE_FIELDS) -> DataFrame:
    """Both channels' lines, as a multiset (UNION ALL)."""
    return channel_lines(catalog, "catalog", fields).unionByName(channel_lines(web, "web", fields))


def countable(lines: DataFrame) -> DataFrame:
    """Lines the daily fact may count: quantity, price and a non-negative day present.

    Zero and negative quantities, NULL warehouses and NULL profit are kept.
    """
    return lines.filter(
        F.col("quantity").isNotNull()
        & F.col("sales_price").isNotNull()
        & F.col("sold_date_sk").isNotNull()
        & (F.col("sold_date_sk") >= 0)
    )


def with_amount(lines: DataFrame) -> DataFrame:
    """Adds ``sales_amt`` (price times quantity) and widens profit to decimal(38,2)."""
    return lines.withColumns(
        {
            "sales_amt": sales_amount("sales_price", "quantity"),
            "net_profit": F.col("net_profit").cast(MONEY),
        }
    )


def unified_sales_lines(catalog: DataFrame, web: DataFrame) -> DataFrame:
    """Countable lines of both channels in one shape with the line amount."""
    fields = ("sold_date_sk", "item_sk", "warehouse_sk", "quantity", "sales_price", "net_profit")
    lines = with_amount(countable(unify_channels(catalog, web, fields)))
    return lines.select(
        "channel", "warehouse_sk", "item_sk", "sold_date_sk", "quantity", "sales_amt", "net_profit"
    )
