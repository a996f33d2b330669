"""What customers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.tables import write_table
from shelfwise.plans.sales import countable_lines
from shelfwise.schemas import MONEY
from shelfwise.session import run_folder
from shelfwise.sources.tables import RawLayer

BEST = 10
ORDER = ["channel", "order_number"]
#: Items of one order that are paired within one task.
ORDER_PART = 1000
#: Pairs of items, repeats included, for each task that counts them.
TASK_PAIRS = 1_000_000


def items_bought_together(lines: DataFrame, folder: str, best: int = BEST) -> DataFrame:
    """For each item the ``best`` items that most orders hold with it, with confidence and lift.

    An item counts once per order, whatever its lines. The pairs of a very large order are dealt over
    several tasks, and pairs are counted before they are exchanged. The number of tasks follows the number
    of pairs, so that a task's memory does not grow with the sales. ``folder`` takes the baskets and the result.
    """
    spark = lines.sparkSession
    write_table(lines.filter(F.col("quantity") > 0).select(*ORDER, "item_sk").distinct(), f"{folder}/baskets")
    baskets = spark.read.parquet(f"{folder}/baskets")
    sizes = baskets.groupBy(*ORDER).agg(F.count(F.lit(1)).alias("size"))
    orders, pairs_in_all = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.expr("size * (size - 1) div 2")), F.lit(0))).first()
    parts = F.ceil(F.col("size") / ORDER_PART).cast("int")
    shared = baskets.join(sizes.filter("size > 1"), ORDER).withColumn("parts", parts)
    left = shared.select(*ORDER, F.pmod(F.xxhash64("item_sk"), "parts").cast("int").alias("part"), F.col("item_sk").alias("a"))
    right = shared.select(*ORDER, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("item_sk").alias("b"))
    pairs = left.join(right, [*ORDER, "part"]).filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_both"))
    both_ways = pairs.select("orders_both", F.inline(F.array(
        F.struct(F.col("a").alias("item_sk"), F.col("b").alias("other_item_sk")),
        F.struct(F.col("b").alias("item_sk"), F.col("a").alias("other_item_sk")))))
    order = Window.partitionBy("item_sk").orderBy(F.desc("orders_both"), "other_item_sk")
    ranked = both_ways.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    held = baskets.groupBy("item_sk").agg(F.count(F.lit(1)).alias("orders_item"))
    other = held.withColumnsRenamed({"item_sk": "other_item_sk", "orders_item": "orders_other"})
    confidence = F.col("orders_both") / F.col("orders_item")
    together = ranked.join(held, "item_sk").join(other, "other_item_sk").select(
        "item_sk", "other_item_sk", "rank", "orders_both", "orders_item", confidence.alias("confidence"),
        (confidence / (F.col("orders_other") / F.lit(orders))).alias("lift"))
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(int(tasks), pairs_in_all // TASK_PAIRS + 1)))
    try:
        write_table(together, f"{folder}/together")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    return spark.read.parquet(f"{folder}/together")


def customer_retention(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Customers and spend per month of first purchase (cohort) and months since."""
    months = date_dim.select(F.col("d_date_sk").alias("sold_date_sk"), (F.col("d_year") * 12 + F.col("d_moy") - 1).alias("month"))
    bought = (
        lines.filter((F.col("quantity") > 0) & F.col("bill_customer_sk").isNotNull()).join(months, "sold_date_sk")
        .groupBy("bill_customer_sk", "month").agg(F.sum("sales_amt").alias("amount"))
    )
    first = F.min("month").over(Window.partitionBy("bill_customer_sk"))
    by_month = bought.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("amount").cast(MONEY).alias("amount"))
    # All customers of a cohort bought in its first month.
    size = F.first("customers").over(Window.partitionBy("cohort").orderBy("month"))
    return by_month.withColumn("cohort_size", size).select(
        F.expr("cohort div 12").alias("cohort_year"), (F.col("cohort") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"), "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "amount")


# Jobs over a raw-layer folder -------------------------------------------------


def run_items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten items most often bought with each item."""
    raw = RawLayer(spark, source_dir)
    lines = countable_lines(raw.catalog_sales, raw.web_sales, extra=("order_number",))
    return items_bought_together(lines, run_folder(spark, "items_bought_together"))


def run_customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention and spend by month of first purchase."""
    raw = RawLayer(spark, source_dir)
    return customer_retention(countable_lines(raw.catalog_sales, raw.web_sales, extra=("bill_customer_sk",)), raw.date_dim)
