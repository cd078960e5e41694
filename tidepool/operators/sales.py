"""Sales analytics: typing raw CSV fields, revenue, and reports by product, category and month.

Money is summed exactly, whatever its size: ``quantity * price`` is taken from the price
text as whole numbers, which Spark adds up per key and power of ten. Each report row then
combines its few sums and rounds once, halves away from zero. A NULL key forms its own
group. Sums are partial before the shuffle, so a hot product or category never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidepool.functions.parsing import decimal_limbs, strict_date, strict_double, strict_int

# The declared schema of a sales CSV file.
SALES_SCHEMA = "date date, product string, category string, quantity int, price double"

TYPED_FIELDS = ("date", "quantity", "price")


def type_sales_fields(raw: DataFrame) -> DataFrame:
    """Type the text fields ``date``, ``quantity`` and ``price`` by the declared schema.

    A field converts only when the whole text is well formed; otherwise it is NULL and the
    line stays. ``price_text`` keeps the price as written, for exact money sums.
    """
    return (raw
            .withColumn("price_text", F.col("price"))
            .withColumn("date", strict_date(F.col("date")))
            .withColumn("quantity", strict_int(F.col("quantity")))
            .withColumn("price", strict_double(F.col("price"))))


def line_revenue(sales: DataFrame) -> DataFrame:
    """Add unrounded ``revenue = quantity * price`` (double); NULL if either is NULL."""
    return sales.withColumn("revenue", F.col("quantity") * F.col("price"))


def revenue_sums(sales: DataFrame, *keys: str) -> DataFrame:
    """Per key: ``transactions`` (lines), ``items``, ``priced`` (lines with a revenue) and
    ``revenue``, an exact sum as ``struct(exponent, digits)`` pieces."""
    price = F.col("price_text") if "price_text" in sales.columns else F.col("price").cast("string")
    pieces = F.when(F.col("quantity").isNotNull(), decimal_limbs(price))
    rows = sales.select(*keys, "quantity", F.posexplode_outer(pieces).alias("_pos", "_piece"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0  # a line counts once, however many pieces it has
    by_exponent = rows.groupBy(*keys, F.col("_piece.exponent").alias("exponent")).agg(
        F.count_if(first).alias("transactions"), F.sum(F.when(first, F.col("quantity"))).alias("items"),
        F.count_if(F.col("_pos") == 0).alias("priced"),
        F.sum(F.col("quantity") * F.col("_piece.digits")).cast("decimal(38,0)").alias("digits"))
    piece = F.when(F.col("exponent").isNotNull(), F.struct("exponent", "digits"))
    return by_exponent.groupBy(*keys).agg(
        F.sum("transactions").alias("transactions"), F.sum("items").alias("items"),
        F.sum("priced").alias("priced"), F.collect_list(piece).alias("revenue"))


@F.udf(DoubleType())
def money(pieces, count):
    """An exact sum divided by ``count``, rounded to 2 decimals, halves away from zero.
    NULL without pieces or count."""
    if not pieces or not count:
        return None
    low = min(0, *(p["exponent"] for p in pieces))
    total = sum(int(p["digits"]) * 10 ** (p["exponent"] - low) for p in pieces)
    unit = count * 10 ** -low
    cents = (200 * abs(total) + unit) // (2 * unit)
    try:
        value = cents / 100
    except OverflowError:
        value = float("inf")
    return -value if total < 0 else value


def product_sales(sales: DataFrame) -> DataFrame:
    """By product: ``total_quantity`` and ``total_revenue`` (2 decimals, exact sum)."""
    return revenue_sums(sales, "product").select(
        "product", F.col("items").alias("total_quantity"), money("revenue", F.lit(1)).alias("total_revenue"))


def category_sales(sales: DataFrame) -> DataFrame:
    """By category: ``transactions`` (all lines), ``total_items``, ``total_revenue`` and
    ``avg_transaction_value`` (mean of non-NULL revenues), money at 2 decimals."""
    return revenue_sums(sales, "category").select(
        "category", "transactions", F.col("items").alias("total_items"),
        money("revenue", F.lit(1)).alias("total_revenue"),
        money("revenue", "priced").alias("avg_transaction_value"))


def monthly_trend(sales: DataFrame) -> DataFrame:
    """By category and calendar month: ``revenue``, its ``change`` from the month before and the
    ``year_to_date``. Lines without a date form the month NULL, which has neither.

    The windows run over the monthly sums, a row for each month of a category.
    """
    sums = revenue_sums(sales.withColumn("month", F.trunc("date", "month")), "category", "month")
    months = Window.partitionBy("category").orderBy("month")
    year = Window.partitionBy("category", F.year("month")).orderBy("month")
    before = F.when(F.lag("month").over(months) == F.add_months("month", -1), F.lag("revenue").over(months))
    negated = F.transform("before", lambda p: F.struct(
        p["exponent"].alias("exponent"), (-p["digits"]).alias("digits")))
    placed = sums.withColumn("before", before).withColumn("year", F.flatten(F.collect_list("revenue").over(year)))
    change = F.when((F.size("revenue") > 0) & (F.size("before") > 0), F.concat("revenue", negated))
    return placed.select(
        "category", "month", money("revenue", F.lit(1)).alias("revenue"), money(change, F.lit(1)).alias("change"),
        money(F.when(F.col("month").isNotNull(), F.col("year")), F.lit(1)).alias("year_to_date"))


def by_revenue(report: DataFrame, key: str) -> DataFrame:
    """Report order: highest revenue first, NULL revenue last, ties by key."""
    return report.orderBy(F.col("total_revenue").desc_nulls_last(), F.col(key).asc_nulls_first())


def bad_fields(raw: DataFrame, id_col: str = "line_id") -> DataFrame:
    """One row per non-NULL field that fails to convert: ``line_id, field, raw_value``."""
    checks = {
        "date": strict_date(F.col("date")),
        "quantity": strict_int(F.col("quantity")),
        "price": strict_double(F.col("price")),
    }
    failures = F.array(*[
        F.when(F.col(name).isNotNull() & conv.isNull(),
               F.struct(F.lit(name).alias("field"), F.col(name).alias("raw_value")))
        for name, conv in checks.items()
    ])
    return (raw.select(id_col, F.explode(F.filter(failures, lambda s: s.isNotNull())).alias("f"))
            .select(id_col, "f.field", "f.raw_value"))
