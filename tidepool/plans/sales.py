"""The sales job: raw CSV fields in, typed lines, two revenue reports and a quarantine out.

``sales_raw`` holds the text fields of sales CSV lines before typing. The job types them
by the declared schema (a bad field becomes NULL, the line stays), derives revenue and
writes two reports, each as one headed CSV file. Fields that failed to convert go to a
quarantine table so they can be fixed at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import sales as ops
from tidepool.session import run_dir
from tidepool.sources.files import csv_scan, csv_sink
from tidepool.sources.tables import read_table

# Fields of a sales CSV file as text: typing is stricter than the reader's own.
CSV_FIELDS = "date string, product string, category string, quantity string, price string"
PRODUCT_REPORT_SCHEMA = "product string, total_quantity bigint, total_revenue double"
CATEGORY_REPORT_SCHEMA = ("category string, transactions bigint, total_items bigint, "
                          "total_revenue double, avg_transaction_value double")


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines typed by the declared schema, with revenue and the price text."""
    raw = read_table(spark, data_dir, "sales_raw")
    return ops.line_revenue(ops.type_sales_fields(raw))


def sales_rows_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line, typed, with revenue; no line is dropped."""
    return typed_sales(spark, data_dir).select(
        "line_id", "file_name", "date", "product", "category", "quantity", "price", "revenue")


def _product_report(spark: SparkSession, sales: DataFrame, out: str) -> DataFrame:
    csv_sink(ops.by_revenue(ops.product_sales(sales), "product"), out, single_file=True)
    return csv_scan(spark, out, PRODUCT_REPORT_SCHEMA)


def _category_report(spark: SparkSession, sales: DataFrame, out: str) -> DataFrame:
    csv_sink(ops.by_revenue(ops.category_sales(sales), "category"), out, single_file=True)
    return csv_scan(spark, out, CATEGORY_REPORT_SCHEMA)


def sales_product_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quantity and revenue per product, written as one CSV file, read back."""
    return _product_report(spark, typed_sales(spark, data_dir), out_dir or run_dir(spark, "sales_product_report"))


def sales_category_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transactions, items, revenue and average transaction value per category."""
    return _category_report(spark, typed_sales(spark, data_dir), out_dir or run_dir(spark, "sales_category_report"))


def csv_folder_reports(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole sales job over a folder of CSV files: both reports, each written as one CSV
    file under ``out_dir``, and returned as one table.

    Rows are named by ``report`` (``product`` or ``category``) and ``name``; product rows have no
    ``transactions`` and ``avg_transaction_value``.
    """
    out = out_dir or run_dir(spark, "sales_csv_reports")
    sales = ops.type_sales_fields(csv_scan(spark, csv_dir, CSV_FIELDS))
    products = _product_report(spark, sales, f"{out}/product").select(
        F.lit("product").alias("report"), F.col("product").alias("name"),
        F.lit(None).cast("bigint").alias("transactions"), "total_quantity", "total_revenue",
        F.lit(None).cast("double").alias("avg_transaction_value"))
    categories = _category_report(spark, sales, f"{out}/category").select(
        F.lit("category"), "category", "transactions", "total_items", "total_revenue", "avg_transaction_value")
    return products.union(categories)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and month, its change from the month before and the running total
    of the year."""
    return ops.monthly_trend(typed_sales(spark, data_dir))


def sales_bad_fields(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fields that failed to convert, written to a quarantine table and returned."""
    bad = ops.bad_fields(read_table(spark, data_dir, "sales_raw"))
    out = out_dir or run_dir(spark, "sales_quarantine")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# SQL stating the expected typed lines and reports, over a view named sales_raw.
TYPED_SALES_SQL = r"""
WITH typed AS (
  SELECT line_id, file_name, product, category,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(price AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(TRY_CAST(price AS DOUBLE) AS DECIMAL(24,10)) END AS price_exact
  FROM sales_raw)
"""

SALES_ROWS_TYPED_SQL = TYPED_SALES_SQL + r"""
SELECT line_id, file_name, date, product, category, quantity, price, quantity * price AS revenue
FROM typed
"""

PRODUCT_REPORT_SQL = TYPED_SALES_SQL + r"""
SELECT product, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * price_exact), 2) AS DOUBLE) AS total_revenue
FROM typed GROUP BY product
"""

CATEGORY_REPORT_SQL = TYPED_SALES_SQL + r"""
SELECT category, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(SUM(quantity) AS BIGINT) AS total_items,
       CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * price_exact), 2) AS DOUBLE) AS total_revenue,
       CAST(ROUND(AVG(CAST(quantity AS DECIMAL(10,0)) * price_exact), 2) AS DOUBLE) AS avg_transaction_value
FROM typed GROUP BY category
"""

MONTHLY_TREND_SQL = TYPED_SALES_SQL + r"""
, m AS (SELECT category, CAST(date_trunc('month', date) AS DATE) AS month,
               SUM(CAST(quantity AS DECIMAL(10,0)) * price_exact) AS revenue
        FROM typed GROUP BY ALL)
SELECT m.category, m.month, CAST(ROUND(m.revenue, 2) AS DOUBLE) AS revenue,
       CAST(ROUND(m.revenue - b.revenue, 2) AS DOUBLE) AS change,
       CASE WHEN m.month IS NOT NULL THEN CAST(ROUND(SUM(m.revenue) OVER (
         PARTITION BY m.category, year(m.month) ORDER BY m.month), 2) AS DOUBLE) END AS year_to_date
FROM m LEFT JOIN m b ON b.category IS NOT DISTINCT FROM m.category AND b.month = m.month - INTERVAL 1 MONTH
"""

# Both reports as one table, over the lines of all CSV files as a view named sales_raw.
CSV_REPORTS_SQL = f"""
SELECT 'product' AS report, product AS name, CAST(NULL AS BIGINT) AS transactions, total_quantity,
       total_revenue, CAST(NULL AS DOUBLE) AS avg_transaction_value FROM ({PRODUCT_REPORT_SQL})
UNION ALL SELECT 'category', category, transactions, total_items, total_revenue, avg_transaction_value
FROM ({CATEGORY_REPORT_SQL})
"""

BAD_FIELDS_SQL = TYPED_SALES_SQL + r"""
, raw AS (SELECT * FROM sales_raw)
SELECT r.line_id, 'date' AS field, r.date AS raw_value FROM raw r JOIN typed t USING (line_id)
  WHERE r.date IS NOT NULL AND t.date IS NULL
UNION ALL
SELECT r.line_id, 'quantity', r.quantity FROM raw r JOIN typed t USING (line_id)
  WHERE r.quantity IS NOT NULL AND t.quantity IS NULL
UNION ALL
SELECT r.line_id, 'price', r.price FROM raw r JOIN typed t USING (line_id)
  WHERE r.price IS NOT NULL AND t.price IS NULL
"""
