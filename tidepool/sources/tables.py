"""Reading and writing whole tables by path and format.

``read_table`` loads one table of a data folder (``<folder>/<name>.parquet``). ``read_any``
and ``write_any`` cover the other table formats the cluster is configured for: Parquet,
ORC, JSON and CSV always, Delta when its package is on the classpath, and any Hadoop file
system URI (``s3a://`` included) the session has credentials for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, read with the schema stored in its Parquet footer."""
    return spark.read.parquet(table_path(data_dir, name))


def read_any(spark: SparkSession, uri: str, fmt: str = "parquet",
             options: dict[str, str] | None = None) -> DataFrame:
    """Read a table in any registered format (``parquet``, ``orc``, ``json``, ``delta`` ...)."""
    return spark.read.format(fmt).options(**(options or {})).load(uri)


def write_any(df: DataFrame, uri: str, fmt: str = "parquet", mode: str = "overwrite",
              partition_by: list[str] | None = None,
              options: dict[str, str] | None = None) -> None:
    """Write a table; ``partition_by`` lays it out in ``col=value`` folders for pruning."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(uri)


def write_partitioned(df: DataFrame, uri: str, partition_col: str, fmt: str = "parquet",
                      mode: str = "overwrite") -> None:
    """Write a table partitioned by ``partition_col`` with files of an even size.

    Rows are rebalanced by ``partition_col``: adaptive execution gives a large day to many
    tasks and several small ones to one, so neither huge nor countless tiny files arise.
    """
    (df.hint("rebalance", F.col(partition_col))
     .write.format(fmt).mode(mode).partitionBy(partition_col).save(uri))


def utc_day(ts_col: str = "ts"):
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


def delta_available(spark: SparkSession) -> bool:
    """Whether the Delta Lake data source can be loaded in this session."""
    try:
        jvm = spark.sparkContext._jvm
        jvm.java.lang.Class.forName("io.delta.tables.DeltaTable")
        return True
    except Exception:
        return False


def s3a_options(endpoint: str, access_key: str, secret_key: str,
                path_style: bool = True) -> dict[str, str]:
    """Session settings for an S3-compatible object store reached through ``s3a://``."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


DELTA_SESSION_OPTIONS = {
    # Session extension and catalog that enable Delta tables.
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system the session can reach."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))
