"""When to send each request, so that no host is asked too often."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import url_host
from tidepool.operators.ordered import sorted_with_position


def send_times(requests: DataFrame, gap_us: int = 5_000_000) -> DataFrame:
    """Add ``host`` and ``send_at``: each host gets its requests in order of ``created_at``
    (ties by ``req_id``), none before its creation and no two closer than ``gap_us``.

    The i-th request of a host leaves at ``i * gap`` plus the greatest ``created - j * gap``
    among it and those before it. That is a running maximum over the sorted requests; what a
    host brings along from earlier partitions is one number per partition, so even a host
    with most of the requests is spread over tasks.
    """
    created = F.unix_micros("created_at")
    rows = requests.withColumn("host", url_host(F.col("url")))
    placed = sorted_with_position(rows, [F.col("host").asc_nulls_first(), F.col("created_at"), F.col("req_id")])
    own = Window.partitionBy("_part", "host").orderBy("_mid")
    local = (placed.withColumn("_i", F.row_number().over(own).cast("long") - 1)
             .withColumn("_most", F.max(created - F.col("_i") * gap_us).over(own)))
    # Only the last host of a partition goes on in the next one.
    lasts = (local.groupBy("_part").agg(F.max_by(F.struct("host", "_i", "_most"), "_mid").alias("last"))
             .select("_part", "last.*").orderBy("_part").collect())
    carried, before = [], None
    for part, host, i, most in lasts:
        carried.append((part, *(before or (None, 0, None))))
        if before and before[0] == host:
            before = (host, before[1] + i + 1, max(before[2], most - before[1] * gap_us))
        else:
            before = (host, i + 1, most)
    carry = requests.sparkSession.createDataFrame(carried, "_part long, _host string, _sent long, _carried long")
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("_carried").isNotNull()
    sent = F.when(same, F.col("_sent")).otherwise(0)
    latest = F.greatest(F.col("_most") - sent * gap_us, F.when(same, F.col("_carried")))
    return (local.join(F.broadcast(carry), "_part")
            .withColumn("send_at", F.timestamp_micros((F.col("_i") + sent) * gap_us + latest))
            .drop("_part", "_mid", "_i", "_most", "_host", "_sent", "_carried"))
