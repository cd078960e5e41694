"""Dropping lines that many documents repeat, such as menus, banners and licence texts.

The hashes of all lines are kept in sorted runs, arranged in levels: documents come in
batches, the newest first; each batch is merged against the runs, and what they do not
already know as repeated becomes a run of its own. When a level is full, its runs are
merged into one run of the next level. A run holds one row per line, however often the
line occurs, and is bucketed by hash, so merging a batch against it moves only the batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.blocks import block_starts
from tidepool.session import run_dir

BATCHES = 4
HOT_LINES = 1000  # a line that makes up more than this fraction of all lines counts as hot
RUNS_PER_LEVEL = 2

#: Two hashes, 96 bits together: even among a trillion lines no two different ones are mixed up.
LINE = ["line_hash", "line_check"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(lines: Column) -> Column:
    """Lines without outer white space and with A-Z in lower case."""
    bare = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\n\v\f\r")))
    # lower() also changes other letters, but it is much faster where a line has none.
    return F.transform(bare, lambda line: F.when(F.length(line) == F.octet_length(line), F.lower(line))
                       .otherwise(F.translate(line, UPPER, LOWER)))


class LineRuns:
    """The lines of all batches added so far: in how many documents each was found, and the
    greatest id among these. Batches must not share ids, and the greatest ids come first."""

    def __init__(self, spark: SparkSession, min_docs: int):
        self.spark, self.min_docs = spark, min_docs
        self.folder = run_dir(spark, "line_runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.write.format("parquet").option("path", f"{self.folder}/{name}")
         .bucketBy(self.buckets, *LINE).sortBy(*LINE).saveAsTable(name))
        return name

    def add(self, lines: DataFrame) -> None:
        """Add a batch: rows of ``LINE`` and ``id``.

        Lines that a run already has in enough documents are left out: their newest copy is
        known, and no count can change what happens to them.
        """
        new = lines.groupBy(*LINE).agg(F.count_distinct("id").alias("docs"), F.max("id").alias("newest"))
        for run in (r for level in self.levels for r in level):
            new = new.join(self.spark.table(run).where(F.col("docs") >= self.min_docs), LINE, "left_anti")
        self._put(self._write(new), 0)

    def _put(self, run: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            merged = self._write(self._merged(self.levels[level]))
            self._forget(self.levels[level])
            self.levels[level] = []
            self._put(merged, level + 1)

    def _merged(self, runs: list[str]) -> DataFrame:
        found = self.spark.read.parquet(*(f"{self.folder}/{run}" for run in runs))
        return found.groupBy(*LINE).agg(F.sum("docs").alias("docs"), F.max("newest").alias("newest"))

    def _forget(self, runs: list[str]) -> None:
        for run in runs:  # the catalog's entries; the files stay where they are
            self.spark.sql(f"DROP TABLE {run}")

    def close(self) -> DataFrame:
        """All lines found in at least ``min_docs`` documents, with their ``newest`` id."""
        runs = [r for level in self.levels for r in level]
        found = self._merged(runs).where(F.col("docs") >= self.min_docs)
        self._forget(runs)
        return found


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id",
                        text_col: str = "text", batches: int = BATCHES) -> DataFrame:
    """Drop the lines that repeat across documents, save in the newest document with each.

    Lines are parted by ``\\n`` and count as equal without outer white space and with A-Z in
    lower case. A line of at least ``min_chars`` characters in that form that is found in
    ``min_docs`` or more documents stays only in the one with the greatest integer id.
    Adds ``kept`` (the text of the other lines), ``n_lines`` and ``n_dropped`` and replaces
    existing columns of these names.

    NULL and empty texts are one empty line. Rows that share an id are one document. A row
    without an id is a document of its own, older than all others, and equal rows without an
    id are one document. An empty table stays empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    given = F.col(id_col).cast("long")
    # Rows without an id get one of the least numbers from their text.
    own_id = F.coalesce(given, F.shiftrightunsigned(F.xxhash64(text), 2) - F.lit(2**63 - 1) - 1)
    row = [own_id.alias("own_id"), F.xxhash64(text).alias("text_hash")]

    def lines(part: DataFrame) -> DataFrame:
        return (part.select(*row, F.posexplode(line_keys(F.split(text, "\n"))).alias("at", "line"))
                .where(F.length("line") >= min_chars)
                .select(F.xxhash64("line").alias(LINE[0]), F.hash("line").alias(LINE[1]), F.col("own_id").alias("id"),
                        "text_hash", "at"))

    runs = LineRuns(docs.sparkSession, min_docs)
    older = docs
    for start in reversed(block_starts(docs, id_col, batches)):
        runs.add(lines(older.where(given >= start)))
        older = docs.where((given < start) | given.isNull())
    runs.add(lines(older))

    # Hot lines, fewer than HOT_LINES, are looked up in every task, so that none of them meets
    # all its documents in one. In the join with the other lines they are spread by text.
    repeated = runs.close()
    total = repeated.agg(F.sum("docs")).first()[0] or 0
    hot = repeated.where(F.col("docs") * HOT_LINES > total).select(*LINE, F.col("newest").alias("hot_newest"))
    others = repeated.where(F.col("docs") * HOT_LINES <= total).select(
        F.col(LINE[0]).alias("other_hash"), F.col(LINE[1]).alias("other_check"), "newest")
    spread = F.when(F.col("hot_newest").isNull(), F.col(LINE[0])).otherwise(F.col("text_hash"))
    newest = F.coalesce("hot_newest", "newest")
    dropped = (lines(docs).join(F.broadcast(hot), LINE, "left")
               .join(others, (spread == F.col("other_hash")) & (F.col(LINE[1]) == F.col("other_check")), "left")
               .where(F.col("id") < newest)
               .groupBy(F.col("id").alias("own_id"), "text_hash").agg(F.collect_set("at").alias("dropped")))

    def without_dropped(every: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), "dropped")
        return F.array_join(F.transform(kept, lambda at: F.get(every, at)), "\n")

    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    placed = docs.select(whole, *row).join(dropped, ["own_id", "text_hash"], "left")
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    # The one-element array makes Spark split the text once, not once for every line.
    rest = F.get(F.transform(F.array(F.split(text, "\n")), without_dropped), F.lit(0))
    other = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("kept", "n_lines", "n_dropped")]
    return placed.select(
        *other, F.when(F.col("dropped").isNull(), text).otherwise(rest).alias("kept"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
