"""CSV tick files (timestamp,tradeId,symbol,price,volume) read line by line.

Lines arrive as text rows (file name, line number, text) so malformed lines can
be skipped individually instead of failing a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.functions.text import strip_control

# A decimal number with optional sign and exponent (no NaN, Infinity or hex).
NUMBER_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _number(text):
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Tick rows from CSV lines: header lines, short lines and unparsable or
    non-finite prices and volumes are skipped; every other line is one row."""
    # Trailing empty fields are dropped before counting fields.
    fields = F.split(F.regexp_replace(F.col("line"), ",+$", ""), ",", -1)
    header = (F.col("line_no") == 1) & F.col("line").contains("timestamp")
    staged = (lines.filter(~header)
              .withColumn("__f", fields)
              .filter(F.size("__f") >= 5)
              .withColumn("__f", F.transform("__f", strip_control))
              .withColumn("price", _number(F.get("__f", 3)))
              .withColumn("volume", _number(F.get("__f", 4))))
    return (staged.filter(F.col("price").isNotNull() & F.col("volume").isNotNull())
            .select("line_id", "file_name", "line_no", F.get("__f", 0).alias("ts_text"),
                    F.get("__f", 1).alias("trade_id"), F.get("__f", 2).alias("symbol"),
                    "price", "volume"))


def csv_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV tick files as (line_id, file_name, line_no, line) rows.

    Spark reads large files in splits.  Lines are numbered within their split, and
    the line counts of the splits before it are added, so no file is one row or
    one task.  Lines keep everything but the line feed: a carriage return of a
    CRLF file stays for the parser to trim.
    """
    place = [F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start")]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        *place, F.col("value").alias("line"), F.monotonically_increasing_id().alias("order"))
    splits = spark.read.option("lineSep", "\n").text(path).select(*place).groupBy("file_name", "start").count()
    before = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "start", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    in_split = F.row_number().over(Window.partitionBy("file_name", "start").orderBy("order"))
    return lines.withColumn("in_split", in_split).join(splits, ["file_name", "start"]).select(
        "file_name", (F.col("before") + F.col("in_split")).alias("line_no"), "line").select(
        F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", F.col("line_no").cast("int").alias("line_no"), "line")
