"""Batch VWAP from CSV tick files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.sources.csv_lines import parse_csv_lines
from tickforge.sources.tables import read_table


def csv_tick_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed CSV tick rows (symbol, price, volume) from raw CSV lines."""
    return parse_csv_lines(read_table(spark, data_dir, "tick_csv_lines"))


def csv_vwap(ticks: DataFrame) -> DataFrame:
    """Total volume and VWAP per symbol in double arithmetic; symbols whose total
    volume is not positive are left out."""
    agg = (ticks.groupBy("symbol")
           .agg(F.sum("volume").alias("total_volume"),
                F.sum(F.col("price") * F.col("volume")).alias("__pv"),
                F.count(F.lit(1)).alias("ticks")))
    return (agg.filter(F.col("total_volume") > 0)
            .select("symbol", "total_volume", (F.col("__pv") / F.col("total_volume")).alias("vwap"),
                    "ticks"))


def csv_vwap_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume and VWAP per symbol as typed columns."""
    return csv_vwap(csv_tick_parse(spark, data_dir))


def vwap_report_lines(vwap: DataFrame) -> DataFrame:
    """'SYMBOL<TAB>Total Volume: v.vv, VWAP: p.pppp', one line per symbol."""
    line = F.format_string("%s\tTotal Volume: %.2f, VWAP: %.4f", F.col("symbol"),
                           F.col("total_volume"), F.col("vwap"))
    return vwap.select(line.alias("line"))


def csv_vwap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The VWAP report as text lines (write with ``DataFrame.write.text``)."""
    return vwap_report_lines(csv_vwap_by_symbol(spark, data_dir))
