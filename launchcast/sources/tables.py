"""Reading the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer tasks than the session has cores.

    Small stored tables can be a single row group, which Spark reads in one task; the
    parsing that follows would then run on one core. Large tables already scan in
    many tasks and are returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, folder: str, name: str, spread_scan: bool = False) -> DataFrame:
    """The Parquet table ``name`` stored under ``folder``.

    ``spread_scan`` is for jobs whose per-row parsing outweighs a small shuffle.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_scan else df
