"""Intermediate tables on the folder that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlens.session import checkpoint_root


def shared_path(spark, name: str) -> str:
    """A new path under the cluster's checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps then read one fixed copy, which outlives lost executors, instead of running
    ``df`` again; row order ids and random choices in ``df`` stay as they were written.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``materialize``, with rows dealt to files by ``key``: joins on it move no row of the table again.

    Only a catalog table can be written like that; its entry is dropped at once, its files stay.
    """
    spark = df.sparkSession
    table = f"{name}-{uuid.uuid4().hex}".replace("-", "_")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(files, key).option("path", shared_path(spark, name)).saveAsTable(table)
    read = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return read


def number_rows(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``position``, from 0 by ``order`` within its ``group``, and the group's ``size``.

    Rows are dealt into sorted slices, numbered there and moved up by the slices before, so a group
    of any size is spread over many tasks. Nulls come first and are a group of their own.
    """
    keys = [group, *order]
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(slices, *keys).sortWithinPartitions(*keys)
    placed = materialize(placed.withColumn("place", F.monotonically_increasing_id()), "numbered-rows")
    placed = placed.withColumn("slice", F.shiftright("place", 33))
    own = Window.partitionBy("whole")
    before = F.sum("n").over(own.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    # A row for each slice and each group in it.
    moves = placed.groupBy(F.col(group).alias("whole"), "slice").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "whole", F.col("slice").alias("part"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("move"), F.sum("n").over(own).alias("size")
    )
    same = F.col(group).eqNullSafe(F.col("whole")) & (F.col("slice") == F.col("part"))
    joined = placed.join(materialize(moves, "numbered-slices"), same)
    return joined.select(*df.columns, (F.col("place") + F.col("move")).alias("position"), "size")
