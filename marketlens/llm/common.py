"""Helpers shared by the corpus operators: staging, row keys, joins with few rows and ordered offsets."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import fresh_dir
from marketlens.sources.tables import read_table

T = TypeVar("T")

BITMAP_BITS = 1 << 15  # of each bitmap that Spark builds
MOST_BITS = 1 << 27

_KEPT: dict[object, object] = {}


def kept(key: object, make: Callable[[], T]) -> T:
    """The object for ``key``, kept for later tasks of the same worker until one asks for another.

    Workers outlive the stages of a job, so only one of them, with all it remembers, is kept.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """The content of a small file, such as a tokenizer's, by a local or a remote path."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new folder below the shared folder and read it back.

    Cuts the lineage at a table every executor can reach, so a lost executor costs only its own
    tasks, and tells the planner the true size, so that only small tables are broadcast.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, led by as many underscores as it takes to be no column of ``df``."""
    while name in df.columns:
        name = f"_{name}"
    return name


def with_row_key(df: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """``df`` with a unique key per row, ordered as ``id_col``, and the key's column name.

    The ids themselves serve as keys when they are unique and not NULL. Otherwise the rows are
    sorted by id, numbered and written once, so that the numbers never change.
    """
    name = free_name(df, "_row")
    unsure = df.groupBy(F.col(id_col).alias("id")).count().where("id IS NULL OR count > 1")
    if unsure.isEmpty():
        return df.withColumn(name, F.col(id_col).cast("long")), name
    return stage(df.orderBy(id_col).withColumn(name, F.monotonically_increasing_id()), "rows"), name


def join_few(df: DataFrame, few: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``df`` joined with ``few`` (``how``: inner or left), whose long column ``key`` is unique and not NULL.

    For a wide ``df`` of which few rows match. Bitmaps of the hashed keys of ``few`` tell most of the
    others apart before the shuffle, so texts without a match stay where they are. The bitmaps take
    at most ``MOST_BITS``; the fuller they are, the more rows are shuffled, but the result is the same.
    """
    few_keys, bits = few.count(), BITMAP_BITS
    while bits < min(16 * few_keys, MOST_BITS):
        bits *= 2
    part, bitmap = free_name(df, "_part"), free_name(df, "_bitmap")
    place = F.xxhash64(key).bitwiseAND(F.lit(bits - 1))
    number, at = F.shiftright(place, 15), place.bitwiseAND(F.lit(BITMAP_BITS - 1))
    bitmaps = few.select(number.alias(part), at.alias("at")).groupBy(part).agg(F.bitmap_construct_agg("at").alias(bitmap))
    marked = df.withColumn(part, number).join(F.broadcast(bitmaps), part, "left")
    byte = F.conv(F.hex(F.substring(bitmap, (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    joined = marked.where(hit).drop(part, bitmap).join(few, key, how)
    if how == "inner":
        return joined
    return joined.unionByName(marked.where(~hit).drop(part, bitmap), allowMissingColumns=True)


def with_offsets(df: DataFrame, group: str, order: str, amount: str, name: str) -> DataFrame:
    """Add ``name``: the total of ``amount`` over the rows of the same ``group`` with smaller ``order``.

    A group may hold any share of the table. The rows are dealt into blocks by range of
    ``order`` (unique values) and written once; block totals are summed first, so no task sorts
    more than one block.
    """
    dealt = stage(df.repartitionByRange(order).withColumn("_block", F.spark_partition_id()), "blocks")
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy(group, "_block")
        .agg(F.sum(amount).alias("_total"))
        .select(group, "_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn(name, F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(before, [group, "_block"])
        .withColumn(name, (F.col(name) + F.col("_before")).cast("long"))
        .drop("_block", "_before")
    )
