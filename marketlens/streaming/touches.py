"""Campaign touches maintained as clickstream hits land.

Within an hour, only a person's first hit from a source can be a touch, and whether it is one depends
only on the hours before. So each micro-batch appends its first hits per hour to a log and never
reads or changes what is stored. ``read_touches`` marks the hours each person was seen in, and a late
hit thereby changes its own flag and the next one, whenever it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.operators import touches as tc
from marketlens.streaming.common import run_available, write_batch


def read_touches(spark: SparkSession, touches_path: str) -> DataFrame:
    """The campaign touches among all hits the stream has taken in."""
    log = spark.read.parquet(touches_path).select(*tc.TOUCH_COLUMNS)
    return tc.drop_repeats_by_hours(tc.first_hits(log))


def touches_stream(
    spark: SparkSession,
    hits_dir: str,
    hits_schema: T.StructType,
    stitching: DataFrame,
    state_dir: str,
    touches_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every hit file landed under ``hits_dir`` that the checkpoint has not seen, then
    stop (``availableNow``). Run it again after more files land or after a failure."""
    reader = spark.readStream.schema(hits_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hits = reader.parquet(hits_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(tc.first_hits(tc.touch_candidates(batch, stitching)), touches_path, batch_id)

    query = (
        hits.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
