"""Profile-sync jobs: fingerprints, change detection, payloads, batches, snapshot export and
the full sync that delivers changed profiles and then advances the last-delivered snapshot."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.functions.columns import normalize_flags as normalize_flag_columns
from marketlens.operators import profiles as pf
from marketlens.session import fresh_dir, utc_session
from marketlens.sources.snapshots import read_snapshot, write_snapshot
from marketlens.sources.tables import append, overwrite_partitions, read_stored, read_table, stage

TOKEN = "test-token"


def load_snapshots(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The landed current and last-delivered profile snapshots."""
    utc_session(spark)
    return read_table(spark, tables_dir, "profiles_current"), read_table(spark, tables_dir, "profiles_previous")


def profile_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 fingerprint of each current profile's property values."""
    current, _ = load_snapshots(spark, tables_dir)
    return pf.fingerprints(current)


def detect_profile_changes(spark: SparkSession, tables_dir: str, update_all: bool = False) -> DataFrame:
    """Current profiles that are new or changed since the last delivered snapshot."""
    current, previous = load_snapshots(spark, tables_dir)
    return pf.detect_changes(current, previous, update_all)


def normalize_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profiles with whole-cell 't'/'f' text flags as 'true'/'false'."""
    current, _ = load_snapshots(spark, tables_dir)
    return normalize_flag_columns(current)


def profile_update_payloads(spark: SparkSession, tables_dir: str, token: str = TOKEN) -> DataFrame:
    """One profile-update envelope per changed user."""
    current, previous = load_snapshots(spark, tables_dir)
    return pf.payloads(pf.detect_changes(current, previous), token)


def batch_profile_payloads(spark: SparkSession, tables_dir: str, token: str = TOKEN) -> DataFrame:
    """Changed users' envelopes cut into request bodies of at most 2,000 profiles."""
    current, previous = load_snapshots(spark, tables_dir)
    return pf.batch_payloads(pf.payloads(pf.detect_changes(current, previous), token))


def advance_profile_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next last-delivered snapshot: changed users replaced by their current rows."""
    current, previous = load_snapshots(spark, tables_dir)
    return pf.advance_snapshot(previous, pf.detect_changes(current, previous))


def write_profile_snapshot(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export the current snapshot as pipe-delimited gzip CSV and read the export back."""
    current, _ = load_snapshots(spark, tables_dir)
    path = path or fresh_dir(spark, "profile-snapshot")
    write_snapshot(current, path)
    return read_snapshot(spark, path, current.schema)


RECEIPTS = "delivery string, batch_id long, n_profiles long, status int, attempts int"
BATCHES = "batch_id long, n_profiles long, body string, wave int, delivery string"
WAVE = 500


def store_batches(batches: DataFrame, outbox_path: str, delivery: str, wave: int = WAVE) -> None:
    """Put request bodies into the outbox as one delivery, in waves of about ``wave`` batches."""
    stored = stage(batches, "batches")
    waves = -(-stored.count() // wave)
    dealt = stored.withColumn("wave", F.pmod(F.xxhash64("batch_id"), F.lit(max(waves, 1))).cast("int"))
    overwrite_partitions(dealt.withColumn("delivery", F.lit(delivery)), f"{outbox_path}/batches", "delivery")


def deliver_stored(
    spark: SparkSession, outbox_path: str, delivery: str, send: Callable[[str], int], policy: pf.RetryPolicy = pf.RetryPolicy(), sleep: Callable[[float], None] = time.sleep
) -> DataFrame:
    """Send the batches of a delivery that have no receipt of success; returns its receipts.

    Receipts are stored wave by wave, also when other batches fail, so a later call goes on where this
    one stopped and repeats at most one wave, if the driver was lost. Raises DeliveryError after
    a wave with a failed batch.
    """
    path, ours = f"{outbox_path}/receipts", F.col("delivery") == delivery
    batches = read_stored(spark, f"{outbox_path}/batches", StructType.fromDDL(BATCHES)).where(ours)

    def receipts() -> DataFrame:
        return read_stored(spark, path, StructType.fromDDL(RECEIPTS)).where(ours)

    def undelivered(wave: int) -> DataFrame:
        return batches.where(F.col("wave") == wave).join(receipts().where("status = 200").select("batch_id"), "batch_id", "left_anti")

    for (wave,) in batches.select("wave").distinct().orderBy("wave").collect():
        if undelivered(wave).isEmpty():
            continue
        append(pf.deliver_batches(undelivered(wave), send, policy, sleep).withColumn("delivery", F.lit(delivery)), path)
        failed = undelivered(wave).count()
        if failed:
            raise pf.DeliveryError(f"{failed} batches of delivery {delivery} failed", 0, policy.attempts)
    return receipts().drop("delivery")


def sync(
    current: DataFrame,
    previous: DataFrame,
    send: Callable[[str], int],
    snapshot_path: str,
    outbox_path: str,
    token: str,
    update_all: bool = False,
    dry_run: bool = False,
    policy: pf.RetryPolicy = pf.RetryPolicy(),
    batch_size: int = pf.BATCH_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Deliver changed profiles (with ``update_all``, every current one), then advance and export the
    last-delivered snapshot. Returns (user_id/payload rows, next snapshot).

    Changed profiles and their batches are stored in the outbox before anything is sent. If a batch
    fails, the job fails and the snapshot stays; the next call first sends the batches that have no
    receipt yet, advances the snapshot by exactly what that delivery held, and goes on from there.
    Nothing is sent when nothing changed; a dry run sends and writes nothing.
    """
    spark = current.sparkSession
    changes = f"{outbox_path}/changed"

    def finish(delivery: str) -> DataFrame:
        deliver_stored(spark, outbox_path, delivery, send, policy)
        stored = read_stored(spark, changes, StructType([*current.schema, StructField("delivery", StringType())])).where(F.col("delivery") == delivery)
        write_snapshot(pf.advance_snapshot(previous, stored.drop("delivery")), snapshot_path)
        append(spark.createDataFrame([(delivery,)], "delivery string"), f"{outbox_path}/finished")
        return read_snapshot(spark, snapshot_path, current.schema)

    if not dry_run:
        begun = read_stored(spark, f"{outbox_path}/batches", StructType.fromDDL("delivery string")).distinct()
        finished = read_stored(spark, f"{outbox_path}/finished", StructType.fromDDL("delivery string"))
        for (delivery,) in begun.join(finished, "delivery", "left_anti").collect():  # one at most
            previous = finish(delivery)
    changed = stage(pf.detect_changes(current, previous, update_all), "changed-profiles")
    rows = pf.payloads(changed, token)
    if dry_run or changed.isEmpty():
        return rows, pf.advance_snapshot(previous, changed)
    delivery = f"d{uuid.uuid4().hex}"
    overwrite_partitions(changed.withColumn("delivery", F.lit(delivery)), changes, "delivery")
    store_batches(pf.batch_payloads(rows, batch_size), outbox_path, delivery)
    return rows, finish(delivery)


def sync_profiles(
    spark: SparkSession,
    tables_dir: str,
    send: Callable[[str], int],
    snapshot_path: str,
    outbox_path: str,
    token: str = TOKEN,
    update_all: bool = False,
    dry_run: bool = False,
    policy: pf.RetryPolicy = pf.RetryPolicy(),
) -> DataFrame:
    """Sync the current profiles against the last export at ``snapshot_path`` (the landed
    ``profiles_previous`` table before the first export); returns the user_id/payload rows.

    ``update_all`` sends every current profile, as needed when properties were added.
    """
    current, landed_previous = load_snapshots(spark, tables_dir)
    previous = read_snapshot(spark, snapshot_path, current.schema)
    rows, _ = sync(
        current, landed_previous if previous is None else previous, send, snapshot_path, outbox_path, token, update_all, dry_run, policy
    )
    return rows
