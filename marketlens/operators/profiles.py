"""Change-only export of user profiles to an analytics tool.

Each snapshot row carries ``key``, a fingerprint of its property values. Users whose
fingerprint changed (or is missing on either side) since the last delivered snapshot get one
profile-update envelope; envelopes are cut into request bodies of at most 2,000 profiles and
delivered from the executors with bounded retries. Only after every batch succeeds does the
last-delivered snapshot advance.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import normalize_flags, surrogate_key
from marketlens.session import ship_package

BATCH_SIZE = 2000
# Snapshot column -> display name in the analytics tool.
DISPLAY_NAMES = {
    "user_id": "Internal User ID",
    "name": "$name",
    "email": "$email",
    "created_at_utc": "Account Created at (UTC)",
    "is_customer": "Is Customer",
    "n_purchases": "Number of Purchases",
    "last_purchase_utc": "Last Purchase (UTC)",
    "total_revenue": "Total Revenue",
    "clv": "CLV",
    "cac": "Customer Acquisition Cost",
    "persona": "Marketing Persona",
    "updated_at_utc": "Updated at (UTC)",
}
FINGERPRINT_EXCLUDES = ("key",)


def fingerprints(profiles: DataFrame) -> DataFrame:
    """user_id and the MD5 fingerprint of every property column but ``key``."""
    cols = [c for c in profiles.columns if c not in FINGERPRINT_EXCLUDES]
    return profiles.select("user_id", surrogate_key(*cols).alias("fingerprint"))


def detect_changes(current: DataFrame, previous: DataFrame, update_all: bool = False) -> DataFrame:
    """Current rows that are new or changed: no previous row, or keys that differ, or a NULL
    key on either side (a missing fingerprint never matches). Deletions are never returned."""
    if update_all:
        return current
    prev = previous.select("user_id", F.col("key").alias("_prev_key"))
    joined = current.join(prev, "user_id", "left")
    same = F.coalesce(F.col("key") == F.col("_prev_key"), F.lit(False))
    return joined.where(~same).select(*current.columns)


def payloads(changed: DataFrame, token: str, display_names: dict[str, str] = DISPLAY_NAMES) -> DataFrame:
    """One JSON profile-update envelope per user: $token, $distinct_id, $ip and $set.

    ``$set`` holds every column except ``key`` under its display name, NULLs as JSON null and
    instants as UTC text; whole-cell 't'/'f' flags read 'true'/'false'.
    """
    rows = normalize_flags(changed)
    props = [F.col(c).alias(display_names.get(c, c)) for c in rows.columns if c != "key"]
    envelope = F.struct(
        F.lit(token).alias("$token"),
        F.col("user_id").alias("$distinct_id"),
        F.lit("0").alias("$ip"),
        F.struct(*props).alias("$set"),
    )
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return rows.select("user_id", F.to_json(envelope, opts).alias("payload"))


def batch_payloads(payload_rows: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Cut payloads into request bodies (JSON arrays) of at most ``size`` profiles.

    Users with a NULL id are dropped and each user appears once. Users are spread over
    ceil(n / size) hash buckets and numbered within their bucket, so a batch never needs more
    than one bucket's rows in one task; a bucket above ``size`` rows spills into a second,
    smaller batch, so there may be a few more batches than the least possible.
    """
    rows = payload_rows.where(F.col("user_id").isNotNull()).dropDuplicates(["user_id"])
    n = rows.count()
    if n == 0:
        return rows.select(
            F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("long").alias("n_profiles"), F.lit(None).cast("string").alias("body")
        ).limit(0)
    buckets = max(1, -(-n // size))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy("user_id"))
    rows = rows.withColumn("_batch", F.floor((rank - 1) / F.lit(size)))
    grouped = rows.groupBy("_bucket", "_batch").agg(
        F.count(F.lit(1)).alias("n_profiles"),
        F.array_sort(F.collect_list(F.struct("user_id", "payload"))).alias("_items"),
    )
    body = F.concat(F.lit("["), F.array_join(F.transform("_items", lambda i: i["payload"]), ","), F.lit("]"))
    return grouped.select(
        (F.col("_bucket") * F.lit(1_000_000) + F.col("_batch")).cast("long").alias("batch_id"),
        F.col("n_profiles").cast("long"),
        body.alias("body"),
    )


class DeliveryError(RuntimeError):
    """A batch could not be delivered; carries the last status and the number of attempts."""

    def __init__(self, message: str, status: int, attempts: int):
        super().__init__(message)
        self.status, self.attempts = status, attempts


@dataclass(frozen=True)
class RetryPolicy:
    """Status 200 completes a batch; 429 and 5xx are retried after min(2^tries, cap) seconds
    plus 1-5 seconds of jitter, at most ``attempts`` times; any other status fails at once."""

    attempts: int = 6
    cap_seconds: float = 60.0
    jitter: tuple[float, float] = (1.0, 5.0)

    def wait(self, tries: int) -> float:
        return min(2.0**tries, self.cap_seconds) + random.uniform(*self.jitter)


def deliver_one(body: str, send: Callable[[str], int], policy: RetryPolicy, sleep: Callable[[float], None] = time.sleep) -> tuple[int, int]:
    """Send one body until it succeeds; returns (final status, attempts)."""
    for attempt in range(1, policy.attempts + 1):
        status = int(send(body))
        if status == 200:
            return status, attempt
        if status == 429 or status >= 500:
            if attempt < policy.attempts:
                sleep(policy.wait(attempt))
            continue
        raise DeliveryError(f"batch rejected with status {status}", status, attempt)
    raise DeliveryError(f"batch still failing after {policy.attempts} attempts (last status {status})", status, policy.attempts)


def deliver_batches(
    batches: DataFrame,
    send: Callable[[str], int],
    policy: RetryPolicy = RetryPolicy(),
    sleep: Callable[[float], None] = time.sleep,
    max_senders: int | None = None,
) -> DataFrame:
    """Deliver every batch from the executors; one receipt row (batch_id, n_profiles, status,
    attempts) per batch. ``send`` must be picklable; it posts one body and returns the HTTP
    status. ``max_senders`` caps how many tasks post at once (the endpoint's rate limit).
    A batch that could not be delivered has the last status other than 200, so that the others keep
    their receipts. Lazy: the batches are sent when the receipts are computed, so callers write the
    receipts once."""

    ship_package(batches.sparkSession)
    if max_senders:
        batches = batches.repartition(max_senders)

    def run(frames):
        for pdf in frames:
            out = []
            for batch_id, n, body in zip(pdf["batch_id"], pdf["n_profiles"], pdf["body"]):
                try:
                    status, attempts = deliver_one(body, send, policy, sleep)
                except DeliveryError as error:
                    status, attempts = error.status, error.attempts
                out.append((batch_id, n, status, attempts))
            yield pd.DataFrame(out, columns=["batch_id", "n_profiles", "status", "attempts"])

    return batches.mapInPandas(run, "batch_id long, n_profiles long, status int, attempts int")


def advance_snapshot(previous: DataFrame, changed: DataFrame) -> DataFrame:
    """Previous rows of users not among the changed ones, plus every changed row; users missing
    from the current snapshot keep their previous row, with NULL in columns that are new."""
    kept = previous.join(changed.select("user_id"), "user_id", "left_anti")
    return changed.unionByName(kept, allowMissingColumns=True).select(*changed.columns)
