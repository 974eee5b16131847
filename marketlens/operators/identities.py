"""One person per visitor, from the links between anonymous visitors and the accounts they used.

Shared devices and second accounts connect visitors and users in chains. Everything on one chain is
one person, so joining hits to the result never multiplies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import stage


def _ends(steps: DataFrame) -> DataFrame:
    """Follow (node, root) steps, which have no circles, to their ends; each pass doubles the reach."""
    while True:
        onward = steps.select(F.col("node").alias("root"), F.col("root").alias("further")).where("root != further")
        longer = stage(steps.join(onward, "root", "left"), "steps")
        if longer.where("further IS NOT NULL").isEmpty():
            return steps
        steps = longer.select("node", F.coalesce("further", "root").alias("root"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); connected nodes have the same root.

    In each round every node points to its first neighbour in a random order that changes from round
    to round, or to itself. The trees this gives shrink to their roots, and the links between them
    go on. That removes a good part of the nodes each time, in long chains and around hubs alike, and
    no task ever holds all links of a node.
    """
    links = stage(links.where("a != b").distinct(), "links")
    roots = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
    number = 0
    while not links.isEmpty():
        number += 1
        both = links.union(links.select("b", "a"))
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(number)).alias("order"), F.col(node).alias("node"))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("first"))
        steps = _ends(stage(first.select(F.col("a").alias("node"), F.least("first", rank("a"))["node"].alias("root")), "first-neighbours"))
        roots = stage(
            roots.join(steps.select(F.col("node").alias("root"), F.col("root").alias("further")), "root", "left").select(
                "node", F.coalesce("further", "root").alias("root")
            ),
            "roots",
        )
        for end in ("a", "b"):
            links = links.withColumnRenamed(end, "node").join(steps, "node").drop("node").withColumnRenamed("root", end)
        links = stage(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return roots


def resolve_identities(stitching: DataFrame) -> DataFrame:
    """One row per distinct visitor_id: ``person_id``, ``n_users`` and ``n_visitors`` of the person.

    A stitching row with a user links its visitor to that user. A person is named by the least
    of its user ids, as text; a visitor without a link is a person of their own, named by the
    visitor id. Repeated rows count once.
    """
    links = stage(stitching.where("visitor_id IS NOT NULL AND user_id IS NOT NULL").select("visitor_id", "user_id").distinct(), "stitching")
    # A visitor's users are linked through the least of them: as many links as rows, also for a hub.
    least = links.groupBy("visitor_id").agg(F.min("user_id").alias("least"))
    pairs = links.join(least, "visitor_id").select(F.col("user_id").alias("a"), F.col("least").alias("b"))
    roots = components(pairs).withColumnRenamed("node", "user_id")

    def with_root(rows: DataFrame) -> DataFrame:
        return rows.join(roots, "user_id", "left").withColumn("root", F.coalesce("root", "user_id"))

    users = with_root(links.select("user_id").distinct()).groupBy("root").agg(F.min("user_id").alias("person_id"), F.count("*").alias("n_users"))
    visitors = stage(with_root(least.withColumnRenamed("least", "user_id")).select("visitor_id", "root"), "visitors")
    persons = users.join(visitors.groupBy("root").agg(F.count("*").alias("n_visitors")), "root")
    known = visitors.join(persons, "root").drop("root")
    return (
        stitching.select("visitor_id")
        .distinct()
        .join(known, "visitor_id", "left")
        .select(
            "visitor_id",
            F.coalesce("person_id", "visitor_id").alias("person_id"),
            F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
            F.coalesce("n_visitors", F.lit(1)).cast("long").alias("n_visitors"),
        )
    )
