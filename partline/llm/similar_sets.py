"""Similar sets among many that all resemble one of their number, the hub.

Variants of one text share nearly everything, so whatever they have in common
pairs them all.  What sets each apart from the hub does not: two sets differ in
just as many elements as their differences from the hub do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) with a Jaccard similarity of at least ``percent`` in
    a hundred.  ``sets`` has an id and an array of distinct elements."""
    joined = (pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
              .where(F.least(F.size("sa"), F.size("sb")) * 100 >= percent * F.greatest(F.size("sa"), F.size("sb"))))
    shared = F.size(F.array_intersect("sa", "sb"))
    return joined.where(shared * (100 + percent) >= percent * (F.size("sa") + F.size("sb"))).select("a", "b")


def unsettled(members: DataFrame) -> DataFrame:
    """``members`` (hub, node, outside, more columns) of the hubs that have
    several, one of them outside: only those can have links yet unknown."""
    hubs = members.groupBy("hub").agg(F.count("*").alias("n"), F.max("outside").alias("any")).where("any and n > 1")
    return members.join(hubs.select("hub"), "hub", "left_semi")


def differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """What sets each of ``members`` (hub, node, more columns) apart from its hub.

    Adds ``n`` and ``hub_n``, the sizes of both sets, and ``apart``, the
    elements that only one of them has.  An id with several sets gives a row
    for each, told apart by ``variant``.
    """
    joined = members.join(sets.toDF("hub", "sh"), "hub").join(sets.toDF("node", "sn"), "node")
    return joined.select(
        *members.columns, F.xxhash64("sh", "sn").alias("variant"), F.size("sn").alias("n"), F.size("sh").alias("hub_n"),
        F.concat(F.array_except("sn", "sh"), F.array_except("sh", "sn")).alias("apart"))


def similar_candidates(apart: DataFrame, percent: int, allowed: str) -> DataFrame:
    """Pairs (a, b) of members of one hub that may be similar, no similar pair
    missing, where ``a`` is ``outside``: known not to be similar to the hub.

    ``apart`` comes from ``differences`` and has the column ``outside``.
    ``allowed`` is a condition on the columns of both, named with _a and _b.

    A set outside is so far from the hub that any set similar to it must share
    a good part of its difference.  Elements are ordered by rarity within the
    hub's members; at the first element that two of them share, the elements
    left in both must be enough for that part.
    """
    both, less = 100 + percent, 100 - percent
    spread = apart.withColumn("d", F.size("apart")).withColumn("element", F.explode("apart")).drop("apart")
    common = (spread.groupBy("hub", "element").agg(F.count("*").alias("holders"), F.max("outside").alias("any"))
              .where("any and holders > 1").drop("any"))
    order = Window.partitionBy("hub", "node", "variant").orderBy(F.desc("holders"), F.desc("element"))
    placed = spread.join(common, ["hub", "element"]).withColumn("rest", F.row_number().over(order)).drop("holders", "variant")
    names = [c for c in placed.columns if c not in ("hub", "element")]
    a = (placed.where(f"outside and 2 * rest * {both} >= {both} * d - {less} * (n + hub_n)")
         .select("hub", "element", *[F.col(c).alias(f"{c}_a") for c in names]))
    b = placed.where(f"rest * {both} >= {percent} * d").select("hub", "element", *[F.col(c).alias(f"{c}_b") for c in names])
    return (a.join(b, ["hub", "element"])
            .where(f"node_a <> node_b and {allowed} and "
                   f"2 * least(rest_a, rest_b) * {both} + {less} * (n_a + n_b) >= {both} * (d_a + d_b)")
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
