"""Graph traversals implemented as iterative joins.

Both traversals run to convergence with no depth limit, and the number of iterations grows with the
logarithm of the longest path. Each iteration is materialized to shared scratch space and released
once the next one has been written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbook.operators.joins import lookup
from courtbook.operators.reshape import unpivot_participants
from courtbook.runtime.scratch import materialize, materialize_with_metrics, release


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``source -> target`` edges, one per source, to the terminal node by pointer doubling.

    Returns ``source``, the terminal ``target`` and the number of ``hops``. The last two are
    null for a source that is part of a cycle or leads into one.
    """
    walks = edges.select(
        "source",
        "target",
        F.lit(1).cast("long").alias("hops"),
        F.lit(False).alias("ended"),
    )
    unfinished_count = None
    while unfinished_count != 0:
        previous_walks = walks
        walks, metrics = materialize_with_metrics(
            _extend_walks(previous_walks), unfinished=F.count_if(~F.col("ended"))
        )
        release(previous_walks)
        # Each iteration finishes at least one acyclic walk, so no progress means only cycles remain.
        if metrics["unfinished"] == unfinished_count:
            break
        unfinished_count = metrics["unfinished"]
    resolved_columns = [
        F.when(F.col("ended"), F.col(name)).alias(name) for name in ("target", "hops")
    ]
    return walks.select("source", *resolved_columns)


def _extend_walks(walks: DataFrame) -> DataFrame:
    """Extend each unfinished walk with the walk that starts at its current target."""
    next_walks = walks.select(
        F.col("source").alias("target"),
        F.struct("target", "hops", "ended").alias("onward"),
    )
    extended = lookup(walks.filter(~F.col("ended")), next_walks, ["target"]).select(
        "source",
        F.coalesce("onward.target", "target").alias("target"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    )
    return walks.filter("ended").unionByName(extended)


def connected_components(
    memberships: DataFrame, member_col: str, group_col: str, component_col: str
) -> DataFrame:
    """Find the connected components of members linked by a shared non-null ``group_col``.

    Returns ``member_col`` and ``component_col``, the smallest member of the component. That
    smallest member has no row of its own, so isolated members are omitted too.

    Each group becomes a star centred on its smallest member rather than a clique. The stars are
    then merged by the alternating algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which never increases the number of edges.
    """
    members = memberships.select(F.col(member_col).alias("child"), group_col).dropna()
    group_bounds = members.groupBy(group_col).agg(
        F.min("child").alias("parent"), F.max("child").alias("last")
    )
    star_edges = lookup(
        members,
        group_bounds.filter(F.col("parent") != F.col("last")),
        [group_col],
        "inner",
    )
    edges = materialize(_deduplicate_edges(star_edges))
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(previous_edges)
    return edges.toDF(member_col, component_col)


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's children to its smallest parent. Every edge has ``parent < child``."""
    min_parents = edges.groupBy(F.col("child").alias("node")).agg(
        F.min("parent").alias("smallest")
    )
    joined = lookup(edges.withColumnRenamed("parent", "node"), min_parents, ["node"])
    return _deduplicate_edges(
        joined.withColumn("parent", F.coalesce("smallest", "node"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and all of its other parents, to its smallest parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("smallest"))
    child = F.when(F.col("parent") == F.col("smallest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = lookup(edges, min_parents, ["child"], "inner")
    return _deduplicate_edges(
        joined.select(child.alias("child"), F.col("smallest").alias("parent"))
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("child") != F.col("parent"))
        .select("child", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = unpivot_participants(
        edges,
        {
            "node": (F.col("child"), F.col("parent")),
            "is_child": (F.lit(True), F.lit(False)),
        },
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_child") & (F.count("*") > 1)).alias("inner")
    )
    return nodes.filter(F.col("inner")).isEmpty()
