"""Connected components of athletes who trained together.

Linked rows are found by grouping on the shared key (type, start minute and
rounded start point), and each group links its athletes to the group's
smallest athlete: a star, which keeps the same connectivity as all pairs while
emitting one edge per athlete instead of one per pair.

Components are then found with the alternating large-star / small-star rounds
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which
need a number of rounds logarithmic in the component size rather than linear
in the longest chain. Every round is a grouped minimum and a join on the node,
and the edge list is checkpointed between rounds to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.operators.reports import distinct_rows
from pacekit.session import work_root


def shared_activity_edges(store: DataFrame) -> DataFrame:
    """Edges (src, dst) between different athletes with a shared activity."""
    rows = (distinct_rows(store)
            .filter(F.col("activity_type").isNotNull()
                    & F.col("activity_timestamp").isNotNull()
                    & F.col("activity_begin_latitude").isNotNull()
                    & F.col("activity_begin_longitude").isNotNull())
            .select("athlete_id", "activity_type",
                    F.substring("activity_timestamp", 1, 16).alias("minute"),
                    F.round("activity_begin_latitude", 3).alias("lat3"),
                    F.round("activity_begin_longitude", 3).alias("lon3"))
            .filter(F.length("minute") == 16))
    key = ["activity_type", "minute", "lat3", "lon3"]
    members = rows.select(*key, "athlete_id").distinct()
    hubs = members.groupBy(*key).agg(F.min("athlete_id").alias("hub"))
    return (members.join(hubs, key)
            .filter(F.col("athlete_id") != F.col("hub"))
            .select(F.col("athlete_id").alias("src"), F.col("hub").alias("dst")))


def _canonical(edges: DataFrame) -> DataFrame:
    return (edges.filter(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .distinct())


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = (sym.groupBy("src").agg(F.min("dst").alias("m"))
           .select("src", F.least("src", "m").alias("m")))
    out = (sym.filter(F.col("dst") > F.col("src")).join(low, "src")
           .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    # e is canonical (src < dst): every node dst sees its smaller neighbours src.
    low = e.groupBy("dst").agg(F.min("src").alias("m"))
    smaller = e.join(low, "dst").select(F.col("src").alias("src"), F.col("m").alias("dst"))
    own = low.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return _canonical(smaller.unionByName(own))


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of distinct edges; one row, however many edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")),
                           F.bit_xor(F.xxhash64("dst", "src"))).first())


def connected_components(spark: SparkSession, edges: DataFrame,
                         max_rounds: int = 64) -> DataFrame:
    """Map every node of an undirected edge list to its component's smallest node.

    Returns (node, component). Raises if the rounds do not settle.
    """
    work_root(spark)  # makes sure a checkpoint folder exists
    e = _canonical(edges).checkpoint()
    before = _fingerprint(e)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        after = _fingerprint(nxt)
        e = nxt
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    # Converged edges form stars (node, smallest node of its component).
    leaves = e.select(F.col("dst").alias("node"), F.col("src").alias("component"))
    roots = e.select(F.col("src").alias("node"), F.col("src").alias("component")).distinct()
    return leaves.unionByName(roots)


def group_activity_components(spark: SparkSession, store: DataFrame) -> DataFrame:
    comps = connected_components(spark, shared_activity_edges(store))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("athlete_id"),
                    F.col("component").alias("component_id"),
                    "component_size"))
