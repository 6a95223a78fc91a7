"""A manifest of a corpus: hash trees, and a proof for every document that it belongs to them.

Each language has a tree. Its leaves are the digests of its documents by ascending id; runs
of eight neighbours are hashed together, level by level, until one node is left. These nodes
are the leaves of one more tree, whose last node is the root of the corpus. A document's
proof holds the siblings on its way to the root, so anyone who has the document, its proof
and the root can check the document without the rest of the corpus.

Proofs grow by pointer jumping. Every node starts with its siblings and a pointer to its
parent. Joining the nodes with themselves puts the segment that a node's ancestor holds after
the node's own and takes over its pointer, which doubles the distance covered; after log2 of
the height every node holds all siblings up to the root. Ancestors at that distance stand so
many levels up that few are left, so the joined side shrinks as fast as its keys get busy.
Leaves stay packed in runs meanwhile: a run is one row, and eight proofs share one segment.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekit.session import new_work_dir

FAN_OUT = 8


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of texts written one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value's length in bytes, a colon and the value; a dash for null."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """`rows` with `index`, their place within their tree by `order`, from 0.

    Rows are sorted in ranges, and every range starts where the earlier ones of its tree end.
    """
    ranges = _stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("_number", F.monotonically_increasing_id()), path)
    ranges = ranges.withColumn("_range", F.shiftright("_number", 33))
    sizes = ranges.groupBy("tree", "_range").agg(F.count(F.lit(1)).alias("_size"), F.min("_number").alias("_first"))
    before = F.sum("_size").over(Window.partitionBy("tree").orderBy("_range")) - F.col("_size")
    starts = sizes.select("tree", "_range", (before - F.col("_first")).alias("_shift"))
    return (ranges.join(starts, ["tree", "_range"])
            .withColumn("index", F.col("_number") + F.col("_shift")).drop("_range", "_number", "_shift"))


def _in_runs(nodes: DataFrame, members: list[str]) -> DataFrame:
    """(tree, index, members, digest, alone): runs of neighbours as nodes of the next level.

    A first run of one is all that its tree has left: it keeps its digest and is `alone`.
    """
    run = F.floor(F.col("index") / FAN_OUT)
    runs = (nodes.groupBy("tree", run.alias("run"))
            .agg(F.array_sort(F.collect_list(F.struct("index", "digest", *members))).alias("members")))
    alone = (F.col("run") == 0) & (F.size("members") == 1)
    together = digest(F.array_join(F.col("members.digest"), ""))
    return runs.select("tree", F.col("run").alias("index"), "members",
                       F.when(alone, F.get("members.digest", F.lit(0))).otherwise(together).alias("digest"),
                       alone.alias("alone"))


def _siblings(members: Column, place: Column) -> Column:
    """What stands before and after a member of a run, as one step of a proof."""
    digests = F.transform(members, lambda m: m["digest"])
    return F.struct(F.array_join(F.slice(digests, F.lit(1), place), "").alias("left"),
                    F.array_join(F.slice(digests, place + 2, F.lit(FAN_OUT)), "").alias("right"))


def _node(tree: Column, level: Column, index: Column) -> Column:
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"), index.alias("index"))


def _height(nodes: DataFrame) -> int:
    """Levels above the nodes of the largest tree."""
    left = (nodes.agg(F.max("index")).first()[0] or 0) + 1
    height = 0
    while left > 1:
        left, height = -(-left // FAN_OUT), height + 1
    return height


def _grow(nodes: DataFrame, level: int, folder: str) -> tuple[DataFrame, DataFrame, int]:
    """Hash nodes of `level` up to one per tree: (steps of all nodes to their parents, tops, top level)."""
    spark, last = nodes.sparkSession, level + _height(nodes)
    for number in range(level, last + 1):
        runs = _stored(_in_runs(nodes, []), f"{folder}/level={number}")
        nodes = runs.filter(~F.col("alone")).select("tree", "index", "digest")
    runs = spark.read.parquet(folder)
    steps = (runs.filter(~F.col("alone"))
             .select("tree", "level", "index", "members", F.posexplode("members").alias("place", "member"))
             .select(_node(F.col("tree"), F.col("level"), F.col("member.index")).alias("node"),
                     _node(F.col("tree"), F.col("level") + 1, F.col("index")).alias("ancestor"),
                     F.array(_siblings(F.col("members"), F.col("place"))).alias("segment")))
    tops = runs.filter("alone").select(
        "tree", "digest", _node(F.col("tree"), F.col("level"), F.col("index")).alias("node"))
    return steps, tops, last


def _jump(nodes: DataFrame, distance: int, path: str) -> DataFrame:
    """Let every node cover twice the distance: its ancestor's segment and pointer are added."""
    ancestors = (nodes.filter(F.col("node.level") > distance)
                 .select(F.col("node").alias("_node"), F.col("ancestor").alias("_next"), F.col("segment").alias("_more")))
    further = F.concat("segment", F.coalesce("_more", F.array()))
    return _stored(nodes.join(ancestors, F.col("ancestor") == F.col("_node"), "left")
                   .select("node", F.col("_next").alias("ancestor"), further.alias("segment")), path)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf's level up and left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))


def prove_documents(documents: DataFrame, leaf: Column, lang: str = "lang", id_column: str = "doc_id",
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """(id, leaf, subroot, root, proof, extra columns): every document's way to the root.

    `proof` has a step per level, with the digests that stand left and right of the node.
    A language's documents are ordered by id, those that share one by their digests, so
    repeated rows are leaves of their own. Null ids come first; documents without a language
    form a tree of their own, which is the first one. A single document is its tree's only
    node and needs no step. An empty table gives an empty result.
    """
    spark, extra = documents.sparkSession, extra or {}
    folder = new_work_dir(spark, "manifest")
    # The first character keeps null apart from the empty text and before all others.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(lang)), F.lit("0"))
    leaves = _stored(documents.select(tree.alias("tree"), F.col(id_column).alias("id"), leaf.alias("digest"),
                                      F.monotonically_increasing_id().alias("row"),
                                      F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in extra.items()]).alias("extra")),
                     f"{folder}/leaves")
    leaves = _numbered(leaves, ["id", "digest", "row"], f"{folder}/sorted")
    runs = _stored(_in_runs(leaves, ["id", "extra"]), f"{folder}/runs")
    steps, subroots, level = _grow(runs.select("tree", "index", "digest"), 1, f"{folder}/trees")

    # The trees' last nodes are the leaves of the corpus's own tree.
    forest = _stored(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest", "node"),
                               ["of"], f"{folder}/subroots"), f"{folder}/forest")
    above, root, top = _grow(forest.select("tree", "index", "digest"), level + 1, f"{folder}/corpus")
    entries = forest.select("node", _node(F.lit(""), F.lit(level + 1), F.col("index")).alias("ancestor"),
                            F.array().cast(above.schema["segment"].dataType).alias("segment"))
    nodes = _stored(steps.unionByName(above).unionByName(entries), f"{folder}/nodes")
    for number in itertools.takewhile(lambda n: 2 ** n < top, itertools.count()):
        nodes = _jump(nodes, 2 ** number, f"{folder}/jump-{number}")

    found = root.first()
    ways = nodes.filter("node.level = 1").select(
        F.col("node.tree").alias("tree"), F.col("node.index").alias("index"), F.col("segment"))
    tops = forest.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"))
    own = F.when(F.col("alone"), F.array()).otherwise(F.array(_siblings(F.col("members"), F.col("place"))))
    return (runs.join(ways, ["tree", "index"]).join(tops, "tree")
            .select("members", "alone", "segment", "subroot", F.posexplode("members").alias("place", "member"))
            .select(F.col("member.id").alias(id_column), F.col("member.digest").alias("leaf"), "subroot",
                    F.lit(found and found.digest).cast("string").alias("root"), F.concat(own, "segment").alias("proof"),
                    *[F.col(f"member.extra.{name}").alias(name) for name in extra]))
