"""Pack indivisible groups of documents into shards by best-fit decreasing.

Groups are taken from the largest to the smallest, and each enters the shard with
the least room that still holds it, found in a balanced tree of the shards' free
capacities. For a fixed number of shards, the capacity is the smallest one with
which the groups fit, so all shards end up nearly full and nearly equal.

Only large groups are packed one by one. Small ones are first bundled by hash, so
the packing itself handles a fixed number of items however many groups there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_OVERHEAD = 16
#: Groups of at least 1 / LARGE of a shard are packed on their own.
LARGE = 64
BUNDLES = 4096
#: Rows numbered together in one window.
SLOT_RUN = 5000


class CapacityTree:
    """(free capacity, shard) pairs in a treap: a search tree balanced by hashed priorities."""

    def __init__(self) -> None:
        self.root = None   # (key, priority, left, right)

    def _split(self, node, key):
        """Nodes below the key, and the rest."""
        if node is None:
            return None, None
        own, priority, left, right = node
        if own < key:
            low, high = self._split(right, key)
            return (own, priority, left, low), high
        low, high = self._split(left, key)
        return low, (own, priority, high, right)

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] >= high[1]:
            return (low[0], low[1], low[2], self._merge(low[3], high))
        return (high[0], high[1], self._merge(low, high[2]), high[3])

    def add(self, free: int, shard: int) -> None:
        low, high = self._split(self.root, (free, shard))
        node = ((free, shard), hash((free * 2654435761 + shard) % (2**61 - 1) * 40503), None, None)
        self.root = self._merge(self._merge(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the pair with the least free capacity of at least `size`."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        least = high
        while least[2] is not None:
            least = least[2]
        _, rest = self._split(high, (least[0][0], least[0][1] + 1))
        self.root = self._merge(low, rest)
        return least[0]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard of each item, using as few shards of this capacity as the rule finds.

    An item larger than the capacity gets a shard of its own.
    """
    tree, shards, result = CapacityTree(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[i])
        if found is None:
            found, shards = (max(capacity, sizes[i]), shards), shards + 1
        tree.add(found[0] - sizes[i], found[1])
        result[i] = found[1]
    return result


def pack_evenly(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each item: the smallest capacity with which `shards` shards suffice."""
    low = max(-(-sum(sizes) // shards), max(sizes, default=0), 1)
    high = 2 * low
    best = best_fit_decreasing(sizes, high)
    while low < high:
        capacity = (low + high) // 2
        packed = best_fit_decreasing(sizes, capacity)
        if max(packed, default=0) < shards:
            best, high = packed, capacity
        else:
            low = capacity + 1
    return best


def shard_documents(documents: DataFrame, shards: int, *, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Put every row into one of `shards` shards of nearly equal bytes.

    Returns the id column, size (UTF-8 bytes of the text plus ROW_OVERHEAD),
    text_crc32, shard, and slot: the row's number in its shard, from 0 without
    gaps. Rows with equal texts share a shard unless they are together larger
    than a shard; such a group is split by id into parts of at most about half a
    shard. Null texts count as empty. Repeated rows and null ids are packed like
    any other row. An empty table gives an empty result, and further columns are
    ignored.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(id_column), (F.octet_length(content) + F.lit(ROW_OVERHEAD)).cast("bigint").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(content).alias("group"),
        F.xxhash64(F.col(id_column), F.lit(1)).alias("id_hash")).checkpoint()
    key = ["group", "text_crc32", "size"]
    groups = rows.groupBy(*key).agg(F.sum("size").alias("bytes"))
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    capacity = max(1, -(-total // shards))
    # At most shards * LARGE groups are this large.
    large = (groups.filter(F.col("bytes") * LARGE >= capacity)
             .withColumn("parts", F.when(F.col("bytes") > capacity,
                                         F.ceil(2 * F.col("bytes") / capacity)).otherwise(1)))
    items = (rows.join(F.broadcast(large), key, "left")
             .withColumn("large", F.col("parts").isNotNull())
             .withColumn("item", F.when(F.col("large"), F.col("group"))
                         .otherwise(F.pmod(F.col("group"), F.lit(BUNDLES))))
             .withColumn("part", F.when(F.col("large"), F.pmod("id_hash", "parts")).otherwise(0))
             .select(id_column, *key[1:], "id_hash", "large", "item", "part"))
    sizes = (items.groupBy("large", "item", "part").agg(F.sum("size").alias("bytes"))
             .orderBy("large", "item", "part").collect())
    packed = pack_evenly([r["bytes"] for r in sizes], shards)
    spark = documents.sparkSession
    placed = spark.createDataFrame(
        [(r["large"], r["item"], r["part"], s) for r, s in zip(sizes, packed, strict=True)],
        "large boolean, item bigint, part bigint, shard int")
    runs = 1 + count // (shards * SLOT_RUN)
    own = (items.join(F.broadcast(placed), ["large", "item", "part"])
           .withColumn("run", F.pmod("id_hash", F.lit(runs))))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    first = (own.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
             .select("shard", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy(id_column, "text_crc32"))
    return (own.withColumn("number", number).join(first, ["shard", "run"])
            .select(id_column, "size", "text_crc32", "shard",
                    (F.col("first") + F.col("number") - 1).alias("slot")))
