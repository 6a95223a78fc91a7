"""Link documents whose word shingles overlap, by prefixes of token combinations.

A document is its set of distinct 5-word shingles, here called tokens. Two
documents link when their Jaccard similarity reaches the threshold, so a document
can miss only a fixed number of its tokens in any partner. It is indexed under a
prefix of its tokens, in an order that all documents share, just long enough that
every partner must have something in common with it:

- tokens in no other document come first. They are misses for certain and are
  not indexed;
- rare tokens follow, each indexed by itself;
- frequent tokens come last. They fall into classes, and the prefix is extended
  until enough pairs of tokens of one class are in it. Each pair is one entry, so
  a passage in thousands of documents doesn't make them all candidates.

Candidates are verified exactly. In each index entry, members first meet only the
entry's most typical document. Pairs that are then already connected need no
further check, so a large group of near copies costs no quadratic work. Other pairs
are verified only if short marks of their sets leave a link possible, so documents
that merely share a passage seldom get that far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit.llm.textarrays import SPACE_SEPARATED, Words, mix, word_blocks
from pacekit.operators.graph import connected_components

WORDS = 5
SIMILAR = 80   # per cent
#: Tokens of so many documents are frequent.
FREQUENT = 20
#: Bits of the two maps of shared and of frequent tokens (16 MB each). Where more
#: tokens than that are shared, some rare ones count as shared: more work, same links.
MAP_BITS = 2**27
#: Tokens counted together, about.
COUNTED = 2**20
#: 64-bit numbers that hold the marks of a set.
MARKS = 8

_TOKEN_BITS = 52
_OWN = np.uint64(_TOKEN_BITS)
_LOW = np.uint64(2**40 - 1)
_FACTORS = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, bounds): text i has the sorted distinct tokens[bounds[i]:bounds[i + 1]].

    A text of fewer than WORDS words is one shingle; one without words has none.
    """
    counts = words.counts
    windows = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), windows)
    start = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    hashes = np.append(words.hashes(), np.zeros(WORDS, np.uint64))
    total = np.zeros(len(text), dtype=np.uint64)
    for j in range(WORDS):
        total += np.where(start + j < words.first[text + 1], hashes[start + j], np.uint64(j)) * _FACTORS[j]
    keys = np.sort(text.astype(np.uint64) << _OWN | mix(total) >> np.uint64(64 - _TOKEN_BITS))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    # The number of a text after the last one may not fit above the token's bits.
    bounds = np.append(np.searchsorted(keys, np.arange(len(counts), dtype=np.uint64) << _OWN), len(keys))
    return keys & np.uint64(2**_TOKEN_BITS - 1), bounds


def _per_text(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    result = np.zeros(len(bounds) - 1, dtype=values.dtype)
    filled = np.diff(bounds) > 0
    if filled.any():
        result[filled] = ufunc.reduceat(values, bounds[:-1][filled])
    return result


def set_keys(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key per text, equal for equal sets."""
    spread = mix(tokens + np.uint64(1))
    added = _per_text(np.add, spread, bounds)
    return mix(added ^ mix(_per_text(np.bitwise_xor, spread, bounds))).view(np.int64)


def _new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(keys, tokens, bounds) of each block, with copies of sets that the task has seen left out."""
    seen: set[int] = set()
    for _, words in word_blocks(batches, "text", SPACE_SEPARATED):
        tokens, bounds = shingle_sets(words)
        keys = set_keys(tokens, bounds)
        new = np.zeros(len(keys), dtype=bool)
        new[np.unique(keys, return_index=True)[1]] = True
        new &= (np.diff(bounds) > 0) & np.array([k not in seen for k in keys.tolist()], dtype=bool)
        seen.update(keys[new].tolist())
        size = np.diff(bounds)
        yield keys[new], tokens[np.repeat(new, size)], np.append(0, np.cumsum(size[new]))


def document_sets(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    """(id, n_shingles, node) of every row; equal sets have the same node."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in word_blocks(batches, "text", SPACE_SEPARATED):
            tokens, bounds = shingle_sets(words)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(np.diff(bounds).astype(np.int64)),
                 pa.array(set_keys(tokens, bounds))], ["id", "n_shingles", "node"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"id {kind}, n_shingles bigint, node bigint")


def _bit(tokens: np.ndarray, ranges: int) -> np.ndarray:
    """The tokens' bits in a map in which each range of tokens has a part of its own."""
    part = MAP_BITS // ranges
    shift = np.uint64(_TOKEN_BITS - (ranges.bit_length() - 1))
    return (tokens >> shift).astype(np.int64) * part + _bit_in_part(tokens & _LOW, part)


def _bit_in_part(low: np.ndarray, part: int) -> np.ndarray:
    return (mix(low) % np.uint64(part)).astype(np.int64)


def token_maps(texts: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bit maps of the tokens in at least 2 and in at least FREQUENT sets, and their ranges.

    Each range of tokens is counted by itself, exactly, over all documents. Only its
    part of the two maps goes to the driver, MAP_BITS bits each in all.
    """
    ranges = min(MAP_BITS // 64, max(64, 1 << (total // COUNTED).bit_length()))
    shift = np.uint64(_TOKEN_BITS - (ranges.bit_length() - 1))

    def by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _new_sets(batches):
            tokens = np.sort(tokens)
            own = (tokens >> shift).astype(np.int64)
            if not len(own):   # all texts of the block are copies of earlier ones
                continue
            cuts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            # Five bytes tell the tokens of one range apart.
            low = tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
            parts = [low[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(own)), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(own[cuts]), pa.array(parts, pa.binary())],
                                             ["range", "tokens"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[bytes]] = {}
        for batch in batches:
            for own, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                parts.setdefault(own, []).append(part)
        for own in sorted(parts):
            low = np.frombuffer(b"".join(parts.pop(own)), np.uint8).reshape(-1, 5)
            tokens = np.zeros((len(low), 8), np.uint8)
            tokens[:, :5] = low
            tokens = np.sort(tokens.view("<u8").ravel())
            first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
            times = np.diff(np.append(first, len(tokens)))
            maps = []
            for least in (2, FREQUENT):
                bits = np.zeros(MAP_BITS // ranges, dtype=bool)
                bits[_bit_in_part(tokens[first[times >= least]], len(bits))] = True
                maps.append(pa.array([np.packbits(bits).tobytes()], pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array([own]), *maps], ["range", "shared", "frequent"])

    parts = (texts.mapInArrow(by_range, "range bigint, tokens binary").repartition(ranges, "range")
             .mapInArrow(count, "range bigint, shared binary, frequent binary"))
    maps = np.zeros((2, ranges, MAP_BITS // ranges // 8), dtype=np.uint8)
    for own, shared, frequent in parts.toLocalIterator():
        maps[0, own], maps[1, own] = np.frombuffer(shared, np.uint8), np.frombuffer(frequent, np.uint8)
    return maps[0].ravel(), maps[1].ravel(), ranges


def _set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def linkable_sets(texts: DataFrame, total: int) -> DataFrame:
    """(node, size, tokens, rare) of the sets that may have a partner, each once.

    `tokens` holds the tokens that other sets share, rare ones first; the first
    `rare` of them are rare. A set of which too few are shared can't link.
    """
    shared, frequent, ranges = token_maps(texts, total)
    maps = texts.sparkSession.sparkContext.broadcast((shared, frequent))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, frequent = maps.value
        for keys, tokens, bounds in _new_sets(batches):
            at = _bit(tokens, ranges)
            common, often = _set(shared, at), _set(frequent, at)
            size = np.diff(bounds)
            text = np.repeat(np.arange(len(size)), size)
            known = np.bincount(text, common, len(size)).astype(np.int64)
            able = 100 * known >= SIMILAR * size
            chosen = common & able[text]
            order = np.lexsort((tokens[chosen], often[chosen], text[chosen]))
            offsets = np.append(0, np.cumsum(known[able])).astype(np.int32)
            rare = np.bincount(text, common & ~often, len(size)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[able]), pa.array(size[able]),
                 pa.ListArray.from_arrays(offsets, pa.array(tokens[chosen][order].view(np.int64))),
                 pa.array(rare[able])], ["node", "size", "tokens", "rare"])

    return (texts.mapInArrow(keep, "node bigint, size bigint, tokens array<bigint>, rare bigint")
            .dropDuplicates(["node"]).checkpoint())


def prefix_entries(size: int, tokens: np.ndarray, rare: int) -> np.ndarray:
    """The index entries of one set.

    `size` counts all its tokens, `tokens` has those that others share.
    """
    misses = size - -(-SIMILAR * size // 100)       # that a partner can leave at most
    needed = misses + 1 - (size - len(tokens))
    single = mix(tokens[:min(needed, rare)])
    if needed <= rare:
        return single
    entries, needed, often = [single], needed - rare, tokens[rare:]
    # Partners differ in size by a quarter at most, so they meet in the larger one's band.
    own = size.bit_length() - 1
    for band in {own, (100 * size // SIMILAR).bit_length() - 1}:
        kinds = np.uint64(max(1, 2**band // 16))
        kind = mix(often ^ np.uint64(band + 1)) % kinds
        order = np.argsort(kind, kind="stable")
        again = np.ones(len(often), dtype=bool)     # not the first token of its class
        again[order[np.append(True, np.diff(kind[order]) != 0)]] = False
        length = int(np.searchsorted(np.cumsum(again), needed)) + 1
        order = order[order < length]
        members, kind = often[order], kind[order]
        ends = np.searchsorted(kind, kind, "right")
        left = np.repeat(np.arange(len(members)), ends - np.arange(len(members)) - 1)
        right = np.arange(len(left)) - np.searchsorted(left, left) + left + 1
        entries.append(mix(members[left] * np.uint64(3) + mix(members[right]) + np.uint64(band)))
    return np.concatenate(entries)


def index_sets(sets: DataFrame) -> DataFrame:
    """(entry, node, size, known): the index entries of every set."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, size, tokens, rare = batch.columns
            entries = [prefix_entries(n.as_py(), t.values.to_numpy().view(np.uint64), r.as_py())
                       for n, t, r in zip(size, tokens, rare, strict=True)]
            row = np.repeat(np.arange(len(entries)), [len(e) for e in entries])
            known = np.array([len(t) for t in tokens], dtype=np.int64)
            entry = np.concatenate(entries).view(np.int64) if entries else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(entry), node.take(pa.array(row)), size.take(pa.array(row)), pa.array(known[row])],
                ["entry", "node", "size", "known"])

    return sets.mapInArrow(index, "entry bigint, node bigint, size bigint, known bigint")


def set_marks(sets: DataFrame) -> DataFrame:
    """(node, m0, m1, ...): for each of 64 * MARKS groups of tokens, whether the set has an odd number.

    Where the marks of two sets differ, one of them has a token that the other lacks.
    """
    names = [f"m{i}" for i in range(MARKS)]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            row = np.repeat(np.arange(len(tokens)), tokens.value_lengths().to_numpy())
            group = mix(tokens.flatten().to_numpy().view(np.uint64) + np.uint64(7)) % np.uint64(64 * MARKS)
            odd = np.bincount(row * 64 * MARKS + group.astype(np.int64), minlength=len(tokens) * 64 * MARKS) & 1
            marks = np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, MARKS)
            yield pa.RecordBatch.from_arrays([batch.column("node"), *map(pa.array, marks.T.copy())],
                                             ["node", *names])

    return sets.select("node", "tokens").mapInArrow(
        mark, ", ".join(f"{name} bigint" for name in ["node", *names]))


def _can_link(a: str, b: str, *bounds: Column) -> Column:
    """Whether two sets could reach the threshold if all that both share with others were equal.

    `bounds` are further upper bounds of the number of tokens that they have in common.
    """
    both = F.least(f"{a}.known", f"{b}.known", *bounds)
    return 100 * both >= SIMILAR * (F.col(f"{a}.size") + F.col(f"{b}.size") - both)


def _common_by_marks(a: str, b: str) -> Column:
    """At most so many tokens are in both sets, by their marks."""
    differ = sum((F.bit_count(F.col(f"{a}.m{i}").bitwiseXOR(F.col(f"{b}.m{i}"))) for i in range(MARKS)), F.lit(0))
    return F.floor((F.col(f"{a}.known") + F.col(f"{b}.known") - differ) / 2)


def verified_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (src, dst) whose sets reach the threshold."""
    own = sets.select(F.col("node").alias("src"), F.col("size").alias("n"), F.col("tokens").alias("a"))
    other = sets.select(F.col("node").alias("dst"), F.col("size").alias("m"), F.col("tokens").alias("b"))
    joined = pairs.join(own, "src").join(other, "dst")
    common = F.size(F.array_intersect("a", "b"))
    return joined.filter(100 * common >= SIMILAR * (F.col("n") + F.col("m") - common)).select("src", "dst")


def _pairs(src: Column, dst: Column, rows: DataFrame) -> DataFrame:
    return rows.select(F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst")).distinct()


def link_sets(sets: DataFrame) -> DataFrame:
    """(node, component) of every set with a link."""
    spark = sets.sparkSession
    index = index_sets(sets)
    typical = F.struct((F.col("known") / F.col("size")).alias("share"), "size", "node", "known")
    leaders = (index.groupBy("entry").agg(F.max(typical).alias("leader"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1").select("entry", "leader"))
    shared = index.join(leaders, "entry").checkpoint()
    first = _pairs(F.col("m.node"), F.col("m.leader.node"), shared.alias("m").filter(
        (F.col("m.node") != F.col("m.leader.node")) & _can_link("m", "m.leader"))).checkpoint()
    links = verified_links(first, sets).checkpoint()
    found = connected_components(spark, links)
    # What the leaders didn't connect meets every member of another component.
    placed = (shared.join(found, "node", "left")
              .select("entry", "node", "size", "known", F.coalesce("component", "node").alias("component"),
                      F.col("leader.node").alias("leader")))
    leading = found.select(F.col("node").alias("leader"), F.col("component").alias("main"))
    placed = (placed.join(leading, "leader", "left")
              .withColumn("main", F.coalesce("main", "leader")).checkpoint())
    apart = F.col("component") != F.col("main")
    open_entries = placed.filter(apart).select("entry").distinct()
    marked = placed.join(open_entries, "entry", "left_semi").join(set_marks(sets), "node").checkpoint()
    crossing = marked.filter(apart).alias("x").join(
        marked.alias("y"), (F.col("x.entry") == F.col("y.entry")) & (F.col("x.component") != F.col("y.component"))
        & _can_link("x", "y", _common_by_marks("x", "y")))
    second = _pairs(F.col("x.node"), F.col("y.node"), crossing).join(first, ["src", "dst"], "left_anti")
    return connected_components(spark, links.unionByName(verified_links(second, sets)))


def near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every row.

    component_id is the smallest id that links lead to, the row's own included.
    Null and empty texts have no shingle and no link. Rows with equal shingles are
    always connected, also repeated rows. A row without an id takes part in the
    links and gets the component's smallest id, if any row in it has one.
    """
    rows = document_sets(documents, id_column, text).checkpoint()
    total = rows.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    components = link_sets(linkable_sets(documents.select(F.col(text).alias("text")), total))
    smallest = (rows.filter("n_shingles > 0").groupBy("node").agg(F.min("id").alias("least"))
                .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    named = smallest.groupBy("component").agg(F.min("least").alias("component_id"))
    nodes = smallest.join(named, "component").select("node", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("node"))
    return (rows.withColumn("node", own).join(nodes, "node", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
                    .alias("component_id")))


def one_of_each(documents: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each connected group: the one with the smallest id. Columns are unchanged."""
    found = near_duplicates(documents, id_column=id_column, text=text)
    copies = (found.filter(F.col(id_column) != F.col("component_id"))
              .select(F.col(id_column).alias("_copy")).distinct())
    return documents.join(copies, F.col(id_column) == F.col("_copy"), "left_anti")
