"""Find benchmark passages in a training corpus by suffix arrays.

Every block of documents (a shard) gets a suffix array over its words. Each
suffix of every benchmark item is looked up in it by binary search, which gives
all places where the item's next `window` words occur verbatim. Matches that
continue each other are joined, so each result is a longest verbatim match with
its location in the document and in the item.

A word that no item contains can't be part of a match. Such words end a suffix,
and suffixes shorter than the shortest window are left out of the array. That
keeps the array small and the result complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit.llm.textarrays import (
    LETTERS_AND_DIGITS, HashIndex, blocks, find_words, text_bytes,
)

WINDOW = 10
ITEM_BLOCK_BYTES = 16_000_000

SPANS = "array<struct<start: bigint, end: bigint, item_id: string, item_start: bigint>>"
_MATCH = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                  ("item_id", pa.string()), ("item_start", pa.int64())])))])


@dataclass
class ItemSuffixes:
    """The words of a block of items, and the window at the start of each suffix."""

    item_ids: list[str]
    window: int
    vocabulary: HashIndex    # hashes of the items' words; a word's id is its position + 1
    keys: np.ndarray         # distinct windows, as fixed-width byte strings
    length: np.ndarray       # words of each window
    first: np.ndarray        # suffixes with window k are at[first[k]:first[k + 1]]
    item: np.ndarray
    position: np.ndarray

    @classmethod
    def build(cls, item_ids: list[str], texts: list[str | None], window: int) -> ItemSuffixes:
        words = find_words(*text_bytes(pa.array(texts, pa.string())), LETTERS_AND_DIGITS)
        hashes = words.hashes()
        vocabulary = np.unique(hashes)
        ids = np.searchsorted(vocabulary, hashes) + 1
        item, counts = words.text, words.counts
        position = np.arange(len(ids)) - words.first[item]
        left = counts[item] - position
        whole = (left >= window) | (position == 0)
        keys = suffix_keys(ids, left, np.flatnonzero(whole), window)
        item, position, left = item[whole], position[whole], np.minimum(left[whole], window)
        order = np.argsort(keys, kind="stable")
        keys, first = np.unique(keys[order], return_index=True)
        return cls(item_ids, window, HashIndex(vocabulary), keys, left[order][first],
                   np.append(first, len(order)), item[order], position[order])

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of words, 0 for words that no item contains."""
        return self.vocabulary.find(hashes) + 1


def suffix_keys(ids: np.ndarray, left: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """The first `window` words of the suffixes at `at`, as byte strings in word-id order.

    `left` counts the words up to the suffix's end; what lies beyond is 0.
    """
    steps = np.arange(window)
    padded = np.append(ids, np.zeros(window, dtype=ids.dtype))
    words = np.where(steps < left[at][:, None], padded[at[:, None] + steps], 0)
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * window}").ravel()


def shard_matches(suffixes: ItemSuffixes, texts: pa.Array) -> pa.Array:
    """Word counts and longest matches of one shard's texts."""
    words = find_words(*text_bytes(texts), LETTERS_AND_DIGITS)
    counts, text = words.counts, words.text
    ids = suffixes.word_ids(words.hashes())
    # Words left until a text's end or a word unknown to the items, whichever comes first.
    place = np.arange(len(ids))
    stops = np.append(np.flatnonzero(ids == 0), len(ids))
    left = np.minimum(stops[np.searchsorted(stops, place)], words.first[text + 1]) - place
    shortest = suffixes.length.min() if len(suffixes.length) else 1
    array = np.flatnonzero(left >= shortest)
    found: list[np.ndarray] = []
    if len(array) and len(suffixes.keys):
        keys = suffix_keys(ids, left, array, suffixes.window)
        order = np.argsort(keys, kind="stable")
        array, keys = array[order], keys[order]
        low = np.searchsorted(keys, suffixes.keys, "left")
        high = np.searchsorted(keys, suffixes.keys, "right")
        # A window of fewer words also begins longer suffixes: search up to its largest one.
        for k in np.flatnonzero(suffixes.length < suffixes.window):
            width = 4 * int(suffixes.length[k])
            last = suffixes.keys[k].ljust(width, b"\0") + b"\xff" * (4 * suffixes.window - width)
            high[k] = np.searchsorted(keys, np.array(last, keys.dtype), "right")
        for k in np.flatnonzero(high > low):
            places = array[low[k]:high[k]]
            own = slice(suffixes.first[k], suffixes.first[k + 1])
            for item, position in zip(suffixes.item[own], suffixes.position[own], strict=True):
                found.append(np.stack([np.full(len(places), item), places - position, places,
                                       np.full(len(places), suffixes.length[k])]))
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    if found:
        item, diagonal, place, length = np.concatenate(found, axis=1)
        order = np.lexsort((place, diagonal, text[place], item))
        item, diagonal, place, length = (x[order] for x in (item, diagonal, place, length))
        new = np.ones(len(item), dtype=bool)
        new[1:] = ((np.diff(item) != 0) | (np.diff(diagonal) != 0) | (np.diff(place) != 1)
                   | (np.diff(text[place]) != 0))
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(item)) - 1
        for a, b in zip(begin, end, strict=True):
            start = int(place[a] - words.first[text[place[a]]])
            spans[text[place[a]]].append({
                "start": start, "end": start + int(place[b] - place[a] + length[b]),
                "item_id": suffixes.item_ids[item[a]], "item_start": int(place[a] - diagonal[a])})
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(spans, _MATCH.field("spans").type)],
        fields=list(_MATCH))


def _item_blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[list, list]]:
    """The items in blocks of at most ITEM_BLOCK_BYTES of text (or one item)."""
    rows = items.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), text_column)
    ids: list[str] = []
    texts: list[str | None] = []
    size = 0
    for item_id, text in rows.toLocalIterator():
        if ids and size + len(text or "") > ITEM_BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
    yield ids, texts


def _matcher(suffixes: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf(f"struct<n_words: bigint, spans: {SPANS}>")
    def matches(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [shard_matches(suffixes.value, x.column(0)) for x in blocks(rows, "text")]
        return pa.concat_arrays(parts or [pa.array([], _MATCH)])

    return matches


def match_columns(items: DataFrame, text: Column, *, item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW) -> tuple[Column, Column]:
    """(n_words, spans) of a text column: its words and the longest matches with `items`.

    A match covers `window` consecutive words of an item, or a whole item of
    fewer. Case of A-Z and everything but letters and digits are ignored. `spans`
    gives each match's words [start, end), the item and the word of the item
    where the match starts. Null and empty texts have no words and no match;
    items without words match nothing; repeated items are each reported; a null
    item id reads as the empty string.

    Items reach the tasks in blocks of bounded size, each a broadcast of its own,
    so a long list costs more passes over a document and not more memory at once.
    """
    context = items.sparkSession.sparkContext
    results = []
    for ids, texts in _item_blocks(items, item_id, item_text):
        results.append(_matcher(context.broadcast(ItemSuffixes.build(ids, texts, window)))(text))
    spans = results[0]["spans"] if len(results) == 1 else F.concat(*[r["spans"] for r in results])
    return results[0]["n_words"], spans


def covered_words(spans: Column) -> Column:
    """How many words lie in at least one span."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        F.array_sort(spans), F.struct(zero.alias("n"), zero.alias("reach")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(zero, s["end"] - F.greatest(done["reach"], s["start"]))).alias("n"),
            F.greatest(done["reach"], s["end"]).alias("reach")),
        lambda done: done["n"])


def matched_items(spans: Column) -> Column:
    """The distinct ids of the items matched, sorted as strings."""
    return F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["item_id"])))


def remove_contaminated(documents: DataFrame, items: DataFrame, *, text: str = "text",
                        window: int = WINDOW) -> DataFrame:
    """The documents that share no passage with any item; columns are unchanged."""
    _, spans = match_columns(items, F.col(text), window=window)
    return documents.filter(F.size(spans) == 0)
