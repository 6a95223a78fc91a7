"""Score texts with a compression-style language model: bits per byte by context mixing.

A word is coded bit by bit. One predictor per context length, from none to five
preceding bytes, knows how often the next bit was 1 there. Their predictions are mixed
in the logistic domain, with weights chosen by a gate: the longest context that is known,
and the bit's place in its byte. The weights learn online, and an adaptive map then
corrects the mixed probability by how often such predictions came true.

The counts never leave the tasks. Byte grams, each a byte with the five before it, are
dealt to tasks by the two bytes before the last. So a task has all grams of its contexts
of two and more bytes, and counts them itself; contexts of one byte or none are few and
shared by all. Every task fits the weights on all of its grams, and only these weights and
the map are brought together. Words then meet the scores of their grams in a join.

Whole words are also predicted by their own counts in the corpus, by how often the text
itself has had them so far, and by what followed the word before them earlier in the
text. So a text's score depends on the order of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit.llm.textarrays import (
    SPACE_SEPARATED, HashIndex, Words, mix, running_hash, span_hashes, word_blocks,
)

ORDERS = 6                 # contexts of 0 to 5 bytes
SHARED_ORDERS = 2          # contexts of 0 and 1 byte are counted once for all tasks
CHUNK_GRAMS = 100_000      # grams that a task works on at once, about
SHARED_WORDS = 2**17       # most frequent words, looked up without a join
HELD_WORDS = 500_000       # distinct words that a task gathers before it passes them on

#: Part of a word's probability that comes from its count in the corpus.
BY_COUNT = 0.6
#: The same for its count so far in the text, which rises to BY_TEXT: half of it after SLOW words.
BY_TEXT = 0.2
SLOW = 20
#: The same for what followed the last word before, which counts more the more often it stood there.
BY_PAIR = 0.3

WORD_END, TEXT_END = 0x20, 0x0A
#: Added to both counts of a context, and the step of the online learning.
PRIOR = 0.05
RATE = 0.05
SHORT_GRAMS = 1 << 16      # below this, a gram is a byte with at most one before it in the word
COMMON_GRAMS = 2**18       # a gram is common if it makes up one of so many grams of the corpus, or more
STEPS = 33                 # of the mixed log-odds, from -8 to 8, that the map corrects
_LIMIT = 12.0


def _stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -_LIMIT, _LIMIT)))


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte of each word: the five bytes before it in the word, then itself, as one number."""
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    grams = data.astype(np.uint64)
    for back in range(1, ORDERS):
        before = np.zeros(len(data), dtype=np.uint64)
        before[back:] = data[:len(data) - back]
        grams |= np.where(place >= back, before, np.uint64(0)) << np.uint64(8 * back)
    return grams


def next_bits(grams: np.ndarray, times: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """(zeros, ones), grams x 8: how often each bit of a gram's last byte was 0 and 1 in its context.

    The context is the `order` bytes before, and the bits of the byte before this one. All
    grams with the same context have to be given.
    """
    keys = grams & np.uint64((1 << 8 * (order + 1)) - 1)
    by_key = np.argsort(keys)
    keys, times = keys[by_key], times[by_key].astype(float)
    zeros, ones = np.empty((2, len(grams), 8))
    for bit in range(8):
        node = keys >> np.uint64(8 - bit)
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1])) if len(node) else np.empty(0, int)
        sizes = np.diff(np.append(first, len(node)))
        value = (keys >> np.uint64(7 - bit) & np.uint64(1)).astype(float)
        if len(node):
            one = np.repeat(np.add.reduceat(times * value, first), sizes)
            ones[by_key, bit] = one
            zeros[by_key, bit] = np.repeat(np.add.reduceat(times, first), sizes) - one
    return zeros, ones


class SharedCounts:
    """Counts of the contexts of no byte and one byte: at most 65,536 pairs of bytes."""

    def __init__(self, pairs: np.ndarray, times: np.ndarray):
        self.counts = np.zeros((SHARED_ORDERS, 2, 1 << 16, 8), np.float32)
        for order in range(SHARED_ORDERS):
            self.counts[order][:, pairs.astype(int)] = next_bits(pairs, times, order)

    def all_orders(self, grams: np.ndarray, times: np.ndarray) -> np.ndarray:
        """2 x orders x grams x 8: zeros and ones of every predictor, for all grams of some contexts."""
        pairs = (grams & np.uint64(0xFFFF)).astype(int)
        return np.stack([self.counts[order][:, pairs] if order < SHARED_ORDERS else next_bits(grams, times, order)
                         for order in range(ORDERS)], axis=1)


def _gate(totals: np.ndarray, bit: int) -> np.ndarray:
    known = totals > 1
    return bit * ORDERS + np.where(known.any(axis=1), ORDERS - 1 - known[:, ::-1].argmax(axis=1), 0)


class Mixer:
    """Weights of the predictors by gate, and the map that corrects what they give."""

    def __init__(self, weights: np.ndarray | None = None, refined: np.ndarray | None = None):
        gates, steps = 8 * ORDERS, np.linspace(-8, 8, STEPS)
        self.weights = np.full((gates, ORDERS), 1 / ORDERS) if weights is None else weights
        self.refined = np.tile(steps, (gates, 1)) if refined is None else refined
        # How much each gate has learned from, and how often its steps came true.
        self.learned = np.zeros(gates)
        self.right = np.tile(_squash(steps), (gates, 1))
        self.seen = np.ones((gates, STEPS))

    @staticmethod
    def _inputs(counts: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        zeros, ones = counts[0, :, :, bit].T, counts[1, :, :, bit].T
        return np.log((ones + PRIOR) / (zeros + PRIOR)), zeros + ones

    def learn(self, grams: np.ndarray, times: np.ndarray, counts: np.ndarray) -> None:
        """Learn online from grams in random order; each counts as often as the corpus has it."""
        shuffled = np.random.default_rng(11).permutation(len(grams))
        for part in np.array_split(shuffled, max(1, len(grams) // 500)):
            for bit in range(8):
                value = (grams[part] >> np.uint64(7 - bit) & np.uint64(1)).astype(float)
                # The predictors forget the byte that they are asked about.
                own = np.stack([1 - value, value])[:, None, :]
                without = np.maximum(counts[:, :, part, bit] - own, 0)[..., None]
                inputs, totals = self._inputs(without, 0)
                gate = _gate(totals, bit)
                mixed = np.einsum("ij,ij->i", inputs, self.weights[gate])
                error = (value - _squash(mixed)) * times[part]
                weight = np.bincount(gate, times[part], len(self.weights))
                pull = np.stack([np.bincount(gate, error * column, len(weight)) for column in inputs.T], axis=1)
                self.weights += RATE * pull / np.maximum(weight, 1)[:, None]
                self.learned += weight
                step = gate * STEPS + np.clip(np.rint((mixed + 8) * 2), 0, STEPS - 1).astype(int)
                self.right += np.bincount(step, value * times[part], self.right.size).reshape(self.right.shape)
                self.seen += np.bincount(step, times[part], self.seen.size).reshape(self.seen.shape)

    def log2(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log2 probability of each gram's last byte after its context."""
        result = np.zeros(len(grams))
        for bit in range(8):
            value = grams >> np.uint64(7 - bit) & np.uint64(1)
            inputs, totals = self._inputs(counts, bit)
            gate = _gate(totals, bit)
            mixed = np.clip(np.einsum("ij,ij->i", inputs, self.weights[gate]), -8, 8)
            low = np.minimum(((mixed + 8) * 2).astype(int), STEPS - 2)
            part = (mixed + 8) * 2 - low
            corrected = self.refined[gate, low] * (1 - part) + self.refined[gate, low + 1] * part
            one = (_squash(mixed) + _squash(corrected)) / 2
            result += np.log2(np.where(value == 1, one, 1 - one))
        return result


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(grams, times) in chunks that hold all grams of their contexts; they come sorted by context."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        held.append((batch.column("gram").to_numpy().view(np.uint64), batch.column("n").to_numpy()))
        if sum(len(grams) for grams, _ in held) >= CHUNK_GRAMS:
            grams, times = (np.concatenate(part) for part in zip(*held))
            contexts = grams >> np.uint64(8) & np.uint64(0xFFFF)
            whole = int(np.flatnonzero(contexts != contexts[-1])[-1]) + 1 if contexts[0] != contexts[-1] else 0
            held = [(grams[whole:], times[whole:])]
            if whole:
                yield grams[:whole], times[:whole]
    if held and len(held[0][0]):
        yield tuple(np.concatenate(part) for part in zip(*held))


def score_grams(grams: DataFrame) -> DataFrame:
    """(gram, n, log2): the mixed probability of every gram's last byte. Grams with n = 0 aren't learned from."""
    context = F.shiftright("gram", 8).bitwiseAND(0xFFFF)
    dealt = grams.repartition(context).sortWithinPartitions(context).checkpoint()
    pairs = dealt.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    shared = grams.sparkSession.sparkContext.broadcast(
        SharedCounts(pairs["pair"].to_numpy().view(np.uint64), pairs["n"].to_numpy()))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer()
        for own, times in _whole_contexts(batches):
            known = times > 0
            if known.any():
                own, times = own[known], times[known]
                mixer.learn(own, times, shared.value.all_orders(own, times))
        learned = np.repeat(mixer.learned, ORDERS)
        total = np.concatenate([mixer.weights.ravel() * learned, mixer.right.ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total))), pa.array(total), pa.array(np.concatenate([learned, mixer.seen.ravel()]))],
            ["place", "total", "weight"])

    # The tasks' weights are averaged by what they have learned from; their maps are added up.
    table = (dealt.mapInArrow(learn, "place bigint, total double, weight double").groupBy("place")
             .agg(F.sum("total").alias("total"), F.sum("weight").alias("weight")).orderBy("place").toArrow())
    mean = table["total"].to_numpy() / np.maximum(table["weight"].to_numpy(), 1e-9)
    if len(mean):
        weights = np.where(table["weight"].to_numpy() > 0, mean, 1 / ORDERS)[:8 * ORDERS * ORDERS].reshape(-1, ORDERS)
        refined = _stretch(np.clip(mean[weights.size:], 1e-5, 1 - 1e-5)).reshape(-1, STEPS)
        mixer = grams.sparkSession.sparkContext.broadcast(Mixer(weights, refined))
    else:
        mixer = grams.sparkSession.sparkContext.broadcast(Mixer())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, times in _whole_contexts(batches):
            log2 = mixer.value.log2(own, shared.value.all_orders(own, times))
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(times),
                                              pa.array(log2.astype(np.float32))], ["gram", "n", "log2"])

    return dealt.mapInArrow(score, "gram bigint, n bigint, log2 float")


def _log10(model_log2: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Log10 probability of words by the mixed bits and by their frequency in the corpus."""
    model = model_log2 * np.log10(2) + np.log10(1 - BY_COUNT)
    known = frequency > 0
    return np.where(known, np.log10(10.0**model + BY_COUNT * frequency + ~known), model)


def _times_before(keys: np.ndarray) -> np.ndarray:
    """How often each key has occurred before its place."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else order
    before = np.empty(len(keys), dtype=np.int64)
    before[order] = np.arange(len(keys)) - np.repeat(new, np.diff(np.append(new, len(keys))))
    return before


def _from_text(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(share, part): how far the text's own counts are used at each word, and what they give it."""
    owner, hashes = words.text, words.hashes()
    place = np.arange(len(owner)) - words.first[owner]
    own = owner.astype(np.uint64) << np.uint64(51)
    before = _times_before(own | hashes >> np.uint64(13))
    share, part = BY_TEXT * place / (place + SLOW), BY_TEXT * before / (place + SLOW)

    # The word before, and the pair of both: the same pair earlier in the text predicts this word.
    last = np.append(np.uint64(0), hashes[:-1])
    followed = np.append(0, before[:-1]) * (place > 0)
    again = _times_before(own | mix(last * np.uint64(3) ^ hashes) >> np.uint64(13)) * (place > 0)
    pair_share, pair_part = BY_PAIR * followed / (followed + 1), BY_PAIR * np.minimum(again, followed) / (followed + 1)
    return pair_share + (1 - pair_share) * share, pair_part + (1 - pair_share) * part


def _joined(words: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, each followed by `end`, and their offsets."""
    data, offsets = _word_bytes(words)
    starts = offsets + np.arange(len(offsets))
    joined = np.full(len(data) + len(words), end, dtype=np.uint8)
    joined[np.arange(len(data)) + np.repeat(np.arange(len(words)), np.diff(offsets))] = data
    return joined, starts


def _word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a binary column without nulls."""
    _, offsets, data = words.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def count_words(documents: DataFrame, text: Column, training: Column) -> DataFrame:
    """(word, n): every distinct word, and how often training texts have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def merged() -> tuple[np.ndarray, np.ndarray, pa.Array]:
            hashes = np.concatenate([h for h, _, _ in held])
            own, first, back = np.unique(hashes, return_index=True, return_inverse=True)
            n = np.bincount(back, np.concatenate([n for _, n, _ in held]), len(own)).astype(np.int64)
            return own, n, pa.concat_arrays([w for _, _, w in held]).take(pa.array(first))

        for rows, words in word_blocks(batches, "text", SPACE_SEPARATED):
            own, first, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
            learned = np.repeat(rows.column("training").to_numpy(zero_copy_only=False), words.counts)
            starts, ends = words.starts[first], words.ends[first]
            offsets = np.append(0, np.cumsum(ends - starts))
            at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
            spelled = pa.Array.from_buffers(pa.binary(), len(own), [
                None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words.data[at])])
            held.append((own, np.bincount(back, learned, len(own)).astype(np.int64), spelled))
            if sum(len(h) for h, _, _ in held) > HELD_WORDS:
                held = [merged()]
                if len(held[0][0]) > HELD_WORDS // 2:
                    yield pa.RecordBatch.from_arrays([held[0][2], pa.array(held[0][1])], ["word", "n"])
                    held = []
        if held:
            _, n, spelled = merged()
            yield pa.RecordBatch.from_arrays([spelled, pa.array(n)], ["word", "n"])

    return (documents.select(text.alias("text"), training.alias("training"))
            .mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")))


def count_grams(words: DataFrame, texts: int) -> DataFrame:
    """(gram, n): the byte grams of all words and of text ends, and how often training texts have them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, n = np.empty(0, np.uint64), np.empty(0)
        for batch in batches:
            data, offsets = _joined(batch.column("word"), WORD_END)
            times = np.repeat(batch.column("n").to_numpy(), np.diff(offsets))
            grams, back = np.unique(np.concatenate([grams, byte_grams(data, offsets)]), return_inverse=True)
            n = np.bincount(back, np.concatenate([n, times]), len(grams))
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))],
                                         ["gram", "n"])

    ends = words.sparkSession.createDataFrame([(TEXT_END, texts)], "gram bigint, n bigint")
    return (words.mapInArrow(count, "gram bigint, n bigint").unionByName(ends)
            .groupBy("gram").agg(F.sum("n").alias("n")))


def _named_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, grams, offsets) of words: word i has grams[offsets[i]:offsets[i + 1]]."""
    data, offsets = _joined(words, WORD_END)
    hashes = span_hashes(running_hash(data), offsets[:-1], offsets[1:] - 1)
    return hashes.view(np.int64), byte_grams(data, offsets), offsets


class SharedScores:
    """Scores of some grams, to look up without a join."""

    def __init__(self, grams: np.ndarray, log2: np.ndarray):
        self.index = HashIndex(mix(grams))
        self.log2 = np.append(log2, 0.0)   # -1, not found: nothing

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(known, log2) of each gram; 0 if it isn't known."""
        at = self.index.find(mix(grams))
        return at >= 0, self.log2[at]


def common_grams(grams: DataFrame) -> DataFrame:
    """The grams of a word's first two bytes, and those that make up a fair part of the corpus.

    There are at most SHORT_GRAMS of the first and COMMON_GRAMS of the others, however large the corpus is.
    """
    total = grams.agg(F.sum("n")).first()[0] or 0
    return grams.filter((F.col("gram").between(0, SHORT_GRAMS - 1))
                        | (F.col("n") > 0) & (F.col("n") >= total / COMMON_GRAMS))


def spell_words(words: DataFrame, grams: DataFrame) -> DataFrame:
    """(word, n, log2): each word's hash, its count, and the log2 probability of its bytes and its end.

    The scores of common grams are shared. The others meet theirs in a join.
    """
    common = common_grams(grams).toArrow()
    shared = words.sparkSession.sparkContext.broadcast(
        SharedScores(common["gram"].to_numpy().view(np.uint64), common["log2"].to_numpy().astype(float)))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, own, offsets = _named_words(batch.column("word"))
            begun = np.add.reduceat(shared.value.find(own)[1], offsets[:-1]) if len(hashes) else np.empty(0)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column("n"), pa.array(begun)], ["word", "n", "begun"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, own, offsets = _named_words(batch.column("word"))
            rest = ~shared.value.find(own)[0]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(hashes, np.diff(offsets))[rest]),
                                              pa.array(own[rest].view(np.int64))], ["word", "gram"])

    rest = (words.mapInArrow(others, "word bigint, gram bigint").join(grams, "gram")
            .groupBy("word").agg(F.sum("log2").alias("log2")))
    return (words.mapInArrow(begin, "word bigint, n bigint, begun double").join(rest, "word", "left")
            .select("word", "n", (F.col("begun") + F.coalesce("log2", F.lit(0.0))).alias("log2")))


def score_texts(documents: DataFrame, *, training: Column, id_column: str = "doc_id",
                text: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) of every row.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end of
    text. `training` says which rows to learn from. base_score adds up the log10 of
    smoothed token frequencies, score is the model's log10 probability of the text.
    A null text is empty: just its end. Without training rows every token is unknown.
    Repeated rows count and are scored each time.
    """
    spark = documents.sparkSession
    training = F.coalesce(training, F.lit(False))
    words = count_words(documents, F.col(text), training).checkpoint()
    texts = documents.filter(training).count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total, distinct = total + texts, distinct + (texts > 0)
    grams = score_grams(count_grams(words, texts)).checkpoint()
    floor = np.log10(total + 0.5 * (distinct + 1))

    def known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array(np.log10(n + 0.5) - floor),
                 pa.array(_log10(batch.column("log2").to_numpy(), n / max(total, 1)))], ["word", "n", "base", "score"])

    scored = (spell_words(words, grams)
              .mapInArrow(known_words, "word bigint, n bigint, base double, score double").checkpoint())
    frequent = scored.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toArrow()
    common = HashIndex(frequent["word"].to_numpy().view(np.uint64)), np.stack(
        [(frequent["n"].to_numpy() > 0).astype(float), frequent["base"].to_numpy(),
         frequent["score"].to_numpy()])
    shared_words = spark.sparkContext.broadcast(common)
    end = _log10(np.array([grams.filter(F.col("gram") == TEXT_END).first().log2]), np.array([texts / max(total, 1)]))
    end_values = [float(texts > 0), float(np.log10(texts + 0.5) - floor), float(end[0])]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, values = shared_words.value
        for rows, found in word_blocks(batches, "text", SPACE_SEPARATED):
            hashes, owner, size = found.hashes(), found.text, rows.num_rows
            at = index.find(hashes)
            known = at >= 0
            share, part = _from_text(found)
            terms = values[:, at[known]]
            again = part[known]
            terms[2] = np.where(again > 0, np.log10((1 - share[known]) * 10.0**terms[2] + again + (again == 0)),
                                np.log10(1 - share[known]) + terms[2])
            sums = [np.bincount(owner[known], t, size) + e for t, e in zip(terms, end_values, strict=True)]
            sums[2] += np.log10(1 - BY_TEXT * found.counts / (found.counts + SLOW))
            rest = np.append(0, np.cumsum(np.bincount(owner[~known], minlength=size))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(found.counts + 1), pa.array(np.diff(found.offsets)),
                 *[pa.array(s) for s in sums],
                 pa.ListArray.from_arrays(rest, pa.StructArray.from_arrays(
                     [pa.array(hashes[~known].view(np.int64)), pa.array(share[~known].astype(np.float32)),
                      pa.array(part[~known].astype(np.float32))], ["word", "share", "part"]))],
                ["id", "n_tokens", "bytes", "known", "base", "score", "rest"])

    kind = documents.schema[id_column].dataType.simpleString()
    sums = (documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .mapInArrow(add_up, f"id {kind}, n_tokens bigint, bytes bigint, known double, base double, "
                                "score double, "
                                "rest array<struct<word: bigint, share: float, part: float>>")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    # Words that are not among the most frequent are few per text; they meet their scores in a join.
    adapted = F.when(F.col("part") > 0, F.log10(F.col("part") + (1 - F.col("share")) * F.pow(F.lit(10.0), "score"))
                     ).otherwise(F.col("score") + F.log10(1 - F.col("share")))
    rest = (sums.select("row", F.inline("rest")).join(scored, "word").groupBy("row")
            .agg(F.count_if(F.col("n") > 0).alias("more_known"), F.sum("base").alias("more_base"),
                 F.sum(adapted).alias("more_score")))
    whole = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("known", "base", "score")}
    return (sums.drop("rest").join(rest, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", whole["known"].cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), whole["base"].alias("base_score"),
        whole["score"].alias("score"),
        (-whole["score"] / F.lit(np.log10(2).item()) / (F.col("bytes") + 1)).alias("bits_per_byte")))
