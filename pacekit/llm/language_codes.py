"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1. For each bit, one binary classifier
over hashed byte n-grams learns on which side a text lies. Decoding adds up, for
each language, how badly the classifiers' margins fit its codeword, with bits that
were learned well counting more, and takes the language with the least loss.
Codewords differ in many bits, so a few wrong classifiers don't change the result.
When the runner-up is nearly as close, the text is flagged as ambiguous.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit.llm.textarrays import _LOWER, blocks, text_bytes

SLOTS = 2**16
#: Texts per language to learn from, about.
SAMPLE = 2000
#: N-grams that count in full; of longer texts the mean counts as so many.
EVIDENCE = 60
#: Bytes whose n-grams are looked up at once.
SLICE = 250_000
UNDETERMINED = "und"

PREDICTION = "struct<language: string, score: double, ambiguous: boolean>"


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language, with columns that each split the languages.

    Up to five languages use every possible split. For more, the best of several
    seeded random codes is taken: the one whose nearest rows differ most.
    """
    if languages < 2:
        return np.ones((languages, 1), dtype=np.int8)
    if languages <= 5:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where((splits >> np.arange(languages)[:, None]) & 1, 1, -1).astype(np.int8)
    rng, best, distance = np.random.default_rng(7), None, -1
    for _ in range(50):
        code = rng.choice(np.array([-1, 1], np.int8), (languages, math.ceil(10 * math.log2(languages))))
        agree = code.astype(int) @ code.T
        np.fill_diagonal(agree, -code.shape[1])
        nearest = (code.shape[1] - agree.max()) // 2
        if nearest > distance and (np.abs(code.sum(axis=0)) < languages).all():
            best, distance = code, nearest
    return best


def _lowered(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte before each byte and on: every text starts after a space."""
    code = np.zeros(len(data) + 4, dtype=np.uint8)
    code[1:len(data) + 1] = _LOWER[data]
    code[offsets[:-1][np.diff(offsets) > 0]] = 0x20
    return code


def _slots(code: np.ndarray) -> np.ndarray:
    code = code.astype(np.uint32)
    pair = code[:-1] | code[1:] << np.uint32(8)
    four = pair[:-2] | pair[2:] << np.uint32(16)
    slots = np.empty((len(code) - 4, 2), dtype=np.uint32)
    slots[:, 0] = pair[:len(slots)] * np.uint32(0x9E3779B1) >> np.uint32(16)
    slots[:, 1] = four[:len(slots)] * np.uint32(0x85EBCA77) >> np.uint32(16)
    return slots.ravel()


def gram_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slots, offsets) of the hashed 2-grams and 4-grams that start at each byte."""
    return _slots(_lowered(data, offsets)), offsets * 2


@dataclass
class LanguageCode:
    languages: list[str]
    code: np.ndarray      # languages x bits
    weights: np.ndarray   # bits x slots: evidence of an n-gram for +1
    trust: np.ndarray     # weight of each bit

    @classmethod
    def learn(cls, languages: list[str], counts: np.ndarray) -> LanguageCode:
        """From the n-gram counts of each language (languages x SLOTS)."""
        code = codewords(len(languages))
        share = (counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * SLOTS)
        weights = np.zeros((code.shape[1], SLOTS), dtype=np.float32)
        trust = np.ones(code.shape[1])
        for bit, side in enumerate(code.T):
            if (side == side[:1]).all():
                continue
            weights[bit] = np.log(share[side > 0].mean(axis=0) / share[side < 0].mean(axis=0))
            # How far apart the bit's two sides lie, per n-gram, in its weaker language.
            trust[bit] = max((side * (share @ weights[bit])).min(), 0.01)
        return cls(languages, code, weights, trust / trust.sum())

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Summed evidence of each text's n-grams for each bit.

        It is added up bit by bit over SLICE bytes at a time, so memory grows with
        neither the length of a text nor the number of languages.
        """
        code, total = _lowered(data, offsets), np.zeros((len(offsets) - 1, len(self.weights)))
        for start in range(0, len(data), SLICE):
            slots = _slots(code[start:start + SLICE + 4])
            bounds = np.clip(offsets - start, 0, SLICE) * 2
            texts = np.flatnonzero(np.diff(bounds))
            for bit, weights in enumerate(self.weights):
                total[texts, bit] += np.add.reduceat(weights[slots], bounds[texts], dtype=np.float64)
        return total

    def predict(self, texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        n = np.diff(offsets) * 2
        margins = self.margins(data, offsets) / np.maximum(1, n / EVIDENCE)[:, None]
        loss = np.logaddexp(0, -self.code[None] * margins[:, None]) @ self.trust
        fit = np.exp((loss.min(axis=1, keepdims=True) - loss) * self.code.shape[1])
        fit /= fit.sum(axis=1, keepdims=True)
        best, score = loss.argmin(axis=1), fit.max(axis=1)
        second = np.sort(fit, axis=1)[:, -2] if len(self.languages) > 1 else np.zeros(len(texts))
        letters = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], dtype=bool)
        names = [self.languages[b] if known else UNDETERMINED
                 for b, known in zip(best, letters, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)),
             pa.array(letters & (second > 0.8 * score))], ["language", "score", "ambiguous"])


def learn_languages(labelled: DataFrame, *, text: str = "text", language: str = "lang",
                    sample: int = SAMPLE) -> LanguageCode:
    """Learn from about `sample` texts per language, chosen by the hash of the text.

    Rows without a text or a language are left out; without any row, every text is
    undetermined later. Repeated rows count each time.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    known = rows.groupBy("language").count()
    chosen = (rows.join(F.broadcast(known), "language")
              .filter(F.pmod(F.xxhash64("text"), F.lit(2**30)) * F.col("count") < sample * 2.0**30)
              .select("language", "text").repartition(8))

    def count_grams(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                names = block.column("language").dictionary_encode()
                slots, bounds = gram_slots(*text_bytes(block.column("text")))
                owner = np.repeat(names.indices.to_numpy(), np.diff(bounds)).astype(np.int64)
                cells, n = np.unique(owner * SLOTS + slots, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(cells // SLOTS)), pa.array(cells % SLOTS),
                     pa.array(n)], ["language", "slot", "n"])

    table = (chosen.mapInArrow(count_grams, "language string, slot bigint, n bigint")
             .groupBy("language", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(table["language"].unique())
    counts = np.zeros((len(languages), SLOTS))
    counts[np.searchsorted(languages, table["language"].to_numpy(str)) if languages else [],
           table["slot"].to_numpy(np.int64)] = table["n"]
    return LanguageCode.learn(languages, counts)


def predict_language(model: LanguageCode, documents: DataFrame, text: Column) -> Column:
    """A struct (language, score, ambiguous) for each text.

    A null text, or one without a letter, is `und` with score 0; so is every text
    if the model knows no language. Nothing but the text is read.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"),
                        F.lit(False).alias("ambiguous"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [shared.value.predict(b.column(0)) for b in blocks(rows, "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("language", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]))

    return predict(text)
