"""How far the word use of a language's sources diverges, by terms and by pairs of sources.

Counting follows the in-mapper stripes pattern. A task folds whole documents into a table
with one stripe per term of a language: the number of documents that hold it and its count
in every source. A full table is spilled as rows and started anew. The stripes of a term,
at most one per spill, are then brought together and merged. Terms in too few documents go,
and the merged stripes directly give the divergences: each task turns its own terms' counts
into shares and emits the terms that a source uses more than its language, and one partial
sum per pair of sources.

Shares are whole numbers of billionths, 1 + floor(10^9 * (count + 5) / (total + 5 * terms)),
and all arithmetic is exact: the division is done in three steps of a thousand, which fit
64 bits for up to 9 * 10^15 counted words.

Every pair of sources of a language gives a row of the result. The totals of all sources,
which the stripes are joined with, are far smaller than that.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekit.session import new_work_dir

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
SPILL_ENTRIES = 1_000_000
# Runs of letters A-Z and of characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")

STRIPES = "lang string, term string, documents bigint, sources array<string>, counts array<bigint>"
PARTS = "lang string, source string, part string, item string, value bigint"
STRIPE_COLUMNS = ["lang", "term", "documents", "sources", "counts"]
BATCH_ROWS = 50_000
PAIR_ROWS = 200_000


def _stripes(documents: Counter, counts: dict[str, Counter], lang: str) -> Iterator[pa.RecordBatch]:
    """One row per term of a language: its documents, and its count in every source that has it."""
    places = {term: number for number, term in enumerate(documents)}
    sources = list(counts)
    terms = np.concatenate([np.fromiter(map(places.__getitem__, counts[s]), np.int64, len(counts[s])) for s in sources])
    source = np.repeat(np.arange(len(sources)), [len(counts[s]) for s in sources])
    numbers = np.concatenate([np.fromiter(counts[s].values(), np.int64, len(counts[s])) for s in sources])
    by_term = np.argsort(terms, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(places)))]).astype(np.int32)
    names = pa.DictionaryArray.from_arrays(source[by_term].astype(np.int32), pa.array(sources, pa.string()))
    whole = pa.RecordBatch.from_arrays([
        pa.array([lang], pa.string()).take(pa.array(np.zeros(len(places), np.int64))),
        pa.array(list(places), pa.binary()).cast(pa.string()),
        pa.array(np.fromiter(documents.values(), np.int64, len(places))),
        pa.ListArray.from_arrays(offsets, names.dictionary_decode()),
        pa.ListArray.from_arrays(offsets, pa.array(numbers[by_term]))], names=STRIPE_COLUMNS)
    for first in range(0, len(places), BATCH_ROWS):
        yield whole.slice(first, BATCH_ROWS)


def fold_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold (text, lang, source) rows into stripes; spill them at SPILL_ENTRIES source counts.

    Until they are spilled, the stripes of a language lie in hash tables from term to count,
    one for documents and one per source.
    """
    documents, counts, entries = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), 0
    for batch in batches:
        for text, lang, source in zip(*[column.to_pylist() for column in batch.columns]):
            terms = TERM.findall(text.encode().lower())
            if not terms:
                continue
            of_source = counts[lang][source]
            entries -= len(of_source)
            of_source.update(terms)
            entries += len(of_source)
            documents[lang].update(set(terms))
            if entries >= SPILL_ENTRIES:
                for full in documents:
                    yield from _stripes(documents[full], counts[full], full)
                documents.clear()
                counts.clear()
                entries = 0
    for lang in documents:
        yield from _stripes(documents[lang], counts[lang], lang)


def merge_stripes(stripes: DataFrame, least_documents: int) -> DataFrame:
    """One stripe per term that enough documents hold.

    The stripes of a term meet in one task, at most one per spill. Most terms are rare and
    go before their counts are looked at; the rest are added up source by source.
    """
    key = ["lang", "term"]
    return (stripes.repartition(*key).withColumn("all", F.sum("documents").over(Window.partitionBy(*key)))
            .filter(F.col("all") >= least_documents)
            .select(*key, F.explode(F.arrays_zip("sources", "counts")).alias("one"))
            .groupBy(*key, F.col("one.sources").alias("source")).agg(F.sum("one.counts").alias("count"))
            .groupBy(*key).agg(F.collect_list(F.struct("source", "count")).alias("one"))
            .select(*key, F.col("one.source").alias("sources"), F.col("one.count").alias("counts")))


def _parts(lang: str, sources: list[str], part: str, of: np.ndarray, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    same = pa.array(np.zeros(len(of), np.int64))
    return pa.RecordBatch.from_arrays([
        pa.array([lang], pa.string()).take(same), pa.array(sources, pa.string()).take(pa.array(of)),
        pa.array([part]).take(same), items, pa.array(values)], names=["lang", "source", "part", "item", "value"])


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)), exactly."""
    whole = totals + SMOOTHING * terms
    quotient, rest = np.divmod(counts + SMOOTHING, whole)
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, whole)
        quotient = quotient * 1000 + step
    return quotient + 1


def emit_divergences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms that sources use more than their language, and partial sums over pairs of sources.

    Rows are merged stripes with the totals of their language; a row without a term only
    makes sure that the pairs of a language without terms appear.
    """
    for batch in batches:
        rows = zip(*[batch.column(name).to_pylist() for name in ("lang", "term", "sources", "counts")], count())
        for lang, stripes in groupby(sorted(rows, key=itemgetter(0)), itemgetter(0)):
            stripes = list(stripes)
            sources, totals, terms = [batch.column(name)[stripes[0][4]].as_py()
                                      for name in ("all_sources", "totals", "terms")]
            stripes = [stripe for stripe in stripes if stripe[1] is not None]
            place = {source: number for number, source in enumerate(sources)}
            counts = np.zeros((len(stripes), len(sources)), np.int64)
            for number, stripe in enumerate(stripes):
                counts[number, [place[source] for source in stripe[2]]] = stripe[3]
            totals = np.array(totals, np.int64)
            own = shares(counts, totals, terms) if stripes else counts
            if stripes:
                whole = shares(counts.sum(1), totals.sum(), terms)
                term, source = np.nonzero((counts > 0) & (own > whole[:, None]))
                names = pa.array([stripe[1] for stripe in stripes], pa.string())
                yield _parts(lang, sources, "term", source, names.take(pa.array(term)), own[term, source] - whole[term])
            together = max(1, PAIR_ROWS // len(sources))
            for first in range(0, len(sources), together):
                these = np.arange(first, min(first + together, len(sources)))
                apart = np.stack([np.abs(own - own[:, [a]]).sum(0) for a in these])
                one, other = np.nonzero(these[:, None] != np.arange(len(sources)))
                yield _parts(lang, sources, "pair", these[one], pa.array(sources, pa.string()).take(pa.array(other)),
                             apart[one, other])


def audit_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): the divergences of every source of every language.

    Part `pair` compares a source with each other source of its language: the sum of the
    differences between their shares of each term. Part `term` lists the `top_terms` terms
    whose share in the source exceeds that in the language most. Ranks start at 1 with the
    greatest value; equal values are ordered by item.

    Terms are runs of letters, with A-Z in lower case, and count if at least `least_documents`
    documents of the language hold them; repeated documents count again. Null texts, languages
    and sources read as empty. A source without terms is compared as any other, with the
    shares that smoothing gives it. An empty table gives an empty result; other columns are
    ignored.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "divergence")
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    merge_stripes(texts.mapInArrow(fold_documents, STRIPES), least_documents).write.parquet(f"{folder}/stripes")
    stripes = spark.read.parquet(f"{folder}/stripes")

    counted = (stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("one"))
               .groupBy("lang", F.col("one.sources").alias("source")).agg(F.sum("one.counts").alias("total")))
    groups = (texts.select("lang", "source", F.lit(0).cast("bigint").alias("total")).unionByName(counted)
              .groupBy("lang", "source").agg(F.sum("total").alias("total")))
    totals = (groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("groups"))
              .join(stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
              .select("lang", F.col("groups.source").alias("all_sources"), F.col("groups.total").alias("totals"),
                      F.coalesce("terms", F.lit(0)).alias("terms")))
    totals.write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")

    none = totals.select("lang", F.lit(None).cast("string").alias("term"), F.array().cast("array<string>").alias("sources"),
                         F.array().cast("array<bigint>").alias("counts"))
    (stripes.unionByName(none).join(totals, "lang").mapInArrow(emit_divergences, PARTS)
     .write.partitionBy("part").parquet(f"{folder}/parts"))
    parts = spark.read.schema(PARTS).parquet(f"{folder}/parts").select("lang", "source", "part", "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (parts.filter("part = 'term'").withColumn("rank", F.row_number().over(order))
             .filter(F.col("rank") <= top_terms))
    pairs = (parts.filter("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
             .withColumn("rank", F.row_number().over(order)))
    return pairs.unionByName(terms)
