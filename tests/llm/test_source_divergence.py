"""Divergence of sources against counting everything by hand. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np

from pacekit.llm import source_divergence as divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, rank int"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def by_hand(documents, least, top):
    groups, found = {}, Counter()
    for _, text, lang, source, *_ in documents:
        terms = TERM.findall(lowered(text or ""))
        groups.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        found.update({(lang or "", term) for term in terms})
    rows = []
    for lang, sources in groups.items():
        kept = [term for (where, term), n in found.items() if where == lang and n >= least]

        def share(counts, term):
            total = sum(counts[t] for t in kept)
            return 1 + 10 ** 9 * (counts[term] + 5) // (total + 5 * len(kept))

        whole = sum(sources.values(), Counter())
        for source, counts in sources.items():
            pairs = [(other, sum(abs(share(counts, t) - share(theirs, t)) for t in kept))
                     for other, theirs in sources.items() if other != source]
            terms = [(t, share(counts, t) - share(whole, t)) for t in kept
                     if counts[t] and share(counts, t) > share(whole, t)]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                rows += [(lang, source, part, item, value, n) for n, (item, value) in enumerate(items[:limit], 1)]
    return sorted(rows)


def made_up_documents(size):
    rnd = random.Random(3)
    words = ["a", "Wort", "wort", "été", "ÉTÉ", "x1y", "don't", "\U0001F6B4", "[b]", "_c", "語", *"defghijk"]
    rows = [(n, " ".join(rnd.choices(words, [rnd.random() ** 3 for _ in words], k=rnd.randrange(40))),
             rnd.choice(["en", "de", None, ""]), rnd.choice(["s1", "s1", "s2", "é", None]), "t", 1) for n in range(size)]
    return rows + [(None, None, "en", "only nulls", "t", 1), (7, "word " * 50_000, "xx", "long", "t", 1),
                   (8, "", "xx", "none", "t", 1), rows[0], rows[0]]


def test_equals_counting_by_hand(spark):
    documents = made_up_documents(200)
    got = divergence.audit_sources(spark.createDataFrame(documents, SCHEMA).repartition(5), least_documents=10, top_terms=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == by_hand(documents, 10, 4)


def test_spilling_changes_nothing(spark, monkeypatch):
    import pyarrow as pa
    documents = made_up_documents(60)
    batch = pa.RecordBatch.from_arrays(
        [pa.array([d[n] or "" for d in documents]) for n in (1, 2, 3)], names=["text", "lang", "source"])

    def merged():
        total = {}
        for out in divergence.fold_documents([batch]):
            for lang, term, documents, sources, counts in zip(*[c.to_pylist() for c in out.columns]):
                stripe = total.setdefault((lang, term), [0, Counter()])
                stripe[0] += documents
                stripe[1].update(dict(zip(sources, counts)))
        return total

    whole = merged()
    monkeypatch.setattr(divergence, "SPILL_ENTRIES", 7)
    assert merged() == whole


def test_shares_are_exact_beyond_floating_point():
    counts, total, terms = [0, 1, 10 ** 14 + 7, 9 * 10 ** 14], 10 ** 15 + 12345, 99_991
    got = divergence.shares(np.array(counts), np.array(total), terms)
    assert got.tolist() == [1 + 10 ** 9 * (c + 5) // (total + 5 * terms) for c in counts]


def test_an_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
