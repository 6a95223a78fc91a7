"""Corpus operators against brute force, on small rows that include odd ones.

All texts are made up for the tests.
"""

import collections
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from pacekit.llm import (
    benchmark_matches, context_mixing, language_codes, line_frequency, main_text, merge_automaton,
    packing, perspectives, shingle_join, textarrays, url_filter,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, shard int, n_words string"


def made_up_texts():
    rnd = random.Random(5)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "ra", "vi", "", "X")]
    base = [" ".join(rnd.choices(vocabulary, k=n)) for n in (3, 5, 12, 60, 60, 90, 120, 400)]
    texts = [None, "", "  \n\t ", "one", "42 !!", "é ñ", *base, *base[:4]]
    for text in base:
        for changes in (1, 2, 4, 9):
            words = text.split()
            for _ in range(changes):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ("xx", "yy", None)[i % 3], None if i % 7 == 0 else "host", 1, "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, texts[9], None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().lower().split()


def test_near_duplicates(documents, empty, texts):
    sets = []
    for text in texts:
        words = words_of(text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    found = shingle_join.near_duplicates(documents).filter("doc_id is not null").collect()
    assert len(found) == len(texts) + 1
    assert {(r[0], r[1], r[2]) for r in found} == {(i, len(s), component[i]) for i, s in enumerate(sets)}
    assert shingle_join.near_duplicates(empty).count() == 0
    kept = {r.doc_id for r in shingle_join.one_of_each(documents).filter("doc_id is not null").collect()}
    assert kept == set(component)


def test_near_duplicates_among_many_short_texts(spark):
    rows = [(i, f"short text number {i % 4999} of many") for i in range(5000)]
    table = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(table).collect()}
    assert found == {i: (2, i % 4999) for i in range(5000)}


def test_prefixes_of_linked_sets_meet():
    """Any two sets at the threshold share an index entry, however their tokens are classed."""
    import numpy as np
    rnd = np.random.default_rng(3)
    for size in (2, 5, 9, 17, 40, 130, 600):
        for _ in range(20):
            tokens = rnd.choice(10**9, size + size // 4, replace=False).astype(np.uint64)
            often = set(rnd.choice(tokens, rnd.integers(0, len(tokens) + 1), replace=False).tolist())
            most = size // 5
            a, b = tokens[:size], tokens[most * 5 // 9:size]   # b misses some of a
            if 100 * len(b) < 80 * len(a):
                continue
            entries = []
            for part in (a, b):
                order = sorted(part.tolist(), key=lambda t: (t in often, t))
                rare = sum(t not in often for t in order)
                entries.append(set(shingle_join.prefix_entries(len(part), np.array(order, np.uint64), rare).tolist()))
            assert entries[0] & entries[1]


def test_benchmark_matches(spark, documents, empty, texts):
    items = [(1, texts[9]), (2, "Lo-n kas"), (3, None), (4, texts[13][100:400]), (None, "mira")]
    table = spark.createDataFrame(items, "item_id int, text string")
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n_words, spans = benchmark_matches.match_columns(table, F.col("text"))
    found = documents.select("doc_id", "text", n_words.alias("n"), spans.alias("s"))
    rows = found.select("*", benchmark_matches.covered_words(F.col("s")).alias("hit"),
                        benchmark_matches.matched_items(F.col("s")).alias("items")).collect()
    for row in rows:
        words, hit, named = find((row.text or "").translate(lower)), set(), set()
        for item, text in items:
            own = find((text or "").translate(lower))
            for at in range(max(1, len(own) - 9)) if own else ():
                window = own[at:at + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        named.add(str(item or ""))
        assert (row.n, row.hit, row["items"]) == (len(words), len(hit), sorted(named))
    clean = benchmark_matches.remove_contaminated(documents, table)
    assert clean.columns == documents.columns and clean.count() == sum(not r.s for r in rows)
    assert benchmark_matches.remove_contaminated(documents, table.limit(0)).count() == documents.count()
    assert benchmark_matches.remove_contaminated(empty, table).count() == 0


def test_text_measures(documents, empty):
    for row in line_frequency.measure(documents, "text").collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(repeated))
    judged = line_frequency.judge_documents(documents, "doc_id")
    assert judged.count() == documents.count()
    assert line_frequency.judge_documents(empty, "doc_id").count() == 0


def test_frequent_lines_stay_in_one_text(spark):
    body = [f"w{i}a w{i}b " * 5 + " ".join(f"{a}{b}{i}q" for a in "abcdefgh" for b in "ijklmnop") for i in range(30)]
    rows = [(i, f"{''.join(chr(97 + int(c)) for c in str(i))} {t}\nAll rights reserved 2024", "en", "h")
            for i, t in enumerate(body)]
    kept = line_frequency.clean_documents(
        spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()
    assert len(kept) == 30 and sum("reserved" in r.text for r in kept) == 1


def test_shared_lines_are_judged_by_share(spark):
    rows = []
    for host, texts, holders in (("small", 40, 8), ("large", 600, 25)):
        rows += [(f"{host}{i}", "own " * i + "text" + ("\nShared line" if i < holders else ""), host)
                 for i in range(texts)]
    found = line_frequency.frequent_lines(spark.createDataFrame(rows, "doc_id string, text string, source string"))
    assert [r.host for r in found.collect()] == ["small"] * 7


def test_url_verdicts(spark):
    urls = ["http://a.Example.com/en/1?x", "https://www.example.com/en/", "x.net/es/", None,
            "http://b.net/es/p#t", "http://b.org/p.html?q=1", "http://www.b.org/p/", "http://b.org", "http://com"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, urls[0]])],
                                  "page_id int, url string, rule string")
    rules = spark.createDataFrame([("com/", "allow"), ("example.com/en/", "block"),
                                   ("www.example.com/en/", "allow"), ("net/es/", "block")],
                                  "rule string, verdict string")
    listed = spark.createDataFrame([("https://m.b.org/p",), (None,)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict)
             for r in url_filter.judge_urls(pages, rules, listed).collect()}
    assert len(found) == 10 and found[0] == found[9]
    assert found[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[1][2:] == ("www.example.com/en/", "allow")
    assert found[2] == found[3] == ("", "", None, "allow")
    assert found[4][2:] == ("net/es/", "block")
    assert found[5][2:] == found[6][2:] == (None, "block")
    assert found[7] == ("b.org", "", None, "allow") and found[8] == ("com", "", None, "allow")


def test_languages_on_held_out_texts(spark, documents, empty):
    rnd = random.Random(2)
    parts = {"aa": ["ba", "du", "ki"], "bb": ["szt", "orr", "ul"], "cc": ["ée", "iau", "ba"]}
    rows = [(i, " ".join("".join(rnd.choices(p, k=3)) for _ in range(12)), lang)
            for i in range(60) for lang, p in parts.items()]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language_codes.learn_languages(table.filter("doc_id >= 20"))
    found = table.filter("doc_id < 20").select("lang", language_codes.predict_language(
        model, table, F.col("text")).alias("p")).collect()
    assert sum(r.lang == r.p.language for r in found) >= 0.95 * len(found)
    odd = documents.filter("doc_id in (0, 1, 2, 4)").select(language_codes.predict_language(
        model, documents, F.col("text")).alias("p")).collect()
    assert {(r.p.language, r.p.score) for r in odd} == {("und", 0.0)}
    unlearned = language_codes.learn_languages(empty)
    assert documents.select(language_codes.predict_language(unlearned, documents, F.col("text"))["language"]
                            ).distinct().collect() == [("und",)]


def test_perspectives(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 1, "ann", "Hi"),
             (None, 0, None, "Alone"), (2, 0, "system", "Nobody")]
    found = perspectives.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.speaker, r.n_turns) for r in found) == [
        (0, "unknown", 1), (1, "ann", 3), (1, "bob", 3)]
    for row in found:
        assert "".join(s.text for s in row.segments) == row.text
        assert row.n_trained == sum(len(s.text) for s in row.segments if s.train)
    ann = next(r for r in found if r.speaker == "ann")
    assert [s.text for s in ann.segments if s.train] == ["Hi<|im_end|>\n"] and "user name=bob" in ann.text


def test_near_copies_are_found_when_a_whole_block_holds_copies_only(spark):
    text = " ".join(f"w{n}" for n in range(40))
    rows = [(n, text) for n in range(2 * textarrays.BLOCK_ROWS + 5)] + [(10**6, text + " more")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    found = shingle_join.near_duplicates(documents).groupBy("component_id").count().collect()
    assert [tuple(r) for r in found] == [(0, len(rows))]


def test_scores(documents, empty):
    rows = context_mixing.score_texts(documents, training=F.col("doc_id") % 2 == 0).collect()
    assert len(rows) == documents.count()
    known, total = set(), 0
    for row in documents.filter("doc_id % 2 = 0").collect():
        known.update(words_of(row.text))
        total += len(words_of(row.text)) + 1
    texts = {r.doc_id: r.text for r in documents.collect()}
    for row in rows:
        words = words_of(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(words) + 1, sum(w in known for w in words) + 1, total)
        assert row.score < 0 and row.score > -40 * (len(words) + 1)
    assert context_mixing.score_texts(empty, training=F.lit(True)).count() == 0


def test_every_context_has_its_own_counts():
    import numpy as np
    rng = np.random.default_rng(4)
    grams = np.unique(rng.integers(0, 2**20, 20_000).astype(np.uint64) | rng.integers(0, 3, 20_000).astype(np.uint64) << np.uint64(40))
    times = rng.integers(0, 5, len(grams))
    for order in (0, 1, 2, 5):
        zeros, ones = context_mixing.next_bits(grams, times, order)
        for bit in (0, 3, 7):
            expected = collections.Counter()
            for gram, n in zip(grams.tolist(), times.tolist()):
                expected[(gram & (1 << 8 * (order + 1)) - 1) >> 7 - bit] += n
            nodes = [(gram & (1 << 8 * (order + 1)) - 1) >> 8 - bit for gram in grams.tolist()]
            assert zeros[:, bit].tolist() == [expected[2 * node] for node in nodes]
            assert ones[:, bit].tolist() == [expected[2 * node + 1] for node in nodes]


def test_chunks_hold_whole_contexts(monkeypatch):
    import numpy as np
    import pyarrow as pa
    grams = np.sort(np.random.default_rng(6).integers(0, 2**24, 5000) % 40 * 256 + 7)
    batches = [pa.RecordBatch.from_arrays([pa.array(g), pa.array(np.ones(len(g), int))], ["gram", "n"])
               for g in np.array_split(grams, 30)]
    for size in (1, 100, 10**6):
        monkeypatch.setattr(context_mixing, "CHUNK_GRAMS", size)
        chunks = [g.astype(int) for g, _ in context_mixing._whole_contexts(batches)]
        assert np.concatenate(chunks).tolist() == grams.tolist()
        assert all(a[-1] >> 8 != b[0] >> 8 for a, b in zip(chunks, chunks[1:]))


def test_grams_sum_to_one_and_common_ones_score_higher(spark):
    often = {ord("a"): 5000, ord("b"): 300}
    rows = [(byte, often.get(byte, 0)) for byte in range(256)]
    scores = {r.gram: 2.0**r.log2 for r in context_mixing.score_grams(spark.createDataFrame(rows, "gram bigint, n bigint")).collect()}
    assert abs(sum(scores.values()) - 1) < 1e-6 and scores[ord("a")] > 0.85 > 0.2 > scores[ord("b")] > 0.03


def test_only_rare_grams_are_left_to_a_join_and_words_keep_their_scores(spark, monkeypatch):
    words = spark.createDataFrame([(b"station", 900), (b"nation", 500), (b"quokka", 1), (b"a", 3)], "word binary, n bigint")
    grams = context_mixing.score_grams(context_mixing.count_grams(words, 10)).checkpoint()
    found = {}
    for share in (1, 100, 2**18):
        monkeypatch.setattr(context_mixing, "COMMON_GRAMS", share)
        common = context_mixing.common_grams(grams)
        long = common.filter(f"gram not between 0 and {context_mixing.SHORT_GRAMS - 1}").count()
        found[long] = sorted((r.word, r.n, round(r.log2, 4)) for r in context_mixing.spell_words(words, grams).collect())
    assert len(found) == 3 and min(found) == 0
    assert found[0] == found[max(found)] == found[sorted(found)[1]] and len(found[0]) == 4


def test_the_order_of_words_counts(spark):
    rnd = random.Random(9)
    phrases = [rnd.choices(["ka", "lon", "mira", "tus", "re", "vi", "sola", "pen", "dor", "uma", "fel"], k=6) for _ in range(4)]
    text = [word for _ in range(60) for word in rnd.choice(phrases)]
    shuffled = rnd.sample(text, len(text))
    rows = [(0, " ".join(text)), (1, " ".join(shuffled)), *[(n, " ".join(rnd.choice(phrases))) for n in range(2, 60)]]
    found = {r.doc_id: r.score for r in context_mixing.score_texts(
        spark.createDataFrame(rows, "doc_id bigint, text string"), training=F.col("doc_id") > 1).collect()}
    assert found[0] > 0.9 * found[1]   # both are below zero


def test_main_text():
    weights = main_text.learn_weights({"word": 300, "p": 5, "/p": 5}, {"word": 20, "li": 9, "nav": 1, "div": 3})
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body class='has-sidebar'>"
            "<nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>A &amp; B</h1><p>First  <b>text</b>,\n here"
            "<form>Your name</form><p>Second&nbsp;one<!-- no --></p></article>"
            "<div class='comment-list'><article class=comment>I agree with it all</article></div>"
            "<footer>&copy; us</footer></body></html>")
    assert main_text.main_text(page, weights) == "A & B\nFirst text, here\nSecond one"
    assert main_text.main_text("", weights) == "" and main_text.main_text("plain < text", weights) == "plain < text"


def test_main_text_around_furniture_in_an_article():
    weights = main_text.learn_weights({"word": 300, "p": 5, "/p": 5}, {"word": 20, "furniture": 900, "aside": 90})
    box = f"<aside><div>{'Buy this now ' * 20}</div></aside>"
    comments = f"<div class=comments><article>{'I agree ' * 20}</article></div>"
    page = (f"<body>{box}<article><h1>A short heading</h1>{box}<p>{'Many words here ' * 9}</p>"
            f"{comments}{box}<p>The end</p></article>{box}</body>")
    assert main_text.main_text(page, weights).split("\n") == [
        "A short heading", " ".join(["Many words here"] * 9), "The end"]


def test_packing(spark, documents, empty):
    sizes = [7, 5, 4, 4, 3, 2, 2, 1]
    packed = packing.best_fit_decreasing(sizes, 10)
    assert max(packed) == 2 and all(sum(s for s, p in zip(sizes, packed) if p == k) <= 10 for k in range(3))
    rows = packing.shard_documents(documents, 4).collect()
    assert len(rows) == documents.count()
    slots = collections.defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert packing.shard_documents(empty, 4).count() == 0


def test_tokens_equal_the_tokenizers_library(spark, documents):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = merge_automaton.tokenizer_file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    odd = ["aaaaaaa it's 12 ...", "x<|endoftext|>y <|ENDOFTEXT|>", "ΣΑΣ é", "ab" * 80 + "!" * 70, "a\x1cb c"]
    table = documents.select("text").unionByName(spark.createDataFrame([(t,) for t in odd], "text string"))
    encode, decode = merge_automaton.codec(spark, path)
    for row in table.select("text", encode(F.col("text")).alias("ids")).select(
            "*", decode(F.col("ids")).alias("decoded")).collect():
        expected = library.encode(row.text or "", add_special_tokens=False)
        assert row.ids == expected.ids
        assert row.decoded == library.decode(expected.ids, skip_special_tokens=False)
