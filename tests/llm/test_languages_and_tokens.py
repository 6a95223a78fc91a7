"""Long texts in many languages, and tokens of characters from all over Unicode. All texts are made up."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pacekit.llm import language_codes, merge_automaton


def test_a_very_long_text_with_forty_languages_needs_little_memory():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 50, (40, language_codes.SLOTS))
    model = language_codes.LanguageCode.learn([f"l{n:02d}" for n in range(40)], counts)
    word = "".join(random.Random(2).choices("abcdefghij é", k=5000))
    long = pa.array([word, word * 800, None])
    tracemalloc.start()
    found = model.predict(long).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    assert peak < 100e6
    assert found[0]["language"] == found[1]["language"] and found[2]["language"] == "und"


def test_slices_add_up_to_the_whole(monkeypatch):
    rng = np.random.default_rng(5)
    model = language_codes.LanguageCode.learn(["a", "b", "c"], rng.integers(0, 9, (3, language_codes.SLOTS)))
    data = rng.integers(32, 127, 5000).astype(np.uint8)
    offsets = np.array([0, 0, 7, 1500, 1500, 4000, 5000])
    slots, bounds = language_codes.gram_slots(data, offsets)
    expected = [[model.weights[bit][slots[a:b]].sum(dtype=float) for bit in range(3)] for a, b in zip(bounds, bounds[1:])]
    for size in (64, 999, 10_000):
        monkeypatch.setattr(language_codes, "SLICE", size)
        np.testing.assert_allclose(model.margins(data, offsets), expected, atol=1e-6)


@pytest.fixture(scope="module")
def library():
    tokenizers = pytest.importorskip("tokenizers")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = merge_automaton.tokenizer_file("word_bpe_49k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    reference.no_truncation(), reference.no_padding()
    with open(path, encoding="utf-8") as file:
        return reference, merge_automaton.Tokenizer(file.read())


def test_ids_equal_the_library_for_characters_of_every_script(library, monkeypatch):
    reference, own = library
    rnd = random.Random(8)
    scripts = [range(32, 127), range(0x80, 0x3000), range(0x3000, 0xD800), range(0xE000, 0x1FFFF), range(0x10D50, 0x10D66)]
    texts = ["".join(chr(rnd.choice(rnd.choice(scripts))) for _ in range(rnd.randrange(60))) for _ in range(1500)]
    texts += [chr(c) for c in merge_automaton.NEWER_CASE] + ["ab" * 5000, "áͅ Σ ΑΣ", "İ", "x" * 300]
    expected = [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in own.encode(texts)] == expected
    # Forgetting the table of transitions time and again changes nothing.
    monkeypatch.setattr(merge_automaton, "KNOWN_STATES", 40)
    own.known = dict(own.special_ids)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in own.encode(texts[:300])] == expected[:300]


def test_new_words_are_encoded_together(library):
    reference, own = library
    rnd = random.Random(4)
    words = ["".join(rnd.choices("etaoinshrdluéство字1-", k=rnd.randrange(1, 12))) for _ in range(20_000)]
    texts = [" ".join(words[n:n + 200]) for n in range(0, len(words), 200)]
    expected = [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]
    own.known = dict(own.special_ids)
    states = len(own.automaton.tails)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in own.encode(texts)] == expected
    assert len(own.automaton.tails) == states   # the table for long words isn't filled with short ones


def test_texts_are_encoded_once_for_all_columns_made_from_their_ids(spark, library):
    encode, decode = merge_automaton.codec(spark, merge_automaton.tokenizer_file("word_bpe_49k.json"))
    ids = spark.createDataFrame([("made up",), (None,)], "text string").select(encode("text").alias("ids"))
    columns = ids.select("ids", decode("ids").alias("decoded"), merge_automaton.decimal_ids("ids").alias("decimal"))
    plan = columns._jdf.queryExecution().optimizedPlan().toString()
    assert sum(line.count("encode(text") for line in plan.splitlines() if "EvalPython" in line) == 1
    assert [(len(r.ids), r.decoded == "", r.decimal) for r in columns.collect()][1] == (0, True, "")


def test_a_round_trip_needs_one_python_process_and_equals_both_functions(spark, library, monkeypatch):
    path = merge_automaton.tokenizer_file("word_bpe_49k.json")
    texts = spark.createDataFrame([("made up text",), (None,), ("",), ("Ünïcode <|endoftext|> 12 34",)], "text string")
    encode, decode = merge_automaton.codec(spark, path)
    both = texts.select(merge_automaton.round_trip(spark, path)("text").alias("t")).select("t.ids", "t.decoded")
    apart = texts.select(encode("text").alias("ids")).select("ids", decode("ids").alias("decoded"))
    assert both.collect() == apart.collect()
    assert both._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1


def test_the_label_table_has_rows_only_for_states_with_longer_labels():
    labels = {b"a": 1, b"ab": 2, b"abc": 3, b"bc": 4, b"x": 5}
    table = merge_automaton.LabelTable(labels, {b"c": 6})
    assert table.next.shape == (4, 4)   # after nothing, a, ab and b; for a, b, c and all others
    for text in (b"xabcabxbcca?ab", b"aabbccxx"):
        state = np.zeros(1, np.int32)
        for end in range(1, len(text) + 1):
            state = table.step(state, np.frombuffer(text[end - 1:end], np.uint8))
            ending = [labels[text[start:end]] for start in range(end) if text[start:end] in labels]
            found, label = [], table.longest[state[0]]
            while table.token[label] >= 0:
                found.append(table.token[label])
                label = table.shorter[label]
            assert found == ending


def test_labels_are_printed_in_parts(monkeypatch):
    ids, labels = pa.array([[0, 1], None, [], [2, 2, 2, 0], [1]], pa.list_(pa.int32())), pa.array(["a", "b", "c"])
    for together in (1, 3, 100):
        monkeypatch.setattr(merge_automaton, "PRINTED", together)
        printed = [text for part in merge_automaton.print_labels(ids, labels) for text in part.to_pylist()]
        assert printed == ["a b", "", "", "c c c a", "b"]
