"""Hash trees over a corpus: leaves, roots and proofs against building them by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pacekit.llm import merkle_manifest as manifest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """(last node, each node's siblings level by level)."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for number, place in enumerate(at):
            first = place // 8 * 8
            ways[number].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 8])))
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], ways


def by_hand(rows):
    languages = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    found, subroots = [], []
    for lang in languages:
        leaves = sorted(((r[0] is not None, r[0] or 0), leaf(*r), r[0]) for r in rows if r[1] == lang)
        subroot, ways = tree([x[1] for x in leaves])
        subroots.append(subroot)
        found.append([(x[2], x[1], subroot, way) for x, way in zip(leaves, ways)])
    root, above = tree(subroots)
    return sorted(((i, own, subroot, root, tuple(way + above[n]))
                   for n, rows in enumerate(found) for i, own, subroot, way in rows), key=repr)


def proofs(spark, rows, schema="doc_id bigint, lang string, text string", **settings):
    documents = spark.createDataFrame(rows, schema)
    return manifest.prove_documents(
        documents, manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")), **settings)


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 8}, {"en": 9, "de": 1}, {"en": 70, None: 3, "": 1, "é": 64, "z": 65, "fr": 8},
    {f"l{n}": 1 + n % 3 for n in range(20)}])
def test_proofs_equal_trees_built_by_hand(spark, sizes):
    rows = [(n * 7 % 1009, lang, f"text {n} é") for lang, size in sizes.items() for n in range(size)]
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, tuple(tuple(s) for s in r.proof))
                  for r in proofs(spark, rows).collect()), key=repr)
    assert got == by_hand(rows)


def test_repeated_rows_nulls_and_an_empty_table(spark):
    rows = [(5, "en", "a")] * 12 + [(None, "en", None), (None, None, ""), (3, "en", None)]
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, tuple(tuple(s) for s in r.proof))
                  for r in proofs(spark, rows).collect()), key=repr)
    assert got == by_hand(rows)
    assert proofs(spark, []).collect() == []


def test_a_changed_document_does_not_reach_the_root(spark):
    rows = [(n, "en" if n % 3 else "de", "Text" if n % 2 else "text") for n in range(40)]
    changed = manifest.row_digest(F.col("doc_id"), F.col("lang"), F.lower("text"))
    found = proofs(spark, rows, extra={"changed": changed}).select(
        "doc_id", (manifest.folded(F.col("changed"), F.col("proof")) == F.col("root")).alias("same"))
    assert {r.doc_id: r.same for r in found.collect()} == {n: n % 2 == 0 for n in range(40)}


def test_clashing_columns_are_ignored(spark):
    rows = [(n, "en", "text", 1, "x") for n in range(9)]
    schema = "doc_id bigint, lang string, text string, index int, tree string"
    assert {r.root for r in proofs(spark, rows, schema).collect()} == {by_hand([r[:3] for r in rows])[0][3]}
