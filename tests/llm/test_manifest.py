"""The manifest's digests and proofs against a plain recursive tree; texts are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = [None if row[c] is None else str(row[c]) for c in COLUMNS]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over `nodes` and the siblings of each from below."""
    paths, places, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, place in zip(paths, places):
            path += [level[n] for n in (place ^ 1,) if n < len(level)]
        level = [digest(*level[n : n + 2]) for n in range(0, len(level), 2)]
        places = [p // 2 for p in places]
    return level[0], paths


@pytest.mark.parametrize("n", [1, 2, 3, 40, 2500])
def test_manifest_equals_a_plain_tree(docs, tmp_path, n):
    texts = [None, "", "日本 text", "a:b-", *(f"text {k}" for k in range(n))][-n:]
    langs = F.expr("get(array('en', 'é', 'Z', 'en', null), cast(doc_id % 5 AS int))")
    table = docs(texts, [k * 7 % 3001 for k in range(n)]).withColumns({"lang": langs, "extra": F.lit(1), "leaf": F.lit("x"), "tree": F.lit(2)})
    rows = sorted(table.collect(), key=lambda r: (r.lang is not None, (r.lang or "").encode(), r.doc_id))
    groups: dict = {}
    for row in rows:
        groups.setdefault(row.lang, []).append(row)
    subtrees = {lang: tree([leaf(r) for r in own]) for lang, own in groups.items()}
    root, group_paths = tree([subroot for subroot, _ in subtrees.values()])

    written = manifest.write_manifest(table.repartition(3), str(tmp_path / "manifest"), COLUMNS, "lang", "doc_id")
    changed = table.withColumn("n_chars", F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    found = {r.doc_id: r for r in written.verify(changed).collect()}
    assert written.root() == root and len(found) == n
    for (lang, own), above in zip(groups.items(), group_paths):
        for row, path in zip(own, subtrees[lang][1]):
            proof = found[row.doc_id]
            assert (proof.leaf, proof.subroot, proof.root) == (leaf(row), subtrees[lang][0], root)
            assert [s for run in proof.proof if (s := run.replace("*", ""))] == path + above
            assert proof.verified == (proof.folded_root == root) == (row.doc_id % 7 != 0)


def test_repeated_and_unknown_rows(docs, tmp_path):
    table = docs(["a", "a", "b", None], [1, 1, 1, None])
    written = manifest.write_manifest(table, str(tmp_path / "manifest"), COLUMNS, "lang", "doc_id")
    assert [r.verified for r in written.verify(table).collect()] == [True] * 4
    unknown = written.verify(docs(["a"], [2])).first()
    assert (unknown.leaf, unknown.proof, unknown.verified) == (None, None, False)


def test_an_empty_table_has_no_root(docs, tmp_path):
    written = manifest.write_manifest(docs([]), str(tmp_path / "manifest"), COLUMNS, "lang", "doc_id")
    assert written.root() is None and written.verify(docs([])).count() == 0
    assert written.verify(docs(["a"])).first().verified is False
