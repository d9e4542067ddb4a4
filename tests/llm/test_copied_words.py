"""Passages of words that earlier documents hold, against brute force; texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tillroll.llm import copied_words
from tillroll.llm.copied_words import SPAN

ODD = [None, "", " ", "\n\n", "word", "a\x00b c", "日本 text 𠮷    x", "x" * 3000, "tab\tand\vother\fspace\r\n"]


def prose(n: int, seed: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}é" for _ in range(n)]


def brute_force(ids: list[int], texts: list[str | None]) -> dict[int, tuple]:
    """Windows of every document looked up in a table of first documents."""
    first: dict[tuple, int] = {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in zip(ids, texts)}
    for i in sorted(words):
        for at in range(len(words[i]) - SPAN + 1):
            first.setdefault(tuple(words[i][at : at + SPAN]), i)
    out = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - SPAN + 1) if first[tuple(own[at : at + SPAN])] < i for k in range(SPAN)}
        kept = " ".join(w for n, w in enumerate(own) if n not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_removed_words_equal_brute_force(docs):
    shared, other = prose(60, 1), prose(40, 2)
    texts = ODD + [" ".join(x) for x in (
        shared, prose(5, 3) + shared + other, other, shared[:12], shared[:13], shared + shared, other[5:18] + shared[7:20],
        *(prose(9, 4) + shared[k : k + 13 + k % 5] + prose(9, 5 + k) for k in range(40)),
        *(shared[:k] + ["edited"] + shared[k + 1 :] for k in range(0, 60, 7)),
        *(prose(300, 100 + k, 3) for k in range(6)), ["same"] * 50, ["same"] * 13, ["same"] * 12,
    )]
    ids = list(range(len(texts)))
    random.Random(5).shuffle(ids)
    rows = copied_words.digest_copied_words(docs(texts, ids)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == brute_force(ids, texts)


def test_factors_name_the_document_they_copy(docs):
    a, b = prose(20, 1), prose(20, 2)
    texts = [" ".join(x) for x in (a, b, ["new"] + a + b + ["end"], a[:5])]
    rows = copied_words.cut_copied_words(docs(texts, [3, 5, 8, 9])).orderBy("doc_id").collect()
    assert [[tuple(f) for f in r.factors] for r in rows] == [[], [], [(1, 20, 3), (21, 20, 5)], []]
    assert [r.kept for r in rows] == [texts[0], texts[1], "new end", texts[3]]


@pytest.mark.parametrize("ids", [[None, None, None, 4], [1, 1, 1, 4]])
def test_rows_that_share_an_id_do_not_cut_each_other(docs, ids):
    run = " ".join(prose(20, 1))
    table = docs([run, run, run + " more", "old " + run], ids).selectExpr("*", "1 AS block", "2 AS bucket", "3 AS kept")
    rows = copied_words.cut_copied_words(table).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == sorted([(ids[0] or 0, run)] * 2 + [(ids[0] or 0, run + " more"), (4, "old")])


def test_an_empty_table_gives_no_rows(docs):
    assert copied_words.digest_copied_words(docs([])).count() == 0
