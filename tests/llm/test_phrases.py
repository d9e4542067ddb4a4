"""Phrases and their scores against brute force; texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tillroll.llm import phrases
from tillroll.llm.phrases import PhraseTrie

ODD = [None, "", " ", ".,;", "word", "a\x00b\tc", "日本 text 𠮷", "x" * 3000, "One\ttwo  THREE É é"]


def made_up_texts(n: int) -> list[str]:
    pick = random.Random(4)
    fixed = ["New York City", "as well as", "of the", "Of  The", "río Grande", "a\tb", "x y z"]
    ends = [" ", " ", " ", ". ", ", ", "\n", "  ", "\t"]
    word = lambda: pick.choice(fixed) if pick.random() < 0.4 else f"w{int(pick.paretovariate(0.7)) % 50}"
    return ["".join(word() + pick.choice(ends) for _ in range(60)) for _ in range(n)]


def brute_force(rows: list[tuple[str | None, str | None]], top: int, least: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n, found = sum(c for w, c in f.items() if len(w) == 1), {w: c for w, c in f.items() if len(w) > 1 and c >= least}
        scored = []
        for w, a in found.items():
            score, k = min((2000000 * a // (f[w[:k]] + f[w[k:]]), k) for k in range(1, len(w)))
            longer = [c for v, c in found.items() if len(v) > len(w) and any(v[i : i + len(w)] == w for i in range(len(v)))]
            if not any(100 * c >= 80 * a for c in longer):
                scored.append((-score, -a, " ".join(w).encode(), f[w[:k]], f[w[k:]]))
        best = enumerate(sorted(scored)[:top], 1)
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in best]
    return sorted(out)


def test_phrases_equal_brute_force(docs):
    texts = made_up_texts(400) + ODD
    langs = ["en", "de", None, "und"]
    table = docs(texts).drop("lang").join(
        docs([]).sparkSession.createDataFrame([(n, langs[n % 4]) for n in range(len(texts))], "doc_id long, lang string"), "doc_id"
    )
    for top in (2000, 7):
        rows = [tuple(r) for r in phrases.top_phrases(table, top).collect()]
        assert sorted(rows) == brute_force([(langs[n % 4], t) for n, t in enumerate(texts)], top, 30) and len(rows) > 20


def test_a_full_trie_bursts_and_spills_sorted_runs_without_losing_counts():
    keys = np.random.default_rng(1).integers(0, 1 << 64, 300_000, np.uint64)
    keys[::3] = keys[0]
    runs, waiting = [], []
    trie = PhraseTrie(lambda k, c: runs.append((k, c)), limit=90_000)
    for part in np.array_split(np.concatenate([keys, keys]), 40):
        trie.add(part)
        waiting.append(trie.root.size)
    trie.close()
    assert len(runs) > 2 and max(waiting) <= 90_000 and all((np.diff(k.astype(object)) > 0).all() for k, _ in runs)
    merged = phrases.added_up(*(np.concatenate(x) for x in zip(*runs)))
    expected = np.unique(np.concatenate([keys, keys]), return_counts=True)
    assert (merged[0] == expected[0]).all() and (merged[1] == expected[1]).all()


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9_000_000_000_000_001
    rows = [("en", "a b", big), ("en", "a", big + 1), ("en", "b", big + 2), ("en", "", 4 * big)]
    row = phrases.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, f long")).first()
    assert row.score == 2000000 * big // (2 * big + 3)


def test_an_empty_table_has_no_phrases(docs):
    assert phrases.top_phrases(docs([])).count() == 0
