"""Corpus operators on small odd documents, against brute force or the tokenizer libraries; texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import domain_scores, groups, mixing, quality_rules, repeated_lines, repeated_text, sentencepieces
from tillroll.llm import simhash, token_files
from tillroll.llm.blocks import document_blocks

ODD = [None, "", " ", "\n\n", "word", "  two   spaces ", "▁ mark", "日本 text 𠮷", "a\x00b", "Nul line", "x" * 3000]
rng = random.Random(3)
WORDS = "the of and to in is that for it on with as was by at stone river cloud table green".split()


def prose(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def model(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    alphabet = " ▁aAetThoß日😀\n.!-="
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(500)] + ["=" * 200, " " * 90]
    found = {r.doc_id: r for r in sentencepieces.piece_digests(docs(texts), model("piece_bpe_32k.model")).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for n, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (found[n].n_tokens, found[n].ids_sha256) == (len(ids), sha(",".join(map(str, ids)))), text
        assert found[n].decoded_sha256 == sha(library.decode(ids)), text


def test_mix_is_encoded_in_training_order(docs, tmp_path):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    texts = ODD + [prose(20, n) for n in range(60)]
    order = [r.doc_id for r in mixing.mix_documents(docs(texts)).collect()]
    mixing.place_documents(docs(texts)).repartition(5).write.parquet(str(tmp_path / "mix"))
    stored = docs([]).sparkSession.read.parquet(str(tmp_path / "mix"))
    found = sentencepieces.encode_documents(stored, model("piece_bpe_32k.model"), ["doc_id", "position"])
    rows = found.orderBy("position", "doc_id").collect()
    assert [r.doc_id for r in rows] == order and len(order) > 60
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert (row.ids, row.decoded) == (ids, library.decode(ids))


def test_token_files_hold_every_id_in_order(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(model("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = ODD + [prose(400, n % 5) for n in range(60)] + ["a<|endoftext|>b"]
    token_files.write_token_files(docs(texts), str(tmp_path / "ids"), model("byte_bpe_50k.json"))
    rows = token_files.token_file_digests(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_one_document_or_range_is_read_alone(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer, path = Tokenizer.from_file(model("byte_bpe_50k.json")), str(tmp_path / "ids")
    texts = [None, "", "one"] + [prose(300, n % 3) for n in range(30)]
    token_files.write_token_files(docs(texts), path, model("byte_bpe_50k.json"))
    expected = {n: tokenizer.encode(texts[n] or "", add_special_tokens=False).ids + [2] for n in (0, 2, 7, 32)}
    read = lambda *span: {r.doc_id: r.ids for r in token_files.read_documents(spark, path, [*expected, 999], *span).collect()}
    assert read() == expected
    for first, count in ((0, 1), (5, 90), (333, 1), (100_000, 3)):
        assert read(first, count) == {n: ids[first : first + count] for n, ids in expected.items()}


def test_grammar_compresses_and_expands():
    ids = np.array([5, 6, 7, 8] * 500 + [2], np.int64)
    last = np.zeros(len(ids), bool)
    last[-1] = True
    symbols, _, rules = token_files.replace_pairs(ids, last, 10)
    assert len(symbols) < 200 and (token_files.expand(symbols, rules, 10) == ids).all()


def test_blocks_follow_the_size_of_the_texts(docs):
    texts = docs(["made up text " * 100] * 40 + [None]).coalesce(1)
    assert document_blocks(texts, block_bytes=1300)[0] == 40
    assert document_blocks(texts)[0] == 2


def test_repeated_text_equals_brute_force(docs):
    shared, other = prose(30, 1), prose(30, 2)
    texts = ODD + [shared, prose(5, 3) + shared + other, other, shared[:49], "é" * 40, "é" * 40, shared + shared]
    texts += [prose(9, 4) + shared[k : k + 70] + prose(9, 5 + k) for k in range(40)]
    found = {r.doc_id: r for r in repeated_text.digest_new_text(docs(texts)).collect()}
    seen: dict[bytes, int] = {}
    for n, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], n) < n:
                gone[at : at + 50] = True
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want = (len(data), int(gone.sum()), hashlib.sha256(left).hexdigest())
        assert (found[n].n_bytes, found[n].n_removed, found[n].kept_sha256) == want, n


def test_new_text_and_its_cuts_are_returned(docs):
    shared = prose(30, 1)
    texts = [None, shared, "before " + shared + " after", shared + "|" + shared]
    rows = repeated_text.cut_repeated_text(docs(texts)).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in rows] == [b"", shared.encode(), b"before  after", b"|"]
    n = len(shared)
    assert [(r.span_starts, r.span_ends) for r in rows] == [([], []), ([], []), ([7], [7 + n]), ([0, n + 1], [n, 2 * n + 1])]


def test_every_later_copy_of_a_line_goes(docs):
    run = "one two three four\n\nfive six seven\neight nine ten"
    texts = [None, "", run, "start\n" + run + "\nend", "five six seven\nnew", run, "again\nagain\n}"]
    rows = repeated_lines.drop_repeated_lines(docs(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [None, "", run, "start\nend", "new", "", "again\n}"]
    assert [r.n_removed_lines for r in rows] == [0, 0, 0, 4, 1, 4, 1]
    kept = repeated_lines.keep_new_lines(docs(texts))
    assert kept.columns == docs(texts).columns and kept.where("doc_id = 5").isEmpty()


@pytest.mark.parametrize("min_words", [1, 4])
def test_repeated_runs_of_lines_equal_brute_force(docs, min_words):
    pick = random.Random(min_words)
    lines = ["a", "b c", "d e f", "g h i j k", "", " ", "l"]
    texts = ["\n".join(pick.choice(lines) for _ in range(pick.randrange(9))) for _ in range(60)]
    seen, expected = set(), []
    for text in texts:
        own = text.split("\n")
        worded = [n for n, line in enumerate(own) if line.strip()]
        gone = set()
        for begin in range(len(worded)):
            for end in range(begin + 1, len(worded) + 1):
                run = tuple(own[n] for n in worded[begin:end])
                if sum(len(line.split()) for line in run) >= min_words:
                    if run in seen:
                        gone |= set(range(worded[begin], worded[end - 1] + 1))
                    seen.add(run)
        between = {n for a, b in zip(worded, worded[1:]) if a in gone and b in gone for n in range(a, b)}
        expected.append("\n".join(line for n, line in enumerate(own) if n not in gone | between))
    rows = repeated_lines.drop_repeated_lines(docs(texts), min_words).orderBy("doc_id").collect()
    assert [r.text for r in rows] == expected


def test_copied_runs_are_found_whole_with_their_source(docs):
    lines = [f"line {n}" for n in range(40)]
    texts = ["\n".join(lines), "new\n" + "\n\n".join(lines[3:30]) + "\nend", "line 7\nother", "\n".join(["end", *lines[5:8]])]
    rows = repeated_lines.drop_repeated_lines(docs(texts)).orderBy("doc_id").collect()
    assert [[tuple(run) for run in r.copied_runs] for r in rows] == [
        [], [(1, 27, 0, 3)], [(0, 0, 0, 7)], [(0, 0, 1, 28), (1, 3, 0, 5)]
    ]
    assert [r.text for r in rows] == [texts[0], "new\nend", "other", ""]


def test_pieces_side_by_side_need_no_merging_of_their_joined_text(monkeypatch):
    encoder = sentencepieces.PieceEncoder(model("piece_bpe_32k.model"))
    pick = random.Random(3)
    pieces = [p for p in encoder.ids if encoder.merge(p) == [p]]
    whole = pick.sample(pieces, 3000)
    pairs = [(a, b) for a, b in zip(whole, whole[1:])] + [(p[:-1], p[-1]) for p in whole if p[:-1] in set(pieces)]
    expected = [encoder.merge(a + b) == [a, b] for a, b in pairs]
    merged, merge = [], encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda text, *steps: merged.append(text) or merge(text, *steps))
    assert [encoder.stands_beside(a, b) for a, b in pairs] == expected and len(set(expected)) == 2
    assert len(merged) == len(set(merged)) and set(merged) == {p for pair in pairs for p in pair}


def test_lines_of_texts_that_share_an_id_are_cut_apart(docs):
    runs = [prose(12, n) for n in range(5)]
    texts = [runs[0], "\n".join([runs[1], runs[2], runs[0]]), runs[3], "\n".join([runs[4], runs[0]]), runs[3]]
    for ids in ([None] * 5, [1, 2, 2, 2, 2]):
        rows = repeated_lines.drop_repeated_lines(docs(texts, ids)).collect()
        left = [line for r in rows for line in r.text.split("\n") if line]
        assert sorted(left) == sorted([*runs, runs[3]]) and sum(r.n_removed_lines for r in rows) == 2


def test_fingerprint_groups_equal_brute_force(docs):
    base = prose(300, 9).split()
    texts = ODD + [" ".join(base[:k] + ["changed"] + base[k:]) for k in range(0, 300, 10)] + [prose(80, n) for n in range(50)]
    texts += texts[-3:]
    rows = simhash.simhash_groups(docs(texts)).orderBy("doc_id").collect()
    prints = [int(r.fingerprint, 16) for r in rows]
    assert prints == [simhash.fingerprint(t) for t in texts] and prints[0] == 0
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [r.component_id for r in rows] == group
    assert simhash.drop_near_copies(docs(texts)).count() == len(set(group))


def test_grouping_gathers_no_table_in_one_place(spark, docs, monkeypatch):
    plans = []

    def stored(df):
        rows = df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return spark.createDataFrame(rows, df.schema)

    for module in (groups, simhash):
        monkeypatch.setattr(module, "materialize", stored)
    texts = [f"a made up text with number {n // 2} in it" for n in range(40)]
    stored(simhash.simhash_groups(docs(texts)))
    stored(simhash.drop_near_copies(docs(texts)))
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_near_copies_keep_unrelated_texts_that_share_an_id(docs):
    texts = [prose(80, n) for n in range(6)]
    ids = [None, None, None, 7, 7, 8, None, 9]
    kept = simhash.drop_near_copies(docs([*texts, texts[0], texts[3]], ids)).collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted(zip(texts, [0, 0, 0, 7, 7, 8]))


def test_quality_counts_equal_brute_force(docs):
    loop = "again and again we say the same few words "
    texts = ODD + [prose(60, 1), loop * 9, "a b c d e a b c d e f", "l1 x\nl1 x\n \n \nl2", "%%% ### buy ||| now $$$ " * 5]
    for row in quality_rules.apply_quality_rules(docs(texts)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 500 else set()
        lines = [x for x in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_repeat_words == len(repeated) and row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_mix_reaches_its_targets_and_repeats(docs):
    texts = [prose(20 + n % 30, n) for n in range(900)] + ODD
    rows = mixing.plan_mix(docs(texts)).collect()
    assert rows == mixing.plan_mix(docs(texts)).collect() and len(rows) == len(texts)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
        assert all(r.taken <= 3 * r.size and len(r.positions) == r.copies for r in own if r.size)
    copies = mixing.mix_documents(docs(texts))
    assert copies.columns == docs(texts).columns and copies.count() == sum(len(r.positions) for r in rows)


def test_sequence_of_the_mix_equals_its_sorted_copies(docs):
    table = docs([prose(20 + n % 30, n) for n in range(300)] + ODD)
    rows = mixing.sequence_documents(mixing.plan_mix(table)).collect()
    copies = sorted((position, r.doc_id, r.size) for r in rows for position in r.positions)
    assert [c[1] for c in copies] == [r.doc_id for r in mixing.mix_documents(table).collect()]
    first, words = {}, 0
    for _, doc_id, size in copies:
        first.setdefault(doc_id, words)
        words += size
    assert len(rows) == 300 + len(ODD) and {r.doc_id: r.first_word for r in rows} == {r.doc_id: first.get(r.doc_id) for r in rows}


def test_mix_counts_words_whatever_columns_there_are(docs):
    table = docs([prose(20 + n, n) for n in range(30)])
    named = table.selectExpr("*", "n_chars AS size", "1 AS target", "2 AS copies")
    key = ["doc_id", "size", "target", "copies", "positions"]
    assert sorted(mixing.plan_mix(named).select(key).collect()) == sorted(mixing.plan_mix(table).select(key).collect())


def test_mix_limits_a_small_source(docs):
    rows = mixing.plan_mix(docs(["w " * 300, "w " * 300, "w " * 10])).orderBy("doc_id").collect()
    assert [r.target for r in rows] == [pytest.approx(580 / 3), pytest.approx(1160 / 3), 30.0]


def test_scores_tell_held_out_documents_apart(spark, docs):
    shout = lambda n: " ".join(w.upper() + "!" for w in prose(40, n).split())
    texts = [prose(40, n) if n % 2 else shout(n) for n in range(200)] + [None, ""]
    target = spark.createDataFrame([(n,) for n in range(1, 100, 2)], "doc_id long")
    rows = {r.doc_id: r for r in domain_scores.score_documents(docs(texts), target).collect()}
    assert rows[200].score is None and rows[201].score is None
    held_out = range(100, 200)
    assert min(rows[n].score for n in held_out if n % 2) > max(rows[n].score for n in held_out if not n % 2)


    # Having trained the model gives a document no advantage.
    mean = lambda ids: sum(rows[n].score for n in ids) / len(ids)
    assert mean(range(1, 100, 2)) == pytest.approx(mean(range(101, 200, 2)), rel=0.1)


def test_scores_equal_models_counted_without_the_document(spark, docs):
    texts = ["abcabcabd", "abcabd", "ab", "", None, "abcabcabd", "é\0abcab", "zz" * 30]
    chosen = {0, 2, 6}
    target = spark.createDataFrame([(n,) for n in [*chosen, None, 99]], "doc_id long")
    grams = [[(b"\0" * 4 + x)[i : i + 5] for i in range(len(x))] for x in ((t or "").encode() for t in texts)]
    for row in domain_scores.score_documents(docs(texts), target).collect():
        own = grams[row.doc_id]
        for loss, read in ((row.target_loss, chosen), (row.background_loss, range(len(texts)))):
            seen = Counter(g for n in read if n != row.doc_id for g in grams[n])
            after = Counter(g[:4] for g in seen.elements())
            bits = [-math.log2((seen[g] + 0.02) / (after[g[:4]] + 256 * 0.02)) for g in own]
            assert loss == (pytest.approx(sum(bits) / len(bits)) if own else None)


def test_columns_named_like_inner_ones_pass_through(docs):
    table = docs([prose(60, n) for n in range(6)] + [None])
    named = table.selectExpr("*", *[f"doc_id + 1 AS {c}" for c in ("_m", "_first", "_cut", "_text", "_fp", "_order", "_end")])
    for operator in (
        quality_rules.apply_quality_rules, repeated_lines.drop_repeated_lines, simhash.drop_near_copies, mixing.plan_mix
    ):
        rows = operator(named).select("doc_id", "_m", "_first", "_cut", "_text", "_fp", "_order", "_end").collect()
        assert len(rows) == 7 and all(set(r[1:]) == {r.doc_id + 1} for r in rows), operator


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs([])
    ids = none.select("doc_id")
    for result in (
        quality_rules.apply_quality_rules(none), repeated_lines.drop_repeated_lines(none), simhash.simhash_groups(none),
        mixing.plan_mix(none), mixing.mix_documents(none), repeated_text.digest_new_text(none),
        domain_scores.score_documents(none, ids), sentencepieces.piece_digests(none, model("piece_bpe_32k.model")),
    ):
        assert result.count() == 0
    token_files.write_token_files(none, str(tmp_path / "none"), model("byte_bpe_50k.json"))
    assert token_files.token_file_digests(spark, str(tmp_path / "none")).count() == 0


def test_a_full_word_table_keeps_the_words_in_use():
    from tillroll.llm.words import WordCodes

    asked = []

    def encode(words):
        asked.append(sorted(words))
        return [word.upper() for word in words]

    codes = WordCodes(encode, limit=3)
    codes.learn({"a", "b", "c"})
    codes.learn({"b", "c", "d"})
    assert asked == [["a", "b", "c"], ["d"]]
    assert codes == {"b": "B", "c": "C", "d": "D"}
