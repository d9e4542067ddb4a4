"""All stages of the corpus pipeline over small made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import sentencepiece

WORDS = "the of and to in is that for it on with as was by at stone river cloud table green".split()


def prose(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + (" " + pick.choice("bcdfg") + str(pick.randrange(99)) if pick.random() < 0.3 else "") for _ in range(n))


def test_all_stages_keep_clean_documents_and_one_of_each_copy(spark, docs, tmp_path):
    clean = [prose(80, n) for n in range(30)]
    footer = "\nAll rights reserved."
    closing = "A new closing line with some words of its own."
    texts = [None, "", "too short", "buy " * 300, *(t + footer for t in clean), clean[3] + "\n" + closing]
    docs(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("position").collect()
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r.decoded for r in rows}
    expected = {4: texts[4], 34: closing} | {n: clean[n - 4] for n in range(5, 34)}
    assert len(found) > 15 and found.keys() <= expected.keys()
    assert all(text == library.decode(library.encode(expected[n])) for n, text in found.items())


def test_an_empty_table_gives_an_empty_corpus(spark, docs, tmp_path):
    docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
