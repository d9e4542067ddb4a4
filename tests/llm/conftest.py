"""Documents shared by the corpus tests; all texts are made up."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH", "")]))
sys.path.insert(0, ROOT)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def docs(spark):
    """Builds a documents table from texts; ids count up, sources repeat a, b, null."""
    spark.sparkContext.environment["PYTHONPATH"] = os.environ["PYTHONPATH"]

    def build(texts, ids=None):
        ids = ids or range(len(texts))
        rows = [(i, t, "en", ("a", "b", None)[n % 3], len(t or "")) for n, (i, t) in enumerate(zip(ids, texts))]
        return spark.createDataFrame(rows, DOCS)

    return build
