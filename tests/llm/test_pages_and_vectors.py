"""Main-text extraction and embedding groups; pages and vectors are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tillroll.llm import embeddings, main_text

LONG = "The quick brown fox jumps over the lazy dog near the river bank, and then it sleeps for a while."


def page(n: int) -> str:
    return (
        f"<html><head><title>t</title><script>a</script></head><body><nav><ul><li><a href=x>Home {n}</a></ul></nav>"
        f"<div class=ad>Buy this now</div><article><h1>Title {n}</h1><p>{LONG} &amp;\n more<p>To.</article><footer>&copy; me</footer>"
    )


def test_article_text_without_its_surroundings(spark, docs):
    rows = [(n, "u", page(n)) for n in range(30)] + [(30, None, None), (31, "u", ""), (32, "u", "<p>cut <b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    for n in range(30):
        assert found[n].text == f"Title {n}\n{LONG} & more\nTo."
        assert found[n].n_chars == len(found[n].text)
    assert found[30].text == found[31].text == "" and found[30].n_chars == 0
    model = main_text.train_page_model(pages)
    comments = f"<div class=content><p>{LONG}</p><ul><li>one</ul><div id=comments>{f'<p>{LONG}</p>' * 20}</div></div>"
    assert model.text(f"<body><header>Site</header>{comments}<aside>{LONG}</aside></body>") == f"{LONG}\none"


def test_short_article_without_marks_is_found():
    model = main_text.PageModel(dict(sum((main_text.label_counts(page(n)) for n in range(30)), Counter())))
    marked = page(40)
    for instead in ("<div>", ""):
        assert model.text(marked.replace("<article>", instead)) == model.text(marked) == f"Title 40\n{LONG} & more\nTo."


def test_names_and_plain_elements_are_weighed_not_ruled_out():
    model = main_text.PageModel(dict(sum((main_text.label_counts(page(n)) for n in range(30)), Counter())))
    comments = f"<section class=comment-list>{f'<p>{LONG}</p>' * 20}</section>"
    for name in ("class='post comments-open'", "id=market-share-report", "class=no-sidebar"):
        text = model.text(f"<body><div {name}><header><h1>Rivers</h1></header><p>{LONG}</p>{comments}</div>")
        assert text == f"Rivers\n{LONG}"
    assert model.text(f"<article><p>Use <code class=search>find</code> now.<p>{LONG}</article>") == f"Use find now.\n{LONG}"
    assert model.text("<article><p>One <span class=ad>buy</span><script>x</script> two.</article>") == "One two."
    menu, owner = "<div><a href=x>Home</a> <a href=y>News</a></div>", "<div>&copy; 2020 A Firm</div>"
    assert model.text(f"<body>{menu}<div><h1>Rivers</h1><p>{LONG}</p></div>{owner}") == f"Rivers\n{LONG}"
    assert model.text(f"<body><ul><li><a href=x>Home</a><li><a href=y>News</a></ul><h1>Rivers</h1><p>{LONG}</p>") == f"Rivers\n{LONG}"
    assert model.text(f"<body>{menu}<h1>Rivers</h1><p>{LONG}</p>{owner}") == f"Rivers\n{LONG}"


def test_groups_of_close_vectors_equal_brute_force(spark, docs):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = [(c + rng.normal(size=16) * 0.05).tolist() for c in centres for _ in range(6)]
    vectors += [vectors[0]] * 3 + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    labels = [n % 2 for n in range(len(vectors))]
    labels[5] = None
    rows = [(n, v, x) for n, (v, x) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = embeddings.group_close_vectors(table).orderBy("vec_id").collect()
    n = len(vectors) - 4
    unit = np.array(vectors[:n], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    same = np.array([[a == b and a is not None for b in labels[:n]] for a in labels[:n]])
    close = (unit @ unit.T >= 0.98) & same & ~np.eye(n, dtype=bool)
    links = np.array([r.n_links for r in found])
    assert (links[:n] <= close.sum(axis=1)).all() and links[:n].sum() >= 0.9 * close.sum() > 0
    assert (links[n:] == 0).all() and found[5].n_links == 0
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert embeddings.group_close_vectors(table.limit(0)).count() == 0
