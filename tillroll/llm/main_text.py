"""The main text of web pages, found by a tree-structured graphical model.

The nodes of a page's element tree are content or not. The model has a potential
for what a node looks like (its role, its links, its words) under either label,
and one for each parent-child pair. Sum-product messages go up the tree and down
again and give every node its exact probability of being content.

The potentials are counted on labelled pages: pages that mark their article with
``<article>`` or ``<main>`` label their own nodes. At most ``SAMPLE_PAGES`` of them,
with the smallest hashes, are used. Only elements whose tag rules content out
(navigation, forms, scripts and so on) are observed to be none. What an element's
class or id says about it is a role with a potential of its own.

Other pages hold their article in an unnamed element or directly in the body, and
may have plain elements for menus and footers too. Their potentials are counted on
the same labelled pages with all marks hidden: once with the article as a plain
element, once without that element. Only for these pages does the model look at
words and links.

Null and empty pages have an empty text. Broken or cut-off markup is read as far
as it goes. Repeated rows are read one by one. Only ``page_id``, ``url`` and ``html``
are read. Without any labelled page the smoothing alone decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2000
# Share of the counts that every potential gets besides its own.
SMOOTHING = 0.02
# How far a node's words may speak against content, and for it.
LOOKS_RANGE = 0.05, 3.0

ARTICLE_TAGS = {"article", "main"}
SIDE_TAGS = set(
    "head nav footer aside form menu dialog script style noscript template button select textarea iframe object svg canvas".split()
)
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br img input".split()
)
# Elements within a line of text: they end no line, whether or not they are content.
WITHIN_LINE = INLINE_TAGS | set("button canvas iframe noscript object script select style svg template".split())
# Inline elements that serve as boxes, so that their names count.
INLINE_BOXES = {"a", "ins", "span"}
# Elements that a reader of the page does not see.
UNSEEN = set("head noscript script style template".split())
VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that an opening tag of the same group ends, within the nearest container.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = set("ul ol dl table article main section div body blockquote nav aside footer header form".split())
ENDS_PARAGRAPH = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 pre hr figure address details fieldset".split())

# Words in class, id or role that mark an element as beside the article, or as holding it.
SIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo consent cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted related replies reply search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
ARTICLE_WORDS = set("article articlebody content entry main post story".split())
NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
COPYRIGHT = re.compile(r"\s*(©|\(c\) |copyright\b|all rights reserved)", re.IGNORECASE)

# Probability that a node of a role is content under a parent that is not, and under one that is, before any counts.
PRIORS = {
    "plain": (0.5, 0.9),
    "article": (0.9, 0.9),
    "header": (0.02, 0.9),
    "named side": (0.02, 0.1),
    "in side": (0.02, 0.9),
    "side": (0.02, 0.02),
    "page": (0.02, 0.02),
}


class Node:
    __slots__ = ("tag", "parent", "role", "words", "linked", "copyright")

    def __init__(self, tag: str, parent: int, role: str):
        self.tag, self.parent, self.role = tag, parent, role
        self.words = self.linked = 0
        self.copyright = False


def named_role(attributes: list) -> str:
    """What the names of an element say: ``article``, ``named side``, or ``plain`` if nothing or both.

    A name counts by its first and last word: a ``comment-list`` and a ``site-footer``
    lie beside the article, a ``market-share-report`` need not.
    """
    found = set()
    for name in " ".join(v for k, v in attributes if v and k in ("class", "id", "role")).split():
        words = [w.lower() for w in NAME_WORD.findall(name)]
        if words and words[0] not in ("has", "no", "with", "without"):
            if words[0] in SIDE_WORDS or words[-1] in SIDE_WORDS:
                found.add("named side")
            elif ARTICLE_WORDS.intersection(words):
                found.add("article")
    return found.pop() if len(found) == 1 else "plain"


def role_of(tag: str, attributes: list, parent: str) -> str:
    """The role of an element under a parent of role `parent`."""
    if tag in ARTICLE_TAGS:
        return "article"
    if tag in SIDE_TAGS:
        return "side"
    if tag in ("html", "body"):
        return "page"
    role = "header" if tag == "header" else named_role(attributes)
    return "in side" if role == "plain" and parent in ("side", "named side", "header", "in side") else role


class PageReader(HTMLParser):
    """Reads a page into nodes (block elements, parents first) and pieces of text (node, text, starts a line)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", 0, "page")]
        self.open = [("", 0)]
        self.blocks: list[tuple[int, list[str], bool]] = [(0, [], True)]
        self.links = 0

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            if tag == "hr":
                self.blocks.append((self.open[-1][1], [], True))
            return
        self.close_implied(tag)
        at = self.open[-1][1]
        role = role_of(tag, attributes, self.nodes[at].role)
        if tag not in INLINE_TAGS or tag in INLINE_BOXES and role == "named side":
            self.nodes.append(Node(tag, at, role))
            at = len(self.nodes) - 1
            self.blocks.append((at, [], tag not in WITHIN_LINE))
        self.links += tag == "a"
        self.open.append((tag, at))

    def close_implied(self, tag: str) -> None:
        ended = CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        for n in range(len(self.open) - 1, 0, -1):
            if self.open[n][0] in ended:
                self.close_from(n)
                return
            if self.open[n][0] in CONTAINERS:
                return

    def close_from(self, n: int) -> None:
        self.links -= sum(tag == "a" for tag, _ in self.open[n:])
        before = self.open[-1][1]
        ends_line = any(tag not in WITHIN_LINE for tag, _ in self.open[n:])
        del self.open[n:]
        if self.open[-1][1] != before:
            self.blocks.append((self.open[-1][1], [], ends_line))

    def handle_endtag(self, tag: str) -> None:
        for n in range(len(self.open) - 1, 0, -1):
            if self.open[n][0] == tag:
                self.close_from(n)
                return
            if tag in INLINE_TAGS and self.open[n][0] not in INLINE_TAGS:
                return

    def handle_data(self, data: str) -> None:
        at = self.open[-1][1]
        self.blocks[-1][1].append(data)
        words = len(data.split())
        self.nodes[at].copyright |= not self.nodes[at].words and bool(COPYRIGHT.match(data))
        self.nodes[at].words += words
        self.nodes[at].linked += words if self.links else 0


def read_page(html: str | None) -> PageReader:
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    return reader


def looks(node: Node) -> str:
    """What a node's own text looks like: a copyright line, mostly links, or free text of so many words, in classes."""
    if node.copyright and node.words < 40:
        return "copyright"
    return "linked" if 2 * node.linked > node.words else f"free {min(node.words, 64).bit_length()}"


def label_counts(html: str | None) -> Counter:
    """Counts of looks and of parent-child labels in a page that marks its article; none for other pages."""
    nodes = read_page(html).nodes
    if not any(n.tag in ARTICLE_TAGS for n in nodes):
        return Counter()
    counts, labels, unseen = Counter(), [0], [False]
    for node in nodes[1:]:
        parent = labels[node.parent]
        side = node.role in ("side", "named side")
        label = int(node.tag in ARTICLE_TAGS or parent and not side)
        labels.append(label)
        unseen.append(node.tag in UNSEEN or unseen[node.parent])
        # The mark and the name of such a node disagree, so it teaches nothing.
        if unseen[-1] or parent and node.role == "named side":
            continue
        if node.words:
            counts["looks", looks(node), label] += 1
        counts["parent", f"{node.role} {parent}", label] += 1
        hidden = "plain" if side or node.role == "article" else node.role
        counts["hidden parent", f"{hidden} {parent}", label] += 1
        if parent and nodes[node.parent].tag in ARTICLE_TAGS:
            counts["hidden parent", f"{hidden} 0", label] += 1
    return counts


def marks_article(nodes: list[Node]) -> bool:
    """Whether a container of the page names itself as holding the article."""
    return any(n.role == "article" and n.tag in CONTAINERS for n in nodes)


class PageModel:
    """Potentials of the two labels, 0 for other and 1 for content."""

    def __init__(self, counts: dict[tuple[str, str, int], int]):
        self.counts = counts
        self.totals = [sum(n for (kind, _, of), n in counts.items() if kind == "looks" and of == label) for label in (0, 1)]
        self.known: dict = {}

    def own(self, node: Node) -> float:
        """How much more a node's text looks like content than like anything else."""
        if not node.words:
            return 1.0
        look = looks(node)
        if look not in self.known:
            other, content = (
                (self.counts.get(("looks", look, label), 0) + SMOOTHING * total + 1) / (total * (1 + SMOOTHING) + 1)
                for label, total in enumerate(self.totals)
            )
            self.known[look] = min(max(content / other, LOOKS_RANGE[0]), LOOKS_RANGE[1])
        return self.known[look]

    def child(self, kind: str, role: str, parent: int) -> float:
        """Probability that a child of this role is content under a parent of this label."""
        key = kind, role, parent
        if key not in self.known:
            other, content = (self.counts.get((kind, f"{role} {parent}", label), 0) for label in (0, 1))
            n = other + content
            self.known[key] = (content + (SMOOTHING * n + 1) * PRIORS[role][parent]) / (n + SMOOTHING * n + 1)
        return self.known[key]

    def content(self, nodes: list[Node]) -> list[float]:
        """Every node's probability of being content, by messages up to the root and down again."""
        marked = marks_article(nodes)
        kind = "parent" if marked else "hidden parent"
        chance = [(self.child(kind, n.role, 0), self.child(kind, n.role, 1)) for n in nodes]
        # Text beside an article can look just like it, so within such elements looks say nothing.
        blind = [marked or n.role in ("named side", "in side") for n in nodes]
        belief = [[1.0, 0.0 if n.role == "side" else 1.0 if b else self.own(n)] for n, b in zip(nodes, blind)]
        up = [[1.0, 1.0] for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            message = [(1 - p) * belief[i][0] + p * belief[i][1] for p in chance[i]]
            scale = max(message) or 1.0
            up[i] = [max(m / scale, 1e-12) for m in message]
            parent = belief[nodes[i].parent]
            parent[0] *= up[i][0]
            parent[1] *= up[i][1]
            scale = max(parent)
            parent[0], parent[1] = parent[0] / scale, parent[1] / scale
        belief[0] = [belief[0][0] * 0.9, belief[0][1] * 0.1]
        for i in range(1, len(nodes)):
            rest = [b / u for b, u in zip(belief[nodes[i].parent], up[i])]
            p0, p1 = chance[i]
            other = belief[i][0] * (rest[0] * (1 - p0) + rest[1] * (1 - p1))
            content = belief[i][1] * (rest[0] * p0 + rest[1] * p1)
            total = other + content or 1.0
            belief[i] = [other / total, content / total]
        return [b[1] / (b[0] + b[1] or 1.0) for b in belief]

    def text(self, html: str | None) -> str:
        """The page's content blocks, one per line, with white space made even."""
        page = read_page(html)
        content = self.content(page.nodes)
        lines: list[list[str]] = []
        for node, parts, starts_line in page.blocks:
            if starts_line:
                lines.append([])
            if content[node] > 0.5:
                lines[-1] += parts
        texts = (" ".join("".join(parts).split()) for parts in lines)
        return "\n".join(text for text in texts if text)


def train_page_model(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> PageModel:
    """Count the potentials on labelled pages; the counts have one entry per class of looks."""
    hashed = pages.select("html", F.xxhash64("page_id", "html").alias("h"))
    marked = hashed.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    # Only hashes are gathered to find where the sample ends; its pages stay where they are read.
    last = marked.select("h").orderBy("h").limit(sample_pages).agg(F.max("h")).first()[0]
    sample = marked.where(F.col("h") <= F.lit(last))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = sum(map(label_counts, batch["html"]), Counter())
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["kind", "look", "label", "n"])

    counted = sample.select("html").mapInPandas(count, "kind string, look string, label int, n long")
    rows = counted.groupBy("kind", "look", "label").agg(F.sum("n").alias("n")).collect()
    return PageModel({(r["kind"], r["look"], r["label"]): r["n"] for r in rows})


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Per page: page_id, url, text and n_chars."""
    model = model or train_page_model(pages)

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return html.map(model.text)

    found = pages.select("page_id", "url", main_text(F.col("html").cast("string")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
