"""Main text of web pages, found by a conditional random field over their text blocks.

Every block is described by the elements around it, by what their names hint at
and by its text; the field labels all blocks of a page together. It is trained on
labelled pages of two kinds, both made from a bounded sample of the crawl: pages
that name their article themselves, and the same texts set in other common
layouts, so that the field also knows pages whose markup says less.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizlens.llm.chain_model import ChainModel, fit_chain
from bizlens.llm.page_blocks import Block, read_blocks

# Pages sampled for training, the longest of them in characters, and the most blocks taken from one.
TRAINING_PAGES = 400
TRAINING_PAGE_CHARS = 50_000
TRAINING_BLOCKS = 40

# Parts around or inside an article that do not belong to it.
OTHER_PARTS = frozenset(("nav", "aside", "footer", "form", "dialog", "~comments", "~advert", "~menu", "~notice", "~share", "~hidden"))

# Made-up layouts: how pages mark up their article and their other parts. {} stands for the part's text.
ARTICLES = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="post-content">{}</div>',
    '<div id="content">{}</div>', '<div class="entry">{}</div>', '<section class="story-body">{}</section>', '<div role="main">{}</div>',
    '<div class="wrapper"><div class="column">{}</div></div>', '<div class="article-text">{}</div>', "<div>{}</div>", "{}",
)
PARTS = {
    "menu": ("<nav><ul>{}</ul></nav>", '<ul class="menu">{}</ul>', '<div id="navbar"><ul>{}</ul></div>', '<div class="breadcrumbs">{}</div>'),
    "header": ("<header>{}</header>", '<div id="header">{}</div>', '<div class="masthead">{}</div>', '<div role="banner">{}</div>'),
    "footer": ("<footer>{}</footer>", '<div id="footer">{}</div>', '<div class="copyright">{}</div>', '<div role="contentinfo">{}</div>'),
    "sidebar": ("<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div class="widget related">{}</div>', '<section class="popular">{}</section>'),
    "notice": ('<div class="cookie-notice">{}</div>', '<div id="consent">{}</div>', '<div class="alert">{}</div>', "<dialog>{}</dialog>"),
    "advert": ('<div class="ad">{}</div>', '<div class="sponsored">{}</div>', '<aside class="promo">{}</aside>', '<div id="advert">{}</div>'),
    "form": ("<form>{}</form>", '<form class="newsletter">{}</form>', '<div class="search"><form>{}</form></div>', '<div class="subscribe">{}</div>'),
    "comments": ('<section id="comments">{}</section>', '<div class="comments">{}</div>', '<ol class="comment-list">{}</ol>', '<div id="respond">{}</div>'),
    "share": ('<div class="share">{}</div>', '<ul class="social">{}</ul>'),
}
BEFORE, INSIDE, AFTER = ("notice", "header", "menu", "advert"), ("advert", "share", "form", "sidebar"), ("share", "comments", "sidebar", "advert", "form", "notice", "footer")


def features(blocks: list[Block]) -> list[list[str]]:
    """What the field sees of every block of a page."""
    chain = []
    for block in blocks:
        text, size = block.text, len(block.text)
        seen = [*block.marks, "any", f"size {min(size.bit_length(), 10)}"]
        if block.linked:
            seen.append("all linked" if block.linked >= 0.9 * size else "partly linked")
        if text[-1] in ".!?…。！？\"”»":
            seen.append("sentence")
        if "©" in text or "|" in text:
            seen.append("sign")
        chain.append(seen)
    return chain


def names_its_article(blocks: list[Block]) -> list[int] | None:
    """Labels of a page that marks its article with the element of that name, else None."""
    labels = [int("article" in b.marks and not OTHER_PARTS & b.marks) for b in blocks]
    return labels if any(labels) else None


def set_page(texts: list[str], draw: random.Random) -> tuple[str, list[int]]:
    """A made-up page with the given paragraphs in a random layout, and the labels of its blocks."""
    labels: list[int] = []

    def cut(most: int) -> str:
        found = draw.choice(texts).split()
        at = draw.randrange(len(found))
        return " ".join(found[at: at + draw.randint(1, most)]).replace("&", "&amp;").replace("<", "&lt;")

    def part(kind: str) -> str:
        if kind in ("menu", "share"):
            inner = [f'<li><a href="/">{cut(3)}</a></li>' for _ in range(draw.randint(2, 8))]
        elif kind == "comments":
            inner = [f"<div><p>{cut(60)}</p></div>" for _ in range(draw.randint(1, 6))]
        else:
            inner = [f"<p>{cut(25)}</p>" for _ in range(draw.randint(1, 3))]
        labels.extend([0] * len(inner))
        return draw.choice(PARTS[kind]).format("".join(inner))

    page = [part(kind) for kind in BEFORE if draw.random() < 0.5]
    body = []
    for at in range(draw.choice((1, 2, 3, 5, 8, 14))):
        if at and draw.random() < 0.06:
            body.append(part(draw.choice(INSIDE)))
        tag = "h1" if not at and draw.random() < 0.8 else draw.choice(("p",) * 12 + ("h2", "li", "blockquote", "figcaption", "td"))
        body.append(f"<{tag}>{cut(12 if tag[0] == 'h' else 90)}</{tag}>")
        labels.append(1)
    page.append(draw.choice(ARTICLES).format("".join(body)))
    page += [part(kind) for kind in AFTER if draw.random() < 0.5]
    return f"<html><body>{''.join(page)}</body></html>", labels


def fit_main_text(sample: list[str], seed: int = 0) -> ChainModel:
    """Trains the field on a sample of pages, and on as many made-up pages with their texts, at least 200."""
    draw = random.Random(seed)
    chains, labels, texts = [], [], []
    for html in sample:
        blocks = read_blocks(html)
        texts += [b.text for b in blocks if len(b.text) > 40]
        known = names_its_article(blocks)
        if known:
            chains.append(features(blocks)[:TRAINING_BLOCKS])
            labels.append(known[:TRAINING_BLOCKS])
    texts = texts or ["Some words of a page without much text."]
    for _ in range(max(len(sample), 200)):
        html, known = set_page(texts, draw)
        chains.append(features(read_blocks(html))[:TRAINING_BLOCKS])
        labels.append(known[:TRAINING_BLOCKS])
    return fit_chain(chains, labels)


def main_text(html: str | None, model: ChainModel) -> str:
    """The page's article, its blocks joined by one space; empty if it has none."""
    blocks = read_blocks(html)
    return " ".join(b.text for b, chosen in zip(blocks, model.decode(features(blocks))) if chosen)


def extract_main_text(pages: DataFrame, html_col: str = "html", model: ChainModel | None = None) -> DataFrame:
    """``pages`` with the column text, which replaces one of that name; the page source is left out.

    Without a model, one is trained on ``TRAINING_PAGES`` pages of the table, chosen
    by a hash of their rows. A null, empty or textless page has the text ''.
    Repeated rows are handled each.
    """
    if model is None:
        drawn = F.pmod(F.xxhash64(*pages.columns), F.lit(1 << 40))
        # Tasks send the driver little more than the pages wanted, however many tasks there are.
        share = min(1.0, 2 * TRAINING_PAGES / max(pages.count(), 1))
        sample = pages.select(html_col, drawn.alias("drawn")).where(F.col("drawn") <= int(share * (1 << 40)))
        sample = sample.where(F.length(html_col).between(1, TRAINING_PAGE_CHARS))
        chosen = sample.orderBy("drawn", html_col).limit(TRAINING_PAGES).collect()
        model = fit_main_text([row[0] for row in chosen])
    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*others, F.col(html_col).alias("text"))
    schema = StructType(rows.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), model) for html in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=schema.names)

    return rows.mapInArrow(run, schema)
