"""Main text of web pages: a linear-chain conditional random field over leaf blocks.

Every block gets features of the tags and class names around it and of its
text; the field weighs them together with the labels of neighbouring blocks,
and Viterbi decoding picks the best labelling of the whole page.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.page_blocks import Block, leaf_blocks
from shelfline.session import table_path

NAME_PART = re.compile(r"[a-z]+")
# Parts of class names and ids that say what an element is for, with the word they count as.
PURPOSES = {
    "ad": "ad ads advert advertisement adsense banner sponsor sponsored promo promotion promoted teaser",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs toolbar tabs pagination pager skip",
    "side": "sidebar side aside widget related recommended popular trending more rail",
    "comment": "comment comments reply replies disqus discussion respond reader reviews",
    "notice": "cookie cookies consent notice gdpr alert popup modal overlay newsletter subscribe signup login",
    "frame": "header footer masthead copyright legal share sharing social byline meta tags",
    "content": "article content post entry story main body text page",
}
PURPOSE = {part: purpose for purpose, parts in PURPOSES.items() for part in parts.split()}
# Elements known by their tag alone.
TELLING = frozenset("article main nav header footer aside form button dialog menu figure table ul ol li h1 h2 h3 h4 h5 h6 p td blockquote pre section dl address fieldset figcaption".split())


def featurise(blocks: list[Block]) -> None:
    """Give every block the names of the features it has."""
    for i, b in enumerate(blocks):
        purposes = {PURPOSE[p] for n in b.names for p in NAME_PART.findall(n) if p in PURPOSE}
        last = next((PURPOSE[p] for n in reversed(b.names) for p in NAME_PART.findall(n) if p in PURPOSE), "none")
        size = len(b.text)
        b.features = [
            "bias", f"own={b.tags[-1] if b.tags else 'none'}", f"nearest={last}",
            *(f"in={t}" for t in set(b.tags) & TELLING), *(f"for={p}" for p in purposes),
            f"size={min(6, size.bit_length() // 2)}", f"linked={round(2 * b.linked)}",
            f"stops={min(3, sum(map(b.text.count, '.!?')))}",
            *(["copyright"] if "©" in b.text or "copyright" in b.text.lower() else []),
            *(["first"] if i == 0 else []), *(["last"] if i == len(blocks) - 1 else []),
        ]


class BlockField:
    """Weights of block features for "main text", and of neighbouring labels."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most probable labelling of all blocks together, by Viterbi."""
        if not blocks:
            return []
        (oo, om), (mo, mm) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for i, b in enumerate(blocks):
            weight = sum(self.weights.get(f, 0.0) for f in b.features)
            if i:
                back.append((main + mo > other + oo, main + mm > other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += weight
        labels = [main > other]
        for pair in reversed(back):
            labels.append(pair[labels[-1]])
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        blocks = leaf_blocks(page)
        featurise(blocks)
        return "\n".join(b.text for b, keep in zip(blocks, self.decode(blocks)) if keep)


def fit_field(pages: list[tuple[list[Block], list[bool]]], rounds: int = 150, rate: float = 0.5, ridge: float = 1e-3) -> BlockField:
    """Maximum likelihood by gradient steps; forward and backward sums run over all pages at once."""
    names = sorted({f for blocks, _ in pages for b in blocks for f in b.features})
    number = {f: i for i, f in enumerate(names)}
    count, longest = len(pages), max(len(b) for b, _ in pages)
    x = np.zeros((count, longest, len(names)))
    y = np.zeros((count, longest), dtype=int)
    mask = np.zeros((count, longest), dtype=bool)
    for i, (blocks, labels) in enumerate(pages):
        for j, (b, label) in enumerate(zip(blocks, labels)):
            x[i, j, [number[f] for f in b.features]] = 1
            y[i, j], mask[i, j] = label, True
    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    seen = np.zeros((2, 2))
    both = mask[:, 1:]
    np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)
    speed_w, speed_s = np.zeros_like(w), np.zeros_like(steps)
    for _ in range(rounds):
        score = np.zeros((count, longest, 2))
        score[..., 1] = x @ w
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1)
        for t in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(steps + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(mask[:, t + 1, None], onward, 0)
        total = np.logaddexp.reduce(ahead + behind, axis=2)
        chance = np.exp(ahead + behind - total[..., None])[..., 1]
        pair = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, 1:, None, None])
        gradient = np.einsum("ij,ijk->k", (y - chance) * mask, x) / mask.sum() - ridge * w
        step_gradient = (seen - pair[both].sum(axis=0)) / mask.sum() - ridge * steps
        speed_w, speed_s = 0.9 * speed_w + gradient, 0.9 * speed_s + step_gradient
        w, steps = w + rate * speed_w, steps + rate * speed_s
    return BlockField(dict(zip(names, w.tolist())), steps)


# Page parts for the labelled pages: markup with a place for text. The made-up texts only need the length and marks of real ones.
MAIN_SHELLS = ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
               '<div id="post"><div class="entry-content">{}</div></div>', '<div class="story-body">{}</div>', "<section>{}</section>", "<div>{}</div>"]
MAIN_PARTS = ["<p>{long}</p>"] * 8 + ["<p><b>{long}<br>", "<p>{short}</p>", "<p>{word}.</p>", "<h2>{short}</h2>", "<blockquote>{long}</blockquote>",
              "<ul><li>{short}</li><li>{long}</li></ul>", "<p>{long} <a href='/x'>{word}</a> {short}</p>", "<pre>{short}</pre>",
              "<table><tr><td>{word}</td><td>{short}</td></tr></table>", "<div>{long}</div>"]
OTHER_PARTS = ["<nav><ul><li><a href='/a'>{word}</a></li><li><a href='/b'>{word}</a></li><li><a href='/c'>{word}</a></li></ul></nav>",
               "<header><h1>{short}</h1><p>{short}</p></header>", "<header><a href='/'>{word}</a></header>",
               '<div class="ad">{short}</div>', '<div class="advert"><p>{long}</p></div>', '<div class="sponsored"><a href="/s">{short}</a></div>',
               '<aside><h3>{word}</h3><p>{long}</p></aside>', '<div class="sidebar"><ul><li><a href="/r">{short}</a></li></ul></div>',
               '<div class="cookie-notice"><p>{long}</p><button>{word}</button></div>', '<div id="newsletter">{short}</div>',
               '<form><label>{word}</label><input name="q"><button>{word}</button><p>{short}</p></form>',
               '<section id="comments"><h2>{word}</h2><div class="comment"><p>{long}</p></div><div class="comment"><p>{short}</p></div></section>',
               '<div class="comments"><p>{long}</p><p>{long}</p></div>', '<div class="related"><a href="/z">{short}</a></div>',
               '<div class="breadcrumb"><a href="/">{word}</a> {word}</div>', '<div class="share">{word}</div>']
FOOTERS = ["<footer>&copy; {word}.example &middot; {short}</footer>", "<footer><p>{long}</p></footer>", '<div class="footer">Copyright {word} {short}</div>']


def labelled_pages(count: int = 400, seed: int = 5) -> list[tuple[list[Block], list[bool]]]:
    """Pages put together from known parts, with the label of every block."""
    draw = random.Random(seed)

    def fill(part: str, sign: str) -> str:
        def words(low: int, high: int, stop: str) -> str:
            n = draw.randint(low, high)
            return " ".join(sign + "x" * draw.randint(1, 8) + ("." if stop and draw.random() < 0.12 else "") for _ in range(n)) + stop
        makers = {"{word}": lambda: words(1, 2, ""), "{short}": lambda: words(3, 12, draw.choice(["", "."])), "{long}": lambda: words(15, 150, ".")}
        return re.sub(r"\{(?:word|short|long)\}", lambda m: makers[m[0]](), part)

    pages = []
    for _ in range(count):
        body = [f"<h1>{fill('{short}', 'm')}</h1>"] * draw.randint(0, 1) + [
            fill(draw.choice(MAIN_PARTS), "m") for _ in range(draw.choice([1, 2, 5, 12, 25]))]
        if draw.random() < 0.25:
            body.insert(draw.randint(0, len(body)), fill(draw.choice(OTHER_PARTS[3:]), "o"))
        before = [fill(p, "o") for p in draw.sample(OTHER_PARTS, draw.randint(0, 4))]
        after = [fill(p, "o") for p in draw.sample(OTHER_PARTS, draw.randint(0, 4))] + [fill(draw.choice(FOOTERS), "o")]
        if draw.random() < 0.05:  # a bare text, without any page around it
            before, after, body = [], [], [fill(draw.choice(["{long}", "<p>{long}</p>", "{short}"]), "m")]
        blocks = leaf_blocks("<html><body>" * bool(after) + "".join(before) + (draw.choice(MAIN_SHELLS) if after else "{}").format("".join(body)) + "".join(after))
        # The first letter of the made-up words tells which part a block came from.
        labels = [("m" in {w[0] for w in b.text.split() if w.strip(".").endswith("x")}) for b in blocks]
        featurise(blocks)
        pages.append((blocks, labels))
    return pages


def extract_main_text(pages: DataFrame, field: BlockField) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``, from the whole page.

    The blocks of the main text are joined by line breaks.  A page without
    markup is one block; null and empty pages, and pages without main text,
    give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [field.main_text(page) for page in batch[2].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")), fit_field(labelled_pages()))
