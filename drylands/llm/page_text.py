"""Extract the main text of web pages with a conditional random field over their blocks.

A page is read as its sequence of leaf blocks.  Each block's place among the
page's elements and the look of its text speak for or against main text, and its
neighbours' tags do too, since main text comes in stretches.  The weights are
learned from labelled pages; the best sequence of tags is found by Viterbi.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drylands.llm.blocks import Block, leaf_blocks
from drylands.llm.common import read_table
from drylands.llm.tagger import log_sum


def traits(blocks: list[Block]) -> Iterator[list[str]]:
    """What the model sees of each block."""
    main = {"in article", "in main"} & set().union(*(b.traits for b in blocks))
    for b in blocks:
        words = b.text.count(" ") + 1
        yield ["any", *b.traits, f"as {b.tag}", f"part {b.part}", *(f"out{t[2:]}" for t in main - b.traits),
               "short" if words < 4 else "line" if words < 12 else "passage" if words < 40 else "long",
               "links" if b.linked > 0.6 else "some links" if b.linked else "no links",
               "sentence" if b.text[-1] in ".!?:…\"'”»)" else "no sentence", *(["sign"] if b.text[0] in "©®™" else [])]


@dataclass
class PageModel:
    """Weight of each trait for main text, and of each move between tags (0: other, 1: main)."""

    weights: dict[str, float]
    moves: np.ndarray

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The most likely tag of each block, given all of the page."""
        (stay, enter), (leave, go_on) = self.moves.tolist()
        other, main, back = 0.0, 0.0, []
        for own in traits(blocks):
            back.append((main + leave > other + stay, main + go_on > other + enter))
            other, main = max(other + stay, main + leave), max(other + enter, main + go_on)
            main += sum(self.weights.get(t, 0.0) for t in own)
        tag, out = main > other, []
        for came in reversed(back):
            out.append(tag)
            tag = came[tag]
        return out[::-1]

    def text(self, html: str | None) -> str:
        blocks = leaf_blocks(html, self.weights)
        return "\n".join(b.text for b, main in zip(blocks, self.main_blocks(blocks), strict=True) if main)


def train(pages: Iterable[str], steps: int = 120, rate: float = 0.2, decay: float = 0.0002, rare: int = 3) -> PageModel:
    """Fit the model to pages whose elements are labelled by the attribute ``data-main``; unlabelled blocks are no main text.

    Maximum likelihood with a penalty on large weights, by Adam over all pages
    at once.  Traits seen on fewer than ``rare`` pages are left out.
    """
    read = [b for b in map(leaf_blocks, pages) if b]
    seen = [list(traits(b)) for b in read]
    count = pd.Series([t for page in seen for t in set().union(*page)]).value_counts()
    names = {t: i for i, t in enumerate(sorted(count.index[count >= rare]))}
    longest, n = max(map(len, read)), len(read)
    truth, there = np.zeros((longest, n), np.int64), np.zeros((longest, n), bool)
    at, which = [], []
    for j, (blocks, page) in enumerate(zip(read, seen, strict=True)):
        there[:len(blocks), j] = True
        truth[:len(blocks), j] = [bool(b.label) for b in blocks]
        for i, own in enumerate(page):
            known = [names[t] for t in own if t in names]
            at += [i * n + j] * len(known)
            which += known
    at, which = np.array(at), np.array(which)
    both = there[1:] & there[:-1]
    seen_moves = np.bincount((2 * truth[:-1] + truth[1:])[both], minlength=4).reshape(2, 2)
    w = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        moves = w[-4:].reshape(2, 2)
        score = np.zeros((longest, n, 2))
        score[:, :, 1] = np.bincount(at, w[which], longest * n).reshape(longest, n)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[t] = np.where(there[t][:, None], log_sum(ahead[t - 1][:, :, None] + moves, 1) + score[t], ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            after = log_sum(moves + (score[t + 1] + behind[t + 1])[:, None, :], 2)
            behind[t] = np.where(there[t + 1][:, None], after, behind[t + 1])
        norm = log_sum(ahead[-1], 1)
        chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - norm) * there
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (score + behind)[1:, :, None, :] - norm[:, None, None])
        gradient = np.concatenate((np.bincount(which, (chance - truth).ravel()[at], len(names)),
                                   (pairs[both].sum(0) - seen_moves).ravel())) / n + decay * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        w = w - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return PageModel(dict(zip(names, w.tolist(), strict=False)), w[-4:].reshape(2, 2))


#: Parts of a page besides its main text: elements, and words of their class or id, that are usual for each.
AROUND = {
    "menu": (["nav", "div", "ul"], "menu nav navigation navbar topbar breadcrumb breadcrumbs tabs toc"),
    "header": (["header", "div"], "header masthead branding logo site top"),
    "notice": (["div", "section", "aside"], "cookie consent notice banner alert gdpr popup modal message"),
    "advert": (["div", "aside", "section"], "ad ads advert advertisement sponsor sponsored promo promotion adsense"),
    "form": (["form", "div"], "newsletter subscribe signup login search contact form"),
    "share": (["div", "ul"], "share social follow tools buttons"),
    "sidebar": (["aside", "div"], "sidebar aside widget related recommended popular tags recent more"),
    "comments": (["section", "div", "ol"], "comments comment discussion replies reply responses respond disqus"),
    "footer": (["footer", "div"], "footer copyright legal bottom colophon imprint"),
}
MAIN = "content article post entry story text body main page single"


def labelled_pages(n: int = 600, seed: int = 5) -> Iterator[str]:
    """Pages to train on, made up from common layouts and meaningless words; the main text is labelled."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulnrstdmcpgbhfv", k=rng.randint(1, 10))) for _ in range(3000)]
    say = lambda low, high: " ".join(rng.choices(words, k=rng.randint(low, high))).capitalize()
    sentences = lambda most: " ".join(say(2, 22) + rng.choice("....!?") for _ in range(rng.randint(1, most)))

    def named(kind_words: str, chance: float = 0.8) -> str:
        own = rng.sample(kind_words.split(), rng.randint(1, 2))
        return f' {rng.choice(["class", "class", "id"])}="{rng.choice("- _").join(own)}"' if rng.random() < chance else ""

    def part(kind: str, inside: bool = False) -> str:
        tags, kind_words = AROUND[kind]
        tag = rng.choice(tags)
        links = "".join(f'<li><a href="/">{say(1, 4)}</a></li>' for _ in range(rng.randint(1, 9)))
        if kind in ("menu", "share"):
            inner = links if tag == "ul" else f"<ul>{links}</ul>"
        elif kind == "comments":
            own = lambda text: f'<li{named("comment reply", 0.5)}>{text}</li>' if tag == "ol" else \
                f'<{rng.choice(["div", "article"])}{named("comment reply", 0.5)}>{text}</div>'
            inner = "".join(own(f"<p>{sentences(4)}</p>") for _ in range(rng.randint(1, 6)))
        elif kind == "form":
            inner = f"<label>{say(1, 5)}</label><input><button>{say(1, 2)}</button>" + f"<p>{sentences(2)}</p>" * rng.randint(0, 1)
        elif kind == "footer":
            inner = rng.choice(["&copy; ", "", "<p>"]) + sentences(2) + f"<ul>{links}</ul>" * rng.randint(0, 1)
        elif kind == "sidebar":
            inner = f"<h3>{say(1, 4)}</h3>" + rng.choice([f"<ul>{links}</ul>", f"<p>{sentences(3)}</p>"])
        else:
            inner = rng.choice(["{}", "<p>{}</p>", "<h2>{}</h2>"]).format(rng.choice([sentences(3), say(1, 5)]))
        plain = tag in ("div", "section", "ul", "ol") or inside
        return f'<{tag}{named(kind_words, 1.0 if plain else 0.6)} data-main="no">{inner}</{tag}>'

    def passage() -> str:
        kind = rng.random()
        text = sentences(9)
        if kind < 0.75:
            return f"<p>{text}" + "</p>" * (rng.random() < 0.8)
        if kind < 0.81:
            return f"<p>{say(1, 6)}</p>"
        if kind < 0.87:
            return f"<h{(level := rng.randint(2, 4))}>{say(1, 8)}</h{level}>"
        if kind < 0.93:
            return "<ul>" + "".join(f"<li>{say(1, 14)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>"
        return rng.choice(["<blockquote>{}</blockquote>", "<p><a href='/'>{}</a></p>", "<pre>{}</pre>", "<table><tr><td>{}</table>",
                           "<figure><figcaption>{}</figcaption></figure>"]).format(text)

    def some(kinds: str, chance: float, inside: bool = False) -> str:
        return "".join(part(k, inside) for k in kinds.split() if rng.random() < chance)

    for _ in range(n):
        title = f"<h1>{say(1, 14)}</h1>" * (rng.random() < 0.9)
        passages = [passage() for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8, 15]))]
        if rng.random() < 0.3:
            passages.insert(rng.randint(0, len(passages)), some("advert share form sidebar notice", 0.3, inside=True))
        body = title + "".join(passages) + some("share comments", 0.15, inside=True)
        shape = rng.random()
        if shape < 0.45:
            body = f'<article{named(MAIN, 0.4)} data-main="yes">{body}</article>'
        elif shape < 0.65:
            body = f'<main{named(MAIN, 0.4)} data-main="yes">{body}</main>'
        else:
            body = f'<div{named(MAIN, 0.9)} data-main="yes">{body}</div>'
        if rng.random() < 0.3:
            body = f"<{(outer := rng.choice(['main', 'div', 'section']))}>{body}{some('comments sidebar', 0.3)}</{outer}>"
        yield (f"<html><head><title>{say(1, 9)}</title></head><body>{some('notice header menu advert form', 0.5)}{body}"
               f"{some('share comments sidebar advert form', 0.35)}{some('footer', 0.85)}{some('notice', 0.1)}</body></html>")


def extract_text(pages: DataFrame, model: PageModel, html: str = "html") -> DataFrame:
    """The same rows with ``text``, the page's main text, and ``n_chars``, its length, in place of the HTML.

    Blocks of main text are joined by line feeds, white space within a block is
    one space.  Null and empty pages, and pages without main text, have an empty text.
    Repeated rows are repeated, an empty table gives an empty one, and of other
    columns only those named ``text`` or ``n_chars`` are replaced.
    """
    @F.pandas_udf("string")
    def main_text(pages: pd.Series) -> pd.Series:
        return pages.map(model.text)

    found = pages.withColumn("text", main_text(F.col(html)))
    return found.withColumn("n_chars", F.length("text").cast("long")).drop(*({html} - {"text", "n_chars"}))


def page_text_report(spark, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, train(labelled_pages())).select("page_id", "url", "text", "n_chars")
