"""Web pages as sequences of leaf blocks: the stretches of text between block elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements that begin and end a block; all others run within a line.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol optgroup option p pre
    search section select summary table tbody td textarea tfoot th thead tr ul""".split())
#: Elements whose content is never shown as text of the page.
UNSEEN = frozenset("audio canvas iframe noscript object script style svg template title video".split())
#: An element of one of these kinds ends an open one of the kinds given, up to the nearest element named last.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
#: Elements that say what the part of the page inside them is for.
PARTS = frozenset("article aside footer form header main nav section".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A leaf block: its text, the share of link text in it, and its element's tag, part of the page, traits and label."""

    text: str
    linked: float
    tag: str
    part: str
    traits: frozenset[str]
    label: bool | None


class Page(HTMLParser):
    """Reads one page into ``blocks``.

    Traits are the tags of a block's ancestors and the words in their class, id
    and role; only those in ``known`` are kept, if it is given.  An attribute
    ``data-main`` labels an element's blocks as main text, or as none with the value ``no``.
    """

    def __init__(self, known: Container[str] | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.known, self.blocks = known, []
        self.open: list[tuple[str, str, frozenset[str], bool | None]] = [("", "", frozenset(), None)]  # block elements
        self.count = Counter()  # of open elements, by tag
        self.pieces: list[str] = []
        self.linked, self.in_link, self.unseen = 0, False, 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, min(1.0, self.linked / len(text)), *self.open[-1]))
        self.pieces, self.linked = [], 0

    def end_element(self, tags: Container[str], within: Container[str] = ()) -> None:
        """End the innermost open element of ``tags`` and all inside it, unless one of ``within`` is among these."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                self.count.subtract(e[0] for e in self.open[depth:])
                del self.open[depth:]
                return
            if self.open[depth][0] in within:
                return

    def traits(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        found = {f"in {tag}"} - {"in html", "in body"}
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                found.update(f"named {w.lower()}" for w in WORD.findall(value))
            elif name == "hidden":
                found.add("hidden")
        return found if self.known is None else {t for t in found if t in self.known}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            if self.count["p"]:
                self.end_element({"p"})
            if tag in ENDS and any(self.count[t] for t in ENDS[tag][0]):
                self.end_element(*ENDS[tag])
            _, part, above, label = self.open[-1]
            own = self.traits(tag, attrs)
            if (mark := dict(attrs).get("data-main", "")) != "":
                label = mark != "no"
            self.open.append((tag, tag if tag in PARTS else part, above if own <= above else above | own, label))
            self.count[tag] += 1
        elif tag in UNSEEN:
            self.unseen += 1
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "hr":
            self.end_block()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN:  # such as <svg/>
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
            if self.count[tag]:
                self.end_element({tag})
        elif tag in UNSEEN:
            self.unseen = max(0, self.unseen - 1)
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            self.linked += len(data.strip()) if self.in_link else 0


def leaf_blocks(html: str | None, known: Container[str] | None = None) -> list[Block]:
    page = Page(known)
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.blocks
