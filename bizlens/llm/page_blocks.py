"""Text blocks of web pages, with what their markup says about them."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements that begin and end a block of text; others only mark up words inside one.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead title tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text for readers.
SILENT_TAGS = frozenset("script style template noscript svg math iframe object textarea select canvas audio video title head".split())
# Elements whose content is read as plain characters up to their end tag.
RAW_TAGS = frozenset("script style textarea title iframe noscript".split())
HEAD_TAGS = frozenset("title meta link base style script noscript template".split())

# Words in classes, ids and roles that hint at a block's purpose.
HINTS = {
    "content": "article content entry post story body text main prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager tabs toc skip",
    "header": "header masthead banner topbar logo branding",
    "footer": "footer copyright legal contentinfo colophon",
    "sidebar": "sidebar aside widget complementary rail related recommended popular trending recent tags categories archive",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay toast announcement warning message dialog",
    "advert": "ad ads advert advertisement adverts sponsor sponsored promo promotion banner outbrain taboola",
    "form": "form search login signup signin subscribe subscription newsletter register contact",
    "comments": "comment comments respond reply replies disqus discussion feedback reviews",
    "share": "share sharing social follow like tweet print toolbar buttons",
    "hidden": "hidden invisible",
}
HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}


# An element's start or end with its attributes. Possessive repeats keep broken markup from being read again and again.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?![^\s/])""", re.IGNORECASE)


class Block(NamedTuple):
    """A stretch of text; ``marks`` names the elements around it and their hints, ``linked`` counts its characters in links."""

    text: str
    marks: frozenset[str]
    linked: int


@lru_cache(1 << 14)
def hints(attributes: str) -> frozenset[str]:
    """What an element's classes, ids and roles hint at, and whether it is hidden."""
    found = set()
    for name, *values in ATTRIBUTE.findall(attributes):
        value = "".join(values)
        if name.lower() == "hidden" or name.lower() == "style" and re.search(r"display\s*:\s*none", value):
            found.add("~hidden")
        elif name.lower() != "style":
            words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)
            found.update("~" + HINT_OF[w.lower()] for w in words if w.lower() in HINT_OF)
    return frozenset(found)


class BlockReader:
    """Splits one page into blocks in one pass; markup that is broken or cut off never stops it."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.counts: Counter = Counter()
        self.silent = 0
        self.pieces: list[str] = []
        self.linked = 0

    def read(self, html: str) -> list[Block]:
        at, unended = 0, set()
        while at < len(html):
            mark = html.find("<", at)
            if mark < 0:
                self.text(html[at:])
                break
            if mark > at:
                self.text(html[at:mark])
            after = html[mark + 1: mark + 2]
            if html.startswith("<!--", mark):
                end = html.find("-->", mark + 2)
                at = end + 3 if end >= 0 else len(html)
            elif after in ("!", "?") or after == "/" and not html[mark + 2: mark + 3].isalpha():
                end = html.find(">", mark)
                at = end + 1 if end >= 0 else len(html)
            elif not (after.isascii() and after.isalpha() or after == "/"):
                self.text("<")
                at = mark + 1
            elif tag := TAG.match(html, mark):
                at, name = tag.end(), tag[2].lower()
                if tag[1]:
                    self.end(name)
                    continue
                self.start(name, tag[3])
                if name in RAW_TAGS and name not in unended:
                    end = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                    if end:
                        at = end.start()
                    else:
                        unended.add(name)
            else:
                break  # The page is cut off inside a tag.
        self.end_block()
        return self.blocks

    def text(self, text: str) -> None:
        if not self.silent:
            text = unescape(text)
            self.pieces.append(text)
            if self.counts["a"]:
                self.linked += len(text)

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.blocks.append(Block(text, self.open[-1][1], self.linked))
            self.pieces, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if self.counts["head"] and tag not in HEAD_TAGS:
            self.end("head")
        if tag in BLOCK_TAGS:
            self.end_block()
            # A paragraph ends where the next block begins.
            for at in range(len(self.open) - 1, max(len(self.open) - 9, 0), -1):
                if self.open[at][0] == "p":
                    self.close_from(at)
                    break
                if self.open[at][0] in BLOCK_TAGS:
                    break
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID_TAGS:
            return
        around = self.open[-1][1]
        if tag in BLOCK_TAGS and tag not in around:
            around = around | {tag}
        if attributes and ATTRIBUTE.search(attributes) and not (found := hints(attributes)) <= around:
            around = around | found
        self.open.append((tag, around))
        self.counts[tag] += 1
        self.silent += tag in SILENT_TAGS

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.counts[tag]:
            at = len(self.open) - 1
            while self.open[at][0] != tag:
                at -= 1
            if any(t in BLOCK_TAGS for t, _ in self.open[at:]):
                self.end_block()
            self.close_from(at)

    def close_from(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.counts[tag] -= 1
            self.silent -= tag in SILENT_TAGS
        del self.open[at:]


def read_blocks(html: str | None) -> list[Block]:
    return BlockReader().read(html or "")
