"""Web pages as trees of elements and blocks of text, with a description of each for a classifier."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np

from strata.functions.html import PageParser

# Elements that HTML shows inside a line; all others begin and end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr output picture q ruby rp rt "
    "s samp small source span strike strong sub sup time track tt u var wbr br".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
SKIPPED = frozenset("audio canvas datalist iframe math noframes noscript object script select style svg template "
                    "textarea title video".split())
# Elements that end when another of the same group begins beside them, and where to stop looking for it.
ENDED_BY_NEXT = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                 "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Buckets for the tag names and the words in class, id and role of an element and all around it.
TOKEN_BUCKETS = 192
#: A text counts for as much as one of this many characters at most, so that it can't hide all others.
LONG = 1000
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_END = re.compile(r"[.!?…](?=\s|$)")

# What is known of a node besides its tokens, in this order.
MEASURES = ("is_text", "depth", "chars", "density", "link_share", "links", "words", "sentences_a_word", "commas_a_word", "blocks",
            "share_of_page", "share_of_parent", "siblings", "like_siblings", "chars_before", "chars_after", "parent_density",
            "parent_link_share", "parent_words", "is_heading", "is_paragraph", "is_item")
WIDTH = len(MEASURES) + TOKEN_BUCKETS


class Page(PageParser):
    """A page's block elements and texts in order; ``parent[i] < i``, and -1 for the root.

    Nested blocks and missing end tags are settled as browsers do.  Inline elements are part of their block.
    """

    def __init__(self, html: str, marker: str | None = None):
        super().__init__()
        self.parent, self.tag, self.depth = [-1], ["html"], [0]
        self.text: list[str | None] = [None]
        self.tokens, self.link_chars = [1 << _bucket("html")], [0]
        self.marked: list[str | None] = [None]
        self._marker = marker
        self._open = [0]
        self._run: list[str] = []
        self._linked = 0
        self._in_link: int | None = None
        self._skipping: str | None = None
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._run).split())
        if text:
            self._add("#text", text, 0, None)
            self.link_chars[-1] = min(self._linked, len(text))
        self._run, self._linked = [], 0

    def _add(self, tag: str, text: str | None, tokens: int, marked: str | None) -> int:
        up = self._open[-1]
        self.parent.append(up)
        self.tag.append(tag)
        self.text.append(text)
        self.depth.append(self.depth[up] + 1)
        self.tokens.append(self.tokens[up] | tokens)
        self.link_chars.append(0)
        self.marked.append(marked or self.marked[up])
        return len(self.tag) - 1

    def _leave(self, at: int) -> None:
        """Close the open elements from place ``at`` on."""
        self._end_block()
        if self._in_link is not None and self._in_link > at:
            self._in_link = None
        del self._open[at:]

    def _find(self, tags, until=()) -> int | None:
        for at in range(len(self._open) - 1, 0, -1):
            tag = self.tag[self._open[at]]
            if tag in tags:
                return at
            if tag in until:
                return None
        return None

    def handle_startendtag(self, tag, attrs):
        if tag not in ("svg", "math"):  # there the slash does end the element
            super().handle_startendtag(tag, attrs)

    def handle_starttag(self, tag, attrs):
        if self._skipping:
            return
        if tag in SKIPPED:
            self._skipping = tag
        elif tag in INLINE:
            if tag == "br":
                self._run.append(" ")
            elif tag == "a":
                self._in_link = len(self._open)
        elif tag != "html":
            same, until = ENDED_BY_NEXT.get(tag, ({"p"}, {"td", "th", "li", "button"}))
            at = self._find(same, until)
            if at is not None:
                self._leave(at)
            self._end_block()
            if tag not in VOID:
                tokens, marked = 1 << _bucket(tag), None
                for name, value in attrs:
                    if name == self._marker:
                        marked = value
                    elif name in ("class", "id", "role") and value:
                        for word in _WORD.findall(value):
                            tokens |= 1 << _bucket(word.lower())
                self._open.append(self._add(tag, None, tokens, marked))

    def handle_endtag(self, tag):
        if self._skipping:
            if tag == self._skipping:
                self._skipping = None
        elif tag == "a":
            self._in_link = None
        elif tag not in INLINE:
            at = self._find({tag})
            if at is None:
                self._end_block()
            else:
                self._leave(at)

    def handle_data(self, data):
        if not self._skipping:
            self._run.append(data)
            if self._in_link is not None:
                self._linked += len(data.strip())

    def features(self) -> np.ndarray:
        """A row for each node: :data:`MEASURES`, then its token buckets."""
        n = len(self.tag)
        parent = np.array(self.parent)
        is_text = np.array([t is not None for t in self.text])
        own = np.zeros((n, 7))  # chars, link chars, links, words, sentence ends, commas, blocks
        for i, text in enumerate(self.text):
            if text is not None:
                part = min(1, LONG / len(text))
                own[i] = (len(text) * part, self.link_chars[i] * part, self.link_chars[i] > 0, (text.count(" ") + 1) * part,
                          len(_SENTENCE_END.findall(text)) * part, text.count(",") * part, 1)
        total, nodes = own.copy(), np.ones(n)
        for i in range(n - 1, 0, -1):
            total[parent[i]] += total[i]
            nodes[parent[i]] += nodes[i]
        chars, links, words = total[:, 0], total[:, 1], np.maximum(total[:, 3], 1)
        up = np.maximum(parent, 0)
        siblings, like, prev_chars, next_chars = (np.zeros(n) for _ in range(4))
        last: dict[int, int] = {}
        kinds: dict[tuple[int, str], int] = {}
        for i in range(1, n):
            at = self.parent[i]
            if at in last:
                prev_chars[i], next_chars[last[at]] = chars[last[at]], chars[i]
            last[at] = i
            siblings[at] += 1
            kinds[at, self.tag[i]] = kinds.get((at, self.tag[i]), 0) + 1
        for i in range(1, n):
            like[i] = kinds[self.parent[i], self.tag[i]]
        # A text alone in its element is described by the element it fills.
        holder = np.array([self.tag[up[i]] if is_text[i] else self.tag[i] for i in range(n)])
        density, link_share = np.log1p(chars / nodes), links / np.maximum(chars, 1)
        measures = [is_text, self.depth, np.log1p(chars), density, link_share, np.log1p(total[:, 2]), np.log1p(words),
                    total[:, 4] / words, total[:, 5] / words, np.log1p(total[:, 6]),
                    chars / max(chars[0], 1), chars / np.maximum(chars[up], 1), np.log1p(siblings[up]), np.log1p(like),
                    np.log1p(prev_chars), np.log1p(next_chars), density[up], link_share[up], np.log1p(words[up]),
                    np.isin(holder, list(HEADINGS)), holder == "p", np.isin(holder, ["li", "td", "dd", "dt"])]
        masks = b"".join(mask.to_bytes(TOKEN_BUCKETS // 8, "little") for mask in self.tokens)
        tokens = np.unpackbits(np.frombuffer(masks, dtype=np.uint8), bitorder="little").reshape(n, TOKEN_BUCKETS)
        return np.column_stack([*measures, tokens]).astype(np.float32)


def _bucket(word: str) -> int:
    return crc32(word.encode()) % TOKEN_BUCKETS
