"""Pages with known main text, to learn extraction from.

Stored pages do not say which of their text is the article.  So their own sentences are laid
out anew, in the many ways in which sites arrange articles, menus, notices and comments.
"""

from __future__ import annotations

import random
import re
from html import escape

from strata.llm.dom import Page

#: Marks an element of a laid-out page as part of the article ("main") or not ("other").
MARKER = "data-part"

# For each kind of page part: the elements it comes in, and usual words in its class or id.
PARTS = {
    "main": (["article", "main", "div", "div", "section"],
             "article body content entry main page post story text article-body entry-content main-content post-content"),
    "menu": (["nav", "div", "ul"], "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tabs topnav"),
    "header": (["header", "div"], "banner brand header logo masthead site-header topbar"),
    "footer": (["footer", "div"], "bottom colophon copyright footer legal site-footer"),
    "sidebar": (["aside", "div", "section"], "more popular recommended related rail side sidebar tags trending widget"),
    "notice": (["div", "aside", "section"], "alert announcement consent cookie cookies gdpr message modal notice popup warning"),
    "advert": (["div", "aside", "section"], "ad ads advert advertisement banner promo promotion sponsor sponsored"),
    "form": (["form", "form", "div"], "contact form login newsletter search signup subscribe"),
    "comments": (["section", "div", "ol"], "comment-list comments discussion feedback reader-comments replies responses"),
    "share": (["div", "ul"], "follow share sharing social social-links"),
}
# Words in class names that say nothing about a part.
NEUTRAL = "block box col container grid inner item left right row section wrap wrapper".split()


class Layout:
    """Writes one page from ``sentences``; the same seed gives the same page."""

    def __init__(self, sentences: list[str], seed: int):
        self._random = random.Random(seed)
        self._sentences = sentences or ["-"]

    def _one_of(self, *choices):
        return self._random.choice(choices)

    def _often(self, share: float) -> bool:
        return self._random.random() < share

    def _short(self, most: int = 4) -> str:
        words = self._random.choice(self._sentences).split()
        return escape(" ".join(words[:self._random.randint(1, most)]))

    def _said(self, most: int) -> str:
        said = [escape(s) for s in self._random.choices(self._sentences, k=self._random.randint(1, most))]
        if self._often(0.25):
            at = self._random.randrange(len(said))
            said[at] = self._one_of("<b>{}</b>", "<a href='/x'>{}</a>", "<em>{}</em>", "{}<br>", "<b>{}").format(said[at])
        return " ".join(said)

    def _links(self, most: int, words: int) -> str:
        links = [f'<a href="/{i}">{self._short(words)}</a>' for i in range(self._random.randint(1, most))]
        return self._one_of("<ul><li>" + "</li><li>".join(links) + "</li></ul>", " | ".join(links), "<ul><li>" + "<li>".join(links) + "</ul>")

    def _part(self, kind: str, inner: str) -> str:
        elements, names = PARTS[kind]
        tag = self._random.choice(elements)
        named = self._random.choice(names.split()) if self._often(0.85) else self._random.choice(NEUTRAL)
        if self._often(0.2):
            named += self._one_of(" ", "-") + self._random.choice(NEUTRAL)
        # An element that says what it is needs no name.
        attribute = "" if tag not in ("div", "section", "ul", "ol") and self._often(0.6) else self._one_of(f' class="{named}"', f' id="{named}"')
        return f'<{tag}{attribute} {MARKER}="{"main" if kind == "main" else "other"}">{inner}</{tag}>'

    def _other(self, kind: str) -> str:
        heading = f"<h3>{self._short()}</h3>" if self._often(0.5) else ""
        if kind in ("menu", "share"):
            inner = self._links(10, 3)
        elif kind == "header":
            inner = self._one_of("<h1>{}</h1>", "<h2>{}</h2><p>", "<div>{}</div>", "<a href='/'>{}</a>").format(self._short()) + self._short(8)
        elif kind == "footer":
            inner = self._one_of("&copy; ", "<p>&copy; 2024 ", "") + self._short(12) + self._one_of("", " &middot; " + self._said(2), self._links(6, 3))
        elif kind == "sidebar":
            inner = heading + self._one_of(self._links(8, 9), f"<p>{self._said(2)}</p>" + self._links(3, 5))
        elif kind == "notice":
            inner = self._one_of("{}", "<p>{}</p>").format(self._said(2)) + self._one_of("", "<button>{}</button>", "<a href='#'>{}</a>").format(self._short(2))
        elif kind == "advert":
            inner = self._one_of("{}", "{}", "<p>{}</p>", "<a href='/buy'>{}</a>", "<h4>Ad</h4><p>{}</p>").format(self._said(3))
        elif kind == "form":
            inner = heading + self._one_of("", f"<p>{self._said(1)}</p>") + f"<label>{self._short()}</label><input name=q><button>{self._short(2)}</button>"
        else:
            inner = heading + "".join(
                self._one_of('<div class="comment"><b>{}</b> <p>{}</p></div>', "<li><cite>{}</cite><p>{}</p><a href='#'>Reply</a></li>", "<div><span>{}</span><div>{}</div></div>",
                             "<article class='comment'><h4>{}</h4><p>{}</p></article>").format(self._short(2), self._said(4))
                for _ in range(self._random.randint(1, 7)))
        return self._part(kind, inner)

    def _some(self, kinds: list[str], share: float) -> list[str]:
        return [self._other(kind) for kind in self._random.sample(kinds, len(kinds)) if self._often(share)]

    def _article(self) -> str:
        blocks = [self._one_of("<h1>{}</h1>", "<h1>{}</h1>", "<h2>{}</h2>", "<header><h1>{}</h1></header>").format(self._short(12))] if self._often(0.9) else []
        plain = self._one_of("<p>{}</p>", "<p>{}</p>", "<p>{}", "<div>{}</div>")
        for _ in range(self._random.randint(1, 14)):
            blocks.append(plain.format(self._said(7)))
            if self._often(0.15):
                blocks.append(self._one_of("<h2>{}</h2>", "<h3>{}</h3>", "<p>{}</p>", "<ul><li>{}</li><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>",
                                           "<figure><img src=x><figcaption>{}</figcaption></figure>", "<pre>{}</pre>",
                                           "<table><tr><td>{}</td><td>{}</td></tr></table>").format(self._short(9), self._short(9)))
        if self._often(0.35):
            blocks.insert(self._random.randint(1, len(blocks)), self._other(self._one_of("advert", "sidebar", "share", "notice", "form")))
        if self._often(0.2):
            blocks.append(self._other("comments"))
        return self._part("main", "".join(blocks))

    def page(self) -> str:
        before = self._some(["header", "menu", "notice", "advert", "form", "sidebar", "share"], 0.4)
        after = self._some(["sidebar", "comments", "advert", "form", "notice", "share", "menu"], 0.4) + self._some(["footer"], 0.8)
        inner = self._article()
        for _ in range(self._random.randint(0, 2)):
            name = self._random.choice(NEUTRAL + PARTS["main"][1].split())
            beside = self._some(["sidebar", "advert", "comments"], 0.15)
            inner = f'<div class="{name}">{inner}{"".join(beside)}</div>'
        return f"<html><body>{''.join(before)}{inner}{''.join(after)}</body></html>"


def sentences(page: Page, most: int = 400) -> list[str]:
    """Sentences of a page to lay out anew: the first ``most`` of them."""
    found = (s for text in page.text if text for s in re.split(r"(?<=[.!?]) ", text))
    return [s for s, _ in zip(found, range(most))]
