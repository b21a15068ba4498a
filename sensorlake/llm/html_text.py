"""Main text of web pages by a tree-structured graphical model.

The block elements of a page form a tree.  Each has an unobserved label, content
or not.  Its tag, class names, text and links speak for one label (node
potentials); parents and children tend to agree (edge potentials).  Sum-product
messages, first up and then down the tree, give each element's exact
probability of being content.  Both potentials are trained from labelled pages.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from sensorlake.llm.rows import map_rows

_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html iframe legend li main menu nav ol option p pre
    search section select summary table tbody td textarea tfoot th thead tr ul button""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Not the head itself: its end tag may be missing, and text that stands directly in it belongs to the body.
_HIDDEN = frozenset("script style template noscript svg object iframe title select textarea".split())
_ENDS_PARAGRAPH = _BLOCKS - {"option", "button", "select", "textarea", "iframe", "legend", "caption"}
#: A start tag also ends an open element of its group, up to the enclosing list or table.
_SIBLINGS = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "option": ("option",),
             "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_ENCLOSING = frozenset("ul ol dl table select menu body".split())
LABEL = "data-content"


class Page(HTMLParser):
    """Block elements of a page in page order, and the text blocks they own."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.names, self.letters, self.linked, self.labels = [-1], [["body"]], [0], [0], [False]
        self.texts: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = [("", 0)]
        self.count: Counter[str] = Counter()  # open elements by tag
        self.hidden = self.links = 0
        self.fresh = True
        self.feed(html)
        self.close()

    def parse_marked_section(self, i, report=1):
        """Reads ``<![...``; browsers take an unknown kind for a comment up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _pop(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.hidden -= tag in _HIDDEN
            self.links -= tag == "a"
            self.fresh |= tag in _BLOCKS
            self.count[tag] -= 1
        del self.open[depth:]

    def _last(self, tags: tuple[str, ...], until: frozenset[str] = frozenset()) -> int:
        if not any(map(self.count.__getitem__, tags)):
            return 0
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                return depth
            if self.open[depth][0] in until:
                break
        return 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCKS:
            self.fresh = True
            if tag in _ENDS_PARAGRAPH and (depth := self._last(("p",), _ENCLOSING | {"td", "li", "div"})):
                self._pop(depth)
            if tag in _SIBLINGS and (depth := self._last(_SIBLINGS[tag], _ENCLOSING)):
                self._pop(depth)
        elif tag == "br":
            self._add(" ")
        if tag in _VOID:
            return
        node = self.open[-1][1]
        if tag in _BLOCKS:
            attributes = dict(attrs)
            words = " ".join(attributes.get(a) or "" for a in ("class", "id", "role"))
            self.parents.append(node)
            self.names.append([tag, *(f".{w.lower()}" for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", words))])
            self.letters.append(0)
            self.linked.append(0)
            self.labels.append(self.labels[node] if LABEL not in attributes else attributes[LABEL] == "1")
            node = len(self.parents) - 1
        self.open.append((tag, node))
        self.count[tag] += 1
        self.hidden += tag in _HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if depth := self._last((tag,)):
            self._pop(depth)
        if tag in _BLOCKS:
            self.fresh = True

    def handle_data(self, data):
        if not self.hidden:
            self._add(data)

    def _add(self, text: str) -> None:
        if self.hidden:
            return
        node = self.open[-1][1]
        if self.fresh and not text.isspace():
            self.texts.append((node, []))
            self.fresh = False
        if self.texts and not self.fresh:
            self.texts[-1][1].append(text)
        self.letters[node] += len(text)
        self.linked[node] += len(text) * bool(self.links)

    def features(self) -> list[list[str]]:
        """What each element shows: tag, class words, amount of text, share of links (with all that is inside)."""
        letters, linked = self.letters[:], self.linked[:]
        for node in range(len(letters) - 1, 0, -1):
            letters[self.parents[node]] += letters[node]
            linked[self.parents[node]] += linked[node]
        shown = []
        for names, n, in_links in zip(self.names, letters, linked):
            share = in_links / n if n else 0
            size = "long" if n > 400 else "medium" if n > 80 else "short"
            shown.append([*names, size, "links" if share > 0.6 else "some links" if share > 0.25 else "few links"])
        return shown


def _weights(log_odds: float) -> tuple[float, float]:
    """Weights of no and yes in the ratio of ``log_odds``; the greater one is 1, so neither overflows."""
    smaller = math.exp(-abs(log_odds))
    return (smaller, 1.0) if log_odds > 0 else (1.0, smaller)


class ContentModel:
    """Node weights and edge potentials, trained from pages whose content is marked by ``LABEL``."""

    def __init__(self, pages: list[str]):
        parsed = [Page(html) for html in pages]
        rows = [(names, page.labels[i]) for page in parsed for i, names in enumerate(page.features())]
        vocabulary = {name: i for i, name in enumerate(sorted({n for names, _ in rows for n in names}))}
        x = np.zeros((len(rows), len(vocabulary)))
        for row, (names, _) in zip(x, rows):
            row[[vocabulary[n] for n in names]] = 1
        y = np.array([label for _, label in rows], float)
        weights = np.zeros(x.shape[1])
        for _ in range(20):  # Newton steps of a ridge logistic model
            p = 1 / (1 + np.exp(-x @ weights))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.3 * np.eye(len(weights))
            weights -= np.linalg.solve(hessian, x.T @ (p - y) + 0.3 * weights)
        self.weights = {name: float(weights[i]) for name, i in vocabulary.items()}
        # Edge potentials: how much more often a pair of labels meets than by chance.
        pairs = np.ones((2, 2))
        for page in parsed:
            for node, parent in enumerate(page.parents[1:], 1):
                pairs[int(page.labels[parent]), int(page.labels[node])] += 1
        pairs /= pairs.sum()
        self.edges = (pairs / np.outer(pairs.sum(1), pairs.sum(0))).tolist()

    def marginals(self, page: Page) -> list[float]:
        """Probability of being content for each element, by messages up and down the tree."""
        (no_no, no_yes), (yes_no, yes_yes) = self.edges
        get, parents = self.weights.get, page.parents
        # Log-odds: the odds of an element with thousands of children exceed any float.
        odds = [sum(get(n, 0.0) for n in names) for names in page.features()]
        up = [0.0] * len(odds)
        for node in range(len(odds) - 1, 0, -1):  # log-odds of the parent as the subtree sees them
            no, yes = _weights(odds[node])
            up[node] = math.log((yes_no * no + yes_yes * yes) / (no_no * no + no_yes * yes))
            odds[parents[node]] += up[node]
        for node in range(1, len(odds)):
            no, yes = _weights(odds[parents[node]] - up[node])
            odds[node] += math.log((no_yes * no + yes_yes * yes) / (no_no * no + yes_no * yes))
        return [yes / (no + yes) for no, yes in map(_weights, odds)]

    def main_text(self, html: str | None) -> str:
        page = Page(html or "")
        content = self.marginals(page)
        blocks = (" ".join("".join(parts).split()) for node, parts in page.texts if content[node] >= 0.5)
        return "\n\n".join(filter(None, blocks))


#: Class words of page parts that are not the article, by part.
OTHER_PARTS = {
    "nav": "nav menu navigation breadcrumb pagination toolbar links", "header": "header masthead logo top branding site",
    "footer": "footer copyright bottom legal colophon", "aside": "sidebar aside widget related recommended popular trending rail",
    "notice": "cookie notice banner consent gdpr alert popup modal overlay", "advert": "ad ads advert advertisement sponsor sponsored promo promotion",
    "form": "form search newsletter subscribe signup login contact", "comments": "comments comment reply respondent discussion disqus replies",
    "share": "share social follow buttons tags meta",
}
ARTICLE_PARTS = "content article post entry story body text main page".split()


def labelled_pages(n: int = 240, seed: int = 7) -> list[str]:
    """Made-up pages in common layouts, with their article marked by ``LABEL``; the text is filler."""
    pick = random.Random(seed)

    def words(low, high):
        return " ".join("x" * pick.randint(2, 9) for _ in range(pick.randint(low, high))) + "."

    def links(low, high):
        return "".join(f"<li><a href='#'>{words(1, 3)}</a></li>" for _ in range(pick.randint(low, high)))

    def other(part):
        name = pick.choice(OTHER_PARTS[part].split())
        tag = part if part in ("nav", "header", "footer", "aside", "form") and pick.random() < 0.6 else pick.choice(["div", "div", "section", "ul" if part == "nav" else "div"])
        named = f' class="{name}"' if tag in ("div", "section", "ul") or pick.random() < 0.4 else ""
        inner = {"nav": lambda: f"<ul>{links(3, 9)}</ul>", "comments": lambda: "".join(f"<div class='{name}'><p>{words(5, 60)}</p></div>" for _ in range(pick.randint(1, 5))),
                 "aside": lambda: f"<h3>{words(1, 4)}</h3>" + pick.choice([f"<ul>{links(2, 8)}</ul>", f"<p>{words(5, 70)}</p>"])}
        body = inner.get(part, lambda: pick.choice([words(2, 25), f"<p>{words(3, 40)}</p>", f"<p>{words(2, 15)}<a href='#'>{words(1, 3)}</a></p>"]))()
        return f'<{tag}{named} {LABEL}="0">{body}</{tag}>'

    def article():
        parts = [f"<h1>{words(2, 12)}</h1>"] * (pick.random() < 0.8)
        for _ in range(pick.randint(1, 9)):
            parts.append(pick.choice([f"<p>{words(1, 120)}</p>"] * 6 + [
                f"<h2>{words(1, 8)}</h2>", f"<ul><li>{words(2, 20)}</li><li>{words(2, 20)}</li></ul>", f"<blockquote><p>{words(5, 40)}</p></blockquote>",
                f"<pre>{words(3, 30)}</pre>", f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>",
                f"<p>{words(5, 30)}<a href='#'>{words(1, 4)}</a> {words(3, 20)}</p>", f"<figure><figcaption>{words(2, 12)}</figcaption></figure>"]))
        if pick.random() < 0.3:
            parts.insert(pick.randint(1, len(parts)), other(pick.choice(["advert", "share", "aside", "form"])))
        tag = pick.choice(["article", "article", "main", "div", "div", "section", "td"])
        named = f' class="{pick.choice(ARTICLE_PARTS)} {pick.choice(ARTICLE_PARTS)}"' if tag not in ("article", "main") or pick.random() < 0.3 else ""
        inner = f'<{tag}{named} {LABEL}="1">{"".join(parts)}</{tag}>'
        return f"<table><tr>{inner}</tr></table>" if tag == "td" else inner

    pages = []
    for _ in range(n):
        before = [other(p) for p in ("header", "nav", "notice", "advert") if pick.random() < 0.6]
        after = [other(p) for p in ("share", "comments", "aside", "advert", "form", "footer") if pick.random() < 0.5]
        pick.shuffle(before)
        wrap = pick.choice(["{}", "<div id='page'>{}</div>", "<div class='container'><div class='row'>{}</div></div>"])
        pages.append(f"<html><body>{wrap.format(''.join([*before, article(), *after]))}</body></html>")
    return pages


def extract_text(pages: DataFrame, labelled: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``: the main text of the whole ``html``.

    Blocks stand in page order with an empty line between them; white space
    inside a block is one space.  A null or empty page, or one without an
    article, has an empty text.  ``labelled`` replaces the built-in training pages.
    """
    model = ContentModel(labelled or labelled_pages())
    return map_rows(pages, ["html"], "text string", lambda: lambda html: (model.main_text(html),), keep)
