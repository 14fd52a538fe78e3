"""Read web pages as trees of blocks, and align two such trees.

A tree is made of lists: an element is ``[tag, child, ...]`` and a text ``[name, number,
length]``, where equal texts have equal names and ``number`` counts the page's texts. Inline markup
is part of the text around it. What is never part of an article, by its tag or by what its
class, id or role says, is left out.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape

import numpy as np

# Elements that never hold an article's text.
DROPPED_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe input math menu nav noscript object option "
    "script select style svg template textarea title video".split()
)
# Words in an element's class, id or role that mark it as something other than the article.
DROPPED_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disclaimer disqus footer form gdpr hidden login menu modal nav navbar navigation "
    "newsletter notice notices notification overlay pager pagination popup promo promotion recommended related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
# The same outside an article only: within, a header holds its title.
DROPPED_OUTSIDE = frozenset({"header", "masthead"})

BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header "
    "hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
) | DROPPED_TAGS
_ARTICLES = frozenset({"article", "main"})
_VOID_TAGS = frozenset({"hr", "input"})
_RAW_TAGS = frozenset({"script", "style", "textarea", "title", "noscript", "iframe"})
_ENDS_PARAGRAPH = BLOCK_TAGS - {"html", "body", "head", "caption", "tbody", "td", "tfoot", "th", "thead", "tr", "button", "input", "option", "select", "script", "style", "template", "noscript"}
# An element that a start tag closes, and the elements that protect it.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_DEEPEST = 200

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*> | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)> | <(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
_WORD = re.compile(r"(?:no|has|with|without)[-_]\w+|[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Page:
    """The tree of a page, its texts in order and for each whether it is part of an article element."""

    def __init__(self, html: str):
        self.tree: list = ["page"]
        self.texts: list[str] = []
        self.in_article: list[bool] = []
        self._open: list[tuple[str, bool, list]] = []  # (tag, dropped, element)
        self._run: list[str] = []
        self._dropped = 0
        self._articles = 0
        self._found_article = False
        place = 0
        while found := _MARKUP.search(html, place):
            self._add_text(html[place : found.start()])
            place = found.end()
            closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._end(tag)
            else:
                self._start(tag, attributes)
                if tag in _RAW_TAGS:
                    end = re.compile(f"</{tag}", re.I).search(html, place)
                    place = end.start() if end else len(html)
        self._add_text(html[place:])
        self._finish_run()

    def _add_text(self, text: str) -> None:
        if text and not self._dropped:
            self._run.append(text)

    def _finish_run(self) -> None:
        """End the present block of text."""
        text = " ".join(unescape("".join(self._run)).split()) if self._run else ""
        self._run = []
        if text:
            name = int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=7).digest())
            self._top().append([name, len(self.texts), len(text)])
            self.texts.append(text)
            self.in_article.append(self._articles > 0)
            self._found_article |= self._articles > 0

    def _top(self) -> list:
        return self._open[-1][2] if self._open else self.tree

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "img", "wbr"):
            if tag == "br":
                self._add_text(" ")
            return
        # The first article is never an advert or the like; later ones may be comments or teasers.
        trusted = tag in ("html", "body") or (tag in _ARTICLES and not self._found_article)
        dropped = tag in DROPPED_TAGS or (not trusted and self._marked(tag, attributes))
        if tag not in BLOCK_TAGS and not dropped:
            return
        if tag in BLOCK_TAGS:
            if tag in _ENDS_PARAGRAPH:
                self._close({"p"}, {"table", "button"})
            if tag in _SIBLINGS:
                self._close(*_SIBLINGS[tag])
            self._finish_run()
        if tag in _VOID_TAGS:
            return
        if tag in _ARTICLES:
            self._articles += 1
            if trusted:  # nor are the wrappers around it, and a form may wrap the whole page
                self._open = [(t, d and t in DROPPED_TAGS and t != "form", e) for t, d, e in self._open]
                self._dropped = sum(d for _, d, _ in self._open)
        element = [tag]
        if tag in BLOCK_TAGS and not dropped and not self._dropped and len(self._open) < _DEEPEST:
            self._top().append(element)
        else:
            element = self._top()
        self._open.append((tag, dropped, element))
        self._dropped += dropped

    def _marked(self, tag: str, attributes: str) -> bool:
        """Whether an element's attributes, or a header's place, set it apart from the article."""
        if tag == "header" and not self._articles:
            return True
        for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
            name, value = name.lower(), "".join(values)
            if name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
                return True
            if name != "style":
                words = {word.lower() for word in _WORD.findall(value)}
                if words & DROPPED_WORDS or (not self._articles and words & DROPPED_OUTSIDE):
                    return True
        return False

    def _close(self, tags: set[str], protectors: set[str]) -> None:
        for tag, _, _ in reversed(self._open):
            if tag in tags:
                self._end(tag)
                return
            if tag in protectors or tag in _ARTICLES:
                return

    def _end(self, tag: str) -> None:
        if not any(tag == opened for opened, _, _ in self._open):
            return
        if tag in BLOCK_TAGS:
            self._finish_run()
        while True:
            opened, dropped, _ = self._open.pop()
            self._dropped -= dropped
            self._articles -= opened in _ARTICLES
            if opened == tag:
                return


def equal_texts(one: list, other: list) -> list[tuple[int, int]]:
    """The numbers of the texts that agree when two trees are aligned by simple tree matching.

    Elements are matched if their tags agree and their parents are matched, in order, so that as many
    nodes as possible are matched; a text counts twice if it is the same in both. Whole trees are aligned,
    however long the lists in them are.
    """
    return _Alignment(one, other).equal_texts()


class _Alignment:
    """A best alignment of two trees.

    Subtrees that differ only in texts that the other tree lacks are of one kind: they match alike. No subtree has
    a better match than one of its own kind, so lists of children are matched from both ends as long as the
    kinds agree. Only what is left in the middle is compared pair by pair, in memory that grows with its length.
    """

    def __init__(self, one: list, other: list):
        self._shared = {text[0] for text in texts_of(one)} & {text[0] for text in texts_of(other)}
        self._kinds: dict[tuple, int] = {}
        self._parts: list[tuple] = []  # of each kind the tag and the children's kinds, or the text's name
        self._sizes: list[int] = []  # nodes matched with a subtree of the same kind
        self._names: list[frozenset] = []  # shared texts
        self._plain: list[int] = []  # the kind without shared texts
        self._scores: dict[tuple[int, int], int] = {}
        self._trees = self._read(one), self._read(other)

    def _read(self, tree: list) -> tuple[int, list | int]:
        """The kind of a tree, with its children read alike or the number of its text."""
        if isinstance(tree[0], int):
            return self._kind((tree[0] if tree[0] in self._shared else -1,)), tree[1]
        children = [self._read(child) for child in tree[1:]]
        return self._kind((tree[0], *[kind for kind, _ in children])), children

    def _kind(self, parts: tuple) -> int:
        if parts in self._kinds:
            return self._kinds[parts]
        if isinstance(parts[0], int):
            names, size, plain = frozenset(parts) - {-1}, 1 + (parts[0] >= 0), (-1,)
        else:
            names = frozenset().union(*[self._names[kind] for kind in set(parts[1:])])
            size, plain = 1 + sum(self._sizes[kind] for kind in parts[1:]), (parts[0], *[self._plain[kind] for kind in parts[1:]])
        plain_kind = len(self._parts) if plain == parts else self._kind(plain)
        self._kinds[parts] = len(self._parts)
        self._parts.append(parts)
        self._sizes.append(size)
        self._names.append(names)
        self._plain.append(plain_kind)
        return self._kinds[parts]

    def _score(self, one: int, other: int) -> int:
        """The number of matched nodes in a best alignment of two subtrees, given by their kinds."""
        if self._names[one].isdisjoint(self._names[other]):
            one, other = self._plain[one], self._plain[other]
        if one == other:
            return self._sizes[one]
        score = self._scores.get((one, other))
        if score is None:
            (tag, *ones), (other_tag, *others) = self._parts[one], self._parts[other]
            if isinstance(tag, int) and isinstance(other_tag, int):
                score = 1
            elif tag != other_tag:
                score = 0
            else:
                head, tail = _alike(ones, others)
                score = 1 + sum(self._sizes[kind] for kind in ones[:head] + ones[len(ones) - tail :])
                score += int(self._best(ones[head : len(ones) - tail], others[head : len(others) - tail])[-1])
            self._scores[one, other] = score
        return score

    def _best(self, ones: list[int], others: list[int]) -> np.ndarray:
        """The scores of a list of subtrees aligned with the first 0, 1, 2 ... of another list."""
        best = np.zeros(len(others) + 1, dtype=np.int64)
        if ones and others:
            kinds, places = np.unique(others, return_inverse=True)
            kinds = kinds.tolist()
            for one in ones:
                scores = np.array([self._score(one, other) for other in kinds])[places]
                best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + scores))
        return best

    def _matched(self, ones: list[int], others: list[int]) -> list[tuple[int, int]]:
        """The places of the subtrees matched in a best alignment of two lists."""
        matched, left = [], [(0, len(ones), 0, len(others))]
        while left:
            start, end, other_start, other_end = left.pop()
            head, tail = _alike(ones[start:end], others[other_start:other_end])
            matched += [(start + k, other_start + k) for k in range(head)] + [(end - k, other_end - k) for k in range(1, tail + 1)]
            start, end, other_start, other_end = start + head, end - tail, other_start + head, other_end - tail
            if start == end or other_start == other_end:
                continue
            if end - start == 1:
                scores = [self._score(ones[start], other) for other in others[other_start:other_end]]
                if max(scores):
                    matched.append((start, other_start + scores.index(max(scores))))
                continue
            # The first half is matched with those before some place, the second with the rest.
            half, rest = (start + end) // 2, others[other_start:other_end]
            place = other_start + int(np.argmax(self._best(ones[start:half], rest) + self._best(ones[half:end][::-1], rest[::-1])[::-1]))
            left += [(start, half, other_start, place), (half, end, place, other_end)]
        return matched

    def equal_texts(self) -> list[tuple[int, int]]:
        found, left = [], [self._trees]
        while left:
            (kind, inner), (other_kind, other_inner) = left.pop()
            if self._names[kind].isdisjoint(self._names[other_kind]):
                continue
            if isinstance(inner, int):
                found.append((inner, other_inner))
            else:
                places = self._matched([child for child, _ in inner], [child for child, _ in other_inner])
                left += [(inner[place], other_inner[other]) for place, other in places]
        return found


def _alike(ones: list[int], others: list[int]) -> tuple[int, int]:
    """How many items two lists have in common at their start, and then at their end."""
    most = min(len(ones), len(others))
    head = next((k for k in range(most) if ones[k] != others[k]), most)
    return head, next((k for k in range(most - head) if ones[-1 - k] != others[-1 - k]), most - head)


def texts_of(tree: list) -> list[list[int]]:
    """The texts of a tree, each as [name, number, length], in no particular order."""
    texts, left = [], [tree]
    while left:
        item = left.pop()
        if isinstance(item[0], int):
            texts.append(item)
        else:
            left += item[1:]
    return texts
