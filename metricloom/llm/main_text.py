"""Extract the main content of a web page by scoring its DOM tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors. Each container's score
is discounted by its link density, and the best container is kept along with its qualifying siblings.

Only definite boilerplate (page chrome), such as ``<nav>`` or a hidden element, is removed before scoring. A
boilerplate-like class or id only lowers the score. Once the container is selected, classes and ids are checked again to
filter its descendants and siblings.
"""

import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from metricloom.llm.batches import apply_text_udf
from metricloom.llm.html_tree import HEADINGS, Element, Page
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Fraction of a paragraph's score propagated to each ancestor, starting with its container.
ANCESTOR_SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SHARE = 0.2
MENU_LINK_DENSITY = 0.8

# Score multipliers for a class or id that identifies a block as boilerplate, or only contains a boilerplate keyword.
NAMED_WEIGHT, MENTIONED_WEIGHT = 0.1, 0.5

# Approximate scores of one sentence and of two long sentences.
_SENTENCE_POINTS, _ARTICLE_POINTS = 1, 6

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_CHROME_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_CHROME_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_CHROME_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
# Stop words for shape, position or ownership, which do not change the meaning of a class name or id.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box container left list page reader right section site slot thread top user widget wrap "
    "wrapper".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# A name with one of these before its last word, such as 'has-sidebar', describes the page rather than the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary th".split()
)
_GROUPING_TAGS = _PARAGRAPH_TAGS | frozenset("dl figure hgroup ol ul".split())
_TABLE_PARTS = frozenset("table tbody td tfoot thead tr".split())
_CELL_TAGS = _TABLE_PARTS - {"table", "td"} | {"th"}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Paragraph(NamedTuple):
    block: int
    text: str
    link_length: int


def _tokenize_attribute(element: Element, attribute: str) -> list[list[str]]:
    """Split each class name or id into lower-case words, dropping layout words and names with modifiers."""
    names = (
        [part.lower() for part in _NAME_WORD.findall(x)]
        for x in element.attributes.get(attribute, "").split()
    )
    element_names = (words for words in names if _MODIFIER_WORDS.isdisjoint(words[:-1]))
    return [
        *filter(
            None,
            (
                [word for word in words if word not in _LAYOUT_WORDS]
                for words in element_names
            ),
        )
    ]


def _has_keyword(
    element: Element,
    keywords: frozenset[str],
    attributes: tuple[str, ...] = ("class", "id"),
) -> bool:
    present_attrs = element.attributes.keys() & attributes
    return any(
        keywords.intersection(name)
        for attr in present_attrs
        for name in _tokenize_attribute(element, attr)
    )


def _element_weight(element: Element) -> float:
    """Return an element's score multiplier based on its tag, class names and id.

    Names on headings and table parts are ignored because they describe text, not layout. A name is classified by its
    last word, but an id with unknown words is weaker evidence as it may be generated from a title. An additional name
    that indicates content reduces the penalty.
    """
    if (
        element.tag in HEADINGS
        or element.tag in _CELL_TAGS
        or not _has_keyword(element, _CHROME_WORDS)
    ):
        return MENTIONED_WEIGHT if element.tag in ("form", "header") else 1
    names = _tokenize_attribute(element, "class") + [
        x
        for x in _tokenize_attribute(element, "id")
        if set(x) - _CHROME_WORDS <= _CONTENT_WORDS
    ]
    is_chrome = any(name[-1] in _CHROME_WORDS for name in names)
    is_content = any(map(_CONTENT_WORDS.issuperset, names))
    return (NAMED_WEIGHT, MENTIONED_WEIGHT, 1)[1 - is_chrome + is_content]


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attributes.get("role"))


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or element.attributes.get("role") in (
        "article",
        "main",
    )


def _is_certain_chrome(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _CHROME_TAGS
        or attributes.get("role") in _CHROME_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _INVISIBLE.search(attributes.get("style", "")) is not None
    )


def _flag_containers(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> list[bool]:
    """Flag each element that matches ``predicate`` or has a matching descendant."""
    flags = list(map(predicate, elements))
    for index in reversed(range(1, len(elements))):
        flags[elements[index].parent] |= flags[index]
    return flags


def _extract_paragraphs(page: Page, contains_main: list[bool]) -> list[_Paragraph]:
    """Extract paragraphs, skipping definite boilerplate and lines of only inline boilerplate, like a 'Reply' link."""
    elements, paragraphs = page.elements, []
    removed, in_code, in_chrome = ([False] * len(elements) for _ in range(3))
    for index, element in enumerate(elements):
        removed[index] = (
            removed[element.parent]
            or not contains_main[index]
            and _is_certain_chrome(element)
        )
        in_code[index] = in_code[element.parent] or element.tag in ("code", "pre")
        if element.block != index and not in_code[index]:
            in_chrome[index] = (
                in_chrome[element.parent] or _element_weight(element) == NAMED_WEIGHT
            )
    for runs in page.paragraphs:
        visible_runs = [run for run in runs if not removed[run.element]]
        if any(text.strip() and not in_chrome[index] for index, text in visible_runs):
            paragraph_text = " ".join(
                "".join([text for _, text in visible_runs]).split()
            )
            link_length = sum(
                len(" ".join(text.split()))
                for index, text in visible_runs
                if elements[index].in_link
            )
            paragraphs.append(
                _Paragraph(
                    elements[visible_runs[0].element].block, paragraph_text, link_length
                )
            )
    return paragraphs


def _content_score(text: str) -> float:
    """Score a paragraph: one base point (prorated under 25 characters), one per comma, and up to three for length."""
    return (
        min(len(text) / 25, 1)
        + text.count(",")
        + text.count("，")
        + min(len(text) / 100, 3)
    )


class _BlockTree:
    """A page's block elements, with text length, link counts and content scores aggregated per subtree.

    ``weight`` is a block's own score multiplier, and ``standing`` is the minimum weight of the block and its ancestors.
    """

    def __init__(
        self,
        elements: list[Element],
        paragraphs: list[_Paragraph],
        contains_main: list[bool],
    ):
        self.elements = elements
        self.above = [elements[element.parent].block for element in elements]
        self.length = Counter()
        self.link_length = Counter()
        self.own_points = Counter()
        self.points = Counter()
        self.links = Counter(
            element.block for element in elements if element.tag == "a"
        )
        self.is_titled = _flag_containers(
            elements, lambda element: element.tag in HEADINGS
        )
        self.weight = [
            1 if exempt else _element_weight(element)
            for element, exempt in zip(elements, contains_main)
        ]
        self.container = [0] * len(elements)
        self.article = [0] * len(elements)
        self.standing = [1] * len(elements)
        propagation_factors = [1] * len(elements)
        for index, element in enumerate(elements):
            parent = self.above[index]
            is_grouping = element.tag in _GROUPING_TAGS
            self.container[index] = self.container[parent] if is_grouping else index
            propagation_factors[index] = (
                propagation_factors[parent] * self._passed_on(index)
                if is_grouping
                else 1
            )
            self.article[index] = (
                index if _is_article(element) else self.article[parent]
            )
            self.standing[index] = min(self.weight[index], self.standing[parent])
        for block, text, link_length in paragraphs:
            self.length[block] += len(text)
            self.link_length[block] += link_length
            self.own_points[block] += (
                score := _content_score(text) * max(1 - link_length / len(text), 0)
            )
            self._pass_up(self.container[block], propagation_factors[block] * score)
        for index in reversed(range(1, len(elements))):
            if index in self.length:
                for counter in (self.length, self.link_length, self.links):
                    counter[self.above[index]] += counter[index]

    def _passed_on(self, block: int) -> float:
        """Return the fraction of a block's score propagated to its parent, which is 0 for labelled boilerplate."""
        return 0 if self.weight[block] == NAMED_WEIGHT else self.weight[block]

    def _pass_up(self, block: int, score: float) -> None:
        for share in ANCESTOR_SHARES:
            self.points[block] += share * score
            if block == 0:
                return
            block, score = self.above[block], score * self._passed_on(block)

    def link_density(self, block: int) -> float:
        return self.link_length[block] / max(self.length[block], 1)

    def score(self, block: int) -> float:
        return self.points[block] * (1 - self.link_density(block))

    def _claim(self, block: int) -> float:
        """Return a block's ranking score, boosted by content markup and penalised for boilerplate-like names.

        The block's own weight applies twice. Within labelled boilerplate, the result stays below the score of a short
        article regardless of text length.
        """
        element = self.elements[block]
        score = self.score(block)
        bonus = 25 * bool(self.article[block]) + 10 * _has_keyword(
            element, _CONTENT_WORDS
        )
        bonus = (bonus if _is_article(element) else min(bonus, 10 * score)) * (
            1 - self.link_density(block)
        )
        weighted = self.weight[block] * self.standing[block] * (score + bonus)
        return (
            weighted / (1 + weighted / _ARTICLE_POINTS)
            if self.standing[block] == NAMED_WEIGHT
            else weighted
        )

    def _widened(self, block: int) -> int:
        """Expand a block to its enclosing article or table, or through wrappers that add no text."""
        if self.elements[self.article[block]].tag == "article":
            return self.article[block]
        while block and not _is_article(self.elements[block]):
            parent = self.above[block]
            is_minor_cell = (
                self.elements[block].tag in _TABLE_PARTS and self.score(block) < 10
            )
            if (
                self.length[parent] > self.length[block]
                and not is_minor_cell
                or self.weight[parent] < 1
            ):
                break
            block = parent
        return block

    def _joins(self, block: int, best: int) -> bool:
        """Return whether to include a sibling of the best container, because it scores well or is plain prose."""
        tag = self.elements[block].tag
        best_tag = self.elements[best].tag
        if (
            _is_article(self.elements[best])
            and tag != best_tag
            or self.weight[best] < 1
        ):
            return False
        if (
            tag in _GROUPING_TAGS
            or tag == best_tag == "section"
            or _is_article(self.elements[self.above[best]])
        ):
            return self.link_density(block) < 0.5
        return (
            self.score(block) >= SIBLING_SHARE * self.score(best)
            and self.link_density(block) < 0.25
        )

    def _is_menu(self, block: int) -> bool:
        is_prose = self.elements[block].tag in _PARAGRAPH_TAGS
        return (
            not is_prose
            and self.links[block] > 1
            and self.link_density(block) > MENU_LINK_DENSITY
        )

    def _belongs(self, block: int) -> bool:
        """Return whether a descendant or sibling of the best container is article content, despite any name penalty."""
        element = self.elements[block]
        if (
            self.weight[block] == 1
            or element.tag == "td"
            and self.link_density(block) == 0
            and self.article[block]
        ):
            return True
        if element.tag == "header" or _has_keyword(element, frozenset({"header"})):
            # Keep a header that the markup ties to the article, since it holds the title and lead paragraph.
            return self.is_titled[block] and (
                bool(self.article[block]) or _has_keyword(element, _CONTENT_WORDS)
            )
        if self.weight[block] == NAMED_WEIGHT or element.tag == "form":
            return False
        # Section ids such as 'market-share' are generated from titles, so only the class indicates boilerplate.
        is_section = (element.tag == "section" or self.is_titled[block]) and self.score(
            block
        ) >= _SENTENCE_POINTS
        return (
            is_section
            and self.link_density(block) < 0.5
            and not _has_keyword(element, _CHROME_WORDS, ("class",))
        )

    def _cleaned(self, best: int, exempt_block: int) -> set[int]:
        """Select the best container, its qualifying siblings and the content blocks within them.

        ``exempt_block`` and its ancestors skip the ``_belongs`` check.
        """
        selected, exempt_path = set(), {exempt_block}
        while exempt_block:
            exempt_path.add(exempt_block := self.above[exempt_block])
        for block in sorted(self.length):
            parent = self.above[block]
            is_sibling = (
                block
                and best
                and parent == self.above[best]
                and self._joins(block, best)
            )
            is_candidate = (
                block == best or parent in selected or is_sibling
            ) and not self._is_menu(block)
            if is_candidate and (block in exempt_path or self._belongs(block)):
                selected.add(block)
        return selected

    def kept_blocks(self) -> set[int]:
        """Return the article's blocks, or an empty set if the top candidate is rejected as boilerplate."""
        top_candidate = max(sorted(self.points), key=self._claim)
        if self.standing[top_candidate] == NAMED_WEIGHT:
            has_other_article = any(
                self.standing[article] == 1 for article in set(self.article) - {0}
            )
            if (
                has_other_article
                or self.score(top_candidate) < _ARTICLE_POINTS
                and not self.article[top_candidate]
            ):
                return set()
        best = self._widened(top_candidate)
        selected = self._cleaned(best, best)
        body_candidates = {best}
        if sum(self.own_points[block] for block in selected) >= _ARTICLE_POINTS:
            return selected
        # Too little content remains, so a block that only contains a boilerplate keyword may be the article body.
        for block in sorted(self.length):
            if (
                self.above[block] in body_candidates
                and self.weight[block] > NAMED_WEIGHT
            ):
                body_candidates.add(block)
        body = max(sorted(body_candidates), key=self.score)
        return (
            self._cleaned(best, body)
            if self.score(body) >= _ARTICLE_POINTS
            else selected
        )


def main_text(html: str) -> str:
    """Return the article's paragraphs in order, one per line with whitespace collapsed, or '' if there are none."""
    page = Page(html)
    contains_main = _flag_containers(page.elements, _is_main)
    if not (paragraphs := _extract_paragraphs(page, contains_main)):
        return ""
    content_blocks = _BlockTree(page.elements, paragraphs, contains_main).kept_blocks()
    return "\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.block in content_blocks
    )


def _main_texts(pages: pa.Array) -> list[str]:
    return [main_text(html) for html in pages.to_pylist()]


def extract_main_text(
    pages: DataFrame, *, html: str = "html", text: str = "text"
) -> DataFrame:
    """Apply ``main_text`` to each full page, adding or replacing the ``text`` column.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are removed. A null or
    empty page, or one without an article, gives an empty string. Ties between containers are broken by document order.
    All rows and other columns are preserved, including duplicate rows, and empty input gives empty output. No shuffle
    is required.
    """
    return pages.withColumn(text, apply_text_udf(_main_texts, "string", html))
