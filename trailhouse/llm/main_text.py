"""Extract the main text of web pages by scoring their DOM trees.

Paragraphs are scored by length and comma count, and the scores propagate to their ancestors. Each
container's score is discounted by its link density. The top-scoring container is selected, along
with any siblings that belong to the same article.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from trailhouse.llm.page_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
    TextRun,
)
from trailhouse.llm.text import map_text_column

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template"
    " video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation"
    " search toolbar".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts anzeige promo promoted publicidad publicite"
    " sponsor sponsored werbung".split()
)
_COMMENT_WORDS = frozenset(
    "comentario comentarios comment commentaire commentaires commentlist comments kommentar"
    " kommentare replies reply".split()
)
# Themes also use these for layout containers that wrap the article.
_LAYOUT_WORDS = frozenset("aside side sidebar widget widgets".split())
_BOILERPLATE_WORDS = (_ADVERT_WORDS | _COMMENT_WORDS | _LAYOUT_WORDS).union(
    "alert banner breadcrumb breadcrumbs consent cookie cookies copyright disclaimer discussion"
    " foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice"
    " overlay pager pagination paywall popup recommended related respond share sharing signup skip"
    " social subscribe subscription toolbar topbar trending".split()
)
# Headings that introduce a boilerplate section.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    rf"(?:\d+ )?(?:reader |user )?(?:{'|'.join(sorted(_COMMENT_WORDS))})(?: \(\d+\))?:?"
    r"|\d+ responses?|leave a (?:comment|reply)|related (?:articles|posts|stories)|advertisement",
    re.IGNORECASE,
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_CONTENT_TAGS = ("article", "main")
_PROSE_TAGS = PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "ul"}
# After a qualifier, a class name describes the layout or topic, as in "page-with-sidebar".
_QUALIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without|tag|category)-\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMAS = ",،、，"
_SENTENCE_ENDS = tuple('.!?…。:"”»')

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 1.5
_SHORT_PARAGRAPH = 25
_LONG_PARAGRAPH = 80
_LONGEST_FORM = 500
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10


class _Paragraph(NamedTuple):
    text: str
    element: Element
    n_link_chars: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, without a shuffle.

    The text is empty if the HTML is null or has no article. Duplicate rows are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> dict[str, list[str]]:
        return {"text": [extract_article_text(html) for html in html_batch.to_pylist()]}

    return map_text_column(
        pages.select("page_id", "url", "html"), "html", extract_batch, "text string"
    )


def extract_article_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, separated by blank lines.

    Ties between containers go to the one whose first paragraph appears earliest.
    """
    page = Page(html)
    paragraphs = _extract_paragraphs(page)
    tree = _ScoredTree(page.elements, paragraphs)
    selected = tree.article()
    return "\n\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.element in selected
    )


class _ScoredTree:
    def __init__(self, elements: list[Element], paragraphs: list[_Paragraph]) -> None:
        self._elements = elements
        self._texts = {paragraph.element: paragraph.text for paragraph in paragraphs}
        self._chars = _subtree_totals(
            elements, ((p.element, len(p.text)) for p in paragraphs)
        )
        self._link_chars = _subtree_totals(
            elements, ((p.element, p.n_link_chars) for p in paragraphs)
        )
        self._scores: Counter[Element] = Counter()
        for text, element, n_link_chars in paragraphs:
            score = min(len(text) / _SHORT_PARAGRAPH, 1) + min(len(text) // 100, 3)
            score = (score + sum(map(text.count, _COMMAS))) * (
                1 - n_link_chars / len(text)
            )
            ancestor = (
                _parent_block(element) if element.tag in PARAGRAPH_TAGS else element
            )
            for weight in _ANCESTOR_SCORE_WEIGHTS:
                self._scores[ancestor] += score * weight
                if not (ancestor := _parent_block(ancestor)):
                    break
        for element in self._scores:
            bonus = _CONTENT_BONUS if _has_content_hint(element) else 1
            self._scores[element] *= bonus * (1 - self._link_density(element))

    def article(self) -> set[Element]:
        """Return the top container, related siblings and their descendants, except link lists."""
        best = max(self._scores, key=self._scores.get, default=None)
        if best is None or self._is_link_list(best):
            return set()
        root = self._widened(best)
        siblings = [
            element
            for element in self._elements
            if element.block is element
            and _parent_block(element) is _parent_block(root)
        ]
        selected = {
            root,
            *(e for e in siblings if self._continues(e, root, self._scores[best])),
        }
        non_empty_siblings = [element for element in siblings if self._chars[element]]
        for element, next_sibling in reversed(list(pairwise(non_empty_siblings))):
            if (
                element.tag in HEADING_TAGS
                and next_sibling in selected
                and root.tag not in _CONTENT_TAGS
            ):
                selected.add(element)
        for element in self._elements:
            if element.parent in selected and not self._is_link_list(element):
                selected.add(element)
        return selected

    def _widened(self, best: Element) -> Element:
        """Return the article enclosing ``best``, falling back to its outermost wrapper."""
        outermost = ancestor = best
        while ancestor:
            is_wrapper = self._chars[ancestor] == self._chars[best]
            if ancestor.tag == "article":
                return ancestor
            if is_wrapper or outermost.tag in _PROSE_TAGS:
                outermost = ancestor
            ancestor = _parent_block(ancestor)
        return outermost

    def _continues(self, sibling: Element, root: Element, best_score: float) -> bool:
        if not self._chars[sibling] or self._link_density(sibling) > 1 / 4:
            return False
        root_class = root.attributes.get("class")
        matches_root = (sibling.tag, sibling.attributes.get("class")) == (
            root.tag,
            root_class,
        )
        if matches_root and (root_class or root.tag == "section"):
            return (
                root.tag not in _CONTENT_TAGS
                or self._scores[sibling] >= _SIBLING_POINTS
            )
        if root.tag in _CONTENT_TAGS and sibling.tag != root.tag:
            return False
        both_have_direct_text = sibling in self._texts and root in self._texts
        if sibling.tag in _PROSE_TAGS or both_have_direct_text:
            is_sentence = self._texts.get(sibling, "").endswith(_SENTENCE_ENDS)
            return is_sentence or self._chars[sibling] > _LONG_PARAGRAPH
        return self._scores[sibling] >= max(
            _SIBLING_POINTS, _SIBLING_SHARE * best_score
        )

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)

    def _is_link_list(self, element: Element) -> bool:
        """Return whether a container is mostly links, with at most a caption of other text."""
        is_container = element.block is element and element.tag not in PARAGRAPH_TAGS
        has_prose = self._chars[element] - self._link_chars[element] > _LONG_PARAGRAPH
        return is_container and self._link_density(element) > 1 / 2 and not has_prose


def _extract_paragraphs(page: Page) -> list[_Paragraph]:
    """Return the page's text blocks with boilerplate removed."""
    boilerplate = _find_boilerplate(page)
    paragraphs = []
    for block in page.blocks:
        runs = [run for run in block if run.element not in boilerplate]
        if text := _join_text_runs(runs):
            n_link_chars = sum(
                len(" ".join(run.text.split())) for run in runs if run.is_link
            )
            paragraphs.append(_Paragraph(text, runs[0].element.block, n_link_chars))
    return paragraphs


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements flagged as boilerplate, including their descendants.

    Some sites wrap the whole page in a form or a "sidebar-layout" container, so these are exempt:
    an article with a main heading, a container with a main heading and most of the page's text,
    and a form that has most of the text and is too long to be a real form. If that still leaves no
    article, layout containers that wrap content-hinted elements and most of the text are exempt too.
    """
    runs = [run for block in page.blocks for run in block if not run.is_link]
    n_chars = _subtree_totals(
        page.elements, ((run.element, len(run.text)) for run in runs)
    )
    headlines = (
        (element, 1) for element in page.elements if element.tag in ("h1", "main")
    )
    n_headlines = _subtree_totals(page.elements, headlines)

    def has_most_text(element: Element) -> bool:
        return 2 * n_chars[element] > n_chars[page.elements[0]]

    def is_content_wrapper(element: Element) -> bool:
        if not n_headlines[element]:
            return (
                element.tag == "form"
                and has_most_text(element)
                and n_chars[element] > _LONGEST_FORM
            )
        return element.tag in _CONTENT_TAGS or (
            has_most_text(element) and element.tag != "header"
        )

    candidates = {
        *filter(_is_boilerplate, page.elements),
        *_find_boilerplate_by_heading(page),
    }
    flagged = {element for element in candidates if not is_content_wrapper(element)}
    boilerplate = _with_descendants(page.elements, flagged)
    n_remaining_chars = sum(
        len(run.text.strip()) for run in runs if run.element not in boilerplate
    )
    articles = (e for e in page.elements if e.tag == "article" and e not in boilerplate)
    if n_remaining_chars > _LONG_PARAGRAPH or any(
        n_chars[article] for article in articles
    ):
        return boilerplate

    hinted = (
        (e, n_chars[e])
        for e in page.elements
        if e not in flagged and _has_content_hint(e)
    )
    n_hinted_chars = _subtree_totals(page.elements, hinted)
    wrappers = (
        element
        for element in flagged
        if has_most_text(element) and n_hinted_chars[element]
    )
    layout_wrappers = {
        e
        for e in wrappers
        if not _is_boilerplate(e, _BOILERPLATE_WORDS - _LAYOUT_WORDS)
    }
    return _with_descendants(page.elements, flagged - layout_wrappers)


def _find_boilerplate_by_heading(page: Page) -> Iterator[Element]:
    """Yield containers that start with a heading like "3 comments".

    Only containers that follow other text and are outside any article are considered.
    """
    in_articles = _with_descendants(
        page.elements, {e for e in page.elements if e.tag == "article"}
    )
    seen: set[Element] = set()
    for block in filter(None, page.blocks):
        element = block[0].element.block
        parent = _parent_block(element)
        if (
            element.tag in HEADING_TAGS
            and seen
            and parent not in seen
            and parent not in in_articles
        ):
            if _BOILERPLATE_HEADING_PATTERN.fullmatch(_join_text_runs(block)):
                yield parent
        while element and element not in seen:
            seen.add(element)
            element = _parent_block(element)


def _is_boilerplate(
    element: Element, container_words: frozenset[str] = _BOILERPLATE_WORDS
) -> bool:
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    if not attributes:
        return False
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
        return True
    # Headings and spans are usually named for their topic or style, e.g. "comment" in a code block.
    is_container = element.block is element and element.tag not in HEADING_TAGS
    return not (container_words if is_container else _ADVERT_WORDS).isdisjoint(
        _name_words(element)
    )


def _has_content_hint(element: Element) -> bool:
    return element.tag in _CONTENT_TAGS or not _CONTENT_WORDS.isdisjoint(
        _name_words(element)
    )


def _name_words(element: Element) -> list[str]:
    names = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "itemprop")
    )
    return [
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))
    ]


def _join_text_runs(runs: list[TextRun]) -> str:
    return " ".join("".join([run.text for run in runs]).split())


def _parent_block(element: Element) -> Element | None:
    return element.parent and element.parent.block


def _with_descendants(
    elements: list[Element], roots: Collection[Element]
) -> set[Element]:
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _subtree_totals(
    elements: list[Element], values: Iterable[tuple[Element, int]]
) -> Counter[Element]:
    """Sum ``values`` over each element's subtree, including the element itself."""
    totals: Counter[Element] = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(elements):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals
