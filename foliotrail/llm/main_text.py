"""Extract the main text of web pages by composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalised by its fraction of link text. The container with
the highest sum of child densities is the *core* of the article. The minimum density on the path from the
core to the body is the threshold applied to elements around and inside the core.

Density cannot distinguish user comments or cookie notices from article text. Elements marked as such
*boilerplate* by tag, role, class or id therefore count towards the page's densities but are never selected.
"""

import math
import re
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from foliotrail.llm.execution import limit_arrow_batch_size, sanitize_text
from foliotrail.llm.page_tree import BLOCK_TAGS, PARAGRAPH_TAGS, Element, Page

# Tags, ARIA roles and class or id keywords that commonly mark boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo recommended related replies reply share sharing sidebar signup social sponsor sponsored subscribe""".split()
)
# Class names with these prefixes describe a state or a topic, as in "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

_PROSE_TAGS = PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "table", "ul"}
_CONTAINER_TAGS = frozenset("body div dl ol section table ul".split())


def compute_text_density(element: Element, body: Element) -> float:
    """Compute composite text density. As in the paper, counts used as denominators are clamped to at least 1."""
    chars = element.chars
    link_chars = element.link_chars
    tags = max(element.tags, 1)
    if not chars:
        return 0.0
    log_base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + max(body.link_chars, 1) / body.chars * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(
            chars / max(link_chars, 1) * tags / max(element.link_tags, 1), log_base
        )
    )


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or (element.tag == "header" and not in_article):
        return True
    if not attributes:
        return False
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    tokenized_names = (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] for name in names
    )
    words = {
        word
        for tokens in tokenized_names
        if tokens and tokens[0] not in _MODIFIER_WORDS
        for word in tokens
    }
    return bool(
        words & _BOILERPLATE_WORDS
        or (
            "header" in words
            and not in_article
            and words.isdisjoint({"article", "entry", "post"})
        )
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _find_candidate_elements(page: Page) -> list[Element]:
    """Return the elements outside boilerplate. An element wrapping the article never counts as boilerplate."""
    in_article = {page.body: False}
    for element in page.elements[1:]:
        if (parent_in_article := in_article.get(element.parent)) is not None:
            is_wrapper = element.has_main or (
                element.has_headline and 2 * element.chars > page.body.chars
            )
            if is_wrapper or not _is_boilerplate(element, parent_in_article):
                in_article[element] = parent_in_article or element.tag in (
                    "article",
                    "main",
                )
    return list(in_article)


def _find_core_path(
    elements: list[Element], densities: dict[Element, float]
) -> list[Element]:
    """Return the container with the highest sum of child densities (the first on ties) and its ancestors."""
    density_sums = dict.fromkeys(elements, 0.0)
    for element in elements[1:]:
        if element.tag in BLOCK_TAGS or element.parent.tag in _CONTAINER_TAGS:
            density_sums[element.parent] += densities[element]
    path = [max(density_sums, key=density_sums.get)]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _is_matching_sibling(element: Element, sibling: Element) -> bool:
    """Return whether two siblings have the same tag and class. Only ``section`` elements match without a class."""
    css_class = element.attributes.get("class")
    return (
        element.tag == sibling.tag
        and css_class == sibling.attributes.get("class")
        and bool(css_class or element.tag == "section")
    )


def _find_article_path(
    core_path: list[Element], elements: list[Element], dense_elements: set[Element]
) -> list[Element]:
    """Return the prefix of ``core_path`` that lies within the article.

    The prefix ends at an ``article`` element. If there is none, it ends at the ancestor containing the headline,
    or at the last ancestor below the body that adds prose or a dense, matching sibling of the core's branch.
    """
    for index, element in enumerate(core_path):
        if element.tag == "article":
            return core_path[: index + 1]
    children, end = defaultdict(list), 1
    for element in elements[1:]:
        children[element.parent].append(element)
    for index, (node, parent) in enumerate(pairwise(core_path), start=2):
        if node.has_headline:
            break
        siblings = [child for child in children[parent] if child is not node]
        has_headline = any(
            child.tag == "h1" or (parent.parent and child.has_headline)
            for child in siblings
        )
        adds_text = any(
            child.tag in PARAGRAPH_TAGS
            or (child in dense_elements and _is_matching_sibling(child, node))
            for child in siblings
        )
        if has_headline or (parent.parent and adds_text):
            end = index
    return core_path[:end]


def _select_content_elements(page: Page) -> set[Element]:
    elements = _find_candidate_elements(page)
    densities = {
        element: compute_text_density(element, page.body) for element in elements
    }
    core_path = _find_core_path(elements, densities)
    threshold = min(densities[element] for element in core_path)
    dense_elements = {
        element
        for element in elements
        if densities[element] >= threshold and densities[element] > 0
    }
    article_path = _find_article_path(core_path, elements, dense_elements)
    core_branch_by_parent = (
        {parent: child for child, parent in pairwise(article_path)}
        if article_path[-1].tag != "article"
        else {}
    )
    content = set()
    for element in elements:
        if element is not article_path[-1] and element.parent not in content:
            continue
        core_branch = core_branch_by_parent.get(element.parent, element)
        # Without semantic markup, a container after the core is usually comments, unless it is a matching sibling.
        is_content = (
            element is core_branch or element.has_headline or element.tag in _PROSE_TAGS
        )
        is_content = is_content or (
            element in dense_elements
            and (
                core_branch not in content or _is_matching_sibling(element, core_branch)
            )
        )
        is_link_heavy = (
            element.tag in _CONTAINER_TAGS
            and element not in dense_elements
            and 2 * element.link_chars > element.chars
        )
        if is_content and not is_link_heavy:
            content.add(element)
    return content


def html_to_main_text(markup: str) -> str:
    """Return a page's main text, one line per block or line break, with entities decoded and whitespace collapsed."""
    page = Page(markup)
    content = _select_content_elements(page)
    lines = (
        " ".join("".join(text for element, text in line if element in content).split())
        for line in page.lines
    )
    return "\n".join(filter(None, lines))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, extracted from ``html`` by :func:`html_to_main_text`, and ``n_chars``, its code point count.

    Null, empty and boilerplate-only pages produce an empty string. Unclosed and unmatched tags are
    tolerated at any depth. Rows are processed independently, without a shuffle.
    """

    @arrow_udf("string")
    def main_text_udf(html_docs: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(markup) for markup in html_docs.to_pylist()], pa.string()
        )

    with_text = limit_arrow_batch_size(pages).withColumn(
        "text", main_text_udf(sanitize_text("html"))
    )
    return with_text.withColumn("n_chars", length("text").cast("long"))
