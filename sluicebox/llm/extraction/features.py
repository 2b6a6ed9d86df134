"""Feature extraction for page blocks, based on ancestor tags and roles, text and position."""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from sluicebox.llm.crf import Segment
from sluicebox.llm.extraction.blocks import Block, Element, Page, parse_attributes

ARTICLE = "article"
# Keywords in the class, id or role attribute that identify a role. Earlier roles take precedence.
ROLE_WORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion thread"
    " kommentar kommentare commentaire commentaires comentario comentarios",
    "advert": "ad ads adv advert adverts advertisement advertising adslot adsbygoogle banner promo"
    " sponsor sponsored anzeige werbung pub publicidad",
    "notice": "cookie cookies consent gdpr notice alert modal popup overlay dialog paywall",
    "form": "form search login newsletter signup subscribe",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar tags"
    " share sharing social links skip",
    "sidebar": "aside side sidebar rail widget related recommended popular trending complementary",
    "footer": "footer foot bottom copyright legal contentinfo colophon",
    "header": "header head masthead top topbar logo brand",
    ARTICLE: "article main content post entry story body text prose",
}
ROLE_TAGS = {
    "article": ARTICLE,
    "main": ARTICLE,
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
    "button": "form",
    "label": "form",
}
WORD_TO_ROLE = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
# Tags that structure body text, as opposed to layout containers.
TEXT_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
PAGE_TAGS = ("document", "html", "body")
KNOWN_TAGS = TEXT_TAGS | ROLE_TAGS.keys() | {"table"}
BOILERPLATE_PHRASE = re.compile(
    r"©|all rights reserved|cookie|privacy policy|advertisement|sponsored|subscribe|sign up|log in"
    r"|read more|share this|comments|reply|said:|says:|wrote:"
)
SHORT_BLOCK_CHARS = 200
WRAPPER_TEXT_RATIO = 0.8
HEADLINE_CHARS = 30
ARTICLE_BOOST_FACTOR = 4


class AncestorContext(NamedTuple):
    """The tags, roles and container that a block inherits from its enclosing elements."""

    tags: frozenset[str]
    roles: frozenset[str]
    nearest_role: str
    container: Element

    @property
    def is_furniture(self) -> bool:
        """Whether any ancestor has a boilerplate (non-article) role."""
        return len(self.roles) > (ARTICLE in self.roles)


def build_block_segments(page: Page) -> Iterator[Segment]:
    """Yield one CRF segment with its features per block, in document order."""
    contexts = _build_ancestor_contexts(page)
    headlines = (block for block in page.blocks if block.element.tag == "h1")
    headline_containers = {
        contexts[block.element].container for block in headlines if not block.link_share
    }
    main_container = _find_main_container(page, contexts, headline_containers)
    article_root = _find_article_root(main_container, page, contexts)
    has_article = any(ARTICLE in context.roles for context in contexts.values())
    for position, block in enumerate(page.blocks):
        context, tag = contexts[block.element], block.element.tag
        region = "before" if position < article_root.first else "after"
        region = (
            "story" if article_root.first <= position < article_root.last else region
        )
        region = (
            "main" if main_container.first <= position < main_container.last else region
        )
        category = "furniture" if context.is_furniture else context.nearest_role
        block_type = (
            "heading" if tag in HEADINGS else tag if tag in TEXT_TAGS else "bare"
        )
        link_density = (
            "all"
            if block.link_share > 0.7
            else "some" if block.link_share > 0.3 else "few"
        )
        prefix = f"{category}:{region}"
        features = [
            prefix,
            f"{prefix}:has_article={has_article}",
            f"{prefix}:{block_type}:links={link_density}",
            f"{prefix}:h1={tag == 'h1'}",
            f"{prefix}:{block_type}:like_main={_is_same_or_matching_sibling(context.container, main_container)}",
            f"{category}:headed={context.container in headline_containers}",
            f"nearest={context.nearest_role}",
            f"links={link_density}",
            *(f"{region}:in={name}" for name in sorted(context.tags)),
            *(f"role={role}" for role in sorted(context.roles)),
            *(f"{category}:{feature}" for feature in _text_features(block)),
        ]
        yield Segment(position, position + 1, features)


def infer_role(tag: str, attributes: str) -> str | None:
    """Infer an element's role from its tag and its class, id, role and itemprop attributes."""
    if not attributes and "-" not in tag or tag in PAGE_TAGS:
        return ROLE_TAGS.get(tag)
    values = parse_attributes(attributes)
    names = " ".join(
        [tag, *(values.get(name, "") for name in ("class", "id", "role", "itemprop"))]
    )
    matched_roles = {
        WORD_TO_ROLE.get(word.lower()) for word in NAME_WORD.findall(names)
    }
    if ROLE_TAGS.get(tag) == ARTICLE:
        matched_roles &= {"comments", "advert"}
    return next(
        (
            role
            for role in ROLE_WORDS
            if role in matched_roles or role == ROLE_TAGS.get(tag)
        ),
        None,
    )


def _build_ancestor_contexts(page: Page) -> dict[Element, AncestorContext]:
    char_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    h1_cumsum = [0, *accumulate(block.element.tag == "h1" for block in page.blocks)]
    root, *elements = page.elements
    contexts = {root: AncestorContext(frozenset(), frozenset(), "none", root)}
    for element in elements:
        tags, roles, nearest_role, container = contexts[element.parent]
        role = infer_role(element.tag, element.attributes)
        is_article_header = False
        if (
            role not in (None, ARTICLE)
            and h1_cumsum[element.last] > h1_cumsum[element.first]
        ):
            # Page-wide wrappers (a form, "has-sidebar") and article headers are not boilerplate.
            is_wrapper = (
                char_offsets[element.last] - char_offsets[element.first]
                > WRAPPER_TEXT_RATIO * char_offsets[-1]
            )
            is_article_header = role == "header" and nearest_role == ARTICLE
            role = None if is_wrapper or is_article_header else role
        contexts[element] = AncestorContext(
            tags | {element.tag} if element.tag in KNOWN_TAGS else tags,
            roles | {role} if role else roles,
            role or nearest_role,
            container if element.tag in TEXT_TAGS or is_article_header else element,
        )
    return contexts


def _find_main_container(
    page: Page,
    contexts: dict[Element, AncestorContext],
    headline_containers: set[Element],
) -> Element:
    """Return the container with the most body text, counting child containers at half weight.

    Scores are boosted inside elements with the article role and for containers with a headline.
    """
    chars_by_container = Counter()
    for block in page.blocks:
        context = contexts[block.element]
        is_headline = block.element.tag == "h1"
        if not context.is_furniture:
            chars = (len(block.text) + HEADLINE_CHARS * is_headline) * (
                1 - block.link_share
            )
            chars_by_container[context.container] += chars * (
                ARTICLE_BOOST_FACTOR if context.roles else 1
            )
    scores = Counter({page.elements[0]: 0})
    for container, chars in chars_by_container.items():
        scores[container] += chars * (
            ARTICLE_BOOST_FACTOR if container in headline_containers else 1
        )
        if container.parent:
            scores[container.parent] += chars / 2
    return max(scores, key=scores.get)


def _find_article_root(
    main_container: Element, page: Page, contexts: dict[Element, AncestorContext]
) -> Element:
    """Return the smallest element that contains both the main container and a headline.

    Without a headline, use the enclosing article. Fall back to the main container if neither is
    found below page level.
    """
    h1_positions = [
        position
        for position, block in enumerate(page.blocks[: main_container.last])
        if block.element.tag == "h1" and not block.link_share
    ]
    has_headline = (
        h1_positions
        and not contexts[page.blocks[h1_positions[-1]].element].is_furniture
    )
    article_root = main_container
    if has_headline:
        while article_root.first > h1_positions[-1]:
            article_root = article_root.parent
    elif contexts[main_container].roles:
        while infer_role(article_root.tag, article_root.attributes) != ARTICLE:
            article_root = article_root.parent
    return main_container if article_root.tag in PAGE_TAGS else article_root


def _is_same_or_matching_sibling(left: Element, right: Element) -> bool:
    """Return whether these are the same element, or siblings with equal tags and attributes.

    Matching siblings are typical of an article split across several containers.
    """
    matches = (left.parent, left.tag, left.attributes) == (
        right.parent,
        right.tag,
        right.attributes,
    )
    return left is right or matches and left.tag != "td"


def _text_features(block: Block) -> Iterator[str]:
    yield f"length={min(len(block.text).bit_length(), 10) // 2}"
    if block.text[-1] in ".!?":
        yield "sentence"
    if len(block.text) < SHORT_BLOCK_CHARS and BOILERPLATE_PHRASE.search(
        block.text.lower()
    ):
        yield "phrase"
    if block.text.startswith(("©", "Copyright ©")):
        yield "copyright"
    lead_attributes = block.lead_attributes
    if "class" in lead_attributes and infer_role("", lead_attributes) not in (
        None,
        ARTICLE,
    ):
        yield f"lead_is_furniture:{block.element.tag in TEXT_TAGS}"
