"""Parse a web page into a flat list of text blocks and compute their classification features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import dropwhile
from typing import NamedTuple

import numpy as np

# Inline elements continue the current block. Every other element ends it.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not visible page text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section table td th tr ul".split()
    ),
    "li": frozenset({"li"}),
    "tr": frozenset({"tr"}),
    **dict.fromkeys(("dd", "dt"), frozenset({"dd", "dt"})),
    **dict.fromkeys(("td", "th"), frozenset({"td", "th", "tr"})),
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"(?<![\w-])(display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
# Tags, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Words in a class, id or role that indicate article content.
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Class names with these prefixes describe a state or topic rather than the element's purpose.
DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
# Words that accompany BOILERPLATE_WORDS in boilerplate headings, such as "Related posts" or "Share this".
COMPANION_WORDS = frozenset(
    "article articles content links media news now our page policy post posts signup stories story this to us".split()
)
# Matches the full heading of a comments section in English, German, French or Spanish.
COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |no |one )?(readers?['’]? |user |leser)?(comments?|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?"
    r"|(\d+|one) (comments?|responses?|reply|replies|thoughts?) (on|to) [\"“].*[\"”]"
    r"|\d+ (responses|replies)|(add|leave|post|write) a (comment|reply)|join the (conversation|discussion)",
    re.IGNORECASE,
)

NOT_MARKED, NAMED_AS_ARTICLE, IN_MAIN, IN_ARTICLE = range(4)


class ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements.

    `container` is the innermost non-inline element. `furniture` and `article` are the sequence numbers of the innermost
    boilerplate and article elements, and `heading` is the heading level; each is 0 if there is none. `slug` holds the
    words of a section's id when that id is the only reason the text is flagged as boilerplate.
    """

    tag: str = ""
    container: str = ""
    unseen: bool = False
    link: bool = False
    heading: int = 0
    furniture: int = 0
    form: bool = False
    article: int = 0
    marking: int = NOT_MARKED
    slug: frozenset[str] = frozenset()


@dataclass(frozen=True)
class TextBlock:
    """A block of visible text. `link_density` is the fraction of its non-whitespace characters inside links."""

    text: str
    words: int
    link_density: float
    place: ElementContext

    @property
    def is_link(self) -> bool:
        return self.link_density > 0.5


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the visible text between block-level tags in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    parser.end_block()
    return parser.blocks


def compute_block_features(blocks: list[TextBlock]) -> np.ndarray:
    """Return one row per block: markup features, plus the word count and link density of the block and its neighbours.

    `marking_gap` is the difference between the page's strongest non-boilerplate article marking and the block's own.
    """
    boilerplate_mask = _flag_boilerplate(blocks)
    max_marking = max(
        (
            block.place.marking
            for block, is_boilerplate in zip(blocks, boilerplate_mask)
            if not is_boilerplate
        ),
        default=NOT_MARKED,
    )
    text_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    rows = []
    for block, is_boilerplate, prev_stats, stats, next_stats in zip(
        blocks, boilerplate_mask, text_stats, text_stats[1:], text_stats[2:]
    ):
        marking_gap = max_marking - block.place.marking
        rows.append(
            (
                is_boilerplate,
                marking_gap,
                block.place.marking,
                block.place.heading > 0,
                *stats,
                *prev_stats,
                *next_stats,
            )
        )
    return np.array(rows, float).reshape(-1, 10)


def _flag_boilerplate(blocks: list[TextBlock]) -> list[bool]:
    """Return whether each block is boilerplate, based on the markup of the whole page."""
    exempt_elements = {
        0,
        _find_content_wrapper(blocks),
        *_find_heading_slug_sections(blocks),
    }
    markup_flags = [
        block.place.form or block.place.furniture not in exempt_elements
        for block in blocks
    ]
    teasers = _find_teasers(
        [
            block
            for block, is_flagged in zip(blocks, markup_flags)
            if block.place.marking and not is_flagged
        ]
    )
    mask = [
        is_flagged or block.place.article in teasers
        for block, is_flagged in zip(blocks, markup_flags)
    ]
    comments_start = _find_comments_start(
        {index: block for index, block in enumerate(blocks) if not mask[index]}
    )
    return (
        mask
        if comments_start is None
        else mask[:comments_start] + [True] * (len(blocks) - comments_start)
    )


def _find_heading_slug_sections(blocks: list[TextBlock]) -> set[int]:
    """Find sections flagged as boilerplate only because their id is a slug of their heading, such as `related-work`."""
    return {
        block.place.furniture
        for block in blocks
        if block.place.heading
        and block.place.slug - BOILERPLATE_WORDS - COMPANION_WORDS
        and block.place.slug <= set(re.findall("[a-z0-9]+", block.text.lower()))
        and not COMMENTS_HEADING_PATTERN.fullmatch(block.text)
    }


def _find_comments_start(content_blocks: dict[int, TextBlock]) -> int | None:
    """Return the index of the heading that starts an otherwise unmarked comments section, or None.

    The heading counts as part of the article if no prose precedes it or a regular section at its level follows.
    """
    max_marking = max(
        (block.place.marking for block in content_blocks.values()), default=NOT_MARKED
    )
    candidates = (
        (index, block)
        for index, block in content_blocks.items()
        if block.place.marking == max_marking
    )
    start, level = None, 0
    for index, block in dropwhile(
        lambda item: item[1].place.heading or item[1].is_link, candidates
    ):
        if block.place.heading > 1 and COMMENTS_HEADING_PATTERN.fullmatch(block.text):
            if start is None:
                start, level = index, block.place.heading
        elif 0 < block.place.heading <= level:
            start, level = None, 0
    return start


def _find_content_wrapper(blocks: list[TextBlock]) -> int:
    """Find a wrapper wrongly flagged as boilerplate, such as `content-sidebar-wrap` or an unclosed menu; 0 if none.

    It must contain an article with an `h1` and more words than the unflagged text, which must contain no article.
    """
    unflagged_blocks = [block for block in blocks if not block.place.furniture]
    if any(block.place.article for block in unflagged_blocks):
        return 0
    articles_with_h1 = {
        block.place.article
        for block in blocks
        if block.place.heading == 1 and not block.is_link
    } - {0}
    word_counts = Counter({0: sum(block.words for block in unflagged_blocks)})
    for block in blocks:
        if block.place.article in articles_with_h1:
            word_counts[block.place.furniture] += block.words
    return max(word_counts, key=word_counts.get)


def _find_teasers(marked_blocks: list[TextBlock]) -> set[int]:
    """Find teasers for other pages: articles that start with a link and are shorter than the headline's article."""
    headline = next(
        (
            block
            for block in marked_blocks
            if block.place.heading == 1 and not block.is_link
        ),
        None,
    )
    if headline is None:
        return set()
    word_counts, first_blocks = Counter(), {}
    for block in marked_blocks:
        word_counts[block.place.article] += block.words
        first_blocks.setdefault(block.place.article, block)
    main_word_count = word_counts[headline.place.article]
    return {
        article
        for article, first in first_blocks.items()
        if article and first.is_link and word_counts[article] < main_word_count
    }


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.open = [ElementContext()]
        self.open_tags = Counter()
        self.elements = 0
        self.pieces = []
        self.linked_chars = 0
        self.block_place = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._separate(tag)
        while tag in IMPLICITLY_CLOSED_BY.get(self.open[-1].container, ()):
            self._close(self.open[-1].container)
        if tag == "a" == self.open[-1].tag:
            self._close(tag)
        if tag not in VOID_TAGS:
            self.elements += 1
            self.open.append(
                _build_child_context(self.open[-1], tag, dict(attrs), self.elements)
            )
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._separate(tag)
        if self.open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self.open[-1]
        if not context.unseen:
            self.pieces.append(data)
            self.linked_chars += sum(map(len, data.split())) if context.link else 0
            # Inline elements mark a block as boilerplate only if they contain all of its text.
            if (
                self.block_place is None or self.block_place.furniture
            ) and not data.isspace():
                self.block_place = context

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![...]>` as a comment, as browsers do. The base class would raise on unknown marked sections."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if words := "".join(self.pieces).split():
            text = " ".join(words)
            link_density = self.linked_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                TextBlock(text, len(words), link_density, self.block_place)
            )
        self.pieces, self.linked_chars, self.block_place = [], 0, None

    def _separate(self, tag: str) -> None:
        """Insert a space for `br`, or end the current block at a block-level start or end tag."""
        if tag == "br":
            self.pieces.append(" ")
        elif self.pieces and tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS:
            self.end_block()

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and any unclosed elements inside it."""
        while True:
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def _build_child_context(
    parent: ElementContext,
    tag: str,
    attributes: dict[str, str | None],
    element_index: int,
) -> ElementContext:
    (
        _,
        container,
        is_hidden,
        in_link,
        heading,
        boilerplate,
        in_form,
        article,
        marking,
        slug,
    ) = parent
    is_hidden = is_hidden or tag in NON_CONTENT_TAGS
    tokens = frozenset()
    if attributes:
        is_hidden |= "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        in_link |= "href" in attributes
        if tag not in ("html", "body"):
            # Ignore the id of a heading or an anchor inside it, since it is usually derived from the heading text.
            id_attribute = (
                None if heading or tag in HEADING_LEVELS else attributes.get("id")
            )
            tokens = _tokenize_attributes(
                attributes.get("class"), id_attribute, attributes.get("role")
            )
    is_page_header = (tag == "header" or "header" in tokens) and marking == NOT_MARKED
    if is_page_header or tag in BOILERPLATE_TAGS or tokens & BOILERPLATE_WORDS:
        slug = (
            _get_slug_words(attributes)
            if tag == "section" and marking and not boilerplate
            else frozenset()
        )
        boilerplate = element_index
    if tag in INLINE_TAGS:
        return ElementContext(
            tag,
            container,
            is_hidden,
            in_link,
            heading,
            boilerplate,
            in_form,
            article,
            marking,
            slug,
        )

    element_marking = NAMED_AS_ARTICLE if tokens & ARTICLE_WORDS else NOT_MARKED
    if tag == "main" or attributes.get("role") == "main":
        # The main element is never boilerplate, regardless of any enclosing or unclosed elements.
        element_marking, boilerplate = IN_MAIN, 0
    if tag == "article":
        element_marking = IN_ARTICLE
        article = element_index
    # Some sites wrap the whole page in one form.
    in_form = tag == "form" or in_form and element_marking <= marking
    heading = HEADING_LEVELS.get(tag, heading)
    return ElementContext(
        tag,
        tag,
        is_hidden,
        in_link,
        heading,
        boilerplate,
        in_form,
        article,
        max(marking, element_marking),
        slug,
    )


def _get_slug_words(attributes: dict[str, str | None]) -> frozenset[str]:
    boilerplate_tokens = (
        _tokenize_attributes(attributes.get("class"), attributes.get("role"))
        & BOILERPLATE_WORDS
    )
    return (
        frozenset()
        if boilerplate_tokens
        else _tokenize_attributes(attributes.get("id"))
    )


def _tokenize_attributes(*attributes: str | None) -> frozenset[str]:
    names = " ".join(filter(None, attributes)).split()
    if not names:
        return frozenset()
    filtered_names = " ".join(
        name for name in names if not name.startswith(DESCRIPTIVE_PREFIXES)
    )
    return frozenset(
        word.lower() for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", filtered_names)
    )
