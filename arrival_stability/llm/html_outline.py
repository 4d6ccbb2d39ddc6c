"""A lenient, linear-time HTML parser that extracts a page's text blocks and their enclosing containers."""

from __future__ import annotations

import html
import re
from collections import Counter

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
# Comments, declarations and non-content elements match as single tokens. Other tags capture slash, name, attributes.
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PAGE_LEVEL_TAGS = frozenset("body head html".split())
CONTAINER_TAGS = frozenset("article div main section td".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption center dd details dialog dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
# Maps a start tag to the open sibling tags that it implicitly closes.
IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in a class, id or role that indicate boilerplate, article content or a state modifier, respectively.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
STATE_KEYWORDS = frozenset("category closed has is no open tag with without".split())

ARTICLE_BONUS = 1.5
NAMED_BONUS = 1.2
DEPTH_BONUS = 1.03
# More deeply nested containers are merged into their ancestor at this depth. Their text is kept.
MAX_PATH_DEPTH = 48


class Container:
    """A candidate main-content element, spanning the page's blocks from `first` to `end` (exclusive)."""

    def __init__(self, path: str, depth: int, bonus: float, first: int):
        self.path = path
        self.depth = depth
        self.bonus = bonus
        self.first = first
        self.end = first


class PageOutline:
    """A page's non-boilerplate text `blocks` and its `containers`. The first container is the whole page."""

    def __init__(self, markup: str):
        self.blocks: list[str] = []
        self.containers = [Container("body", 0, 1.0, 0)]
        self._prose_before = [0]
        self._parts: list[str] = []
        self._link_chars = 0
        self._open: Counter[str] = Counter()
        # One entry per open element: its tag, its nearest container, and whether it is inside boilerplate.
        self._stack = [("", self.containers[0], False)]

        tokens = iter(_MARKUP_RE.split(markup))
        self._text(next(tokens))
        for _, slash, name, attributes, text in zip(*[tokens] * 5):
            if name and (tag := name.lower()) not in PAGE_LEVEL_TAGS:
                if tag in BLOCK_TAGS:
                    self._end_block()
                if slash:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._text(text)
        self._end_block()
        for _, container, _ in self._stack:
            container.end = len(self.blocks)

    def score(self, container: Container) -> float:
        """Score a container by non-link minus link characters, boosted for article-like markup and nesting depth."""
        net_chars = (
            self._prose_before[container.end] - self._prose_before[container.first]
        )
        return net_chars * container.bonus * DEPTH_BONUS**container.depth

    def text(self, container: Container) -> str:
        return "\n".join(self.blocks[container.first : container.end])

    def _text(self, text: str) -> None:
        if not self._stack[-1][2]:
            self._parts.append(_unescape_html(text))
            if self._open["a"]:
                self._link_chars += len(self._parts[-1].strip())

    def _end_block(self) -> None:
        if self._parts:
            if block := " ".join("".join(self._parts).split()):
                self.blocks.append(block)
                self._prose_before.append(
                    self._prose_before[-1] + len(block) - 2 * self._link_chars
                )
            self._parts, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, and its descendants. Unmatched end tags are ignored."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            if self._stack[-1][0] in BLOCK_TAGS:
                self._end_block()
            closed_tag, container, _ = self._stack.pop()
            self._open[closed_tag] -= 1
            container.end = len(self.blocks)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            self._close("p")
        if (
            tag in IMPLICITLY_CLOSED_TAGS
            and self._stack[-1][0] in IMPLICITLY_CLOSED_TAGS[tag]
        ):
            self._close(self._stack[-1][0])
        if tag in VOID_TAGS or attributes.endswith("/") and tag not in BLOCK_TAGS:
            return
        _, container, is_boilerplate = self._stack[-1]
        # Always keep <main>: some sites wrap the whole page in a form, or in an element named after its sidebar.
        if tag == "main" or not is_boilerplate:
            classes, keywords = (
                _parse_element_labels(attributes) if attributes else ("", frozenset())
            )
            boilerplate_hints = (
                ({tag} & BOILERPLATE_TAGS)
                | (keywords & BOILERPLATE_KEYWORDS)
                | (keywords & {"hidden"})
            )
            is_boilerplate = (
                bool(
                    boilerplate_hints - {"header"}
                    if self._open["article"]
                    else boilerplate_hints
                )
                and tag != "main"
            )
            if (
                tag in CONTAINER_TAGS
                and not is_boilerplate
                and container.depth < MAX_PATH_DEPTH
            ):
                has_article_hint = tag == "main" or keywords & ARTICLE_KEYWORDS
                bonus = (
                    ARTICLE_BONUS
                    if tag == "article"
                    else NAMED_BONUS if has_article_hint else 1.0
                )
                container = Container(
                    f"{container.path}/{tag}{classes}",
                    container.depth + 1,
                    bonus,
                    len(self.blocks),
                )
                self.containers.append(container)
        self._stack.append((tag, container, is_boilerplate))
        self._open[tag] += 1


def _parse_element_labels(attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's normalized class selector (sorted, with numbers masked) and its descriptive keywords."""
    values = {
        name: "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    classes, keywords = set(), set()
    for attribute in values.keys() & {"class", "id", "role"}:
        for label in values[attribute].split():
            parts = re.findall("[a-z]+", label)
            if STATE_KEYWORDS.isdisjoint(parts):
                keywords.update(parts if label == "hidden" else set(parts) - {"hidden"})
                if attribute == "class":
                    classes.add(re.sub(r"\d+", "#", label))
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        keywords.add("hidden")
    return "".join(f".{name}" for name in sorted(classes)), frozenset(keywords)


def _unescape_html(text: str) -> str:
    """Decode character references. Oversized numeric ones are replaced first to avoid Python's integer digit limit."""
    return html.unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text
