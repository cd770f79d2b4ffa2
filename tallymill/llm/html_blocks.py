"""Split an HTML page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Elements grouped by layout role, following the HTML standard.
HEADINGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADINGS | _parse_name_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul"""
)
CONTAINER_TAGS = _parse_name_set("article div main section td")
VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
IGNORED_TAGS = _parse_name_set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video"""
)
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and keywords in class names or ids that indicate boilerplate.
BOILERPLATE_TAGS = _parse_name_set("aside dialog footer menu nav")
BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
BOILERPLATE_KEYWORDS = _parse_name_set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar signup social sponsor
    sponsored subscribe toolbar widget"""
)
# Tags, roles and full class names or ids that indicate article content.
ARTICLE_TAGS = _parse_name_set("article main")
ARTICLE_NAMES = _parse_name_set(
    """article article-body article-content articlebody entry-content main-content post-body
    post-content story story-body"""
)

# Containers nested beyond this depth are treated as part of their ancestor at this depth.
_MAX_PATH_DEPTH = 48

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches class names that describe an element's state or topic, e.g. "has-sidebar" or "tag-social".
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?:category|tag)[-_]|(?:.*[-_])?(?:has|no|with|without)[-_]"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class TextBlock:
    """A block of text. `path` lists its ancestor containers by tag and class, outermost first."""

    text: str
    link_density: float
    heading_level: int
    in_frame: bool
    in_article: bool
    path: tuple[str, ...]


class _ElementContext(NamedTuple):
    """The context that text inherits from its open elements. `in_frame` marks boilerplate."""

    block: str = ""
    unread: bool = False
    in_link: bool = False
    in_frame: bool = False
    in_form: bool = False
    in_article: bool = False
    heading_level: int = 0
    path: tuple[str, ...] = ()


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the non-empty text blocks in document order.

    Missing and unmatched end tags are tolerated. A tag or comment truncated by the end of input is
    dropped, as in a browser; closing the parser would instead rescan it in quadratic time.
    """
    parser = _TextBlockParser()
    parser.feed(f"{html}\n")
    parser.end_block()
    return parser.blocks


class _TextBlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open: list[tuple[str, _ElementContext]] = [("", _ElementContext())]
        self._open_counts: Counter[str] = Counter()
        self._runs: list[tuple[str, _ElementContext]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag == "a":
            self._close("a")
        elif tag in BLOCK_TAGS and not self._setting.unread:
            self.end_block()
            while self._setting.block in {"p", *IMPLIED_END_TAGS.get(tag, ())}:
                self._close(self._setting.block)
        if tag not in VOID_TAGS:
            self._open.append(
                (tag, _derive_child_context(self._setting, tag, dict(attrs)))
            )
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if tag in BLOCK_TAGS and not self._setting.unread:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._setting.unread:
            self._runs.append((data, self._setting))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush buffered text as a block, dropping inline boilerplate if it also has other text."""
        runs, self._runs = self._runs, []
        if any(not context.in_frame and not data.isspace() for data, context in runs):
            runs = [(data, context) for data, context in runs if not context.in_frame]
        text = " ".join("".join(data for data, _ in runs).split())
        if not text:
            return
        link_chars = sum(
            len(" ".join(data.split())) for data, context in runs if context.in_link
        )
        first_context = next(context for data, context in runs if data.strip())
        is_boilerplate = first_context.in_frame or first_context.in_form
        features = (
            first_context.heading_level,
            is_boilerplate,
            first_context.in_article,
            first_context.path,
        )
        self.blocks.append(TextBlock(text, link_chars / len(text), *features))

    @property
    def _setting(self) -> _ElementContext:
        return self._open[-1][1]

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self.end_block()
        self.handle_data(" ")
        self._after_break = True

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its unclosed descendants."""
        remaining = self._open_counts[tag] - 1
        while self._open_counts[tag] > remaining >= 0:
            self._open_counts[self._open.pop()[0]] -= 1


def _derive_child_context(
    parent: _ElementContext, tag: str, attrs: dict[str, str | None]
) -> _ElementContext:
    """Derive an element's context from its tag, attributes and parent context."""
    names = []
    if attrs and tag not in ("html", "body"):
        names = " ".join(
            attrs.get(key) or "" for key in ("class", "id", "itemprop")
        ).split()
    role = attrs.get("role")
    words = {
        word.lower()
        for name in names
        if not _DESCRIPTIVE_CLASS_PATTERN.match(name)
        for word in _NAME_WORD_PATTERN.findall(name)
    }
    is_article = (
        tag in ARTICLE_TAGS
        or role in ARTICLE_TAGS
        or any(name.lower() in ARTICLE_NAMES for name in names)
    )
    is_page_header = (tag == "header" or "header" in words) and not parent.in_article
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or not BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
    is_block, path = tag in BLOCK_TAGS, parent.path
    if tag in CONTAINER_TAGS and len(path) < _MAX_PATH_DEPTH:
        path = (*path, f"{tag} {attrs.get('class') or attrs.get('id') or ''}")
    return _ElementContext(
        block=tag if is_block else parent.block,
        unread=parent.unread or tag in IGNORED_TAGS or is_hidden,
        in_link=parent.in_link or (tag == "a" and "href" in attrs),
        # `main` resets the flag, since its wrapper may be named after a sidebar it also contains.
        in_frame="main" not in (tag, role)
        and (parent.in_frame or is_boilerplate or is_page_header),
        # Some sites wrap the whole page, article included, in one form.
        in_form=tag == "form" or (parent.in_form and not is_article),
        in_article=parent.in_article or is_article,
        heading_level=(
            int(tag[1]) if tag in HEADINGS else 0 if is_block else parent.heading_level
        ),
        path=path,
    )
