"""Extract the visible text of an HTML page as one line per block, classified by its markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Markup-based line labels: unclassified, article text, or boilerplate.
UNMARKED, ARTICLE, FURNITURE = range(3)

# Elements that start and end a block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tag -> (open elements it implicitly closes, container elements that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Class name prefixes that describe an element's context or topic, as in "has-sidebar" and "tag-cookies".
_QUALIFIERS = frozenset("category has no tag with without".split())
# Elements whose content is not rendered as text.
_NON_TEXT_TAGS = frozenset("audio canvas object svg template video".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1[^>]*+>?|\Z))
        |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TITLE = re.compile(r"<title>([^<]*+)", re.IGNORECASE)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_NAME = re.compile(
    r"(?:article|entry|post|story)(?:[-_]*(?:body|content|text))?", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A block's ``text`` and label (``marking``). A ``headline`` is an ``h1`` or makes up most of the page title.

    ``tie`` is the number of ancestor elements shared with the previous line.
    """

    text: str
    marking: int
    headline: bool
    tie: int


class _Scope(NamedTuple):
    """An open element and the flags, its own or inherited, that apply to the text inside it."""

    tag: str = ""
    furniture: bool = False
    article: bool = False
    main: bool = False
    link: bool = False
    unseen: bool = False


def parse_page_lines(source: str | None) -> list[Line]:
    """Return one line per non-empty block, with HTML entities decoded and whitespace collapsed.

    If the page marks an article or main section, content outside it is boilerplate, as are lines outside an article
    with high link density. Malformed HTML is parsed on a best-effort basis, in linear time.
    """
    blocks = _LineParser().read(source or "")
    title_match = _TITLE.search(source or "")
    title = " ".join(_decode_entities(title_match[1]).split()) if title_match else ""
    content_scopes = [scope for _, scope, _ in blocks if not scope.furniture]
    has_article = any(scope.article for scope in content_scopes)
    has_main = any(scope.main for scope in content_scopes)

    def classify(scope: _Scope) -> int:
        if scope.furniture:
            return FURNITURE
        if scope.article:
            return ARTICLE
        is_outside_content = (
            has_article or has_main and not scope.main
        ) and scope.tag != "h1"
        return FURNITURE if is_outside_content or scope.link else UNMARKED

    def is_headline(text: str, scope: _Scope) -> bool:
        return scope.tag == "h1" or (2 * len(text) > len(title) and text in title)

    return [
        Line(text, classify(scope), is_headline(text, scope), shared_depth)
        for text, scope, shared_depth in blocks
    ]


class _LineParser:
    def __init__(self):
        self.open, self.open_tags = [_Scope()], Counter()
        self.pieces: list[tuple[str, _Scope]] = []
        self.blocks: list[tuple[str, _Scope, int]] = []
        self.tie = 0

    def read(self, source: str) -> list[tuple[str, _Scope, int]]:
        position = 0
        for markup in _MARKUP.finditer(source):
            self._text(source[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                self._end_block()
            if closing:
                self._close(tag)
            elif tag not in _VOID_TAGS and not (
                attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
            ):
                self._open(tag, attributes)
        self._text(source[position:])
        self._end_block()
        return self.blocks

    def _text(self, raw: str) -> None:
        if raw and not self.open[-1].unseen:
            self.pieces.append((_decode_entities(raw), self.open[-1]))

    def _end_block(self) -> None:
        if not self.pieces:
            return
        fragments, self.pieces = self.pieces, []
        # Drop inline boilerplate, such as a share link, without splitting the surrounding text.
        if any(
            not scope.furniture and not fragment.isspace()
            for fragment, scope in fragments
        ):
            fragments = [
                (fragment, scope)
                for fragment, scope in fragments
                if not scope.furniture
            ]
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            scope = max(fragments, key=lambda fragment: len(fragment[0].strip()))[1]
            link_chars = sum(
                len(fragment.strip())
                for fragment, fragment_scope in fragments
                if fragment_scope.link
            )
            self.blocks.append(
                (text, scope._replace(link=3 * link_chars > 2 * len(text)), self.tie)
            )
            self.tie = len(self.open) - 1

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag in _IMPLICIT_CLOSE_RULES:
            tags_to_close, boundary_tags = _IMPLICIT_CLOSE_RULES[tag]
            nearest_tag = next(
                (
                    scope.tag
                    for scope in self.open[:-9:-1]
                    if scope.tag in tags_to_close or scope.tag in boundary_tags
                ),
                "",
            )
            if nearest_tag in tags_to_close:
                self._close(nearest_tag)
        self.open.append(_enter_scope(self.open[-1], tag, attributes))
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self.open_tags[tag]:
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1
            self.tie = min(self.tie, len(self.open) - 1)
            if closed_tag == tag:
                return


def _decode_entities(raw: str) -> str:
    return html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw


def _enter_scope(parent: _Scope, tag: str, attribute_text: str) -> _Scope:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    role = attributes.get("role", "").lower()
    names = (
        []
        if tag in ("html", "body")
        else f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    )
    is_main = tag == "main" or role == "main"
    is_article = (
        "article" in (tag, role)
        or attributes.get("itemprop") == "articleBody"
        or any(map(_ARTICLE_NAME.fullmatch, names))
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or (tag == "header" and not parent.article and not parent.main)
        or any(map(_is_boilerplate_name, names))
    )
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
    return _Scope(
        tag,
        (parent.furniture or is_boilerplate) and not is_main,
        parent.article or is_article,
        parent.main or is_main,
        parent.link or (tag == "a" and "href" in attributes),
        parent.unseen or (is_hidden and tag not in ("html", "body")),
    )


def _is_boilerplate_name(name: str) -> bool:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    return not _BOILERPLATE_WORDS.isdisjoint(words) and words[0] not in _QUALIFIERS
