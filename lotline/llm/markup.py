"""Linear-time HTML tokenizer that emits properly nested events, even for malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator

OPEN, CLOSE, TEXT = range(3)

# Element categories from the HTML standard.
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noframes",
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark
    nobr q rp rt ruby s samp select small span strike strong sub sup svg time tt u var""".split()
)
PARAGRAPH_CLOSING_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote dd details div dl dt fieldset figure footer form header
    li main menu nav ol p pre section table ul""".split()
)
# Maps a start tag to the open elements it implicitly closes, innermost first.
IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(("p", *HEADING_TAGS), tuple(HEADING_TAGS)),
}

# Unterminated constructs match to the end of the input, so nothing is scanned twice.
TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    | (?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>]){TAG_BODY_PATTERN}(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))
    | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{TAG_BODY_PATTERN})>?
    | [!?/][^>]*+>?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NUMERIC_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


def iter_html_events(page: str) -> Iterator[tuple[int, str, str]]:
    """Yield `(OPEN, tag, attributes)`, `(CLOSE, tag, "")` and `(TEXT, decoded text, "")` events.

    Comments, scripts and styles are skipped, and line break tags become spaces. End tags implied
    by a later tag are inserted, and unmatched end tags are dropped.
    """
    tag_stack = []
    block_stack = [""]
    open_counts = Counter()

    def close_tag(tag: str) -> Iterator[tuple[int, str, str]]:
        popped_tag = None
        while open_counts[tag] and popped_tag != tag:
            popped_tag = tag_stack.pop()
            open_counts[popped_tag] -= 1
            if popped_tag not in INLINE_TAGS:
                block_stack.pop()
            yield CLOSE, popped_tag, ""

    position = 0
    for match in MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            yield TEXT, _decode_entities(page[position : match.start()]), ""
        position, tag = match.end(), (match["tag"] or "").lower()
        if tag in ("br", "hr") or (
            tag == "p" and match["slash"] and not open_counts["p"]
        ):
            yield TEXT, " ", ""
        elif match["slash"]:
            yield from close_tag(tag)
        elif tag and tag not in VOID_TAGS:
            if tag in PARAGRAPH_CLOSING_TAGS:
                yield from close_tag("p")
            for implied_tag in IMPLIED_END_TAGS.get(tag, ()):
                if block_stack[-1] == implied_tag:
                    yield from close_tag(implied_tag)
            tag_stack.append(tag)
            open_counts[tag] += 1
            if tag not in INLINE_TAGS:
                block_stack.append(tag)
            yield OPEN, tag, match["attributes"]
            if (
                match["attributes"].endswith(("'/", '"/', " /"))
                or match["attributes"] == "/"
            ):
                yield from close_tag(tag)
    yield TEXT, _decode_entities(page[position:]), ""


def parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }


def _decode_entities(text: str) -> str:
    # Truncate numeric references to eight digits, which is already outside the Unicode range.
    # Python raises an error when parsing integers with thousands of digits.
    return (
        html.unescape(NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
