"""Extract titles, paragraphs and links from HTML using built-in string functions.

``outline`` preprocesses a page once. It replaces comments, scripts, styles and unselected tags with
placeholders and prefixes the remaining tags with NUL, so later patterns cannot mistake text for
markup. The extraction functions take this outline and return strings that are still encoded; decode
them with ``plain_text`` or ``attribute_value``. All patterns tolerate arbitrary input, so malformed
HTML never fails a job.
"""

import html
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwire.functions.arrays import bind_once, array_tail
from reelwire.schemas import STRING

# Outline markers: the regex for the start of a tag, and the placeholder for removed markup.
_TAG_MARKER = r"\x00<"
_TAG_PLACEHOLDER = "\x00<>"

# Regex fragments for tags. Possessive quantifiers prevent backtracking and recursion on long pages.
_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_VALUE})*+"


@cache
def _entity_pattern(characters: str) -> str:
    """Build a regex matching the numeric or named HTML entities for any of ``characters``."""
    unique_chars = sorted(set(characters))
    decimal = "|".join(str(ord(char)) for char in unique_chars)
    hexadecimal = "|".join(f"{ord(char):x}" for char in unique_chars)
    numeric = [
        f"#0*+(?:{decimal})(?![0-9]);?+",
        f"(?i:#x0*+(?:{hexadecimal})(?![0-9a-f]));?+",
    ]
    named = [
        name for name, char in html5.items() if char in unique_chars and ";" in name
    ]
    return f"&(?:{'|'.join(numeric + named)})"


def _class_value_pattern(classes: tuple[str, ...]) -> str:
    """Build a regex matching an attribute value up to and including any complete class name."""
    class_patterns = [
        "".join(f"(?:{re.escape(c)}|{_entity_pattern(c)})" for c in name)
        for name in classes
    ]
    token = f"(?:{'|'.join(class_patterns)})"
    space = _entity_pattern(" \t\n\f\r")
    quoted = [
        rf"{q}(?:[^{q}]*(?:\s|{space}))?{token}(?:[\s{q}]|{space})" for q in "\"'"
    ]
    return "|".join(
        [*quoted, rf"""(?!["'])(?:[^\s>]*{space})?{token}(?:[\s>]|{space})"""]
    )


def _attribute_prefix_pattern(name: str) -> str:
    """Build a regex matching a tag's attributes up to and including the given attribute name."""
    name_pattern = rf"[\s/]*+(?i:{name})(?=[\s/>=])"
    return rf"(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"


@dataclass(frozen=True)
class Selector:
    """Selects elements by tag name and, if ``classes`` is given, at least one matching class."""

    tag: str
    classes: tuple[str, ...] = ()

    @property
    def name_pattern(self) -> str:
        return f"(?i:{re.escape(self.tag)}){_NAME_END}"

    @property
    def start_pattern(self) -> str:
        """Regex for the start tag of a matching element in an outline."""
        class_lookahead = ""
        if self.classes:
            value_pattern = _class_value_pattern(self.classes)
            class_lookahead = (
                rf"(?={_attribute_prefix_pattern('class')}\s*+=\s*+(?:{value_pattern}))"
            )
        return f"{_TAG_MARKER}{self.name_pattern}{class_lookahead}{_ATTRIBUTES}>"


TITLE = Selector("title")
PARAGRAPH = Selector("p")
LINK = Selector("a")


def may_contain(page: Column, selector: Selector) -> Column:
    """Return a cheap prefilter on HTML or an outline that rejects most pages with no match."""
    if not selector.classes:
        return F.lit(True)
    may_match = page.rlike(_entity_pattern("".join(selector.classes)))
    for name in selector.classes:
        may_match = page.contains(name) | may_match
    return may_match


def outline(page: Column, *selectors: Selector) -> Column:
    """Reduce a page to its text and the tags named by ``selectors``."""
    selected_tags = "|".join(sorted({selector.name_pattern for selector in selectors}))
    matching_end_tag = rf"</\1{_NAME_END}"
    raw_text = rf"(?:[^<]++|(?!{matching_end_tag})<)*+(?:{matching_end_tag}[^>]*+>?)?"
    patterns_by_kind = {
        "comment": r"!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)",
        "script or style": rf"(script|style){_NAME_END}{_ATTRIBUTES}(?<!/)>{raw_text}",
        "kept tag": rf"(/?(?:{selected_tags}){_ATTRIBUTES})>",
        "other tag": rf"/?[a-z]{_ATTRIBUTES}>?",
        "declaration": r"[!?/][^>]*+>?",
    }
    markup_pattern = "|".join(patterns_by_kind.values())
    marked_page = F.regexp_replace(page, f"(?is)<(?:{markup_pattern})", "\x00<$2>")
    self_closing = rf"{_TAG_MARKER}([^\s/>]++)(?:{_ATTRIBUTE})*+[\s/]*+(?<=/)>"
    return F.regexp_replace(marked_page, self_closing, "$0\x00</$1>")


def _extract_all(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _extract_first(text: Column, pattern: str, group: int = 0) -> Column:
    """Like ``regexp_extract``, but return null if there is no match."""
    return F.get(_extract_all(text, pattern, group), 0)


def _until_tag_pattern(tag_pattern: str) -> str:
    """Build a regex matching everything up to the next ``tag_pattern`` or the end of input."""
    return rf"(?:[^\x00]++|(?!{tag_pattern})\x00)*+"


def _truncate_at_end_tag(fragment: Column, selector: Selector) -> Column:
    """Truncate the content after a start tag at its matching end tag, accounting for nesting."""
    tag_pattern = f"{_TAG_MARKER}/?{selector.name_pattern}"

    def track_depth(acc: Column, segment: Column) -> Column:
        delta = F.when(segment.startswith("\x00</"), -1).otherwise(1)
        depth = F.when(acc["depth"] > 0, acc["depth"] + delta).otherwise(0)
        inner_count = acc["inside"] + (depth > 0).cast("int")
        return F.struct(depth.alias("depth"), inner_count.alias("inside"))

    def concat_inner_segments(segments: Column) -> Column:
        initial_state = F.struct(F.lit(1).alias("depth"), F.lit(1).alias("inside"))
        inner_count = F.aggregate(array_tail(segments), initial_state, track_depth)[
            "inside"
        ]
        return F.array_join(F.slice(segments, 1, inner_count), "")

    tag_segments = _extract_all(
        F.concat(F.lit(_TAG_PLACEHOLDER), fragment),
        rf"(?:\A|{tag_pattern}){_until_tag_pattern(tag_pattern)}",
    )
    return bind_once(tag_segments, concat_inner_segments)


def _extract_inner_html(page: Column, selector: Selector) -> Column:
    """Return the inner HTML of the first matching element, or null if there is none."""
    return _truncate_at_end_tag(
        _extract_first(page, f"(?s){selector.start_pattern}(.*+)", 1), selector
    )


def _strip_tags(fragment: Column) -> Column:
    return F.regexp_replace(
        fragment, f"{_TAG_MARKER}/?[A-Za-z]{_ATTRIBUTES}>", _TAG_PLACEHOLDER
    )


def _extract_href(start_tag: Column) -> Column:
    value_pattern = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""
    return _extract_first(
        start_tag,
        rf"\A{_TAG_MARKER}[^\s/>]++{_attribute_prefix_pattern('href')}{value_pattern}",
        1,
    )


def has_element(page: Column, selector: Selector) -> Column:
    return page.rlike(selector.start_pattern)


def element_text(page: Column, selector: Selector) -> Column:
    """Return the text of the first matching element, or null. Assumes the tag does not nest."""
    content_pattern = _until_tag_pattern(f"{_TAG_MARKER}/{selector.name_pattern}")
    return _strip_tags(
        _extract_first(page, f"{selector.start_pattern}({content_pattern})", 1)
    )


def paragraphs(page: Column, body: Selector) -> Column:
    """Return the text of each paragraph in the first ``body`` element, or null if it is missing.

    An unclosed paragraph ends at the next paragraph or the end of the body, so no text is
    duplicated.
    """
    content_pattern = _until_tag_pattern(f"{_TAG_MARKER}/?{PARAGRAPH.name_pattern}")
    matches = _extract_all(
        _extract_inner_html(page, body),
        f"{PARAGRAPH.start_pattern}({content_pattern})",
        1,
    )
    return F.transform(matches, _strip_tags)


def heading_links(page: Column, heading: Selector) -> Column:
    """Return the href of each heading's first link (null if missing), in document order."""

    def extract_first_href(fragment: Column) -> Column:
        return _extract_href(
            _extract_first(_truncate_at_end_tag(fragment, heading), LINK.start_pattern)
        )

    start_pattern = heading.start_pattern
    return F.transform(
        _extract_all(page, f"{start_pattern}({_until_tag_pattern(start_pattern)})", 1),
        extract_first_href,
    )


def cards(page: Column, card: Selector, heading: Selector) -> Column:
    """Return each card's ``href`` and the text of the next ``heading``, in document order.

    The page is split at each heading, and all cards in a segment are paired with the heading that
    starts the next segment.
    """

    def extract_cards(segment: Column, next_segment: Column) -> Column:
        return bind_once(
            _strip_tags(_truncate_at_end_tag(next_segment, heading)),
            lambda text: F.transform(
                _extract_all(segment, card.start_pattern),
                lambda tag: F.struct(
                    _extract_href(tag).alias("href"), text.alias("heading")
                ),
            ),
        )

    def pair_with_headings(segments: Column) -> Column:
        return F.transform(
            segments, lambda segment, i: extract_cards(segment, F.get(segments, i + 1))
        )

    start_pattern = heading.start_pattern
    segments = _extract_all(
        F.concat(F.lit(_TAG_PLACEHOLDER), page),
        rf"(?:\A|{start_pattern})({_until_tag_pattern(start_pattern)})",
        1,
    )
    return F.flatten(bind_once(segments, pair_with_headings))


def extract_cards_and_headings(
    page: Column, card: Selector, heading: Selector
) -> Column:
    """Return cards and headings in document order.

    Each struct has a ``kind``, plus ``href`` for a card or ``text`` for a heading.
    """

    def parse_segment(segment: Column) -> Column:
        is_card = has_element(segment, card)
        return F.struct(
            F.when(is_card, "card").otherwise("heading").alias("kind"),
            F.when(is_card, _extract_href(segment)).alias("href"),
            element_text(segment, heading).alias("text"),
        )

    start_pattern = f"(?:{card.start_pattern}|{heading.start_pattern})"
    return F.transform(
        _extract_all(page, start_pattern + _until_tag_pattern(start_pattern)),
        parse_segment,
    )


def _unescape(text: str) -> str:
    # Truncate decimal entities to eight digits: Python rejects integers with thousands of digits,
    # and eight digits already exceed the Unicode range.
    truncated = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return html.unescape(truncated)


def _unescape_attribute(value: str) -> str:
    """Decode HTML entities in an attribute value.

    A name without ``;`` is not an entity if followed by ``=``, a letter or a digit, as in
    ``&region=``.
    """

    def decode_match(entity: re.Match) -> str:
        return (
            _unescape(entity[0])
            if entity[1][0] == "#" or entity[1] in html5
            else entity[0]
        )

    return re.sub("&(#?[A-Za-z0-9]+[;=]?)", decode_match, value)


def _decode_entities(extracted: Column, unescape: Callable[[str], str]) -> Column:
    """Decode HTML entities. Spark has no built-in for this, so strings with ``&`` go to a UDF."""

    @F.arrow_udf(STRING)
    def unescape_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and unescape(text) for text in texts.to_pylist()], texts.type
        )

    decoded = F.coalesce(
        unescape_udf(F.when(extracted.contains("&"), extracted)), extracted
    )
    # This form lets Spark null-check the result without evaluating the UDF a second time.
    return F.when(
        extracted.isNotNull(),
        F.coalesce(F.replace(decoded, F.lit(_TAG_PLACEHOLDER)), F.lit("")),
    )


def plain_text(extracted: Column) -> Column:
    """Decode HTML entities in extracted text."""
    return _decode_entities(extracted, _unescape)


def attribute_value(extracted: Column) -> Column:
    """Decode HTML entities in an extracted attribute, preserving URL query strings."""
    return _decode_entities(extracted, _unescape_attribute)
