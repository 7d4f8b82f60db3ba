"""Extract links and table cells from HTML.

Every quantifier in these patterns is either possessive or lazy over a single character, so a long
or malformed page cannot cause a stack overflow in the JVM regex engine.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    instr,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    trim,
    unhex,
    when,
)

# All named HTML entities. Spark map lookups are linear scans, so the most common come first.
_ENTITY_NAMES = ("amp;", "lt;", "gt;", "quot;", "nbsp;", *html5)
_ENTITIES = json.dumps(
    {name[:-1]: html5[name] for name in _ENTITY_NAMES if name.endswith(";")}
)

_COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|\z)"
_QUOTED_VALUE_PATTERN = r""""[^"]*+"|'[^']*+'"""
_TAG_REMAINDER_PATTERN = rf"""(?:[^>"']++|{_QUOTED_VALUE_PATTERN})*+>"""


def strip_comments(html: Column) -> Column:
    """Remove HTML comments, including an unterminated one at the end of a truncated page."""
    return regexp_replace(html, _COMMENT_PATTERN, "")


def extract_opening_tags(html: Column, name: str) -> Column:
    """Return an array of all complete ``<name ...>`` tags, in document order."""
    return regexp_extract_all(
        html, lit(rf"(?i)<{name}(?=[\s/>]){_TAG_REMAINDER_PATTERN}"), 0
    )


def extract_element_contents(html: Column, name: str) -> Column:
    """Return an array of the inner HTML of each closed ``name`` element, in document order."""
    content_pattern = rf"(?:[^<]++|<(?!/?{name}[\s>]))*+"
    pattern = (
        rf"(?i)<{name}(?=[\s>]){_TAG_REMAINDER_PATTERN}({content_pattern})</{name}\s*+>"
    )
    return regexp_extract_all(html, lit(pattern), 1)


def extract_attribute(tag: Column, name: str) -> Column:
    """Return the decoded value of a tag's attribute, or an empty string if it is missing."""
    other_attr_pattern = rf"[\s/]*+(?!{name}[\s=/>])[^\s=/>]++(?:\s*+=\s*+(?:{_QUOTED_VALUE_PATTERN}|[^\s>]*+))?+"
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    pattern = (
        rf"(?i)\A<\w++(?:{other_attr_pattern})*+[\s/]*+{name}\s*+=\s*+{value_pattern}"
    )
    return decode_entities(regexp_extract(tag, pattern, 1))


def decode_entities(text: Column) -> Column:
    """Decode HTML entities once, so "&amp;lt;" becomes "&lt;". Unknown entities are unchanged."""
    entity_map = from_json(lit(_ENTITIES), "map<string, string>")

    def decode_segment(segment: Column) -> Column:
        name = regexp_extract(segment, r"\A&(\w++);", 1)
        character = when(name != "", entity_map[name]).otherwise(
            _decode_numeric_entity(segment)
        )
        suffix = substr(segment, instr(segment, ";") + 1)
        return coalesce(
            when(segment.startswith("&"), concat(character, suffix)), segment
        )

    return array_join(transform(split(text, "(?=&)"), decode_segment), "")


def inner_text(content: Column) -> Column:
    """Strip tags from an element's content, decode entities and trim spaces."""
    cleaned = decode_entities(
        regexp_replace(content, rf"</?[A-Za-z]{_TAG_REMAINDER_PATTERN}", "")
    )
    has_markup = content.contains("<") | content.contains("&")
    return trim(when(has_markup, cleaned).otherwise(content))


def _decode_numeric_entity(text: Column) -> Column:
    """Decode the numeric entity at the start of ``text``, or return null if missing or invalid."""
    decimal = regexp_extract(text, r"\A&#([0-9]{1,7});", 1).try_cast("int")
    hexadecimal = conv(regexp_extract(text, r"(?i)\A&#x([0-9a-f]{1,6});", 1), 16, 10)
    code_point = coalesce(decimal, hexadecimal.try_cast("int"))
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    return when(is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"))
