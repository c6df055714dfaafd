"""Extraction of links and role lists from stored HTML pages.

These are anchored regular expressions evaluated by the JVM, not a full HTML
parser: they read the attribute and element shapes the hero pages use (quoted
or bare attribute values in any order, inner tags inside the role paragraph).
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlens.functions.names import col_

# An opening <a ...> tag with its attributes.
ANCHOR_TAG = r"(?is)<a\s[^>]*>"

# Class attribute value: double-quoted, single-quoted or bare.
_CLASS_VALUE = r"""(?is)\sclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'=<>`]+))"""
_HREF_VALUE = r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'=<>`]+))"""

# The first <p ...> element whose id attribute is heroBioRoles, with its content.
_ROLES_PARAGRAPH = (
    r"""(?is)<p(?=\s)[^>]*?\sid\s*=\s*(?:"heroBioRoles"|'heroBioRoles'|heroBioRoles(?=[\s>/]))"""
    r"""[^>]*>(.*?)</p\s*>"""
)

# Characters of the named entities; a no-break space is read as itself.
NAMED_ENTITIES = {name: chr(code) for name, code in name2codepoint.items()} | {"apos": "'", "nbsp": '\xa0'}


def _attribute(tag: Column, pattern: str) -> Column:
    """Value of an attribute in a tag, whichever quoting it uses; null when absent."""
    found = F.regexp_extract(tag, pattern, 0) != ""
    value = F.coalesce(
        F.nullif(F.regexp_extract(tag, pattern, 1), F.lit("")),
        F.nullif(F.regexp_extract(tag, pattern, 2), F.lit("")),
        F.regexp_extract(tag, pattern, 3),
    )
    return F.when(found, value)


def anchor_tags(html: str | Column) -> Column:
    """Array of every opening <a> tag in the page, in page order."""
    return F.regexp_extract_all(col_(html), F.lit(ANCHOR_TAG), 0)


def tag_classes(tag: str | Column) -> Column:
    """Array of class names of a tag (class attribute split on white space)."""
    value = _attribute(col_(tag), _CLASS_VALUE)
    return F.filter(F.split(F.trim(F.coalesce(value, F.lit(""))), r"\s+"), lambda c: c != "")


def tag_href(tag: str | Column) -> Column:
    """The href value of a tag, unchanged; null when the tag has none."""
    return _attribute(col_(tag), _HREF_VALUE)


def roles_paragraph(html: str | Column) -> Column:
    """Inner HTML of the first <p id="heroBioRoles"> element; null when there is none."""
    html = col_(html)
    return F.when(
        F.regexp_extract(html, _ROLES_PARAGRAPH, 0) != "",
        F.regexp_extract(html, _ROLES_PARAGRAPH, 1),
    )


def decode_entities(text: str | Column) -> Column:
    """Decode named and numeric character references, each once; unknown ones stay as they are."""
    text = col_(text)
    pattern = r"&(?:#([0-9]{1,7})|#[xX]([0-9a-fA-F]{1,6})|([0-9A-Za-z]+));"
    pieces = F.split(text, pattern, -1)
    refs = F.regexp_extract_all(text, F.lit(pattern), 0)
    names = F.create_map(*[F.lit(x) for pair in NAMED_ENTITIES.items() for x in pair])

    def char_of(ref: Column) -> Column:
        decimal, hexadecimal, name = (F.regexp_extract(ref, pattern, i) for i in (1, 2, 3))
        code = F.when(hexadecimal != "", F.conv(hexadecimal, 16, 10)).when(decimal != "", decimal).cast("int")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        char = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code)), 8, "0")), "UTF-32")
        return F.coalesce(char, F.try_element_at(names, name), ref)

    # Interleave the text pieces with the decoded characters.
    decoded = F.transform(refs, char_of)
    joined = F.transform(
        pieces,
        lambda p, i: F.concat(p, F.coalesce(F.try_element_at(decoded, i + 1), F.lit(""))),
    )
    return F.when(F.size(refs) == 0, text).otherwise(F.array_join(joined, ""))


def role_list(html: str | Column, separator: str = " - ") -> Column:
    """Roles named in the heroBioRoles paragraph, in page order; null without one."""
    inner = roles_paragraph(html)
    text = decode_entities(F.regexp_replace(inner, r"(?s)<[^>]*>", ""))
    return F.when(inner.isNotNull(), F.split(text, _quote(separator), -1))


def _quote(literal: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in literal)
