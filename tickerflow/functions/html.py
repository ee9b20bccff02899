"""Readable text from filing HTML, as column expressions.

Steps, all in the JVM:
  1. comments, scripts and styles (with content) become a space; an unclosed script or
     style runs to the end of the body;
  2. table elements with content become a space; nested tables go wholly and an
     unclosed table runs to the end of the body;
  3. every remaining tag becomes a space;
  4. HTML entities are decoded once, with the results of Python's ``html.unescape``;
  5. whitespace runs collapse to one space and the ends are trimmed.
Deleted pieces leave a space, so text on either side never fuses into one word.
"""

from __future__ import annotations

import html
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerflow.functions.values import UNICODE_SPACE_RUN

_HIDDEN = (r"(?is)<(?:!--.*?-->"
           r"|script\b[^>]*>.*?(?:</script\s*>|\z)"
           r"|style\b[^>]*>.*?(?:</style\s*>|\z))")
# A table without another one inside.
_INNER_TABLE = r"(?i)<table[\s>/](?:[^<]++|<(?!table[\s>/]|/table\s*>))*+</table\s*>"
_TABLE_SPLIT = r"(?i)(?=<table[\s>/])|(?=</table\s*>)"
_TABLE_OPEN = r"(?i)\A<table[\s>/]"
_TABLE_CLOSE = r"(?i)\A</table\s*>"
_ANY_TABLE = r"(?i)</?table[\s>/]"
# A tag starts with a letter, '/', '!' or '?' so that a bare '<' in prose stays text;
# quoted attribute values may contain '>'.  A quote opens a value only right after '=';
# anywhere else, as in <p class=it's>, it is an ordinary character.
# The repeats are possessive: they never backtrack, so a long tag needs no deep recursion.
_TAG = r"""<[A-Za-z/!?](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_LOOSE_TAG = r"<[^>]+>"


# A character reference, which may lack its semicolon.
_REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"
# Names with their semicolon, the common ones first, as a map is searched from its start.
_NAMES = sorted((n for n in html5 if n.endswith(";")), key=lambda n: n[:-1] not in name2codepoint)
# Names that count without a semicolon too, even as the beginning of a longer word.
_OPEN_NAME = r"\A&(" + "|".join(sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True)) + ")"
# What the numbers up to 159 stand for: some are read as Windows-1252, others are dropped.
_LOW_CHARACTERS = [html.unescape(f"&#{n};") for n in range(160)]


def _reference_number(reference: Column) -> Column:
    """The code point that a numeric reference names, 0x110000 for any that is too large; null for a name."""
    decimal, hexadecimal = (F.regexp_extract(reference, p, 1) for p in (r"\A&#0*+([0-9]*+)", r"\A&#[xX]0*+([0-9a-fA-F]*+)"))
    number = (F.when(reference.rlike(r"\A&#[xX]"), F.when(F.length(hexadecimal) <= 6, F.conv(F.concat(F.lit("0"), hexadecimal), 16, 10)))
              .otherwise(F.when(F.length(decimal) <= 7, F.concat(F.lit("0"), decimal))))
    return F.when(reference.startswith("&#"), F.coalesce(number.cast("int"), F.lit(0x110000)))


def _numbered_character(number: Column) -> Column:
    # The decoder drops one byte order mark, so each character gets one.
    character = F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(number), 8, "0"))), "UTF-32")
    return (F.when(number < len(_LOW_CHARACTERS), F.get(F.array(*map(F.lit, _LOW_CHARACTERS)), number))
            .when((number > 0x10FFFF) | number.between(0xD800, 0xDFFF), "\ufffd")
            .when(number.between(0xFDD0, 0xFDEF) | (number % 0x10000 >= 0xFFFE), "")
            .otherwise(character))


def _named_character(reference: Column) -> Column:
    names = F.str_to_map(F.lit("\x1e".join(f"&{n}\x1f{html5[n]}" for n in _NAMES)), F.lit("\x1e"), F.lit("\x1f"))
    name = F.regexp_extract(reference, _OPEN_NAME, 1)
    opened = F.concat(F.try_element_at(names, F.concat(F.lit("&"), name, F.lit(";"))),
                      F.substring(reference, F.length(name) + 2, F.length(reference)))
    return F.coalesce(F.try_element_at(names, reference), opened, reference)


def unescape_entities(text: Column) -> Column:
    """Decode HTML character references once (named, decimal and hexadecimal)."""
    def decoded(t: Column) -> Column:
        references = F.regexp_extract_all(t, F.lit(_REFERENCE), 0)
        characters = F.zip_with(references, F.transform(references, _reference_number),
                                lambda r, n: F.when(n.isNull(), _named_character(r)).otherwise(_numbered_character(n)))
        between = F.split(t, _REFERENCE, -1)  # one more than there are references
        joined = F.array_join(F.zip_with(between, characters, lambda b, c: F.concat(b, F.coalesce(c, F.lit("")))), "")
        return F.when(t.contains("&"), joined).otherwise(t)

    return F.get(F.transform(F.array(text), decoded), 0)  # a one-element array, so that the text is computed once


def drop_tables(text: Column) -> Column:
    """Remove table elements with their content, tracking nesting depth.

    The text is split before every table tag.  A fold over the pieces tracks the depth
    and gives each piece a small code: dropped, kept whole, or (a closing tag back at
    depth 0) kept after the tag.  The kept pieces are then joined once, so the work is
    linear in the text; only the array of codes grows inside the fold.  A stray closing
    tag at depth 0 is ignored, as an HTML parser would.
    """
    pieces = F.split(text, _TABLE_SPLIT, -1)
    kinds = F.transform(pieces, lambda p: F.when(p.rlike(_TABLE_OPEN), 1).when(p.rlike(_TABLE_CLOSE), -1)
                        .otherwise(0))
    start = F.struct(F.lit(0).alias("d"), F.array().cast("array<int>").alias("codes"))

    def step(acc, kind):
        depth = acc["d"]
        after = (F.when(kind == 1, depth + 1).when(kind == -1, F.greatest(depth - 1, F.lit(0)))
                 .otherwise(depth))
        code = (F.when(kind == 1, 0).when(kind == -1, F.when(after == 0, 2).otherwise(0))
                .otherwise(F.when(depth == 0, 1).otherwise(0)))
        return F.struct(after.alias("d"), F.concat(acc["codes"], F.array(code)).alias("codes"))

    codes = F.aggregate(kinds, start, step, lambda acc: acc["codes"])
    # zip evaluates the pieces and the fold once; the fields are named by position
    kept = F.transform(F.arrays_zip(pieces, codes),
                       lambda z: F.when(z["1"] == 1, z["0"])
                       .when(z["1"] == 2, F.concat(F.lit(" "), F.regexp_replace(z["0"], _TABLE_CLOSE, "")))
                       .otherwise(F.lit("")))
    return F.when(text.rlike(_ANY_TABLE), F.array_join(kept, "")).otherwise(text)


def strip_tags(body: Column) -> Column:
    """Steps 1 to 3: hidden elements, tables and tags replaced by spaces."""
    # Most tables hold no other; without those, few texts are left whose tables must be counted.
    flat = F.regexp_replace(F.regexp_replace(body, _HIDDEN, " "), _INNER_TABLE, " ")
    visible = F.array(flat)  # one element, so that it is computed once
    return F.regexp_replace(F.get(F.transform(visible, drop_tables), 0), _TAG, " ")


def finish_text(decoded: Column) -> Column:
    """Step 5: collapse whitespace runs and trim."""
    return F.trim(F.regexp_replace(decoded, UNICODE_SPACE_RUN, " "))


def html_to_text(body: Column) -> Column:
    """Readable text of an HTML document body (steps 1 to 5 above) as one expression.

    """
    return finish_text(unescape_entities(strip_tags(body)))


def strip_markup_loosely(content: Column) -> Column:
    """Fallback for a submission without a document: every '<...>' becomes a space and
    whitespace runs collapse; entities stay encoded and the ends are not trimmed."""
    return F.regexp_replace(F.regexp_replace(content, _LOOSE_TAG, " "), UNICODE_SPACE_RUN, " ")
