"""Checks around ``from_xml``, which reads the first element of a text and ignores the rest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts that may hold what looks like a tag: comments, processing instructions and CDATA.
# CDATA, which may not stand outside the root, and parts without an end leave a mark.
_NO_TAGS = r"(?s)<!--.*?-->|<\?.*?\?>|(<!\[CDATA\[).*?\]\]>|(<!--|<\?|<!\[CDATA\[).*\z"
_NAME = r"[A-Za-z_][\w.-]*"


def is_one_document(text: Column, root: str) -> Column:
    """True when nothing but white space, comments and the like surrounds one ``root`` element.

    Together with a successful ``from_xml`` this tells a well-formed document from one
    that is followed by stray text or a second root.  ``root`` may have a prefix.
    """
    prefix = rf"(?:{_NAME}:)?"
    tags = F.regexp_replace(text, _NO_TAGS, "$1$2")
    starts = tags.rlike(rf"\A\x{{FEFF}}?\s*+(?:<!DOCTYPE[^>]*+>)?\s*+<{prefix}{root}[\s>/]")
    after = F.regexp_replace(tags, rf"(?s)\A.*?(?:</{prefix}{root}\s*>|<{prefix}{root}(?:\s[^>]*)?/>)", "")
    return starts & after.rlike(r"\A\s*+\z")


def without_root_prefix(text: Column, root: str) -> Column:
    """``<a:feed><a:entry>`` as ``<feed><entry>``; elements with other prefixes keep them."""
    prefix = F.regexp_extract(text, rf"<({_NAME}):{root}[\s>/]", 1)
    return F.when(prefix == "", text).otherwise(
        F.regexp_replace(text, F.concat(F.lit(r"<(/?)\Q"), prefix, F.lit(r"\E:")), F.lit("<$1")))


def without_prefixes(text: Column) -> Column:
    """All element names without their prefixes."""
    return F.regexp_replace(text, rf"<(/?){_NAME}:(?={_NAME})", "<$1")
