"""Full-text submission files and their pieces: XML block, header fields, first document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission link with non-null content.

    Rows equal in link are copies, so any copy will do.  The aggregation is keyed by the
    link, which is also the key of the lookup join that follows, so the join reuses its
    partitioning instead of shuffling the bodies a second time.
    """
    return (submissions.where(F.col("content").isNotNull())
            .groupBy("submission_link")
            .agg(F.any_value("content").alias("content")))


def submission_link_of(link) -> F.Column:
    """The full-text file of a feed link: every '-index.htm' replaced by '.txt'."""
    return F.replace(link, F.lit("-index.htm"), F.lit(".txt"))


# Pieces of a submission, matched as in the landed format.
XML_BLOCK = r"(?s)<XML>(.*?)</XML>"
_WS = r"[\s\x1c-\x1f]"
# White space is taken in whole runs, so a long one takes linear time; the second branch is an empty name.
COMPANY_NAME = rf"(?sU)COMPANY CONFORMED NAME:(?:{_WS}++(.*?)(?<!{_WS}){_WS}++|{_WS}{{2,}}+)CENTRAL INDEX KEY:"
TRADING_SYMBOL = r"(?U)TRADING SYMBOL:" + _WS + r"+([A-Za-z]+)"
HEADER_CIK = r"(?U)CENTRAL INDEX KEY:" + _WS + r"+([0-9]+)"
# The body is skipped in long pieces up to its end; its parts are then read from the match alone.
PRIMARY_DOCUMENT = r"(?isU)<DOCUMENT>" + _WS + r"*<TYPE>[^\n]+.*?<TEXT>(?:[^<]++|<(?!/TEXT>))*+</TEXT>"
_DOCUMENT_PARTS = r"(?isU)\A<DOCUMENT>" + _WS + r"*<TYPE>([^\n]+).*?<TEXT>(.*)</TEXT>\z"


def strip_space(text) -> F.Column:
    """Remove leading and trailing Unicode whitespace.

    The last run is tried from its start only, so long runs inside the text take linear time.
    """
    return F.regexp_replace(text, rf"(?U)\A{_WS}++|(?<!{_WS}){_WS}++\z", "")


def xml_block(content) -> F.Column:
    """Text between the first '<XML>' and the next '</XML>', trimmed; null without one."""
    return F.when(content.rlike(XML_BLOCK), strip_space(F.regexp_extract(content, XML_BLOCK, 1)))


def company_name(content) -> F.Column:
    return F.when(content.rlike(COMPANY_NAME), F.regexp_extract(content, COMPANY_NAME, 1))


def header_ticker(content) -> F.Column:
    """Letters after the first 'TRADING SYMBOL:', upper-cased; 'UNKNOWN' without them."""
    sym = F.regexp_extract(content, TRADING_SYMBOL, 1)
    return F.when(sym != "", F.upper(sym)).otherwise(F.lit("UNKNOWN"))


def header_cik(content) -> F.Column:
    """Digits after the first 'CENTRAL INDEX KEY:' that has some; empty without them."""
    return F.regexp_extract(content, HEADER_CIK, 1)


def primary_document(content) -> F.Column:
    """Struct (has_document, doc_type, body) of the first document of a submission."""
    def parts(document):
        found = document != ""
        doc_type = F.regexp_replace(F.regexp_extract(document, _DOCUMENT_PARTS, 1), r"\r\z", "")
        return F.struct(found.alias("has_document"), F.when(found, doc_type).alias("doc_type"),
                        F.when(found, F.regexp_extract(document, _DOCUMENT_PARTS, 2)).alias("body"))

    # a one-element array, so that the document is searched for once
    return F.get(F.transform(F.array(F.regexp_extract(content, PRIMARY_DOCUMENT, 0)), parts), 0)
