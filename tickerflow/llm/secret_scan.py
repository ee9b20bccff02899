"""Find secrets in texts: known patterns, and strings that do not compress in context.

Patterns give the kinds ``assign`` (a value assigned to a name like ``password``),
``access`` (access key ids) and ``hex`` (long hexadecimal strings).

The kind ``novel`` catches what no pattern names.  A candidate is a run of 16 or more key
characters close after a word like ``key`` or ``auth``, or what follows such a word inside
a run, as in ``key_...``.  Every candidate is measured.  Zstandard compresses the text
around it, primed with a dictionary of common identifiers and placeholder values, with
and without the candidate.  The difference is what the candidate adds: a name, path or
placeholder repeats known pieces and adds little, a random string adds nearly its own
entropy.  Candidates that add at least ``min_novelty`` bytes for each of their own are
reported.  Candidates that touch a pattern's match are left to that pattern.

Positions are code points, the end exclusive.  Null and empty texts have no secrets.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow._shipping import ship_by_value

ship_by_value()

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CONTEXT_WORD = re.compile(r"(key|auth|bearer|credential|private|signature|pwd|passphrase|secret|token|password)",
                          re.IGNORECASE | re.ASCII)
#: ``=`` ends a run: it stands between name and value, or pads the end.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
AFTER_WORD = re.compile(r"[+/_-]+(?=[A-Za-z0-9+/_-]{16})")
#: Words that names, paths and placeholder values are made of.
WORDS = """
    able absolute accept access account action active adapter address admin agent alert align allow analysis android
    apache api append application archive argument array article assembly asset assign async attribute audio audit
    authentication authorization author auto available background backup balance base batch before between binary bind
    block board body boolean bottom branch browser bucket buffer build business button cache calculate callback cancel
    catalog category certificate change channel character check child class client clone close cloud cluster code
    collection column command comment common communication company compare compile complete component compression
    compute condition configuration connection console constant container content context continue control convert
    cookie copy core count create credential current customer daemon data database date debug decode default define
    delete delivery deployment description design desktop detail deterministic development device dialog dictionary
    digest directory disable discovery dispatch display distribution document domain download driver dynamic editor
    element email embed empty enable encode encryption endpoint engine entity entry enumeration environment error
    evaluation event example exception execute exist expire export expression extension external factory failure feature
    field file filter final find fingerprint flag folder font foreign format forward framework frequency function gateway
    general generate generation get global graph group handler handling hardware harness hash header health height hidden
    history home host identifier identity image implementation import include index information initialize inner input
    insert instance integer integration interface internal international internet interval invalid inventory invoice item
    iterator javascript job join keyboard keychain label language large last launch layer layout left length level library
    license light limit line link linux list listener load local location lock login logger logical machine main manage
    management manager manifest mapping market master match maximum media member memory menu merge message metadata method
    metric middleware migration minimum mobile mode model module monitor mount multiple mutable name native navigation
    network node normal notification null number object offset online open operation operator option order organization
    origin output owner package page panel parameter parent parser partition password path pattern payment pending
    performance permission persistent person pipeline placeholder platform player plugin pointer policy pool port position
    preference prefix prepare previous primary print priority private process processor product production profile program
    progress project properties protocol provider proxy public publish python query queue random range react read receive
    recovery redirect reference refresh region register registry relation release remote remove render replace replica
    report repository request required reset resolution resource response restore result return review right role root
    route runtime sample scale schedule schema scope screen script search secondary secret section secure security select
    sensitive sequence serial server service session setting shared signature simple single size social socket software
    source special standard start state statement static status storage store stream string structure style submit
    subscription success suffix support switch symbol synchronize system table target task template temporary terminal
    test text thread time timeout title token tools total trace track traffic transaction transfer transform translation
    transport trigger type undefined unique universal unknown update upload user username utility valid validation value
    variable vector vendor verify version video view virtual visible volume warning website widget width window worker
    workflow workspace wrapper write ability ation ership fully ified ility ingly ition ization ments ously
    tional www http https com org share local usr etc var opt bin lib
"""
#: Whole names and placeholder values that often stand where a secret could.
IDENTIFIERS = " ".join([
    *(form for word in WORDS.split() for form in (word, word.capitalize(), word.upper())),
    "access_key secret_key private_key public_key api_key client_id client_secret authorization bearer",
    "changeme your_api_key_here your-secret-key-here BEGIN PRIVATE KEY END PUBLIC CERTIFICATE",
    "ACCESS_KEY SECRET_KEY PRIVATE_KEY PUBLIC_KEY API_KEY CLIENT_ID CLIENT_SECRET",
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000000000000000 xxxxxxxxxxxxxxxxxxxxxxxx",
    "get_ set_ is_ has_ create update delete function return import class public static void",
])


class NoveltyMeter:
    """Bytes that a string adds to the compressed size of the text around it."""

    def __init__(self, identifiers: str = IDENTIFIERS, level: int = 9):
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(level=level)
        self._zstd = zstandard.ZstdCompressor(level=level, dict_data=primed, write_checksum=False,
                                              write_content_size=False)

    def per_byte(self, before: str, candidate: str, after: str) -> float:
        around, own = (before + after).encode(), candidate.encode()
        added = len(self._zstd.compress(around + b"\n" + own)) - len(self._zstd.compress(around + b"\n"))
        return added / len(own)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, position in KINDS, end) of every pattern match, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, reach: int = 40) -> Iterator[tuple[int, int]]:
    """(start, end) of the strings to measure, in order; the second of a run is the part behind its last context word."""
    words = [m.end() for m in CONTEXT_WORD.finditer(text)]
    for run in CANDIDATE.finditer(text) if words else ():
        start, end = run.span()
        before, inside = bisect_right(words, start), bisect_right(words, end - 16)
        if before and words[before - 1] >= start - reach:
            yield start, end
        if inside > before and (separator := AFTER_WORD.match(text, words[inside - 1])):
            yield separator.end(), end


def novel_spans(text: str, known: list[tuple[int, int, int]], meter: NoveltyMeter, min_novelty: float = 0.7,
                reach: int = 40, around: int = 400) -> list[tuple[int, int, int]]:
    """Candidates near a context word that no pattern covers and that hardly compress."""
    taken: list[list[int]] = []  # what the patterns cover, in order and without overlaps
    for s, _, e in known:
        if taken and s <= taken[-1][1]:
            taken[-1][1] = max(taken[-1][1], e)
        else:
            taken.append([s, e])
    found, done, at = [], 0, 0
    for start, end in candidates(text, reach):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start < done or at < len(taken) and taken[at][0] < end:
            continue
        if meter.per_byte(text[max(0, start - around):start], text[start:end], text[end:end + around]) >= min_novelty:
            found.append((start, 3, end))
            done = end
    return found


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_novelty: float = 0.7) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of (kind, start, end) in text order."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter()
        for b in batches:
            spans = []
            for value in b.column(1):
                text = value.as_py() or ""
                known = pattern_spans(text)
                every = sorted(known + novel_spans(text, known, meter, min_novelty))
                spans.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in every])
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(spans, span)], ["doc_id", "spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")
