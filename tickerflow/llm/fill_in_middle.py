"""Rearrange texts for fill-in-the-middle training.

A text is cut at two random token borders into prefix, middle and suffix.  Markers put
the middle last, so that a left-to-right model learns to fill a gap from both sides:

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle
    plain  the text as it is

A token is a run of ASCII letters or any other single code point.  The cuts are drawn as
token ranks; an indexable skip list over the tokens turns a rank into a code point.  Each
lane of the list skips over more tokens than the one below, and every link knows how many
tokens and how many code points it spans.

All draws come from a hash of the document's id and a seed, so a rerun gives the same
output.  Null and empty texts, and texts that hold a marker, stay plain; a null id draws
like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow._shipping import ship_by_value

ship_by_value()

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: One node in ``LANE_STEP`` of a lane, on average, also stands in the lane above.
LANE_STEP = 16
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


class TokenSkipList:
    """Finds the code point at which any number of leading tokens ends.

    ``lanes[0]`` links every token to the next.  A lane is a pair of arrays, the widths of
    its links in tokens and in code points, and each lane but the lowest also knows which
    link of the lane below starts at the same node.
    """

    def __init__(self, text: str, seed: int = 0):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = ((points | 32) >= ord("a")) & ((points | 32) <= ord("z"))
        joined = np.zeros(len(points), bool)
        joined[1:] = letter[1:] & letter[:-1]
        starts = np.flatnonzero(~joined)
        self.n = len(starts)
        self.lanes = [(np.ones(self.n, np.int64), np.diff(starts, append=len(points)))]
        self.down: list[np.ndarray] = []
        draw = np.random.default_rng(seed)
        while len(self.lanes[-1][0]) > LANE_STEP:
            units, chars = self.lanes[-1]
            raised = draw.random(len(units)) < 1 / LANE_STEP
            raised[0] = True  # the head stands in every lane
            nodes = np.flatnonzero(raised)
            self.lanes.append((np.add.reduceat(units, nodes), np.add.reduceat(chars, nodes)))
            self.down.append(nodes)

    def offset(self, rank: int) -> int:
        """Code points in the first ``rank`` tokens."""
        node = tokens = offset = 0
        for lane in range(len(self.lanes) - 1, -1, -1):
            units, chars = self.lanes[lane]
            while node < len(units) and tokens + units[node] <= rank:
                tokens += int(units[node])
                offset += int(chars[node])
                node += 1
            if tokens == rank:
                break
            node = int(self.down[lane - 1][node])
        return offset


def rearrange(text: str, draws: tuple[int, int, int, int], plain_percent: int, spm_percent: int) -> tuple:
    """``(n, form, prefix_chars, middle_chars, output)`` of one text."""
    tokens = TokenSkipList(text)
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - plain_percent:
        return tokens.n, "plain", None, None, text
    first, second = sorted(tokens.offset(d % (tokens.n + 1)) for d in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < spm_percent:
        return tokens.n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return tokens.n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10,
                   spm_percent: int = 20) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n`` tokens, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    The two lengths are code points, null for plain texts.
    """
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(hashed, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), *draws)

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            draws = zip(*(b.column(i).to_pylist() for i in range(2, 6)))
            made = [rearrange(t.as_py() or "", d, plain_percent, spm_percent) for t, d in zip(b.column(1), draws)]
            n, form, prefix, middle, output = zip(*made) if made else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(rearranged, f"doc_id {kind}, {RESULT}")


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
