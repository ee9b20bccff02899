"""Cut a table into shards of nearly equal bytes with a histogram sort.

Rows are ordered by the hash of their text.  The splitters between shards are found by
counting: every pass sums the exact bytes below up to 1,024 candidate boundaries inside
each open bracket, and the bracket that holds a wanted byte position is refined until a
boundary lies within the tolerance.  The rows themselves then move once.

Equal texts stay together.  A group of copies larger than the tolerance is placed whole
into the shard with the most room before the other rows are split; only a group that is
larger than any room left is divided, by the hash of the row ids.

A row's size is its text's UTF-8 bytes plus one; null texts count as empty.  Fewer rows
than shards leave some shards empty; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 10
#: Rows that are numbered together in one window.
SLOT_ROWS = 4_000


def byte_size(text: Column) -> Column:
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("long") + 1


def _place_groups(groups: list, n_shards: int, room: list[float], slack: float) -> list[tuple[int, float, float, int]]:
    """Shard of each large group, as (text hash, from, to, shard) with the range of row-hash fractions."""
    placed = []
    for g in sorted(groups, key=lambda g: (-g["bytes"], g["h"])):
        done = 0.0
        while done < 1:
            shard = max(range(n_shards), key=lambda s: (room[s], -s))
            left = (1 - done) * g["bytes"]
            part = left if left <= room[shard] + slack or room[shard] <= 0 else room[shard]
            upto = 1.0 if part == left else done + part / g["bytes"]
            placed.append((g["h"], done, upto, shard))
            room[shard] -= part
            done = upto
    return placed


def find_splitters(sizes: DataFrame, wanted: list[float], slack: float) -> list[int]:
    """Hashes ``h`` such that the bytes of rows below each are within ``slack`` of ``wanted``.

    ``sizes`` has ``h`` and ``size``.  Ends at the last bit of the hash at the latest.
    """
    splitters: dict[int, int] = {}
    open_at = {k: (None, 0) for k in range(len(wanted))}  # splitter -> bracket prefix, bytes below the bracket
    bits = 0
    while open_at:
        shift = 64 - bits - BITS if bits + BITS < 64 else 0
        rows = sizes
        if bits:
            prefixes = sorted({p for p, _ in open_at.values()})
            rows = sizes.where(F.shiftright("h", 64 - bits).isin(prefixes))
        counts = rows.groupBy(F.shiftright("h", shift).alias("cell")).agg(F.sum("size").alias("bytes")).collect()
        cells = sorted((r["cell"], r["bytes"]) for r in counts)  # 1,024 for each open bracket at most
        for k, (prefix, below) in list(open_at.items()):
            for cell, size in cells:
                if prefix is not None and cell >> (64 - bits - shift) != prefix:
                    continue
                if below + size < wanted[k]:
                    below += size
                    continue
                before, after = wanted[k] - below, below + size - wanted[k]
                if min(before, after) <= slack or shift == 0:
                    splitters[k] = (cell if before <= after else cell + 1) << shift
                    del open_at[k]
                else:
                    open_at[k] = (cell, below)
                break
            else:
                splitters[k] = 2**63  # all remaining rows lie below
                del open_at[k]
        bits = 64 - shift
    return [splitters[k] for k in range(len(wanted))]


def shard_by_bytes(docs: DataFrame, n_shards: int = 8, tolerance: float = 0.005, row_id: str = "doc_id",
                   text: str = "text", slot_rows: int = SLOT_ROWS, size: Column | None = None) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``tolerance`` is the error allowed at each boundary as a share of a shard's size.
    Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    text_hash, id_hash = F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.xxhash64(F.col(row_id), F.lit(1))
    sizes = docs.select(text_hash.alias("h"), id_hash.alias("r"), byte_size(F.col(text)).alias("size")).checkpoint()
    total = sizes.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    share = (total["bytes"] or 0) / n_shards
    slack = tolerance * share
    # At most n_shards / tolerance groups are larger than the slack.
    groups = (sizes.groupBy("h").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
              .where((F.col("n") > 1) & (F.col("bytes") > slack)).collect())
    room = [share] * n_shards
    placed = _place_groups(groups, n_shards, room, slack)
    spark = docs.sparkSession
    large = F.broadcast(spark.createDataFrame(placed, "_h long, _from double, _to double, _large int"))
    rest = sizes.join(large, sizes["h"] == large["_h"], "left_anti")
    wanted, below = [], 0.0
    for s in range(n_shards - 1):
        below += max(room[s], 0.0)
        wanted.append(below)
    splitters = find_splitters(rest, wanted, slack)

    def shard_of(rows: DataFrame) -> DataFrame:
        """Adds ``_shard`` and ``_cell`` to rows that have ``_th`` and ``_rh``."""
        fraction = F.shiftrightunsigned("_rh", 11) / F.lit(float(2**53))
        by_hash = sum((F.when(F.col("_th") >= s, 1).otherwise(0) for s in splitters if s < 2**63), F.lit(0))
        inside = (F.col("_th") == F.col("_h")) & (fraction >= F.col("_from")) & (fraction < F.col("_to"))
        cells = max(1, round((total["rows"] or 0) / n_shards / slot_rows))
        return (rows.join(large, inside, "left")
                .withColumns({"_shard": F.coalesce("_large", by_hash), "_cell": F.pmod("_rh", F.lit(cells))})
                .drop("_h", "_from", "_to", "_large"))

    counted = (shard_of(sizes.select(F.col("h").alias("_th"), F.col("r").alias("_rh")))
               .groupBy("_shard", "_cell").count())
    before = F.sum("count").over(Window.partitionBy("_shard").orderBy("_cell")) - F.col("count")
    offsets = counted.select(F.col("_shard").alias("_s"), F.col("_cell").alias("_c"), before.alias("_before"))
    rows = shard_of(docs.withColumns({"_th": text_hash, "_rh": id_hash}))
    number = F.row_number().over(Window.partitionBy("_shard", "_cell").orderBy("_th", "_rh"))
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    return (rows.withColumn("_number", number)
            .join(offsets, (F.col("_shard") == F.col("_s")) & (F.col("_cell") == F.col("_c")))
            .select(*kept, F.col("_shard").cast("int").alias("shard"),
                    (F.col("_before") + F.col("_number") - 1).alias("slot")))
