"""Mix a corpus to target weights by iterative proportional fitting, then sample.

Documents are counted into cells, one for each combination of their categories (such as
source, language and topic), weighted by their words.  Raking scales the cells to one
target margin after the other until all margins fit at once.  A cell's factor is how much it has
to grow or shrink.  Documents of shrinking cells are kept with that probability; those of
growing cells are all kept and repeated, so that they stand in the sample ``factor`` times on
average.  The sample has the target margins and about as many words as the corpus, however
rare the rarest cell is.  A document's draw depends only on its id and text, so every run
keeps the same ones.

Targets are shares for the values of a category, or an exponent on the observed shares:
1 keeps them, 0 makes all values equal.  Values that a table of shares does not name keep
their observed share of what the named ones leave.

Null categories count as a value of their own, and a text without words as one word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.session import storage_root

MAX_BROADCAST_CELLS = 100_000
ROUNDS_PER_CHECK = 4


def word_count(text: Column) -> Column:
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")), F.lit(1)).cast("long")


def _targets(cells: DataFrame, margin: str, target: float | dict[str, float]) -> DataFrame:
    """Adds ``t_<margin>``: the wanted share of each cell's value."""
    totals = cells.groupBy(margin).agg(F.sum("tokens").alias("t"))
    everything = Window.partitionBy(F.lit(0))  # a row for each value of one category
    if isinstance(target, dict):
        named = F.lit(None).cast("double")
        for value, share in target.items():
            named = F.when(F.col(margin) == value, F.lit(float(share))).otherwise(named)
        totals = totals.withColumn("named", named)
        rest = F.greatest(F.lit(1.0) - F.sum(F.coalesce("named", F.lit(0.0))).over(everything), F.lit(1e-9))
        others = F.sum(F.when(F.col("named").isNull(), F.col("t"))).over(everything)
        totals = totals.withColumn("t", F.coalesce("named", rest * F.col("t") / others))
    else:
        totals = totals.withColumn("t", F.pow("t", F.lit(float(target))))
    share = totals.select(margin, (F.col("t") / F.sum("t").over(everything)).alias(f"t_{margin}"))
    return cells.join(share, margin)


def rake(cells: DataFrame, targets: dict[str, float | dict[str, float]], tolerance: float = 1e-3) -> DataFrame:
    """``cells`` (the margins and ``tokens``) with ``weight``: the cell's share after raking.

    Ends when every margin is within ``tolerance`` of its target, or when another set of
    rounds brings the worst margin no closer, as with targets that contradict each other.
    """
    storage_root(cells.sparkSession)
    for margin, target in targets.items():
        cells = _targets(cells, margin, target)
    cells = cells.withColumn("weight", F.col("tokens").cast("double")).checkpoint()
    worst = float("inf")
    while True:
        for _ in range(ROUNDS_PER_CHECK):
            for margin in targets:
                total = F.sum("weight").over(Window.partitionBy(margin))
                cells = cells.withColumn("weight", F.col("weight") * F.col(f"t_{margin}") / total)
        cells = cells.checkpoint()
        off = 0.0
        for margin in targets:
            miss = F.max(F.abs(F.col("s") / F.col(f"t_{margin}") - 1)).alias("miss")
            row = cells.groupBy(margin, f"t_{margin}").agg(F.sum("weight").alias("s")).agg(miss).first()
            off = max(off, row["miss"] or 0.0)
        if off <= tolerance or off > 0.9 * worst:
            return cells.drop(*[f"t_{m}" for m in targets])
        worst = off


def mixing_probabilities(docs: DataFrame, margins: dict[str, Column], targets: dict[str, float | dict[str, float]],
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``mix``: the margins, ``n_tokens``, ``factor``, ``probability``, ``selected`` and ``copies``.

    ``factor`` is how much the document's cell grows in share, ``probability`` the chance to be in the
    sample at all, and ``copies`` how often the document is in it.  A column named ``mix`` is replaced.
    """
    n_tokens = word_count(F.col(text))
    category = {m: F.coalesce(c.cast("string"), F.lit("")) for m, c in margins.items()}
    cells = (docs.select(*[c.alias(m) for m, c in category.items()], n_tokens.alias("tokens"))
             .groupBy(*margins).agg(F.sum("tokens").alias("tokens")).checkpoint())
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    factors = (rake(cells, targets).withColumn("factor", F.col("weight") * total / F.col("tokens"))
               .select(*[F.col(m).alias(f"_m_{m}") for m in margins], F.col("factor").alias("_factor")).checkpoint())
    if factors.count() <= MAX_BROADCAST_CELLS:
        factors = F.broadcast(factors)
    draw = F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.col(text), F.lit("mix")), 11) / F.lit(float(2**53))
    whole = F.floor("_factor")
    copies = whole + (draw < F.col("_factor") - whole).cast("long")
    match = [category[m] == F.col(f"_m_{m}") for m in margins]
    mix = F.struct(*[F.col(f"_m_{m}").alias(m) for m in margins], n_tokens.alias("n_tokens"),
                   F.col("_factor").alias("factor"), F.least("_factor", F.lit(1.0)).alias("probability"),
                   (copies > 0).alias("selected"), copies.alias("copies"))
    return docs.join(factors, match).select(*[c for c in docs.columns if c != "mix"], mix.alias("mix"))


def sample_mix(docs: DataFrame, margins: dict[str, Column], targets: dict[str, float | dict[str, float]],
               doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The sampled rows of ``docs``, with its columns; rows of growing cells can be repeated."""
    packed = docs.select(F.struct(*docs.columns).alias("_row"), F.col(doc_id).alias("_id"), F.col(text).alias("_text"),
                         *[c.alias(f"_c_{m}") for m, c in margins.items()])
    named = {m: F.col(f"_c_{m}") for m in margins}
    sampled = mixing_probabilities(packed, named, targets, "_id", "_text").where("mix.selected")
    return sampled.select("_row", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select("_row.*")
