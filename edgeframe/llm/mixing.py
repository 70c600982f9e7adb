"""Sample a corpus to target weights by iterative proportional fitting.

Token weights of the cells (source, language, topic) are raked: each dimension
in turn is scaled to its target shares until all of them hold at once. A cell's
raked weight over its tokens gives the sampling probability of its documents.
Cells too small for their targets are kept whole, and the others make up for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe import runtime

#: Terms that give a text its topic; the first topic with a match wins.
TOPICS: dict[str, tuple[str, ...]] = {
    "legal": ("license", "copyright", "liability"),
    "software": ("function(", "import ", "github"),
    "contact": ("@", "tel:", "http"),
}


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    lower = F.lower(text)
    out = F.lit("general")
    for name, terms in reversed(topics.items()):
        out = F.when(reduce(lambda a, b: a | b, [F.contains(lower, F.lit(t)) for t in terms]), name).otherwise(out)
    return out


def count_tokens(text: Column) -> Column:
    """Estimated tokens of a text, the weight of a document: a token holds about four bytes; 0 for null."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("bigint")


def _key(name: str) -> Column:
    """Null as a value of its own, apart from every string."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")).alias(name)


def tempered_shares(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares of a dimension: present token shares raised to ``power`` (1 keeps them, 0 makes them equal)."""
    sums = cells.groupBy(dimension).agg(F.sum("tokens").alias("n"))
    total = sums.agg(F.sum(F.pow("n", F.lit(power)))).first()[0]
    return sums.select(dimension, (F.pow("n", F.lit(power)) / F.lit(total or 1.0)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4, most_cycles: int = 50) -> DataFrame:
    """Add ``weight`` to ``cells`` (the dimensions and ``tokens``) so that every target share holds.

    Each target has its dimension and ``share``; values without a target get no
    weight. Stops once a cycle changes no weight by more than ``tolerance``,
    relatively, which also happens when no weights can meet all targets, or
    after ``most_cycles``. Each cycle is written and read back: plans that grew
    with every cycle would soon be too large to estimate.
    """
    log = runtime.StepLog(cells.sparkSession, runtime.new_run_dir(cells.sparkSession, "rake"))
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    total = cells.agg(F.sum("weight")).first()[0]
    if not total:
        return cells
    for cycle in range(most_cycles):
        cells = cells.withColumn("last", F.col("weight"))
        for dimension, target in targets.items():
            sums = cells.groupBy(dimension).agg(F.sum("weight").alias("sum"))
            factor = F.when(F.col("sum") > 0, F.col("share") * F.lit(total) / F.col("sum"))
            factors = sums.join(target, dimension, "left").select(dimension, F.coalesce(factor, F.lit(0.0)).alias("factor"))
            cells = cells.join(factors, dimension).withColumn("weight", F.col("weight") * F.col("factor")).drop("factor")
        cells = log.write(cells, "cells", cycle)
        change = cells.where("weight > 0").agg(F.max(F.abs(F.col("weight") / F.col("last") - 1))).first()[0]
        cells = cells.drop("last")
        if change is None or change <= tolerance:
            break
    return cells


def _scale_to(raked: DataFrame, size: float) -> float:
    """Factor that brings the weights of ``raked`` to the sum ``size`` when none may exceed its cell's tokens."""
    scale = 0.0
    while True:
        full = F.col("weight") * scale >= F.col("tokens")
        held, free = raked.agg(F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("weight")))).first()
        larger = (size - (held or 0)) / free if free else scale
        if larger <= scale * (1 + 1e-6):
            return scale
        scale = larger


def sampling_rates(docs: DataFrame, dimensions: tuple[str, ...], powers: dict[str, float], least: float = 0.5) -> DataFrame:
    """``rate`` of each cell of ``docs`` (the dimensions and ``tokens``), at most 1 and as high as the targets allow.

    The sample holds at least the share ``least`` of all tokens. If some cells
    are too small for their targets in a sample of that size, they are kept
    whole and the others fill the sample in their raked proportions, so that a
    rare source or language doesn't shrink the corpus.
    """
    cells = runtime.checkpoint(docs.groupBy(*[_key(d) for d in dimensions]).agg(F.sum("tokens").alias("tokens")))
    targets = {d: runtime.checkpoint(tempered_shares(cells, d, powers.get(d, 1.0))) for d in dimensions}
    ratio = F.col("weight") / F.col("tokens")
    raked = rake(cells.where("tokens > 0"), targets)
    total, highest = raked.agg(F.sum("tokens"), F.max(ratio)).first()
    scale = 1 / (highest or 1.0)
    if scale < least:
        scale = max(scale, _scale_to(raked, least * total))
    return raked.select(*dimensions, F.least(ratio * scale, F.lit(1.0)).alias("rate"))


DIMENSIONS = ("source", "lang", "topic")
BROADCAST_CELLS = 100_000  # a table of rates with more rows is joined by a shuffle


def _drawn(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``probability`` and ``sampled`` to ``docs`` (DIMENSIONS, ``tokens``, ``draw``); documents stay in place while the table of rates is small."""
    keyed = docs.withColumn("cell", F.struct(*[_key(d) for d in DIMENSIONS]))
    rates = rates.select(F.struct(*DIMENSIONS).alias("cell"), "rate")
    if rates.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    rated = keyed.join(rates, "cell", "left")
    probability = F.when(F.col("tokens") > 0, F.coalesce("rate", F.lit(0.0))).otherwise(1.0)
    draw = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    return rated.withColumns({"probability": probability, "sampled": draw < probability}).drop("cell", "rate", "draw")


def _marks(seed: int) -> list[Column]:
    return [
        F.col("source"), F.col("lang"), topic_of(F.col("text")).alias("topic"), count_tokens(F.col("text")).alias("tokens"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    ]


def mix(docs: DataFrame, powers: dict[str, float], seed: int = 0) -> DataFrame:
    """Give every document its ``probability`` and whether it is ``sampled``.

    ``docs`` has doc_id, text, source and lang. ``powers`` temper the targets of
    ``source``, ``lang`` and ``topic``. Draws depend on the seed, doc_id and text
    alone, so repeated rows share their fate and a rerun samples the same
    documents. Empty and null texts weigh nothing and are sampled with certainty.
    """
    marked = runtime.checkpoint(docs.select("doc_id", *_marks(seed)))
    return _drawn(marked, sampling_rates(marked, DIMENSIONS, powers))


def sample_documents(docs: DataFrame, powers: dict[str, float], seed: int = 0) -> DataFrame:
    """The sampled documents, with the columns they came with."""
    rates = sampling_rates(docs.select(*_marks(seed)), DIMENSIONS, powers)
    return _drawn(docs.select(F.struct("*").alias("doc"), *_marks(seed)), rates).where("sampled").select("doc.*")
