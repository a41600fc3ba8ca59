"""Mix the sources of a corpus to target weights.

Each source's words are summed, its repetition rate is its target divided by
that sum, and every document is taken floor(rate) times plus once more with a
probability equal to the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.tables import look_up, stored
from fleetcast.llm.words import word_count

#: Weights given in turn to the sources in code-point order, NULL last.
WEIGHTS = (5, 2, 1)
#: All targets together, as a share of all words.
TOTAL_SHARE = 1.5
#: No source is repeated more often than this.
MAX_RATE = 2.0
#: Documents drawn together, see ``with_copies``.
STRATUM_ROWS = 500


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, max_rate=MAX_RATE) -> DataFrame:
    """One row per source: documents, source_size, target and rate.

    The total is shared by weight. A source whose share exceeds ``max_rate``
    times its size stops there and the others take the excess by weight. With
    the sources ordered by cap per weight, the final share per unit of weight is
    the first one that the next source in order can still take.
    """
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"),
                                          F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double")) \
        .withColumn("cap", F.col("source_size") * F.lit(float(max_rate)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    unit = (F.sum("source_size").over(everything) * F.lit(float(total_share))
            - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    fits = weighted.withColumn("unit", unit) \
        .withColumn("fits", F.col("unit") * F.col("weight") <= F.col("cap"))
    level = F.min(F.when(F.col("fits"), F.struct((F.col("cap") / F.col("weight")).alias("at"), "unit"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(level["unit"] * F.col("weight"), F.col("cap")))
    return fits.withColumn("target", target).select(
        "source", "documents", "source_size", "target",
        F.when(F.col("source_size") > 0, F.least(F.lit(float(max_rate)), F.col("target") / F.col("source_size")))
        .otherwise(0.0).alias("rate"))


def uniform(*seeds: Column) -> Column:
    """A number in [0, 1) fixed by the seeds."""
    return F.pmod(F.xxhash64(*seeds), F.lit(1 << 40)) / F.lit(float(1 << 40))


def with_copies(sized: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """``sized`` (doc_id, source, size and more) plus its source's targets and
    the long ``copies`` that the mix takes of each document.

    The extra copy is a Bernoulli draw whose probability is the fraction of the
    rate. Draws are made together for a few hundred documents of a source in
    order of size, from one hashed number, so that about the expected number of
    long ones and of short ones is drawn: a source's words then come near its
    target even when a few documents hold most of them. The strata also keep a
    source that holds a large share of all rows out of a single task.
    """
    joined = look_up(sized, targets, ["source"])
    parts = F.ceil(F.col("documents") / STRATUM_ROWS)
    strata = joined.withColumn("_stratum", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), parts))
    order = Window.partitionBy("source", "_stratum").orderBy("size", F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    start, position = uniform(F.lit(seed), "source", "_stratum"), F.row_number().over(order)
    whole = F.floor("rate")
    part = F.col("rate") - whole
    extra = F.floor(start + position * part) - F.floor(start + (position - 1) * part)
    return strata.withColumn("copies", (whole + extra).cast("long")).drop("_stratum", "documents")


def mix(docs: DataFrame, seed: int = 1, **settings) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (doc_id, source, text and more), each
    as often as the mix takes it.

    NULL and empty texts have size 0 and follow their source's rate; rows with
    the same doc_id are drawn independently; an empty table gives an empty mix.
    Extra columns stay as they are, whatever their names.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("_row"))
    targets = stored(source_targets(sized, **settings), "targets")
    taken = with_copies(sized, targets, seed).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("_row.*")
