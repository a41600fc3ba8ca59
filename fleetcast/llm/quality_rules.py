"""Quality rules whose cut-offs adapt to each language and source.

Every text gets a few counts. Two fixed base rules reject texts that are too
short or mostly repetition. The remaining rules have no fixed cut-off: quantile
sketches of each measure are built per (language, source), and small groups fall
back on the merged sketches of their language or of everything. The usual rates
they show are joined back to the documents. A document is rejected if one of its
counts is further from the usual rate than chance allows in a text of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.tables import look_up, stored
from fleetcast.llm.words import let, word_list

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

#: Measure -> (counted things, per what, how many of them come at a time). A word
#: window that is repeated marks two times three words at once.
MEASURES = {
    "word_length": ("word_chars", "n_words", 1),
    "symbols_per_word": ("n_symbols", "n_words", 1),
    "repeated_lines": ("n_dup_lines", "n_lines", 1),
    "repeated_words": ("n_repeat_words", "n_words", 6),
}
TWO_SIDED = {"word_length"}

#: Share of a group's texts whose rate is taken as usual.
USUAL = 0.9
#: A text's count may lie this many standard deviations beyond what the usual rate gives for its length.
REACH = 6.0
#: Groups with fewer texts use the sketches of their language, then of all.
MIN_GROUP = 200
#: Size parameter of the sketches: rank errors stay near 0.3%.
SKETCH_K = 1000


def repeated_window_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice, first included.

    Windows are compared by a 64-bit hash. Sorting them with their positions
    brings equal ones together, so the work is n log n in the text's length.
    """
    def windows(w):
        return F.transform(F.slice(w, 1, F.size(w) - 2),
                           lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def covered(hashes):
        def positions(s):
            twice = F.filter(s, lambda m, j: (m["h"] == F.get(s, j + 1)["h"]).eqNullSafe(True)
                             | (m["h"] == F.get(s, j - 1)["h"]).eqNullSafe(True))
            return F.sort_array(F.transform(twice, lambda m: m["i"]))

        def length(p):
            steps = F.transform(p, lambda v, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - v, F.lit(3))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")) \
            .otherwise(let(let(marked, positions), length))

    return let(words, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(let(windows(w), covered)))


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct column ``_counts`` of the counts of each text.

    NULL counts as empty. ``n_dup_lines`` counts lines that hold a word and
    equal an earlier line; ``n_lines`` counts all lines that hold a word.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    line_counts = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("all"),
                                                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    word_counts = let(word_list(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"),
        F.aggregate(w, F.lit(0).cast("long"), lambda total, x: total + F.length(x)).alias("chars"),
        repeated_window_words(w).alias("repeat")))
    counts = let(F.struct(word_counts.alias("w"), line_counts.alias("l")), lambda c: F.struct(
        c["w"]["n"].alias("n_words"),
        c["w"]["chars"].alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        c["l"]["dup"].alias("n_dup_lines"),
        c["w"]["repeat"].alias("n_repeat_words"),
        c["l"]["all"].alias("n_lines")))
    return docs.withColumn("_counts", counts)


def base_failed() -> Column:
    """True for texts that are too short or mostly made of repeated windows."""
    n = F.col("_counts.n_words")
    return (n < MIN_WORDS) | (100 * F.col("_counts.n_repeat_words") > MAX_REPEAT_PERCENT * n)


def measure(name: str) -> Column:
    """The value of a measure for a counted document."""
    things, per, _ = MEASURES[name]
    return F.col(f"_counts.{things}") / F.greatest(F.col(f"_counts.{per}"), F.lit(1))


def fences(counted: DataFrame) -> DataFrame:
    """One row per (lang, source): the range of usual rates of every measure.

    Sketches are built over the texts that pass the base rules. They merge, so
    the coarser levels come from the group sketches without a second pass.
    """
    rows = counted.where(~base_failed()).select("lang", "source", *[measure(m).alias(m) for m in MEASURES])
    groups = stored(rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(m, SKETCH_K).alias(m) for m in MEASURES]), "sketches")

    def merged(keys):
        return groups.groupBy(*keys).agg(F.sum("n").alias("n"),
                                         *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    def renamed(df, prefix, keep):
        return df.select(*keep, *[F.col(c).alias(f"{prefix}_{c}") for c in ["n", *MEASURES]])

    by_lang, total = renamed(merged(["lang"]), "lang", ["lang"]), renamed(merged([]), "all", [])
    by_lang = by_lang.withColumnRenamed("lang", "_lang")
    levels = groups.join(by_lang, groups["lang"].eqNullSafe(by_lang["_lang"])).join(F.broadcast(total))
    out = []
    for m in MEASURES:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(m)) \
            .when(F.col("lang_n") >= MIN_GROUP, F.col(f"lang_{m}")).otherwise(F.col(f"all_{m}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (1 - USUAL, USUAL))
        out += [low.alias(f"{m}_from"), high.alias(f"{m}_to")]
    return stored(levels.select("lang", "source", *out), "fences")


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` (with text, lang, source) plus ``_counts``, ``base_failed`` and ``kept``.

    Every row comes back once, repeated rows and NULL languages or sources
    included; an empty table gives an empty result.
    """
    counted = stored(with_counts(docs), "counted")
    return apply_fences(counted, fences(counted))


def apply_fences(counted: DataFrame, ranges: DataFrame) -> DataFrame:
    """The verdict on counted documents by joining their group's ranges."""
    bounds = F.struct(*[F.col(c) for c in ranges.columns if c not in ("lang", "source")]).alias("_range")
    joined = look_up(counted, ranges.select("lang", "source", bounds), ["lang", "source"], "left")
    within = F.lit(True)
    for m, (things, per, unit) in MEASURES.items():
        def allowed(rate: str, side: int) -> Column:
            """The count at a usual rate, and so many standard deviations of it to one side."""
            usual = F.col(f"_range.{m}_{rate}") * F.greatest(F.col(f"_counts.{per}"), F.lit(1))
            return usual + side * REACH * F.sqrt(unit * usual + unit * unit)

        within = within & (F.col(f"_counts.{things}") <= allowed("to", 1))
        if m in TWO_SIDED:
            within = within & (F.col(f"_counts.{things}") >= allowed("from", -1))
    return joined.withColumn("base_failed", base_failed()) \
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))).drop("_range")
