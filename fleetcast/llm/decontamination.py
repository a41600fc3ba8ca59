"""Passages of benchmark items found in documents by winnowing.

Both sides are cut into k-grams of words. Of the k-grams in each sliding window the
one of smallest hash is kept as a fingerprint. Texts that share a passage of
k + window - 1 words therefore share a fingerprint in it. Fingerprints of documents
and items are joined, and each hit is extended word by word in both directions to
the whole passage that the two texts have in common there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.tables import BROADCAST_ROWS, in_small_batches, set_aside, stored
from fleetcast.llm.word_hashes import STEP, mixed, word_hashes

#: Words of a passage that is always found. An item with fewer words is found as a whole.
PASSAGE = 10
#: Words of a fingerprint, or all words of a shorter passage.
GRAM = 6
#: Bits of the filter that spares the join most fingerprints of documents that no item has: 8 MB at any number of items.
FILTER_BITS = 26
NEAR = PASSAGE - GRAM
MARKS = "array<struct<hash: long, at: long, length: int, before: array<long>, after: array<long>>>"


def winnowed(words: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the fingerprints that every passage of ``length`` words has one of.

    ``owner`` is the text of each word. Of equal smallest hashes in a window all are
    kept, so that both texts keep the same ones.
    """
    gram = min(length, GRAM)
    grams, windows = len(words) - gram + 1, len(words) - length + 1
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = np.full(grams, length, np.uint64)
    for i in range(gram):
        hashes = hashes * np.uint64(STEP) + words[i:i + grams]
    hashes = mixed(hashes)
    one_text = owner[:grams] == owner[gram - 1:]
    hashes[~one_text] = np.iinfo(np.uint64).max
    least = hashes[:windows]
    for i in range(1, length - gram + 1):
        least = np.minimum(least, hashes[i:i + windows])
    kept = np.zeros(grams, bool)
    for i in range(length - gram + 1):
        kept[i:i + windows] |= hashes[i:i + windows] == least
    at = np.flatnonzero(kept & one_text)
    return at, hashes[at]


def _lists(values: np.ndarray, width: int) -> pa.Array:
    """Rows of ``width`` values each as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, width, dtype=np.int32)), pa.array(values.ravel()))


def marks(texts: pa.Array, lengths: list[int], known: np.ndarray | None = None) -> tuple[np.ndarray, pa.Array]:
    """The number of words of each text, and its fingerprints for passages of ``lengths`` words
    with the words around them (0 beyond the text). With ``known``, a bitmap, only those in it."""
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), counts)
    found = []
    for length in lengths:
        at, hashes = winnowed(words, owner, length)
        if known is not None:
            slot = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            some = (known[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
            at, hashes = at[some], hashes[some]
        found.append((at, hashes, np.full(len(at), length, np.int32)))
    at, hashes, length = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))
    order = np.argsort(at, kind="stable")
    at, hashes, length = at[order], hashes[order], length[order]
    text = owner[at]

    def near(places: np.ndarray) -> pa.Array:
        inside = (places >= bounds[text][:, None]) & (places < bounds[text + 1][:, None])
        values = np.zeros(places.shape, np.int64)
        values[inside] = words[places[inside]].view(np.int64)
        return _lists(values, NEAR)

    before = near(at[:, None] - 1 - np.arange(NEAR))
    after = near((at + np.minimum(length, GRAM))[:, None] + np.arange(NEAR))
    fields = [pa.array(hashes.view(np.int64)), pa.array(at - bounds[text]), pa.array(length), before, after]
    rows = pa.StructArray.from_arrays(fields, names=["hash", "at", "length", "before", "after"])
    return counts, pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds).astype(np.int32)), rows)


def _marked(df: DataFrame, lengths: list[int], known=None) -> DataFrame:
    """``df`` with the struct ``_marks`` (n, found) in place of ``text``."""
    @F.arrow_udf(f"struct<n: long, found: {MARKS}>")
    def of(texts: pa.Array) -> pa.Array:
        counts, found = marks(texts, lengths, None if known is None else np.frombuffer(known.value, np.uint8))
        return pa.StructArray.from_arrays([pa.array(counts), found], names=["n", "found"])

    return in_small_batches(df).withColumn("_marks", of("text")).drop("text")


def item_fingerprints(items: DataFrame) -> DataFrame:
    """(item_id, hash, length, before, after) of all items, stored."""
    every = _marked(items.select("item_id", "text"), list(range(1, PASSAGE + 1)))
    own = F.least(F.col("_marks.n"), F.lit(PASSAGE))
    return stored(every.select("item_id", own.alias("_own"), F.inline("_marks.found")).where("length = _own").drop("_own", "at"), "items")


def _bitmap(hashes: DataFrame) -> bytes:
    """One bit for each value of the first ``FILTER_BITS`` bits of a hash, set if some hash has it."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for r in parts.collect():
        out[(r["part"] - 1) * 4096:r["part"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return out.tobytes()


def _run(a: Column, b: Column) -> Column:
    """How many words from the start of two lists are equal; 0 stands for no word."""
    same = F.zip_with(a, b, lambda x, y: (x == y) & (x != 0))
    stop = F.array_position(same, F.lit(False))
    return F.when(stop == 0, F.size(same)).otherwise(stop - 1)


def shared_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The columns of ``docs`` but ``text``, with the number of words ``n_words``, the ``spans`` (start, end)
    of words that lie in a passage of an item, and the ``items`` they come from, as sorted strings.

    ``items`` has item_id and text. A passage is any ``PASSAGE`` words in a row, or a shorter item as a whole. Spans
    are merged, count words from 0 and leave out their end. NULL and empty texts share nothing. Rows are told apart
    even if they are equal; items of one item_id count as one; an item without an id marks words but is not listed.
    Columns of ``docs`` that have the name of a result give way to it.
    """
    prints = item_fingerprints(items)
    lengths = [r["length"] for r in prints.select("length").distinct().collect()]
    known = docs.sparkSession.sparkContext.broadcast(_bitmap(prints))
    marked = stored(_marked(set_aside(docs, "text"), lengths, known).withColumn("_row", F.monotonically_increasing_id()), "marked")

    shape = ["hash", "length", "before", "after"]
    prints = prints.withColumn("_shape", F.xxhash64(*shape))
    shapes = stored(prints.select(*shape, "_shape").distinct(), "shapes")
    if shapes.count() <= BROADCAST_ROWS:
        shapes = F.broadcast(shapes)
    theirs = shapes.withColumnsRenamed({"before": "_before", "after": "_after"})
    hits = marked.select("_row", F.inline("_marks.found")).join(theirs, ["hash", "length"])
    hits = hits.select("_row", "_shape", "length", (F.col("at") - _run(F.col("before"), F.col("_before"))).alias("start"),
                       (F.col("at") + F.least("length", F.lit(GRAM)) + _run(F.col("after"), F.col("_after"))).alias("end"))
    hits = stored(hits.where(F.col("end") - F.col("start") >= F.col("length")).drop("length"), "hits")

    in_order = Window.partitionBy("_row").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    merged = hits.select("_row", "start", "end").distinct().withColumn("_new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    merged = merged.withColumn("_span", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = merged.groupBy("_row", "_span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = merged.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    named = hits.select("_row", "_shape").distinct().join(prints.select("_shape", F.col("item_id").cast("string").alias("item")).distinct(), "_shape")
    names = named.groupBy("_row").agg(F.sort_array(F.collect_set("item")).alias("items"))

    out = marked.select("_row", "_others", F.col("_marks.n").alias("n_words")).join(spans, "_row", "left").join(names, "_row", "left")
    added = {"n_words": F.col("n_words"), "spans": F.coalesce("spans", F.array().cast("array<struct<start: bigint, end: bigint>>")),
             "items": F.coalesce("items", F.array().cast("array<string>"))}
    kept = [F.col("_others")[c].alias(c) for c in docs.columns if c != "text" and c not in added]
    return out.select(*kept, *[value.alias(name) for name, value in added.items()])
