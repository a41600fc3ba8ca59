"""Near-duplicate groups from SimHash fingerprints.

Fingerprints within a few bits of each other are linked. They are searched in a
Gray-order hierarchical index: sorted by Gray rank, neighbours share most bits,
so runs of them are factored into nodes that hold the shared bits as a mask and a
pattern. Two nodes whose shared bits already differ too often are pruned with
everything below them.

The search is spread by cutting the 64 bits into blocks. With more blocks than
differing bits, linked fingerprints agree on some blocks entirely, so those that
agree on a choice of blocks are sent to the same index, and no link is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.components import smallest_reachable
from fleetcast.llm.tables import in_small_batches, look_up, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints of one index. Larger groups are cut into pieces, and every two
#: pieces meet in one index.
INDEX_ROWS = 4096
#: Fingerprints that share an index when their blocks are rarer than that.
GROUP_ROWS = 512
FANOUT = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A-Z are lowered and the text is cut at ASCII white space. Bits that are set in
    over half the shingles' XXH64 hashes (seed 42) are set. Texts with fewer words
    than a shingle count as one shingle; texts without words give 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), len(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1)
    k = min(n, shingle_words)
    starts = np.concatenate([[0], ends[:n - k]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, (ends[k - 1:] - 1).tolist())), np.uint64, n - k + 1)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * set_bits > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the long column ``fingerprint`` in place of ``text``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return in_small_batches(docs).withColumn("fingerprint", of("text")).drop("text")


def _gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


class GrayIndex:
    """Levels of nodes over Gray-sorted fingerprints; the lowest level holds the
    fingerprints, a node above stands for ``FANOUT`` nodes below it."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(_gray_rank(codes), kind="stable")
        mask, pattern = np.full(len(codes), ~np.uint64(0)), codes[self.order]
        self.levels = [(mask, pattern)]
        while len(pattern) > FANOUT:
            heads = np.arange(0, len(pattern), FANOUT)
            all_set = np.bitwise_and.reduceat(pattern & mask, heads)
            none_set = np.bitwise_and.reduceat(~pattern & mask, heads)
            mask, pattern = all_set | none_set, all_set
            self.levels.append((mask, pattern))

    def links(self, max_bits: int):
        """Yield arrays (i, j) of the positions of linked fingerprints, each pair once."""
        top = len(self.levels) - 1
        i, j = np.triu_indices(len(self.levels[top][0]))
        yield from self._descend(top, i, j, max_bits)

    def _descend(self, level, i, j, max_bits):
        """Links among what lies below the pairs of nodes (i, j) of a level."""
        keep = i <= j if level else i < j
        i, j = i[keep], j[keep]
        mask, pattern = self.levels[level]
        near = np.bitwise_count((pattern[i] ^ pattern[j]) & mask[i] & mask[j]) <= max_bits
        i, j = i[near], j[near]
        if not level:
            yield self.order[i], self.order[j]
            return
        below, n = np.arange(FANOUT), len(self.levels[level - 1][0])
        for start in range(0, len(i), 4096):
            a = (i[start:start + 4096, None, None] * FANOUT + below[None, :, None])
            b = (j[start:start + 4096, None, None] * FANOUT + below[None, None, :])
            a, b = (x.ravel() for x in np.broadcast_arrays(a, b))
            inside = (a < n) & (b < n)
            yield from self._descend(level - 1, a[inside], b[inside], max_bits)


def spanning_links(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever the index connects: each member of a group
    with the group's smallest code. Their number never exceeds the codes'."""
    root = np.arange(len(codes))
    for i, j in GrayIndex(codes).links(max_bits):
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            np.minimum.at(root, np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart]))
            while (root[root] != root).any():
                root = root[root]
    member = np.flatnonzero(root != np.arange(len(codes)))
    return codes[root[member]], codes[member]


def _blocks(count: int, max_bits: int) -> list[int]:
    """Masks of which linked fingerprints agree on at least one. More blocks make
    longer keys, so that groups stay small in a large corpus."""
    for blocks in range(max_bits + 1, max_bits + 4):
        edges = np.linspace(0, 64, blocks + 1).astype(int)
        shared = blocks - max_bits
        if count < INDEX_ROWS << (64 * shared // blocks):
            break
    masks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, shared)]


def linked_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the distinct ``fingerprint`` values of ``codes`` that
    connect all those at ``max_bits`` or fewer differing bits."""
    count = codes.count()
    signed = [m - (1 << 64) if m >> 63 else m for m in _blocks(count, max_bits)]
    groups = count // GROUP_ROWS + 1
    keys = F.array(*[F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(m))), F.lit(groups)) * len(signed) + n for n, m in enumerate(signed)])
    routed = codes.select("fingerprint", F.explode(keys).alias("group"))
    large = stored(routed.groupBy("group").count().where(F.col("count") > INDEX_ROWS)
                   .select("group", F.ceil(F.col("count") * 2 / INDEX_ROWS).alias("pieces")), "large-groups")
    pieces = F.coalesce("pieces", F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("fingerprint"), pieces)
    meets = F.transform(F.sequence(F.lit(0).cast("long"), pieces - 1), lambda other: F.struct(F.least(own, other).alias("p"), F.greatest(own, other).alias("q")))
    dealt = look_up(routed, large, ["group"], "left").select("fingerprint", "group", F.explode(meets).alias("pair"))

    def of_group(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(np.sort(rows["fingerprint"].to_numpy(np.int64).view(np.uint64)), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("group", "pair").applyInPandas(of_group, "a long, b long")


def _components(marked: DataFrame, first_id, max_bits: int) -> DataFrame:
    """``component_id``, the least ``first_id`` that links reach, of each fingerprint of ``marked``."""
    codes = stored(marked.groupBy("fingerprint").agg(F.min(first_id).alias("first_id")), "codes")
    groups = smallest_reachable(linked_fingerprints(codes, max_bits))
    linked = stored(codes.join(groups, codes["fingerprint"] == groups["node"]).select("fingerprint", "root", "first_id"), "linked")
    roots = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    named = linked.join(roots, "root").select("fingerprint", "group_id")
    components = codes.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return stored(components, "components")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` (doc_id and text) as doc_id, fingerprint (long) and component_id,
    the smallest doc_id that links reach from the document, itself included.

    Every row comes back, repeated ones included. NULL and empty texts have the
    fingerprint 0 and are linked like others; an empty table gives no rows.
    """
    marked = stored(fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    return marked.join(_components(marked, F.col("doc_id"), max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest doc_id.

    Rows are told apart by doc_id and text, so different texts under one doc_id
    are copies only if they are alike. Rows without a doc_id come last.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    marked = stored(fingerprints(docs.select("doc_id", text_hash.alias("text_hash"), "text"), shingle_words), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    kept = stored(_components(marked, row, max_bits).select("component_id._id", "component_id._hash").distinct(), "kept")
    named = docs.withColumn("_text_hash", text_hash)
    chosen = named.join(kept, named["doc_id"].eqNullSafe(kept["_id"]) & (named["_text_hash"] == kept["_hash"]), "left_semi")
    return chosen.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)
