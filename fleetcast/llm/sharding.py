"""Shards of near-equal bytes by k-d tree partitioning over document metadata.

The tree starts with all documents. A node that must yield several shards is
split at the weighted median (by bytes) of the metadata dimension that is widest
inside it, until every leaf is one shard. Medians of all nodes of a level are
found together by narrowing histograms: each pass sums bytes per node and bin
and keeps the bin that holds the median, so only bin totals are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.tables import look_up, stored
from fleetcast.plans.profiling import running_counts

BINS = 1024
#: A median is exact enough when its bin holds at most this share of a node.
TOLERANCE = 0.0005
#: Groups in which the rows of a shard are numbered.
SLOT_GROUPS = 1024
#: A dimension's position takes 30 bits, a hash of the row's key the next 32.
#: The hash separates rows that share a value, however many they are.
LEVELS = 1 << 30


def text_position(column: str) -> Callable[[DataFrame, str], DataFrame]:
    """A dimension for ``shards``: the rank of a row's text among the distinct ones; NULL comes first."""
    def ranked(rows: DataFrame, name: str) -> DataFrame:
        values = rows.select(F.lit(column).alias("column_name"), F.col(column).alias("value")).distinct().withColumn(name, F.lit(1))
        ranks = running_counts(values, [name], materialize=lambda df: stored(df, "values"))
        return look_up(rows, stored(ranks.select(F.col("value").alias(column), F.col(name).cast("double").alias(name)), "ranks"), [column], "left")

    return ranked


def shards(rows: DataFrame, dimensions: dict[str, Column | Callable[[DataFrame, str], DataFrame]], count: int) -> DataFrame:
    """``rows`` (with a long ``size`` and ``doc_id``) plus ``shard``, 0 to count - 1.

    ``dimensions`` are numeric metadata expressions, of which NULL takes the lowest
    place, or come from ``text_position``.
    Rows stay whole, repeated rows included; an empty table stays empty.
    """
    names = list(dimensions)
    points = rows
    for i, d in enumerate(dimensions.values()):
        points = points.withColumn(f"_d{i}", F.coalesce(d.cast("double"), F.lit(0.0))) if isinstance(d, Column) else d(points, f"_d{i}")
    points = stored(points.withColumn("_node", F.lit(0)), "points")
    ends = points.agg(*[f(f"_d{i}") for i in range(len(names)) for f in (F.min, F.max)]).first()
    spans = [(ends[2 * i] or 0.0, ((ends[2 * i + 1] or 0.0) - (ends[2 * i] or 0.0)) or 1.0) for i in range(len(names))]
    scaled = [(F.col(f"_d{i}") - low) / width for i, (low, width) in enumerate(spans)]
    leaves = {0: count}  # node, named by its first shard -> shards that it must yield
    while any(n > 1 for n in leaves.values()):
        points = _split(points, scaled, leaves)
        leaves = {k: v for first, n in leaves.items() for k, v in ({first: n} if n == 1 else {first: n // 2, first + n // 2: n - n // 2}).items()}
    return points.withColumnRenamed("_node", "shard").drop(*[f"_d{i}" for i in range(len(names))])


def _split(points: DataFrame, scaled: list[Column], leaves: dict[int, int]) -> DataFrame:
    """Split every node that must yield more than one shard."""
    spark = points.sparkSession
    extent = points.groupBy("_node").agg(F.sum("size").alias("bytes"), *[(F.max(d) - F.min(d)).alias(f"w{i}") for i, d in enumerate(scaled)])
    nodes = {}
    for r in extent.collect():  # one row per node, never more than there are shards
        n = leaves[r["_node"]]
        if n > 1:
            widths = [r[f"w{i}"] for i in range(len(scaled))]
            nodes[r["_node"]] = {"axis": widths.index(max(widths)), "goal": r["bytes"] * (n // 2) / n, "slack": r["bytes"] * TOLERANCE,
                                 "low": 0, "high": (LEVELS << 32) - 1, "below": 0, "cut": None}
    while open_nodes := {k: v for k, v in nodes.items() if v["cut"] is None}:
        table = _node_table(spark, open_nodes, ["axis", "low", "high"])
        keyed = points.join(table, "_node").withColumn("_key", _key(scaled)).where("_key between low and high")
        width = F.expr(f"(high - low) div {BINS} + 1")
        bins = keyed.groupBy("_node", F.floor((F.col("_key") - F.col("low")) / width).alias("bin")) \
            .agg(F.sum("size").alias("bytes"), F.min("_key").alias("first"), F.max("_key").alias("last"))
        upto = F.sum("bytes").over(Window.partitionBy("_node").orderBy("bin"))
        goals = _node_table(spark, {k: {"need": float(v["goal"] - v["below"])} for k, v in open_nodes.items()}, ["need"])
        reached = bins.withColumn("upto", upto).join(goals, "_node").where("upto >= need")
        for r in reached.groupBy("_node").agg(F.min(F.struct("upto", "bytes", "first", "last")).alias("b")).collect():
            node, b = nodes[r["_node"]], r["b"]
            if b["first"] == b["last"] or b["bytes"] <= node["slack"]:
                over, under = b["upto"] + node["below"] - node["goal"], node["goal"] - node["below"] - b["upto"] + b["bytes"]
                node["cut"] = b["last"] + 1 if over <= under else b["first"]
            else:
                node["below"] += b["upto"] - b["bytes"]
                node["low"], node["high"] = b["first"], b["last"]
    for first, v in nodes.items():
        v["right"] = first + leaves[first] // 2
    if not nodes:
        return points
    moved = points.join(_node_table(spark, nodes, ["axis", "cut", "right"]), "_node", "left")
    node = F.when(_key(scaled) >= F.col("cut"), F.col("right")).otherwise(F.col("_node")).cast("int")
    return stored(moved.withColumn("_node", node).drop("axis", "cut", "right"), "points")


def _key(scaled: list[Column]) -> Column:
    """The place of a row along its node's axis; ties are ordered by a hash of doc_id."""
    place = F.element_at(F.array(*scaled), F.col("axis").cast("int") + 1)
    level = F.floor(F.least(F.greatest(place, F.lit(0.0)), F.lit(1.0)) * (LEVELS - 1)).cast("long")
    return F.shiftleft(level, 32) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))


def _node_table(spark, nodes: dict, columns: list[str]) -> DataFrame:
    """Settings of the tree's nodes, a row for each: no more than there are shards."""
    values = ", ".join(f"({k}, {', '.join(repr(v[c]) + ('L' if isinstance(v[c], int) else 'D') for c in columns)})" for k, v in nodes.items())
    return F.broadcast(spark.sql(f"SELECT * FROM VALUES {values} AS t(_node, {', '.join(columns)})"))


def with_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, a gapless number from 0 inside each shard.

    Rows are numbered inside small hashed groups and shifted by the rows of the
    groups before, so no task holds a whole shard.
    """
    grouped = sharded.withColumn("_group", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(SLOT_GROUPS)).cast("int"))
    sizes = grouped.groupBy("shard", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_group")
    starts = sizes.select("shard", "_group", (F.sum("_n").over(before) - F.col("_n")).alias("_start"))
    inside = Window.partitionBy("shard", "_group").orderBy("doc_id", "size")
    return grouped.withColumn("_i", F.row_number().over(inside) - 1).join(starts, ["shard", "_group"]) \
        .withColumn("slot", (F.col("_start") + F.col("_i")).cast("long")).drop("_group", "_i", "_start")
