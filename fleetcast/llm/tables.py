"""Input tables, intermediate tables on shared storage and measured joins."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows up to which a lookup table is broadcast after it has been counted.
BROADCAST_ROWS = 50_000

#: Texts handed to a Python worker at a time; keeps batches of long texts small.
BATCH_ROWS = 200


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose texts go to Python workers in small batches from now on."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return docs


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used`` and all others in the struct ``_others``, where
    they can't clash with columns that an operator adds."""
    others = [F.col(c) for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(True).alias("_set"), *others).alias("_others"))


def put_back(df: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The ``columns`` that ``set_aside`` was given, in their order."""
    return df.select(*[F.col(c) if c in used else F.col("_others")[c].alias(c) for c in columns])


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name below the checkpoint folder that all machines share.

    A session that names no checkpoint folder (a local trial) gets one in the
    temporary folder of this machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/corpus/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a new shared table and read it back: it is computed once,
    and a lost executor costs no more than reading it again."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(df: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``table`` (stored, one row per key) to ``df``; NULL keys match.

    The table is broadcast when its counted rows stay below ``BROADCAST_ROWS``.
    A larger one is joined by shuffling, where adaptive execution splits hot keys.
    """
    if table.count() <= BROADCAST_ROWS:
        table = F.broadcast(table)
    right = table.select(*[F.col(c).alias(f"_key_{c}" if c in keys else c) for c in table.columns])
    match = F.lit(True)
    for k in keys:
        match = match & df[k].eqNullSafe(right[f"_key_{k}"])
    return df.join(right, match, how).drop(*[f"_key_{k}" for k in keys])


def drawn(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows of ``df``, chosen by a hash of ``key``; the same ones each time."""
    return df.orderBy(F.xxhash64(key), key).limit(most)
