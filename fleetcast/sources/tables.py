"""Reading the fleet tables with declared schemas.

Parquet is the working format; the raw logs may also be read as CSV with a
header. Either way the declared schema is enforced: a missing column or a column
of another type fails the job before any feature is built. Sensor NaN values are
turned into NULL on input so that every aggregate treats them as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.sources.schemas import SCHEMAS, SENSORS


class SchemaMismatch(ValueError):
    """A required column is missing or has another type."""


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """Fail on a missing or mistyped column; return only the declared columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in expected.fields])


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Location of table ``name`` under ``base``, on whatever storage that is:
    Parquet if present, else CSV, else Feather."""
    paths = [f"{base.rstrip('/')}/{name}.{ext}" for ext in ("parquet", "csv", "feather")]
    for path in paths:
        fs, place = _file_system(spark, path)
        if fs.exists(place):
            return path
    return paths[0]


def input_state(spark: SparkSession, base: str, names) -> str:
    """Name, size and modification time of every file of some tables."""
    found = []
    for name in names:
        fs, place = _file_system(spark, table_path(spark, base, name))
        if fs.exists(place):
            files = fs.listFiles(place, True)
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}")
    return ",".join(sorted(found))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table under ``base`` with its declared schema checked."""
    expected = SCHEMAS[name]
    path = table_path(spark, base, name)
    if path.endswith(".csv"):
        df = read_csv(spark, path, expected)
    elif path.endswith(".feather"):
        from fleetcast.sources.feather import register

        register(spark)
        df = spark.read.format("feather").load(path)
    else:
        df = spark.read.parquet(path)
    df = check_schema(df, expected, name)
    sensors = [s for s in SENSORS if s in df.columns]
    if sensors:
        df = df.withColumns({s: F.nanvl(F.col(s), F.lit(None).cast("double")) for s in sensors})
    return df


def csv_schema(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """The declared types in the order of the file's header; further columns are text."""
    header = spark.read.option("header", True).csv(path).columns
    types = {f.name: f.dataType for f in schema.fields}
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with a header line and declared types. Columns are taken
    by name; files of one folder whose headers differ fail the job."""
    return spark.read.schema(csv_schema(spark, path, schema)).option("header", True) \
        .option("enforceSchema", False).option("mode", "PERMISSIVE").csv(path)


class Tables:
    """The seven fleet tables under one directory, read lazily with checked schemas."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def all(self) -> dict[str, DataFrame]:
        return {n: read_table(self.spark, self.base, n) for n in SCHEMAS}
