"""Feather (Arrow IPC file) tables as a Spark data source.

``spark.read.format("feather").load(path)`` reads one file or every
``*.feather`` file under a folder. Files are decoded by PyArrow inside the
tasks, one partition per file or, with ``option("split", "batches")``, one per
record batch, and handed to Spark as Arrow batches. Only the schema of the
first file (and, when splitting, each file's footer) is read when planning.

``df.write.format("feather").mode("append").save(path)`` adds one file per task to
a folder that all machines reach. Files appear there only when the whole job
has succeeded.

Written files tell the least and greatest value of each number or time column in
every record batch. With ``spark.sql.python.filterPushdown.enabled`` set, a read
skips the batches that a filter rules out; ``register`` sets it.
"""

from __future__ import annotations

import uuid
from base64 import b64decode, b64encode
from dataclasses import dataclass

from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In,
    InputPartition, LessThan, LessThanOrEqual, WriterCommitMessage,
)

#: Key of the ranges in the metadata of a file's last record batch, which holds no rows.
RANGES = "column_ranges"


def _arrow_to_spark(at) -> T.DataType:
    import pyarrow as pa

    if pa.types.is_int64(at):
        return T.LongType()
    if pa.types.is_int32(at) or pa.types.is_int16(at) or pa.types.is_int8(at):
        return T.IntegerType()
    if pa.types.is_floating(at):
        return T.DoubleType()
    if pa.types.is_boolean(at):
        return T.BooleanType()
    if pa.types.is_string(at) or pa.types.is_large_string(at) or pa.types.is_dictionary(at):
        return T.StringType()
    if pa.types.is_timestamp(at):
        return T.TimestampType() if at.tz else T.TimestampNTZType()
    if pa.types.is_date(at):
        return T.DateType()
    raise TypeError(f"unsupported Arrow type {at}")


def _spark_to_arrow(dt: T.DataType):
    import pyarrow as pa

    return {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(),
        T.BooleanType: pa.bool_(), T.StringType: pa.string(), T.TimestampNTZType: pa.timestamp("us"),
        T.TimestampType: pa.timestamp("us", tz="UTC"), T.DateType: pa.date32(),
    }[type(dt)]


def _place(path: str):
    """The file system of ``path`` and the path within it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _files(path: str) -> list[str]:
    """``path`` itself or the Feather files below it, without those of unfinished writes."""
    from pyarrow import fs

    filesystem, root = _place(path)
    if filesystem.get_file_info(root).type == fs.FileType.File:
        return [path]
    found = [f.path for f in filesystem.get_file_info(fs.FileSelector(root, recursive=True)) if f.is_file]
    whole = [f for f in found if f.endswith(".feather") and "/_" not in f[len(root):]]
    prefix = path[: len(path) - len(root)] if "://" in path else ""
    return sorted(prefix + f for f in whole)


def _open(path: str):
    import pyarrow.ipc as ipc

    filesystem, p = _place(path)
    return ipc.open_file(filesystem.open_input_file(p))


def _ranges(batch) -> dict:
    """Least and greatest value of the number and time columns of a record batch.
    They stay unknown (NULL) for a column that holds NaN, which Spark sorts last."""
    import pyarrow as pa
    import pyarrow.compute as pc

    out = {}
    for field, values in zip(batch.schema, batch.columns):
        kind = field.type
        if pa.types.is_integer(kind) or pa.types.is_floating(kind) or pa.types.is_temporal(kind):
            known = not (pa.types.is_floating(kind) and pc.any(pc.is_nan(values)).as_py())
            ends = pc.min_max(values) if known else {"min": None, "max": None}
            for end in ("min", "max"):
                value = ends[end]
                out[f"{end} {field.name}"] = pa.array([value.as_py() if value is not None else None], kind)
    return out


def _packed(ranges: list[dict]) -> str:
    import pyarrow as pa

    sink = pa.BufferOutputStream()
    table = pa.concat_tables([pa.table(r) for r in ranges])
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return b64encode(sink.getvalue()).decode()


def _wanted(reader, filters: list[Filter]) -> list[int]:
    """Numbers of the record batches that can hold rows which pass all ``filters``."""
    import pyarrow as pa
    import pyarrow.compute as pc

    every = range(reader.num_record_batches)
    if not every or not filters:
        return list(every)
    last = reader.get_batch_with_custom_metadata(every[-1])
    if last.custom_metadata is None or RANGES.encode() not in last.custom_metadata:
        return list(every)
    ranges = pa.ipc.open_stream(b64decode(last.custom_metadata[RANGES.encode()])).read_all()
    passing = pa.array([True] * ranges.num_rows)
    for f in filters:
        (column,) = f.attribute
        if f"min {column}" not in ranges.column_names:
            continue
        least, greatest = ranges[f"min {column}"], ranges[f"max {column}"]
        if isinstance(f, (EqualTo, In)):
            asked = [v for v in (f.value if isinstance(f, In) else [f.value]) if v is not None]
            if not asked:
                continue
            possible = pc.and_(pc.less_equal(least, max(asked)), pc.greater_equal(greatest, min(asked)))
        else:
            compare = {GreaterThan: pc.greater, GreaterThanOrEqual: pc.greater_equal, LessThan: pc.less, LessThanOrEqual: pc.less_equal}
            possible = compare[type(f)](greatest if isinstance(f, (GreaterThan, GreaterThanOrEqual)) else least, f.value)
        passing = pc.and_(passing, pc.fill_null(possible, True))
    return [i for i, possible in enumerate(passing.to_pylist()) if possible]


class FeatherPartition(InputPartition):
    """A file, or one of its record batches; without a path there is nothing to read."""

    def __init__(self, path: str | None, batch: int | None):
        super().__init__((path, batch))
        self.path, self.batch = path, batch


def _has_nan(f: Filter) -> bool:
    return any(v != v for v in (f.value if isinstance(f, In) else [f.value]))


class FeatherReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.path = options["path"]
        self.split = options.get("split", "files")
        self.schema = schema
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]):
        """Keep the comparisons that can rule out whole record batches. Spark still
        applies every filter to the rows."""
        kinds = (EqualTo, In, GreaterThan, GreaterThanOrEqual, LessThan, LessThanOrEqual)
        self.filters = [f for f in filters if isinstance(f, kinds) and len(f.attribute) == 1 and not _has_nan(f)]
        return filters

    def partitions(self):
        files = _files(self.path)
        if self.split == "batches":
            return [FeatherPartition(f, i) for f in files for i in _wanted(_open(f), self.filters)] or [FeatherPartition(None, None)]
        return [FeatherPartition(f, None) for f in files]

    def read(self, partition: FeatherPartition):
        import pyarrow as pa

        if partition.path is None:
            return
        target = pa.schema([pa.field(f.name, _spark_to_arrow(f.dataType)) for f in self.schema.fields])
        reader = _open(partition.path)
        indexes = [partition.batch] if partition.batch is not None else _wanted(reader, self.filters)
        for i in indexes:
            batch = reader.get_batch(i)
            cols = [batch.column(batch.schema.get_field_index(f.name)).cast(f.type) for f in target]
            yield pa.RecordBatch.from_arrays(cols, schema=target)


@dataclass
class WrittenFile(WriterCommitMessage):
    """The name of the file that a task has completed."""

    name: str


class FeatherWriter(DataSourceArrowWriter):
    """Tasks write to a folder of the job's own, from which the finished job moves
    the files of the successful attempts. A task holds one Arrow batch at a time."""

    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema = path.rstrip("/"), schema
        self.unfinished = f"{self.path}/_unfinished-{uuid.uuid4().hex}"

    def write(self, iterator) -> WrittenFile:
        import pyarrow as pa

        target = pa.schema([pa.field(f.name, _spark_to_arrow(f.dataType)) for f in self.schema.fields])
        name = f"part-{uuid.uuid4().hex}.feather"
        filesystem, folder = _place(self.unfinished)
        filesystem.create_dir(folder, recursive=True)
        ranges = []
        with filesystem.open_output_stream(f"{folder}/{name}") as sink, \
                pa.ipc.new_file(sink, target, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
            for batch in iterator:
                batch = pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(batch.columns, target)], schema=target)
                out.write_batch(batch)
                ranges.append(_ranges(batch))
            if ranges and ranges[0]:
                out.write_batch(pa.RecordBatch.from_pylist([], schema=target), custom_metadata={RANGES: _packed(ranges)})
        return WrittenFile(name)

    def commit(self, messages) -> None:
        filesystem, folder = _place(self.unfinished)
        _, home = _place(self.path)
        for written in messages:
            if written is not None:
                filesystem.move(f"{folder}/{written.name}", f"{home}/{written.name}")
        self._clear()

    def abort(self, messages) -> None:
        self._clear()

    def _clear(self) -> None:
        """Remove this job's own folder with what failed attempts left in it."""
        from pyarrow import fs

        filesystem, folder = _place(self.unfinished)
        if filesystem.get_file_info(folder).type == fs.FileType.Directory:
            filesystem.delete_dir(folder)


class FeatherDataSource(DataSource):
    """Arrow IPC (Feather v2) files, decoded by PyArrow on the executors."""

    @classmethod
    def name(cls) -> str:
        return "feather"

    def schema(self):
        first = _files(self.options["path"])[0]
        arrow = _open(first).schema
        return T.StructType([T.StructField(f.name, _arrow_to_spark(f.type), True) for f in arrow])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return FeatherReader(self.options, schema)

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("Feather files are only added: write to a new folder, or with mode('append')")
        return FeatherWriter(self.options["path"], schema)


def register(spark) -> None:
    """Make ``format("feather")`` available in this session, with filters handed to it. The source's code
    is shipped with the plan (pickled by value), so Python workers need no
    installed copy of this package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeatherDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
