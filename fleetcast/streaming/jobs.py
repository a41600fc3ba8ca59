"""Structured Streaming jobs that keep stored tables current as rows arrive.

Every job reads its input as a file stream and handles each micro-batch with
``foreachBatch``: the batch's rows are stored (replayable by batch id), the
affected machines and time ranges are derived from the batch, only those are
recomputed from all rows that arrived so far, and the result is upserted into a
keyed table. Late rows -- even days behind -- therefore revise their results
and nothing is dropped for lateness; a restart continues from the checkpoint,
and a replayed batch overwrites its own output instead of adding to it.

Look-back sizes per job follow from the features: a 3-hour bucket needs its
bucket and the row at its end; 24-hour features sampled at a bucket start reach
26 hours back; labels reach seven stored rows to either side, found through
counts per machine and time chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions.columns import from_epoch_seconds, hour_of, parse_time_text
from fleetcast.operators.events import reason_column
from fleetcast.operators.timeseries import CHUNK_HOURS, chunk_of
from fleetcast.plans import logs, wide
from fleetcast.plans.model import predict
from fleetcast.sources.schemas import COMPONENTS, ERROR_TYPES, FLAGS, KEY, READINGS, SCHEMAS, SENSORS, TIME
from fleetcast.sources.tables import csv_schema, read_table, table_path
from fleetcast.streaming.keyed import (
    BatchStore,
    KeyedTable,
    Spans,
    chunks_of,
    machine_ranges,
    overall_bounds,
    replace_in_ranges,
    run_to_end,
    within_ranges,
)


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``tables_dir`` read as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(spark, tables_dir, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isFile():
        # A table stored as one file: watch its folder for files of that name.
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    if table_path(spark, tables_dir, name).endswith(".csv"):
        in_order = csv_schema(spark, table_path(spark, tables_dir, name), SCHEMAS[name])
        return reader.schema(in_order).option("header", True).option("enforceSchema", False).csv(path) \
            .select(*SCHEMAS[name].fieldNames())
    return reader.parquet(path)


HOURLY = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField(TIME, T.TimestampNTZType())]
    + [T.StructField(s, T.DoubleType()) for s in SENSORS]
    + [T.StructField("n_readings", T.LongType()), T.StructField("n_rows", T.LongType())]
)


def _persisted(process):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    return run


# ------------------------------------------------------------- telemetry ingest


def telemetry_hours(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The clean hourly readings that ``stream_telemetry_ingest`` keeps in ``out_dir``,
    with the number of accepted raw rows of each hour, copies included."""
    return KeyedTable(spark, f"{out_dir}/clean", HOURLY)


def stream_telemetry_ingest(spark: SparkSession, tables_dir: str, out_dir: str, max_files: int | None = None,
                            when_written: Callable[[int], None] | None = None) -> DataFrame:
    """Validate arriving telemetry rows against the machine table, quarantine
    invalid rows with their reason, and upsert clean hourly readings (means of
    non-NULL sensor values and distinct reading counts) by (machine, hour).

    Identical rows count once even across batches: copies within a batch, and
    rows identical to one that arrived in an earlier batch (looked up only
    in the batch's machine-hours), go to the quarantine as ``repeat``. Only new
    distinct rows are stored and count for an hour's means, so a file that is delivered
    again adds none. A narrow table counts all accepted rows by hour, copies included.
    ``when_written`` is called with a batch's number when all its rows are written,
    before Spark records the batch as done."""
    known = read_table(spark, tables_dir, "machines").select(KEY).distinct().withColumn("_known", F.lit(True))
    raw_schema = SCHEMAS["telemetry"]
    arrived = BatchStore(spark, f"{out_dir}/arrived", raw_schema)
    accepted = BatchStore(spark, f"{out_dir}/accepted", T.StructType([HOURLY[KEY], HOURLY[TIME], HOURLY["n_rows"]]))
    quarantine_schema = T.StructType(raw_schema.fields + [
        T.StructField("reason", T.StringType()), T.StructField("n_rows", T.LongType()),
    ])
    quarantine = BatchStore(spark, f"{out_dir}/quarantine", quarantine_schema)
    table = telemetry_hours(spark, out_dir)
    raw = [f.name for f in raw_schema.fields]

    def process(batch: DataFrame, batch_id: int) -> None:
        p = batch.withColumn("_t", parse_time_text(TIME)).join(known, KEY, "left")
        reason = reason_column(F.col("_t").isNotNull(), F.col(KEY).isNotNull(), F.coalesce("_known", F.lit(False)), None)
        p = p.withColumn("reason", F.coalesce(reason, F.lit("valid")))
        invalid = p.where("reason <> 'valid'").select(*raw, "reason", F.lit(1).cast("long").alias("n_rows"))
        groups = p.where("reason = 'valid'").groupBy(*raw).agg(F.count(F.lit(1)).alias("_n")).withColumn("_h", hour_of(parse_time_text(TIME))).persist()
        hours = groups.groupBy(KEY, "_h").agg(F.sum("_n").alias("n_rows")).persist()
        chunks = chunks_of(hours, "_h")
        earlier = arrived.read(chunks).where(F.col("batch") != batch_id).select(*raw, hour_of(parse_time_text(TIME)).alias("_h")) \
            .join(hours.select(KEY, "_h"), [KEY, "_h"], "left_semi").persist()
        seen = earlier.select(*[F.col(c).alias(f"_e_{c}") for c in raw], F.lit(True).alias("_seen"))
        same = reduce(lambda a, b: a & b, [groups[c].eqNullSafe(seen[f"_e_{c}"]) for c in raw])
        flagged = groups.join(seen, same, "left").select(*raw, "_n", F.coalesce("_seen", F.lit(False)).alias("_seen"))
        repeats = flagged.select(
            *raw, F.lit("repeat").alias("reason"),
            F.when(F.col("_seen"), F.col("_n")).otherwise(F.col("_n") - 1).cast("long").alias("n_rows"),
        ).where("n_rows > 0")
        quarantine.write(batch_id, invalid.unionByName(repeats))
        arrived.write(batch_id, flagged.where(~F.col("_seen")).select(*raw))
        accepted.write(batch_id, hours.withColumnRenamed("_h", TIME))
        touched = earlier.select(*raw).unionByName(arrived.batch(batch_id))
        counts = accepted.read(chunks).join(hours.select(KEY, F.col("_h").alias(TIME)), [KEY, TIME], "left_semi").groupBy(KEY, TIME).agg(F.sum("n_rows").alias("n_rows"))
        table.write(batch_id, logs.hourly_readings(touched).join(counts, [KEY, TIME]))
        earlier.unpersist()
        hours.unpersist()
        groups.unpersist()
        if when_written:
            when_written(batch_id)

    run_to_end(read_stream(spark, tables_dir, "telemetry", max_files), _persisted(process), f"{out_dir}/checkpoint")
    return table.read().drop("n_rows")


# ------------------------------------------------------------ sensor features


def _readings_job(spark, tables_dir, out_dir, out_schema, recompute, before, after, max_files=None) -> DataFrame:
    """Keep a table of features current. A row changes features up to ``after`` hours later,
    which read rows from ``before`` hours before it on."""
    arrived = BatchStore(spark, f"{out_dir}/arrived", READINGS)
    table = KeyedTable(spark, f"{out_dir}/table", out_schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived.write(batch_id, batch)
        spans = Spans(batch, before, after)
        spans.replace(table, batch_id, recompute(spans.near(arrived.read(spans.chunks).drop("batch"))), after)
        spans.done()

    run_to_end(read_stream(spark, tables_dir, "readings", max_files), _persisted(process), f"{out_dir}/checkpoint")
    return table.read()


def stream_bucket_features(spark, tables_dir, out_dir, max_files=None) -> DataFrame:
    """Maintain 3-hour sensor means and deviations (with model and age at the
    bucket end) as readings arrive. A row at hour h touches the buckets ending
    in [h, h + 3h]; those need rows from 3 hours before to 3 hours after."""
    probe = wide.sensor_bucket_features(spark.createDataFrame([], READINGS))
    return _readings_job(
        spark, tables_dir, out_dir, probe.schema,
        lambda rows: wide.sensor_bucket_features(rows), 3, 3, max_files,
    )


def stream_rolling_sensor_features(spark, tables_dir, out_dir, max_files=None) -> DataFrame:
    """Maintain the 24-hour rolling sensor features on the 3-hour grid. A row at
    hour h touches bucket ends up to h + 27h, each reading back 26 hours."""
    probe = wide.sensor_rolling_features(spark.createDataFrame([], READINGS))
    return _readings_job(
        spark, tables_dir, out_dir, probe.schema,
        lambda rows: wide.sensor_rolling_features(rows), 30, 27, max_files,
    )


# ---------------------------------------------------------------- error counts


def stream_rolling_error_counts(spark, tables_dir, out_dir, max_files=None) -> DataFrame:
    """Maintain 24-hour error counts on the 3-hour grid from arriving error-log
    and telemetry rows: errors and readings at hour h touch bucket ends up to
    h + 27h (readings complete or break windows, errors change counts)."""
    tel_schema, err_schema = SCHEMAS["telemetry"], SCHEMAS["errors"]
    t_arrived = BatchStore(spark, f"{out_dir}/arrived_telemetry", tel_schema)
    e_arrived = BatchStore(spark, f"{out_dir}/arrived_errors", err_schema)
    probe = logs.error_counts_from_log(spark.createDataFrame([], err_schema), spark.createDataFrame([], tel_schema))
    table = KeyedTable(spark, f"{out_dir}/table", probe.schema)
    tel = read_stream(spark, tables_dir, "telemetry", max_files).withColumn("_kind", F.lit("telemetry"))
    err = read_stream(spark, tables_dir, "errors", max_files).withColumn("_kind", F.lit("errors"))
    both = tel.unionByName(err, allowMissingColumns=True)
    tel_cols = [f.name for f in tel_schema.fields]
    err_cols = [f.name for f in err_schema.fields]

    def process(batch: DataFrame, batch_id: int) -> None:
        t_arrived.write(batch_id, batch.where("_kind = 'telemetry'").select(*tel_cols))
        e_arrived.write(batch_id, batch.where("_kind = 'errors'").select(*err_cols))
        spans = Spans(batch.select(KEY, hour_of(parse_time_text(TIME)).alias(TIME)), 30, 27)

        def near(store):
            rows = store.read(spans.chunks).drop("batch").withColumn("_h", hour_of(parse_time_text(TIME)))
            return spans.near(rows, time="_h").drop("_h")

        spans.replace(table, batch_id, logs.error_counts_from_log(near(e_arrived), near(t_arrived)), 27)
        spans.done()

    run_to_end(both, _persisted(process), f"{out_dir}/checkpoint")
    return table.read()


# --------------------------------------------------------------- anomaly hours


def stream_anomaly_hours(spark, tables_dir, out_dir, max_files=None) -> DataFrame:
    """Emit each machine-hour with any error or component failure as flags rows
    arrive, keyed so that a repeated row never yields a second alert. The hour
    is collapsed over its distinct rows (averaged) before totals are taken."""
    arrived = BatchStore(spark, f"{out_dir}/arrived", FLAGS)
    schema = T.StructType([
        T.StructField(KEY, T.LongType()), T.StructField(TIME, T.TimestampNTZType()),
        T.StructField("n_errors", T.DoubleType()), T.StructField("failed", T.StringType()),
    ])
    table = KeyedTable(spark, f"{out_dir}/table", schema)
    marks = [*ERROR_TYPES, *[f"failure_{c}" for c in COMPONENTS]]

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived.write(batch_id, batch)
        keys = batch.select(KEY, TIME).distinct()
        rows = arrived.read(chunks_of(keys)).drop("batch")
        rows = rows.join(keys, [KEY, TIME], "left_semi").distinct()
        any_mark = F.bool_or(reduce(lambda a, b: a | b, [F.col(c) >= 1 for c in marks]))
        hours = rows.groupBy(KEY, TIME).agg(any_mark.alias("_any"), *[F.avg(c).alias(c) for c in marks])
        failed = F.concat_ws(",", *[F.when(F.col(f"failure_{c}") >= 1, F.lit(f"failure_{c}")) for c in COMPONENTS])
        out = hours.where("_any").select(
            KEY, TIME, sum(F.col(e) for e in ERROR_TYPES).alias("n_errors"), failed.alias("failed")
        )
        table.write(batch_id, out)

    run_to_end(read_stream(spark, tables_dir, "flags", max_files), _persisted(process), f"{out_dir}/checkpoint")
    return table.read()


# ----------------------------------------------------- labels and scoring


def _wide_inputs_stream(spark, tables_dir, max_files=None) -> DataFrame:
    r = read_stream(spark, tables_dir, "readings", max_files).withColumn("_kind", F.lit("readings"))
    f = read_stream(spark, tables_dir, "flags", max_files).withColumn("_kind", F.lit("flags"))
    return r.unionByName(f, allowMissingColumns=True)


def _wide_ranges_job(spark, tables_dir, out_dir, max_files, handle) -> None:
    """Store arriving readings and flags per batch and call ``handle(readings,
    flags, batch, ranges, batch_id)`` with all rows so far and each machine's
    time range in the batch."""
    r_arrived = BatchStore(spark, f"{out_dir}/arrived_readings", READINGS)
    f_arrived = BatchStore(spark, f"{out_dir}/arrived_flags", FLAGS)
    r_cols = [f.name for f in READINGS.fields]
    f_cols = [f.name for f in FLAGS.fields]

    def process(batch: DataFrame, batch_id: int) -> None:
        r_arrived.write(batch_id, batch.where("_kind = 'readings'").select(*r_cols))
        f_arrived.write(batch_id, batch.where("_kind = 'flags'").select(*f_cols))
        ranges = machine_ranges(batch).persist()
        handle(r_arrived.read().drop("batch"), f_arrived.read().drop("batch"), batch, ranges, batch_id)
        ranges.unpersist()

    run_to_end(_wide_inputs_stream(spark, tables_dir, max_files), _persisted(process), f"{out_dir}/checkpoint")


def _in_chunks(rows: DataFrame, chunks: list[int]) -> DataFrame:
    """The rows of some time chunks, by literal time ranges that reach the Parquet reader."""
    start = [from_epoch_seconds(F.lit(c * CHUNK_HOURS * 3600)) for c in chunks]
    end = [from_epoch_seconds(F.lit((c + 1) * CHUNK_HOURS * 3600)) for c in chunks]
    inside = [(F.col(TIME) >= a) & (F.col(TIME) < b) for a, b in zip(start, end)]
    return rows.where(reduce(Column.__or__, inside, F.lit(False)))


class ReplacementTotals:
    """Replacements per machine and time chunk, so that the number before any time is the sum
    of the chunks before plus the flags of one chunk, however long a machine's history is."""

    def __init__(self, spark: SparkSession, path: str):
        self.counted = [f"maint_{c}" for c in COMPONENTS]
        fields = [T.StructField(c, T.LongType()) for c in (KEY, "_chunk")] + [T.StructField(m, T.DoubleType()) for m in self.counted]
        self.table = KeyedTable(spark, path, T.StructType(fields), (KEY, "_chunk"))

    def _summed(self, flags: DataFrame) -> DataFrame:
        """Sums of the hourly averaged flags per machine and chunk."""
        hours = flags.groupBy(KEY, TIME).agg(*[F.avg(m).alias(m) for m in self.counted])
        return hours.groupBy(KEY, chunk_of(TIME).alias("_chunk")).agg(*[F.sum(m).alias(m) for m in self.counted])

    def update(self, batch_id: int, batch_flags: DataFrame, flags: DataFrame) -> None:
        """Count the chunks again in which a batch has rows; ``flags`` are all rows so far."""
        touched = batch_flags.select(KEY, chunk_of(TIME).alias("_chunk")).distinct()
        rows = _in_chunks(flags, chunks_of(batch_flags)).withColumn("_chunk", chunk_of(TIME))
        self.table.write(batch_id, self._summed(rows.join(touched, [KEY, "_chunk"], "left_semi")))

    def before(self, cut: DataFrame, flags: DataFrame) -> DataFrame:
        """Replacements before each machine's ``_cut``, as ``_off_`` columns."""
        earlier = self.table.read(cut).join(cut, KEY).where(F.col("_chunk") < chunk_of("_cut"))
        same = (F.col(TIME) < F.col("_cut")) & (chunk_of(TIME) == chunk_of("_cut"))
        begun = self._summed(_in_chunks(flags, chunks_of(cut, "_cut")).join(cut, KEY).where(same))
        both = earlier.select(KEY, *self.counted).unionByName(begun.select(KEY, *self.counted))
        return both.groupBy(KEY).agg(*[F.sum(m).alias(f"_off_{m}") for m in self.counted])


def _extend_for_running_counts(ranges: DataFrame, batch_flags: DataFrame, flags: DataFrame) -> DataFrame:
    """Extend a machine's range to the end of its history when the batch can
    change its running replacement counts: a batch flags row at a machine-hour
    where any stored row (new or earlier) carries a replacement changes that
    hour's average and so every later count."""
    maint = [f"maint_{c}" for c in COMPONENTS]
    any_maint = reduce(lambda a, b: a | b, [F.col(m) > 0 for m in maint])
    hours = _in_chunks(flags, chunks_of(batch_flags)).where(any_maint)
    touched = (
        batch_flags.select(KEY, TIME).join(hours.select(KEY, TIME).distinct(), [KEY, TIME], "left_semi")
        .select(KEY).distinct().withColumn("_running", F.lit(True))
    )
    far = F.make_dt_interval(F.lit(0), F.lit(24 * 365 * 1000))
    return ranges.join(touched, KEY, "left").withColumn(
        "_hi", F.when(F.col("_running"), F.col("_hi") + far).otherwise(F.col("_hi"))
    ).drop("_running")


def _nearest_stored(table_rows: DataFrame, ranges: DataFrame, before: bool, count: int, bound_col: str) -> DataFrame:
    """Per machine, the time of the ``count``-th stored row before the range
    start (``before``) or after the range end; the top-``count`` selection is
    limited per partition by Spark, so no machine's rows are gathered."""
    edge = F.col("_lo") if before else _last_changed()
    side = table_rows.join(ranges, KEY).where(F.col(TIME) < edge if before else F.col(TIME) > edge)
    order = F.col(TIME).desc() if before else F.col(TIME).asc()
    w = Window.partitionBy(KEY).orderBy(order)
    top = side.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= count)
    pick = F.min(TIME) if before else F.max(TIME)
    return top.groupBy(KEY).agg(pick.alias(bound_col), F.count(F.lit(1)).alias(f"{bound_col}_n"))


def _last_changed() -> Column:
    """The last bucket end that rows up to ``_hi`` can change."""
    return F.col("_hi") + F.make_dt_interval(F.lit(0), F.lit(27))


def _chunk_ranges(chunks: DataFrame) -> DataFrame:
    """Per machine, the time range from its first to its last ``_chunk``."""
    width = CHUNK_HOURS * 3600
    return chunks.groupBy(KEY).agg(
        from_epoch_seconds(F.min("_chunk") * width).alias("_lo"),
        from_epoch_seconds((F.max("_chunk") + 1) * width - 1).alias("_hi"),
    )


def _count_candidates(cands: KeyedTable, ranges: DataFrame, batch_id: int) -> KeyedTable:
    """The number of stored candidates per machine and time chunk, brought up to
    date for the chunks that the batch touches."""
    schema = T.StructType([T.StructField(c, T.LongType()) for c in (KEY, "_chunk", "n")])
    counts = KeyedTable(cands.spark, f"{cands.path}_per_chunk", schema, (KEY, "_chunk"))
    touched = ranges.select(KEY, F.explode(F.sequence(chunk_of("_lo"), chunk_of(_last_changed()))).alias("_chunk"))
    found = cands.read(ranges=_chunk_ranges(touched)).groupBy(KEY, chunk_of(TIME).alias("_chunk")).agg(F.count(F.lit(1)).alias("n"))
    counts.write(batch_id, touched.join(found, [KEY, "_chunk"], "left").na.fill(0, ["n"]))
    return counts


def _chunks_around(counts: DataFrame, ranges: DataFrame, reach: DataFrame) -> DataFrame:
    """(machine, _chunk): the chunks from ``ranges``' start to ``reach``'s end, and as
    many before and after as hold the candidates that labels can reach."""
    edges = ranges.select(KEY, chunk_of("_lo").alias("_first")).join(reach.select(KEY, chunk_of(_last_changed()).alias("_last")), KEY)
    placed = counts.where("n > 0").join(edges, KEY)

    def nearer(outside: Column, order: Column) -> Column:
        """Candidates in the outer chunks that lie between this one and the range."""
        w = Window.partitionBy(KEY).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(F.when(outside, F.col("n"))).over(w), F.lit(0))

    before, after = F.col("_chunk") < F.col("_first"), F.col("_chunk") > F.col("_last")
    placed = placed.withColumns({"_b": nearer(before, F.desc("_chunk")), "_a": nearer(after, F.asc("_chunk"))})
    needed = F.when(before, F.col("_b") < wide.LABEL_REACH).when(after, F.col("_a") < wide.LABEL_REACH).otherwise(True)
    return placed.where(needed).select(KEY, "_chunk")


def _label_window(cands: KeyedTable, ranges: DataFrame, reach: DataFrame, batch_id: int):
    """Stored candidate rows needed to relabel after a batch, with per-machine
    ``_start`` (the 7th candidate before the range) and ``_end`` (the 7th after
    ``reach``'s end). Candidate counts per time chunk tell which chunks hold
    them, so only those are read, however long a machine's history or gaps are."""
    counts = _count_candidates(cands, ranges, batch_id).read(ranges)
    near = _chunk_ranges(_chunks_around(counts, ranges, reach))
    # The merged rows feed the bounds, the window and the positions: keep them
    # for the batch instead of merging the stored batches again for each use.
    rows = cands.read(ranges=near).persist()
    start = _nearest_stored(rows, ranges, True, wide.LABEL_REACH, "_start")
    end = _nearest_stored(rows, reach, False, wide.LABEL_REACH, "_end")
    return rows, start, end


def stream_failure_labels(spark, tables_dir, out_dir, max_files=None) -> DataFrame:
    """Label candidate feature rows as readings and failures arrive.

    Two keyed tables are kept: candidate rows (complete sensor features) with
    the failure mark at their time, and the labels. A batch touching hours
    [lo, hi] of a machine changes candidates and marks with bucket ends in
    [lo, hi + 27h] only; those are recomputed from the stored rows around them.
    Labels are then recomputed from the 7th stored candidate before ``lo`` to
    the 7th after the changed range -- exactly the rows whose seven-row reach
    can see a change -- and upserted. Work per batch follows the batch, not the
    machines' history."""
    mark_schema = T.StructType([
        T.StructField(KEY, T.LongType()), T.StructField(TIME, T.TimestampNTZType()),
        T.StructField("failure_at", T.StringType()),
    ])
    label_schema = T.StructType([
        T.StructField(KEY, T.LongType()), T.StructField(TIME, T.TimestampNTZType()),
        T.StructField(wide.LABEL, T.StringType()),
    ])
    cands = KeyedTable(spark, f"{out_dir}/candidates", mark_schema)
    labels = KeyedTable(spark, f"{out_dir}/table", label_schema)

    def handle(readings, flags, batch, ranges, batch_id):
        r = within_ranges(readings, ranges, 30, 27, bounds=overall_bounds(ranges, 30, 27))
        f = within_ranges(flags, ranges, 0, 27, bounds=overall_bounds(ranges, 0, 27))
        feats = wide.telemetry_features_from_hourly(wide.hourly_sensor_rows(r)).select(KEY, TIME)
        marks = wide.failure_hours(wide.hourly_flag_rows(f)).withColumnRenamed(wide.LABEL, "failure_at")
        fresh = feats.join(marks, [KEY, TIME], "left")
        replace_in_ranges(cands, batch_id, fresh, ranges, 0, 27)
        stored, start, end = _label_window(cands, ranges, ranges, batch_id)
        window = (
            stored.join(ranges, KEY)
            .join(start, KEY, "left").join(end, KEY, "left")
            .where((F.col("_start").isNull() | (F.col(TIME) >= F.col("_start")))
                   & (F.col("_end").isNull() | (F.col(TIME) <= F.col("_end"))))
        )
        relabelled = wide.label_rows(window.select(KEY, TIME, "failure_at"), "failure_at").select(KEY, TIME, wide.LABEL)
        keep = F.coalesce(F.col("_start"), F.col("_lo"))
        scope = ranges.join(start, KEY, "left").select(KEY, keep.alias("_lo"), "_hi")
        replace_in_ranges(labels, batch_id, relabelled, scope, 0, 27)
        stored.unpersist()

    _wide_ranges_job(spark, tables_dir, out_dir, max_files, handle)
    return labels.read()


def stream_fleet_scoring(spark, tables_dir, out_dir, model: PipelineModel, max_files=None) -> DataFrame:
    """Score every complete labelled feature row with a stored model as readings
    and flags arrive, keeping the latest prediction per (machine, time).

    A batch touching hours [lo, hi] of a machine changes the features of bucket
    ends in [lo, hi + 27h]; a replacement in the batch also changes the running
    counts of every later row. Only those rows are rebuilt, from rows back to
    ``lo - 30h`` plus the machine's replacement totals before that point, and
    rescored."""
    schema = T.StructType([
        T.StructField(KEY, T.LongType()), T.StructField(TIME, T.TimestampNTZType()),
        T.StructField("predicted", T.StringType()),
    ])
    table = KeyedTable(spark, f"{out_dir}/table", schema)
    totals = ReplacementTotals(spark, f"{out_dir}/replacements")
    maint = totals.counted

    def handle(readings, flags, batch, ranges, batch_id):
        f_new = batch.where("_kind = 'flags'").select(*[f.name for f in FLAGS.fields])
        totals.update(batch_id, f_new, flags)
        scope = _extend_for_running_counts(ranges, f_new, flags).persist()
        bounds = overall_bounds(scope, 30, 27)
        r = within_ranges(readings, scope, 30, 27, bounds=bounds)
        f = within_ranges(flags, scope, 30, 27, bounds=bounds)
        cut = scope.select(KEY, (F.col("_lo") - F.make_dt_interval(F.lit(0), F.lit(30))).alias("_cut"))
        rows = wide.wide_feature_rows(r, f).join(totals.before(cut, flags), KEY, "left").withColumns(
            {f"{m}_count": F.col(f"{m}_count") + F.coalesce(F.col(f"_off_{m}"), F.lit(0.0)) for m in maint}
        ).drop(*[f"_off_{m}" for m in maint])
        scored = predict(model, rows).select(KEY, TIME, "predicted")
        replace_in_ranges(table, batch_id, scored, scope, 0, 27)
        scope.unpersist()

    _wide_ranges_job(spark, tables_dir, out_dir, max_files, handle)
    return table.read()


def upsert_labelled_range(readings: DataFrame, flags: DataFrame, ranges: DataFrame,
                          cands: KeyedTable, table: KeyedTable, batch_id: int,
                          batch_flags: DataFrame) -> None:
    """Bring a stored wide labelled table up to date after new rows at hours
    [lo, hi] per machine (``ranges``), recomputing only what they can change.

    Candidate rows and failure marks change for bucket ends in [lo, hi + 27h];
    labels change from the 7th candidate before ``lo``; replacement counts change
    only from ``lo`` on. Rows from that start to ``hi + 27h`` are rebuilt from
    the stored inputs back to 30 hours before it, plus each machine's stored
    replacement totals before that point, and replace the stored rows by key.
    """
    totals = ReplacementTotals(cands.spark, f"{cands.path}_replacements")
    totals.update(batch_id, batch_flags, flags)
    maint = totals.counted
    r = within_ranges(readings, ranges, 30, 27, bounds=overall_bounds(ranges, 30, 27))
    f = within_ranges(flags, ranges, 0, 27, bounds=overall_bounds(ranges, 0, 27))
    feats = wide.telemetry_features_from_hourly(wide.hourly_sensor_rows(r)).select(KEY, TIME)
    marks = wide.failure_hours(wide.hourly_flag_rows(f)).withColumnRenamed(wide.LABEL, "failure_at")
    replace_in_ranges(cands, batch_id, feats.join(marks, [KEY, TIME], "left"), ranges, 0, 27)

    # A batch that changes running counts reaches to the end of the machine's
    # history: both the rebuilt rows and the label window extend that far.
    reach = _extend_for_running_counts(ranges, batch_flags, flags)
    stored, start, end = _label_window(cands, ranges, reach, batch_id)
    scope = reach.join(start, KEY, "left").select(KEY, F.coalesce("_start", "_lo").alias("_lo"), "_hi").persist()
    window = (
        stored.join(scope, KEY).join(end, KEY, "left")
        .where((F.col(TIME) >= F.col("_lo")) & (F.col("_end").isNull() | (F.col(TIME) <= F.col("_end"))))
    )
    labels = wide.label_rows(window.select(KEY, TIME, "failure_at"), "failure_at").select(KEY, TIME, wide.LABEL)

    bounds = overall_bounds(scope, 30, 27)
    r2 = within_ranges(readings, scope, 30, 27, bounds=bounds)
    f2 = within_ranges(flags, scope, 30, 27, bounds=bounds)
    cut = scope.select(KEY, (F.col("_lo") - F.make_dt_interval(F.lit(0), F.lit(30))).alias("_cut"))
    rows = (
        wide.wide_feature_rows(r2, f2)
        .join(totals.before(cut, flags), KEY, "left")
        .withColumns({f"{m}_count": F.col(f"{m}_count") + F.coalesce(F.col(f"_off_{m}"), F.lit(0.0)) for m in maint})
        .join(labels, [KEY, TIME], "inner")
        .select(*wide.WIDE_COLUMNS)
    )
    replace_in_ranges(table, batch_id, rows, scope, 0, 27)
    scope.unpersist()
    stored.unpersist()


def feature_table_upsert(spark, tables_dir, out_dir, cut=None) -> DataFrame:
    """Keep a stored wide labelled table current without a full rebuild.

    As a stand-in arrival, readings and flags are cut at ``cut`` (default the
    middle hour of the readings): rows before it build the stored table (batch
    0), rows from it on arrive as batch 1. Only the rows the batch can change
    are rebuilt (``upsert_labelled_range``): changed rows are replaced by key,
    new rows added, rows that no longer qualify removed, and labels before the
    cut revised when a failure arrives within their reach. Re-running a batch
    id overwrites its own output, so a stop and resume neither loses nor
    doubles it.
    """
    readings = read_table(spark, tables_dir, "readings")
    flags = read_table(spark, tables_dir, "flags")
    if cut is None:
        span = readings.agg(F.min(TIME).alias("a"), F.max(TIME).alias("b")).first()
        cut = span["a"] + (span["b"] - span["a"]) / 2
        cut = cut.replace(minute=0, second=0, microsecond=0)
    c = F.lit(cut).cast("timestamp_ntz")
    r_arrived = BatchStore(spark, f"{out_dir}/arrived_readings", READINGS)
    f_arrived = BatchStore(spark, f"{out_dir}/arrived_flags", FLAGS)
    probe = wide.wide_labeled_feature_table(spark.createDataFrame([], READINGS), spark.createDataFrame([], FLAGS))
    table = KeyedTable(spark, f"{out_dir}/table", probe.schema)
    mark_schema = T.StructType([
        T.StructField(KEY, T.LongType()), T.StructField(TIME, T.TimestampNTZType()),
        T.StructField("failure_at", T.StringType()),
    ])
    cands = KeyedTable(spark, f"{out_dir}/candidates", mark_schema)

    batches = [(0, readings.where(F.col(TIME) < c), flags.where(F.col(TIME) < c)),
               (1, readings.where(F.col(TIME) >= c), flags.where(F.col(TIME) >= c))]
    for batch_id, r_new, f_new in batches:
        r_arrived.write(batch_id, r_new)
        f_arrived.write(batch_id, f_new)
        ranges = machine_ranges(
            r_arrived.batch(batch_id).select(KEY, TIME).unionByName(f_arrived.batch(batch_id).select(KEY, TIME))
        ).persist()
        upsert_labelled_range(
            r_arrived.read().drop("batch"), f_arrived.read().drop("batch"), ranges, cands, table, batch_id,
            f_arrived.batch(batch_id),
        )
        ranges.unpersist()
    return table.read()
