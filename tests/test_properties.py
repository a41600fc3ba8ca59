"""Properties of the feature operators on small generated fleets: results do
not depend on row order or partitioning, on the chunk size, on other machines,
or on readings at or after a bucket's end."""

import random
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import rows_of_spark
from fleetcast.plans import wide
from fleetcast.sources.schemas import READINGS

START = datetime(2029, 1, 1)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@st.composite
def fleets(draw):
    """Machines with random hours (gaps included), NULL sensor values and a few
    repeated machine-hours with other values."""
    rows = []
    for m in range(1, draw(st.integers(1, 3)) + 1):
        hours = draw(st.lists(st.integers(0, 90), min_size=1, max_size=80, unique=True))
        for h in hours:
            v = draw(st.one_of(st.none(), st.floats(-50, 50, allow_nan=False, width=32)))
            rows.append((START + timedelta(hours=h), m, v, 2.0 * h, None if h % 7 == 0 else 1.0 * m, 3.0, "Model1 ", 4, False))
        for h in draw(st.lists(st.sampled_from(hours), max_size=3)):
            rows.append((START + timedelta(hours=h), m, 1.5, 2.0 * h + 1, 1.0, 3.0, "model1", 4, False))
    return rows


def features(df, chunk_hours):
    b = wide.sensor_bucket_features(df, chunk_hours)
    r = wide.sensor_rolling_features(df, chunk_hours)
    return b.join(r, ["machineID", "datetime"], "full")


@SETTINGS
@given(rows=fleets(), seed=st.integers(0, 1000), chunk=st.sampled_from([24, 27, 720]))
def test_order_partitioning_and_chunk_size_do_not_matter(spark, rows, seed, chunk):
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    a = features(spark.createDataFrame(rows, READINGS), 720)
    b = features(spark.createDataFrame(shuffled, READINGS).repartition(5), chunk)
    assert rows_of_spark(a) == rows_of_spark(b)


@SETTINGS
@given(rows=fleets())
def test_machines_are_independent(spark, rows):
    full = features(spark.createDataFrame(rows, READINGS), 24).where("machineID = 1")
    alone = features(spark.createDataFrame([r for r in rows if r[1] == 1], READINGS), 24)
    assert rows_of_spark(full) == rows_of_spark(alone)


@SETTINGS
@given(rows=fleets(), cut=st.integers(1, 30))
def test_readings_at_or_after_the_bucket_end_do_not_matter(spark, rows, cut):
    cut_time = START + timedelta(hours=3 * cut)
    sensor_cols = wide.BUCKET_COLUMNS + wide.ROLLING_COLUMNS
    full = features(spark.createDataFrame(rows, READINGS), 24)
    early = features(spark.createDataFrame([r for r in rows if r[0] < cut_time], READINGS), 24)
    keep = f"datetime <= timestamp_ntz'{cut_time:%Y-%m-%d %H:%M:%S}'"
    a = full.where(keep).select("machineID", "datetime", *sensor_cols)
    b = early.where(keep).select("machineID", "datetime", *sensor_cols)
    assert rows_of_spark(a) == rows_of_spark(b)


def test_hot_machine_is_split_into_bounded_groups(spark):
    # One machine holds most of the rows (a long history); window groups are
    # (machine, chunk) and never exceed one chunk plus its halo.
    from pyspark.sql import functions as F

    rows = [(START + timedelta(hours=h), 1, float(h % 17), 1.0, 2.0, 3.0, "model1", 4, False) for h in range(2000)]
    rows += [(START + timedelta(hours=h), 2, 1.0, 1.0, 2.0, 3.0, "model2", 4, False) for h in range(100)]
    df = spark.createDataFrame(rows, READINGS)
    hourly = wide.hourly_sensor_rows(df, 240)
    biggest = hourly.groupBy("machineID", "_chunk").count().agg(F.max("count")).first()[0]
    assert biggest <= 240 + wide.LOOK_BACK_HOURS + 1
    assert rows_of_spark(features(df, 240)) == rows_of_spark(features(df, 720))


@st.composite
def candidate_rows(draw):
    """Candidate rows of up to 3 machines on the 3-hour grid, with gaps and
    random failure marks."""
    rows = []
    for m in range(1, draw(st.integers(1, 3)) + 1):
        slots = draw(st.lists(st.integers(0, 120), min_size=1, max_size=60, unique=True))
        for k in slots:
            mark = draw(st.one_of(st.none(), st.none(), st.none(), st.sampled_from(
                ["failure_comp1", "failure_comp2", "failure_comp3", "failure_comp4"])))
            rows.append((m, START + timedelta(hours=3 * k), mark))
    return rows


def brute_force_labels(rows, reach=7):
    out = {}
    for m in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == m), key=lambda r: r[1])
        for i, (_, t, _) in enumerate(mine):
            label = next((x[2] for x in mine[i:i + reach + 1] if x[2] is not None), "none")
            out[(m, t)] = label
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=candidate_rows(), chunk=st.sampled_from([24, 48, 720]))
def test_label_reach_matches_brute_force(spark, rows, chunk):
    df = spark.createDataFrame(rows, "machineID bigint, datetime timestamp_ntz, failure_at string")
    got = {(r[0], r[1]): r[2] for r in wide.label_rows(df, "failure_at", 7, chunk).select("machineID", "datetime", "comp_to_fail").collect()}
    assert got == brute_force_labels(rows)


@st.composite
def hours_and_replacements(draw):
    """Reading hours and replacements (some before the readings start, some at
    minutes past the hour) for up to 2 machines."""
    hours, repl = [], []
    for m in range(1, draw(st.integers(1, 2)) + 1):
        for h in draw(st.lists(st.integers(0, 150), min_size=1, max_size=50, unique=True)):
            hours.append((m, START + timedelta(hours=h)))
        for _ in range(draw(st.integers(0, 6))):
            minute = draw(st.integers(-72 * 60, 150 * 60))
            repl.append((m, START + timedelta(minutes=minute), draw(st.sampled_from(["comp1", "comp2"]))))
    return hours, repl


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=hours_and_replacements(), chunk=st.sampled_from([24, 51, 720]))
def test_days_since_replacement_matches_brute_force(spark, data, chunk):
    from fleetcast.plans import logs

    hours, repl = data
    h_df = spark.createDataFrame(hours, "machineID bigint, datetime timestamp_ntz")
    r_df = spark.createDataFrame(repl, "machineID bigint, datetime timestamp_ntz, label string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in logs.days_since_replacement_on_hours(h_df, r_df, None, chunk).collect()}
    cutoff = min(t for _, t in hours)
    want = {}
    for m, t in hours:
        if t <= cutoff:
            continue
        vals = []
        for c in ("comp1", "comp2"):
            last = max((rt for rm, rt, rc in repl if rm == m and rc == c and rt <= t), default=None)
            vals.append(None if last is None else (t - last).total_seconds() / 86400.0)
        want[(m, t)] = tuple(vals)
    assert got.keys() == want.keys()
    for k in want:
        for a, b in zip(got[k], want[k]):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def _interpolated(xs, p):
    xs = sorted(xs)
    pos = p * (len(xs) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e3, 1e3, allow_nan=False)),
                    min_size=1, max_size=120),
    parts=st.integers(1, 6),
)
def test_exact_quantiles_match_sorting(spark, values, parts):
    from fleetcast.plans.profiling import exact_quantiles

    df = spark.createDataFrame([("x", v) for v in values], "column_name string, value double")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, (0.25, 0.5, 0.75), parts).collect()}
    present = [v for v in values if v is not None]
    if not present:
        assert got == {}
        return
    for p in (0.25, 0.5, 0.75):
        assert abs(got[p] - _interpolated(present, p)) <= 1e-9 * max(1.0, abs(_interpolated(present, p)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hours=st.lists(st.integers(0, 200), min_size=1, max_size=80, unique=True), chunk=st.sampled_from([24, 30, 720]))
def test_gap_report_matches_brute_force(spark, hours, chunk):
    from fleetcast.plans import logs

    df = spark.createDataFrame([(1, START + timedelta(hours=h)) for h in hours], "machineID bigint, datetime timestamp_ntz")
    got = sorted((r[1], r[2], r[3]) for r in logs.telemetry_gap_report(df, chunk).collect())
    hs = sorted(hours)
    want = sorted(
        (START + timedelta(hours=a + 1), START + timedelta(hours=b - 1), b - a - 1)
        for a, b in zip(hs, hs[1:]) if b - a > 1
    )
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    slots=st.lists(st.integers(0, 90), min_size=1, max_size=50, unique=True),
    fails=st.lists(st.tuples(st.integers(0, 90), st.sampled_from(["comp1", "comp2", "comp3", "comp4"])), max_size=12),
    chunk=st.sampled_from([24, 720]),
)
def test_log_labels_match_brute_force(spark, slots, fails, chunk):
    from fleetcast.plans import logs

    times = [START + timedelta(hours=3 * k) for k in slots]
    cands = spark.createDataFrame([(1, t) for t in times], "machineID bigint, datetime timestamp_ntz")
    f_rows = [(1, START + timedelta(hours=3 * k), c) for k, c in fails]
    f_df = spark.createDataFrame(f_rows, "machineID bigint, datetime timestamp_ntz, label string")
    got = sorted((r[1], r[2]) for r in logs.label_from_failures(cands, f_df, 7, chunk).collect())
    marks = {}
    for _, t, c in f_rows:
        marks.setdefault(t, set()).add(c)
    rows = []
    for t in sorted(times):
        for c in sorted(marks.get(t, [None]), key=lambda x: (x is None, x)):
            rows.append((t, c))
    want = []
    for i, (t, c) in enumerate(rows):
        if c is None:
            c = next((x[1] for x in rows[i + 1:i + 8] if x[1] is not None), "none")
        want.append((t, c))
    assert got == sorted(want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    failures=st.lists(st.integers(24 * 60, 200 * 60), min_size=1, max_size=5, unique=True),
    errors=st.lists(st.tuples(st.integers(0, 200 * 60), st.sampled_from(["error1", "error2"])), max_size=40),
)
def test_errors_before_failure_matches_brute_force(spark, failures, errors):
    from fleetcast.plans import analytics

    f_rows = [(1, START + timedelta(minutes=m), "comp1") for m in failures]
    e_rows = [(1, START + timedelta(minutes=m), e) for m, e in errors]
    schema = "machineID bigint, datetime timestamp_ntz, label string"
    got = {
        r["datetime"]: (r["error1"], r["error2"])
        for r in analytics.errors_before_failure(spark.createDataFrame(f_rows, schema), spark.createDataFrame(e_rows, schema)).collect()
    }
    want = {}
    for _, f, _ in f_rows:
        inside = [e for _, t, e in e_rows if f - timedelta(hours=24) < t <= f]
        want[f] = (inside.count("error1"), inside.count("error2"))
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    failures=st.lists(st.tuples(st.integers(0, 500), st.sampled_from(["comp1", "comp2"])), min_size=1, max_size=6, unique=True),
    repl=st.lists(st.tuples(st.integers(-100, 500), st.sampled_from(["comp1", "comp2"])), max_size=10, unique=True),
)
def test_component_lifetimes_match_brute_force(spark, failures, repl):
    from fleetcast.plans import analytics

    schema = "machineID bigint, datetime timestamp_ntz, label string"
    f_rows = [(1, START + timedelta(hours=h), c) for h, c in failures]
    r_rows = [(1, START + timedelta(hours=h), c) for h, c in repl]
    got = {
        (r["datetime"], r["component"]): (r["last_replacement"], r["days_in_service"])
        for r in analytics.component_lifetimes(spark.createDataFrame(f_rows, schema), spark.createDataFrame(r_rows, schema)).collect()
    }
    want = {}
    for _, f, c in f_rows:
        last = max((t for _, t, rc in r_rows if rc == c and t < f), default=None)
        want[(f, c)] = (last, None if last is None else (f - last).total_seconds() / 86400.0)
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(failures=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 2000), st.sampled_from(["comp1", "comp2"])),
                         max_size=15, unique=True))
def test_time_between_failures_matches_brute_force(spark, failures):
    import statistics

    from fleetcast.plans import analytics

    rows = [(m, START + timedelta(hours=h), c) for m, h, c in failures]
    df = spark.createDataFrame(rows, "machineID bigint, datetime timestamp_ntz, label string")
    got = {r["component"]: (r["n_failures"], r["n_intervals"], r["mean_days"], r["median_days"])
           for r in analytics.time_between_failures(df).collect()}
    for comp in ("comp1", "comp2", "comp3", "comp4"):
        gaps = []
        for m in {r[0] for r in rows}:
            ts = sorted(t for mm, t, c in rows if mm == m and c == comp)
            gaps += [(b - a).total_seconds() / 86400.0 for a, b in zip(ts, ts[1:])]
        n = sum(1 for r in rows if r[2] == comp)
        g = got[comp]
        assert g[0] == n and g[1] == len(gaps)
        if gaps:
            assert abs(g[2] - statistics.mean(gaps)) < 1e-9 and abs(g[3] - statistics.median(gaps)) < 1e-9
        else:
            assert g[2] is None and g[3] is None
