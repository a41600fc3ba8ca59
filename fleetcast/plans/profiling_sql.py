"""Reference SQL (DuckDB dialect) for profiling and inspection queries, over
views named after the input tables."""

from fleetcast.plans.analytics_sql import VALID_EVENTS_CTE, WIDE_TABLE_CTE
from fleetcast.plans.logs_sql import HOURLY_CTE, valid_time
from fleetcast.plans.wide_sql import _list
from fleetcast.sources.schemas import SCHEMAS

_SENSORS = ("volt", "rotate", "pressure", "vibration")
_ERR = [f"error{i}" for i in range(1, 6)]
_COMPS = [f"comp{i}" for i in range(1, 5)]
_WIDE_OUT = (
    ["machineID", "datetime"]
    + [f"{s}mean_3h" for s in _SENSORS] + [f"{s}sd_3h" for s in _SENSORS] + ["model", "age"]
    + [f"{s}mean_24h" for s in _SENSORS] + [f"{s}sd_24h" for s in _SENSORS]
    + [f"{e}count" for e in _ERR] + [f"maint_{c}_count" for c in _COMPS] + ["comp_to_fail"]
)

LABELED_ROWS_OF_CLASS_SQL = f"""
WITH {WIDE_TABLE_CTE}
SELECT CAST(row_number() OVER (ORDER BY machineID, datetime) AS INTEGER) AS rank, machineID, datetime, comp_to_fail,
       voltmean_3h, error1count, maint_comp1_count
FROM wide_table WHERE comp_to_fail = 'failure_comp4' ORDER BY machineID, datetime LIMIT 16
"""

FLEET_FEATURES_AT_INSTANT_SQL = f"""
WITH {WIDE_TABLE_CTE},
inst AS (SELECT date_trunc('day', max(datetime)) - INTERVAL 5 DAYS + INTERVAL 9 HOURS AS ts FROM wide_table)
SELECT {_list("{x}", _WIDE_OUT)} FROM wide_table WHERE datetime = (SELECT ts FROM inst)
"""

_READINGS_NUMERIC = ["machineID", *_SENSORS, "age"]

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, stddev_samp({c}) AS sd,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM readings"""
    for c in _READINGS_NUMERIC
)

_TYPES = {"string": "string", "bigint": "bigint", "double": "double", "int": "int",
          "timestamp_ntz": "timestamp_ntz", "boolean": "boolean"}

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i + 1} AS position, "
    f"'{f.dataType.simpleString()}' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count({f.name}) AS BIGINT) AS n_non_null FROM {t}"
    for t, schema in SCHEMAS.items()
    for i, f in enumerate(schema.fields)
)

DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) - count({f.name}) AS BIGINT) AS n_null, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS n_repeat_rows, "
    f"CAST(count(DISTINCT {f.name}) AS BIGINT) AS n_distinct FROM {t}"
    for t, schema in SCHEMAS.items()
    for f in schema.fields
)


def _log_categories(log: str, label: str) -> str:
    return (
        f"SELECT '{log}' AS source, lower(trim({label})) AS category FROM {log} "
        f"WHERE machineID IS NOT NULL AND coalesce({valid_time()}, false)"
    )


_VOCAB = (
    [("errors", e) for e in _ERR] + [("maint", c) for c in _COMPS] + [("failures", c) for c in _COMPS]
    + [("machines", f"model{i}") for i in range(1, 5)]
    + [("labels", f"failure_comp{i}") for i in range(1, 5)] + [("labels", "none")]
)

CATEGORY_FREQUENCIES_SQL = f"""
WITH {WIDE_TABLE_CTE},
obs AS (
  {_log_categories("errors", "errorID")}
  UNION ALL {_log_categories("maint", "comp")}
  UNION ALL {_log_categories("failures", "failure")}
  UNION ALL SELECT 'machines', lower(trim(model)) FROM machines
  UNION ALL SELECT 'labels', comp_to_fail FROM wide_table
),
counts AS (
  SELECT source, category, sum(n) AS n FROM (
    SELECT source, category, 1 AS n FROM obs WHERE category IS NOT NULL
    UNION ALL SELECT * , 0 FROM (VALUES {", ".join(f"('{s}', '{c}')" for s, c in _VOCAB)}) v(source, category)
  ) GROUP BY source, category
)
SELECT source, category, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (PARTITION BY source ORDER BY n DESC, category) AS INTEGER) AS rank
FROM counts
"""

SENSOR_SHIFT_BEFORE_FAILURE_SQL = f"""
WITH {HOURLY_CTE}, {VALID_EVENTS_CTE},
stats AS (SELECT machineID, {_list("avg({x}) AS mu_{x}, stddev_samp({x}) AS sd_{x}", _SENSORS)} FROM r_hour GROUP BY 1),
z AS (
  SELECT h.machineID, h.datetime,
         {_list("CASE WHEN s.sd_{x} IS NULL OR s.sd_{x} = 0 THEN NULL ELSE (h.{x} - s.mu_{x}) / s.sd_{x} END AS z_{x}", _SENSORS)}
  FROM r_hour h JOIN stats s ON s.machineID = h.machineID
),
per AS (
  SELECT f.label AS component, f.machineID, f.datetime,
         {_list("sum(z.z_{x}) AS s_{x}, count(z.z_{x}) AS c_{x}", _SENSORS)}
  FROM fail_valid f LEFT JOIN z ON z.machineID = f.machineID
       AND z.datetime >= f.datetime - INTERVAL 48 HOURS AND z.datetime < f.datetime
  GROUP BY 1, 2, 3
),
long AS (
  {" UNION ALL ".join(f"SELECT component, '{x}' AS sensor, s_{x} AS s, c_{x} AS c FROM per" for x in _SENSORS)}
),
agg AS (
  SELECT component, sensor, count(*) FILTER (WHERE c > 0) AS n_failures, sum(c) AS n_hours,
         CASE WHEN sum(c) > 0 THEN sum(s) / sum(c) END AS mean_z
  FROM long GROUP BY 1, 2
),
grid AS (
  SELECT c.component, s.sensor FROM (VALUES {", ".join(f"('{c}')" for c in _COMPS)}) c(component),
  (VALUES {", ".join(f"('{x}')" for x in _SENSORS)}) s(sensor)
)
SELECT g.component, g.sensor, CAST(coalesce(n_failures, 0) AS BIGINT) AS n_failures,
       CAST(coalesce(n_hours, 0) AS BIGINT) AS n_hours, mean_z
FROM grid g LEFT JOIN agg USING (component, sensor)
"""

STREAM_ANOMALY_HOURS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM flags),
h AS (
  SELECT machineID, datetime,
         bool_or({" OR ".join(f"{c} >= 1" for c in _ERR + [f"failure_{c}" for c in _COMPS])}) AS any_mark,
         {_list("avg({x}) AS {x}", _ERR + [f"failure_{c}" for c in _COMPS])}
  FROM d GROUP BY 1, 2
)
SELECT machineID, datetime, {" + ".join(_ERR)} AS n_errors,
       concat_ws(',', {_list("CASE WHEN failure_{x} >= 1 THEN 'failure_{x}' END", _COMPS)}) AS failed
FROM h WHERE any_mark
"""

_BUCKET_COLS = [f"{s}mean_3h" for s in _SENSORS] + [f"{s}sd_3h" for s in _SENSORS]


def _bucket_cte(name: str, source: str) -> str:
    return f"""{name} AS (
  SELECT machineID, time_bucket(INTERVAL 3 HOURS, datetime) + INTERVAL 3 HOURS AS T,
         {_list("avg({x}) AS {x}mean_3h", _SENSORS)}, {_list("stddev_samp({x}) AS {x}sd_3h", _SENSORS)}
  FROM {source} GROUP BY 1, 2
)"""


def _route_sql() -> str:
    from fleetcast.plans.wide_sql import HOURLY_READINGS_CTE

    logs_hourly = HOURLY_CTE.replace("r_hour AS", "l_hour AS")
    parts = []
    for c in _BUCKET_COLS:
        parts.append(
            f"SELECT '{c}' AS feature, "
            f"CAST(count(*) FILTER (WHERE w.machineID IS NOT NULL AND l.machineID IS NULL) AS BIGINT) AS n_wide_only, "
            f"CAST(count(*) FILTER (WHERE l.machineID IS NOT NULL AND w.machineID IS NULL) AS BIGINT) AS n_logs_only, "
            f"CAST(count(*) FILTER (WHERE w.machineID IS NOT NULL AND l.machineID IS NOT NULL) AS BIGINT) AS n_both, "
            f"CAST(count(*) FILTER (WHERE w.machineID IS NOT NULL AND l.machineID IS NOT NULL AND "
            f"((w.{c} IS NULL) <> (l.{c} IS NULL) OR abs(w.{c} - l.{c}) > 1e-9 * greatest(abs(w.{c}), abs(l.{c})))) AS BIGINT) AS n_differ, "
            f"max(abs(w.{c} - l.{c})) FILTER (WHERE w.machineID IS NOT NULL AND l.machineID IS NOT NULL) AS max_abs_diff "
            f"FROM wb w FULL JOIN lb l ON w.machineID = l.machineID AND w.T = l.T"
        )
    return (
        f"WITH {HOURLY_READINGS_CTE}, {logs_hourly}, {_bucket_cte('wb', 'r_hour')}, {_bucket_cte('lb', 'l_hour')}\n"
        + " UNION ALL ".join(parts)
    )


ROUTE_FEATURE_AGREEMENT_SQL = _route_sql()
