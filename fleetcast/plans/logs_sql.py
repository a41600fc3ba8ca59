"""Reference SQL (DuckDB dialect) for the logs-route queries in
``fleetcast.plans.logs``, over views named after the input tables."""

from fleetcast.plans.wide_sql import _list

_SENSORS = ("volt", "rotate", "pressure", "vibration")
_ERR = [f"error{i}" for i in range(1, 6)]
_COMPS = [f"comp{i}" for i in range(1, 5)]

# A raw time is valid only as exact text naming a real instant.
VALID_TIME = (
    "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
    " AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
)
PARSED = "try_strptime({c}, '%Y-%m-%d %H:%M:%S')"


def valid_time(c: str = "datetime") -> str:
    return "(" + VALID_TIME.format(c=c) + ")"


def parsed(c: str = "datetime") -> str:
    return PARSED.format(c=c)


HOURLY_CTE = f"""
t_valid AS (
  SELECT DISTINCT * FROM telemetry WHERE machineID IS NOT NULL AND {valid_time()}
),
r_hour AS (
  SELECT machineID, date_trunc('hour', {parsed()}) AS datetime,
         {_list("avg({x}) AS {x}", _SENSORS)}, count(*) AS n_readings
  FROM t_valid GROUP BY 1, 2
)"""


def clean_log_cte(name: str, table: str, label: str, vocab) -> str:
    values = ", ".join(f"'{v}'" for v in vocab)
    return f"""
{name} AS (
  SELECT DISTINCT machineID, {parsed()} AS datetime, lower(trim({label})) AS label
  FROM {table}
  WHERE machineID IS NOT NULL AND {valid_time()} AND lower(trim({label})) IN ({values})
)"""


ERRORS_CTE = clean_log_cte("err_clean", "errors", "errorID", _ERR)
MAINT_CTE = clean_log_cte("maint_clean", "maint", "comp", _COMPS)
FAILURES_CTE = clean_log_cte("fail_clean", "failures", "failure", _COMPS)

ERROR_HOURS_CTE = f"""
err_hour AS (
  SELECT machineID, date_trunc('hour', datetime) AS datetime,
         {_list("CAST(count(*) FILTER (WHERE label = '{x}') AS BIGINT) AS {x}", _ERR)}
  FROM err_clean GROUP BY 1, 2
)"""

_BUCKET_COLS = [f"{s}mean_3h" for s in _SENSORS] + [f"{s}sd_3h" for s in _SENSORS]
_ROLL_COLS = [f"{s}mean_24h" for s in _SENSORS] + [f"{s}sd_24h" for s in _SENSORS]

SENSOR_FEATURES_CTE = f"""
bucket AS (
  SELECT machineID, time_bucket(INTERVAL 3 HOURS, datetime) + INTERVAL 3 HOURS AS T,
         {_list("avg({x}) AS {x}mean_3h", _SENSORS)},
         {_list("stddev_samp({x}) AS {x}sd_3h", _SENSORS)}
  FROM r_hour GROUP BY 1, 2
),
r_roll AS (
  SELECT machineID, datetime,
         {_list("CASE WHEN count({x}) OVER w = 24 THEN avg({x}) OVER w END AS {x}mean_24h", _SENSORS)},
         {_list("CASE WHEN count({x}) OVER w = 24 THEN stddev_samp({x}) OVER w END AS {x}sd_24h", _SENSORS)}
  FROM r_hour
  WINDOW w AS (PARTITION BY machineID ORDER BY datetime
               RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
),
rolling AS (
  SELECT machineID, time_bucket(INTERVAL 3 HOURS, datetime) + INTERVAL 3 HOURS AS T,
         {_list("first({x} ORDER BY datetime) FILTER (WHERE {x} IS NOT NULL) AS {x}", _ROLL_COLS)}
  FROM r_roll GROUP BY 1, 2
),
tel AS (
  SELECT b.machineID, b.T, {_list("b.{x}", _BUCKET_COLS)}, {_list("r.{x}", _ROLL_COLS)}
  FROM bucket b JOIN rolling r ON r.machineID = b.machineID AND r.T = b.T
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _BUCKET_COLS + _ROLL_COLS)}
)"""

ERROR_COUNTS_CTE = f"""
placed AS (
  SELECT h.machineID, h.datetime, {_list("coalesce(e.{x}, 0) AS {x}", _ERR)}
  FROM r_hour h LEFT JOIN err_hour e ON e.machineID = h.machineID AND e.datetime = h.datetime
),
e_roll AS (
  SELECT machineID, datetime,
         {_list("CASE WHEN count(*) OVER w = 24 THEN sum({x}) OVER w END AS {x}count", _ERR)}
  FROM placed
  WINDOW w AS (PARTITION BY machineID ORDER BY datetime
               RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
),
errcounts AS (
  SELECT * FROM (
    SELECT machineID, time_bucket(INTERVAL 3 HOURS, datetime) + INTERVAL 3 HOURS AS T,
           {_list("CAST(first({x}count ORDER BY datetime) FILTER (WHERE {x}count IS NOT NULL) AS DOUBLE) AS {x}count", _ERR)}
    FROM e_roll GROUP BY 1, 2
  ) WHERE {" AND ".join(f"{e}count IS NOT NULL" for e in _ERR)}
)"""

DAYS_CTE = f"""
cutoff AS (SELECT min(datetime) AS c FROM r_hour),
days AS (
  SELECT h.machineID, h.datetime,
         {_list("date_diff('second', (SELECT max(m.datetime) FROM maint_clean m WHERE m.machineID = h.machineID AND m.label = '{x}' AND m.datetime <= h.datetime), h.datetime) / 86400.0 AS {x}", _COMPS)}
  FROM r_hour h WHERE h.datetime > (SELECT c FROM cutoff)
)"""

LABEL_CTE = """
cand AS (
  SELECT t.*, f.label AS fl FROM tel t
  LEFT JOIN (SELECT DISTINCT machineID, datetime, label FROM fail_clean) f
    ON f.machineID = t.machineID AND f.datetime = t.T
),
labelled AS (
  SELECT *, coalesce(first(fl IGNORE NULLS) OVER (PARTITION BY machineID ORDER BY T, fl NULLS LAST
                     ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING), 'none') AS failure
  FROM cand
)"""

HOURLY_READINGS_SQL = f"""
WITH {HOURLY_CTE}
SELECT machineID, datetime, {_list("{x}", _SENSORS)}, n_readings FROM r_hour
"""

HOURLY_ERROR_COUNTS_SQL = f"""
WITH {ERRORS_CTE}, {ERROR_HOURS_CTE}
SELECT machineID, datetime, {_list("{x}", _ERR)} FROM err_hour
"""

ERROR_COUNTS_FROM_LOG_SQL = f"""
WITH {HOURLY_CTE}, {ERRORS_CTE}, {ERROR_HOURS_CTE}, {ERROR_COUNTS_CTE}
SELECT machineID, T AS datetime, {_list("{x}count", _ERR)} FROM errcounts
"""

DAYS_SINCE_REPLACEMENT_SQL = f"""
WITH {HOURLY_CTE}, {MAINT_CTE}, {DAYS_CTE}
SELECT machineID, datetime, {_list("{x}", _COMPS)} FROM days
"""

FAILURE_LABELS_FROM_LOG_SQL = f"""
WITH {HOURLY_CTE}, {FAILURES_CTE}, {SENSOR_FEATURES_CTE}, {LABEL_CTE}
SELECT machineID, T AS datetime, failure FROM labelled
"""

LOGS_LABELED_FEATURE_TABLE_SQL = f"""
WITH {HOURLY_CTE}, {ERRORS_CTE}, {MAINT_CTE}, {FAILURES_CTE}, {ERROR_HOURS_CTE},
{SENSOR_FEATURES_CTE}, {ERROR_COUNTS_CTE}, {DAYS_CTE}, {LABEL_CTE}
SELECT l.machineID, l.T AS datetime, {_list("l.{x}", _BUCKET_COLS + _ROLL_COLS)},
       {_list("e.{x}count", _ERR)}, {_list("d.{x}", _COMPS)},
       lower(trim(m.model)) AS model, m.age, l.failure
FROM labelled l
JOIN errcounts e ON e.machineID = l.machineID AND e.T = l.T
JOIN days d ON d.machineID = l.machineID AND d.datetime = l.T
JOIN machines m ON m.machineID = l.machineID
WHERE {" AND ".join(f"d.{c} IS NOT NULL" for c in _COMPS)} AND m.age IS NOT NULL AND m.model IS NOT NULL
"""

TELEMETRY_GAP_REPORT_SQL = f"""
WITH {HOURLY_CTE},
s AS (SELECT machineID, datetime, lag(datetime) OVER (PARTITION BY machineID ORDER BY datetime) AS prev FROM r_hour)
SELECT machineID, prev + INTERVAL 1 HOUR AS gap_start, datetime - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev, datetime) - 1 AS BIGINT) AS hours_missing
FROM s WHERE date_diff('hour', prev, datetime) > 1
"""

STREAM_TELEMETRY_INGEST_SQL = f"""
WITH t_valid AS (
  SELECT DISTINCT * FROM telemetry
  WHERE machineID IS NOT NULL AND {valid_time()} AND machineID IN (SELECT machineID FROM machines)
),
r_hour AS (
  SELECT machineID, date_trunc('hour', {parsed()}) AS datetime,
         {_list("avg({x}) AS {x}", _SENSORS)}, count(*) AS n_readings
  FROM t_valid GROUP BY 1, 2
)
SELECT machineID, datetime, {_list("{x}", _SENSORS)}, n_readings FROM r_hour
"""
