"""Reference SQL (DuckDB dialect) for the wide-route features and labels.

Each constant states in plain SQL what the matching function in
``fleetcast.plans.wide`` returns, over views named after the input tables. The
tests run both and compare; the SQL is a specification, not an execution path.
"""

_SENSORS = ("volt", "rotate", "pressure", "vibration")


def _list(fmt: str, items) -> str:
    return ", ".join(fmt.format(x=x) for x in items)


# Readings collapsed per machine-hour; identical rows count once.
HOURLY_READINGS_CTE = f"""
r_dist AS (SELECT DISTINCT * FROM readings),
r_hour AS (
  SELECT machineID, datetime,
         {_list("avg({x}) AS {x}", _SENSORS)},
         max(lower(trim(model))) AS model, max(age) AS age
  FROM r_dist GROUP BY machineID, datetime
)"""

BUCKET_CTE = f"""
bucket AS (
  SELECT machineID, time_bucket(INTERVAL 3 HOURS, datetime) + INTERVAL 3 HOURS AS T,
         {_list("avg({x}) AS {x}mean_3h", _SENSORS)},
         {_list("stddev_samp({x}) AS {x}sd_3h", _SENSORS)}
  FROM r_hour GROUP BY 1, 2
),
bucket_attr AS (
  SELECT b.*, a.model, a.age
  FROM bucket b LEFT JOIN r_hour a ON a.machineID = b.machineID AND a.datetime = b.T
)"""

ROLLING_CTE = f"""
r_roll AS (
  SELECT machineID, datetime,
         {_list("CASE WHEN count({x}) OVER w = 24 THEN avg({x}) OVER w END AS {x}mean_24h", _SENSORS)},
         {_list("CASE WHEN count({x}) OVER w = 24 THEN stddev_samp({x}) OVER w END AS {x}sd_24h", _SENSORS)}
  FROM r_hour
  WINDOW w AS (PARTITION BY machineID ORDER BY datetime
               RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
),
rolling AS (
  SELECT * FROM (
    SELECT machineID, time_bucket(INTERVAL 3 HOURS, datetime) + INTERVAL 3 HOURS AS T,
           {_list("first({x}mean_24h ORDER BY datetime) FILTER (WHERE {x}mean_24h IS NOT NULL) AS {x}mean_24h", _SENSORS)},
           {_list("first({x}sd_24h ORDER BY datetime) FILTER (WHERE {x}sd_24h IS NOT NULL) AS {x}sd_24h", _SENSORS)}
    FROM r_roll GROUP BY 1, 2
  ) WHERE voltmean_24h IS NOT NULL
)"""

_BUCKET_COLS = [f"{s}mean_3h" for s in _SENSORS] + [f"{s}sd_3h" for s in _SENSORS]
_ROLL_COLS = [f"{s}mean_24h" for s in _SENSORS] + [f"{s}sd_24h" for s in _SENSORS]
_TEL_COLS = _BUCKET_COLS + ["model", "age"] + _ROLL_COLS

TELEMETRY_CTE = f"""
tel AS (
  SELECT b.machineID, b.T, {_list("b.{x}", _BUCKET_COLS + ["model", "age"])}, {_list("r.{x}", _ROLL_COLS)}
  FROM bucket_attr b JOIN rolling r ON r.machineID = b.machineID AND r.T = b.T
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _TEL_COLS)}
)"""

_ERR = [f"error{i}" for i in range(1, 6)]
_MAINT = [f"maint_comp{i}" for i in range(1, 5)]
_FAIL = [f"failure_comp{i}" for i in range(1, 5)]

FLAGS_CTE = f"""
f_hour AS (
  SELECT machineID, datetime,
         {_list("avg({x}) AS {x}", _ERR + _MAINT + _FAIL)},
         bool_or(failure) AS failure
  FROM flags GROUP BY machineID, datetime
),
f_roll AS (
  SELECT machineID, datetime,
         {_list("CASE WHEN count(*) OVER w = 24 THEN sum({x}) OVER w END AS {x}count", _ERR)},
         {_list("sum({x}) OVER (PARTITION BY machineID ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {x}_count", _MAINT)}
  FROM f_hour
  WINDOW w AS (PARTITION BY machineID ORDER BY datetime
               RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
),
f_sampled AS (
  SELECT machineID, time_bucket(INTERVAL 3 HOURS, datetime) + INTERVAL 3 HOURS AS T,
         {_list("CAST(first({x}count ORDER BY datetime) FILTER (WHERE {x}count IS NOT NULL) AS DOUBLE) AS {x}count", _ERR)},
         {_list("CAST(first({x}_count ORDER BY datetime) AS DOUBLE) AS {x}_count", _MAINT)}
  FROM f_roll GROUP BY 1, 2
)"""

_EVENT_COLS = [f"{e}count" for e in _ERR] + [f"{m}_count" for m in _MAINT]

def _label_cte(marked: str) -> str:
    """Labels of the candidate rows, where a failure at ``T`` marks the row at ``marked``."""
    return f"""
fail_hour AS (
  SELECT machineID, datetime AS T,
         CASE WHEN failure_comp1 > 0 THEN 'failure_comp1'
              WHEN failure_comp2 > 0 THEN 'failure_comp2'
              WHEN failure_comp3 > 0 THEN 'failure_comp3'
              WHEN failure_comp4 > 0 THEN 'failure_comp4'
              WHEN failure THEN 'failure_comp1' END AS lab
  FROM f_hour
),
fail_mark AS (SELECT machineID, {marked} AS T, min(lab) AS lab FROM fail_hour GROUP BY 1, 2),
cand AS (
  SELECT t.machineID, t.T, f.lab FROM tel t
  LEFT JOIN fail_mark f ON f.machineID = t.machineID AND f.T = t.T
),
labelled AS (
  SELECT machineID, T,
         coalesce(first(lab IGNORE NULLS) OVER (PARTITION BY machineID ORDER BY T
                  ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING), 'none') AS comp_to_fail
  FROM cand
)"""


LABEL_CTE = _label_cte("T")
_NEXT_GRID_TIME = "time_bucket(INTERVAL 3 HOURS, T) + CASE WHEN time_bucket(INTERVAL 3 HOURS, T) = T THEN INTERVAL 0 HOURS ELSE INTERVAL 3 HOURS END"

SENSOR_BUCKET_FEATURES_SQL = f"""
WITH {HOURLY_READINGS_CTE}, {BUCKET_CTE}
SELECT machineID, T AS datetime, {_list("{x}", _BUCKET_COLS)}, model, age FROM bucket_attr
"""

SENSOR_ROLLING_FEATURES_SQL = f"""
WITH {HOURLY_READINGS_CTE}, {ROLLING_CTE}
SELECT machineID, T AS datetime, {_list("{x}", _ROLL_COLS)} FROM rolling
"""

TELEMETRY_FEATURE_TABLE_SQL = f"""
WITH {HOURLY_READINGS_CTE}, {BUCKET_CTE}, {ROLLING_CTE}, {TELEMETRY_CTE}
SELECT machineID, T AS datetime, {_list("{x}", _TEL_COLS)} FROM tel
"""

ROLLING_ERROR_COUNTS_SQL = f"""
WITH {FLAGS_CTE}
SELECT machineID, T AS datetime, {_list("{x}count", _ERR)} FROM f_sampled
"""

CUMULATIVE_MAINTENANCE_COUNTS_SQL = f"""
WITH {FLAGS_CTE}
SELECT machineID, T AS datetime, {_list("{x}_count", _MAINT)} FROM f_sampled
"""

EVENT_FEATURE_TABLE_SQL = f"""
WITH {FLAGS_CTE}
SELECT machineID, T AS datetime, {_list("{x}", _EVENT_COLS)} FROM f_sampled
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _EVENT_COLS)}
"""

FAILURE_LABELS_SQL = f"""
WITH {HOURLY_READINGS_CTE}, {BUCKET_CTE}, {ROLLING_CTE}, {TELEMETRY_CTE}, {FLAGS_CTE}, {LABEL_CTE}
SELECT machineID, T AS datetime, comp_to_fail FROM labelled
"""

WIDE_LABELED_FEATURE_TABLE_SQL = f"""
WITH {HOURLY_READINGS_CTE}, {BUCKET_CTE}, {ROLLING_CTE}, {TELEMETRY_CTE}, {FLAGS_CTE}, {LABEL_CTE}
SELECT t.machineID, t.T AS datetime, {_list("t.{x}", _TEL_COLS)}, {_list("e.{x}", _EVENT_COLS)}, l.comp_to_fail
FROM tel t
JOIN labelled l ON l.machineID = t.machineID AND l.T = t.T
JOIN f_sampled e ON e.machineID = t.machineID AND e.T = t.T
WHERE {" AND ".join(f"e.{c} IS NOT NULL" for c in _EVENT_COLS)}
"""

LABELED_TABLE_WITH_OFF_GRID_FAILURES_SQL = WIDE_LABELED_FEATURE_TABLE_SQL.replace(LABEL_CTE, _label_cte(_NEXT_GRID_TIME))

FLEET_HOUR_GRID_SQL = f"""
WITH {HOURLY_READINGS_CTE},
m AS (SELECT DISTINCT machineID FROM r_hour),
h AS (SELECT DISTINCT datetime FROM r_hour)
SELECT m.machineID, h.datetime, {_list("r.{x}", _SENSORS)}, r.machineID IS NOT NULL AS present
FROM m CROSS JOIN h
LEFT JOIN r_hour r ON r.machineID = m.machineID AND r.datetime = h.datetime
"""
