"""Reference SQL (DuckDB dialect) for ingest counts, profiling, reconciliation,
reliability analytics, split and metric queries, over views named after the
input tables. Shared pieces come from the wide and logs reference SQL."""

from fleetcast.plans.logs_sql import (
    ERRORS_CTE,
    FAILURES_CTE,
    HOURLY_CTE,
    MAINT_CTE,
    valid_time,
)
from fleetcast.plans.wide_sql import (
    BUCKET_CTE,
    FLAGS_CTE,
    HOURLY_READINGS_CTE,
    LABEL_CTE,
    ROLLING_CTE,
    TELEMETRY_CTE,
    _list,
)

_ERR = [f"error{i}" for i in range(1, 6)]
_COMPS = [f"comp{i}" for i in range(1, 5)]
_FAIL = [f"failure_comp{i}" for i in range(1, 5)]
_SENSORS = ("volt", "rotate", "pressure", "vibration")


def _known(log_cte: str, name: str) -> str:
    """Valid rows of a cleaned log restricted to machines of the machine table."""
    return f"{name} AS (SELECT * FROM {log_cte} WHERE machineID IN (SELECT machineID FROM machines))"


VALID_EVENTS_CTE = f"""{ERRORS_CTE}, {MAINT_CTE}, {FAILURES_CTE},
{_known("err_clean", "err_valid")}, {_known("maint_clean", "maint_valid")}, {_known("fail_clean", "fail_valid")}"""

_WIDE_TABLE_CTES = f"{HOURLY_READINGS_CTE}, {BUCKET_CTE}, {ROLLING_CTE}, {TELEMETRY_CTE}, {FLAGS_CTE}, {LABEL_CTE}"
_E_COLS = [f"{e}count" for e in _ERR] + [f"maint_{c}_count" for c in _COMPS]

WIDE_TABLE_CTE = f"""{_WIDE_TABLE_CTES},
wide_table AS (
  SELECT t.*, {_list("e.{x}", _E_COLS)}, l.comp_to_fail, t.T AS datetime
  FROM tel t
  JOIN labelled l ON l.machineID = t.machineID AND l.T = t.T
  JOIN f_sampled e ON e.machineID = t.machineID AND e.T = t.T
  WHERE {" AND ".join(f"e.{c} IS NOT NULL" for c in _E_COLS)}
),
split AS (
  SELECT datetime AS s FROM (SELECT DISTINCT datetime FROM wide_table)
  ORDER BY datetime LIMIT 1 OFFSET (SELECT CAST(floor(count(DISTINCT datetime) * 0.5) AS BIGINT) FROM wide_table)
),
test_rows AS (
  SELECT comp_to_fail AS actual,
         CASE WHEN error1count >= 1 THEN 'failure_comp1' WHEN error2count >= 1 THEN 'failure_comp2'
              WHEN error3count >= 1 THEN 'failure_comp3' WHEN error4count >= 1 THEN 'failure_comp4'
              ELSE 'none' END AS predicted
  FROM wide_table WHERE datetime >= (SELECT s FROM split)
),
labels AS (SELECT actual AS label FROM test_rows UNION SELECT predicted FROM test_rows),
conf AS (
  SELECT a.label AS actual, p.label AS predicted,
         (SELECT count(*) FROM test_rows r WHERE r.actual = a.label AND r.predicted = p.label) AS n
  FROM labels a, labels p
),
per_class AS (
  SELECT l.label,
         (SELECT count(*) FROM test_rows WHERE actual = l.label) AS support,
         (SELECT count(*) FROM test_rows WHERE predicted = l.label) AS predicted_n,
         (SELECT count(*) FROM test_rows WHERE actual = l.label AND predicted = l.label) AS correct
  FROM labels l
)"""

CONFUSION_MATRIX_SQL = f"""
WITH {WIDE_TABLE_CTE}
SELECT actual, predicted, CAST(n AS BIGINT) AS n FROM conf
"""

PER_CLASS_METRICS_SQL = f"""
WITH {WIDE_TABLE_CTE},
pc AS (
  SELECT label, support, predicted_n, correct,
         CASE WHEN predicted_n > 0 THEN correct / predicted_n ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN correct / support END AS recall
  FROM per_class
)
SELECT label, CAST(support AS BIGINT) AS support, CAST(predicted_n AS BIGINT) AS predicted_n,
       CAST(correct AS BIGINT) AS correct, precision, recall,
       CASE WHEN recall IS NULL OR precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pc
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {WIDE_TABLE_CTE},
agg AS (
  SELECT sum(support) AS n, sum(correct) AS c,
         sum(CASE WHEN predicted_n > 0 THEN correct / predicted_n ELSE 0.0 END * support) AS wp,
         sum(CASE WHEN support > 0 THEN correct / support ELSE 0.0 END * support) AS wr
  FROM per_class
),
m AS (
  SELECT coalesce(n, 0) AS n,
         CASE WHEN n > 0 THEN c / n END AS accuracy,
         CASE WHEN n > 0 THEN wp / n END AS precision,
         CASE WHEN n > 0 THEN wr / n END AS recall
  FROM agg
)
SELECT CAST(n AS BIGINT) AS n, accuracy, precision, recall,
       CASE WHEN precision IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {_WIDE_TABLE_CTES},
wide_table AS (
  SELECT t.machineID, t.T AS datetime FROM tel t
  JOIN f_sampled e ON e.machineID = t.machineID AND e.T = t.T
  WHERE {" AND ".join(f"e.{c} IS NOT NULL" for c in _E_COLS)}
),
split AS (
  SELECT datetime AS s FROM (SELECT DISTINCT datetime FROM wide_table)
  ORDER BY datetime LIMIT 1 OFFSET (SELECT CAST(floor(count(DISTINCT datetime) * 0.3) AS BIGINT) FROM wide_table)
)
SELECT machineID, datetime, CASE WHEN datetime < (SELECT s FROM split) THEN 'train' ELSE 'test' END AS part
FROM wide_table
"""

LABEL_VOCABULARY_SQL = f"""
WITH {WIDE_TABLE_CTE},
tr AS (SELECT comp_to_fail AS label, count(*) AS n FROM wide_table WHERE datetime < (SELECT s FROM split) GROUP BY 1)
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS index, CAST(n AS BIGINT) AS n_train FROM tr
"""

LABEL_BALANCE_BY_SPLIT_SQL = f"""
WITH {WIDE_TABLE_CTE},
grid AS (
  SELECT p.part, l.label FROM (VALUES ('train'), ('test')) p(part),
  (VALUES ('failure_comp1'), ('failure_comp2'), ('failure_comp3'), ('failure_comp4'), ('none')) l(label)
),
c AS (
  SELECT CASE WHEN datetime < (SELECT s FROM split) THEN 'train' ELSE 'test' END AS part,
         comp_to_fail AS label, count(*) AS n
  FROM wide_table GROUP BY 1, 2
),
j AS (SELECT g.part, g.label, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN c USING (part, label))
SELECT part, label, CAST(n AS BIGINT) AS n,
       CASE WHEN sum(n) OVER (PARTITION BY part) > 0 THEN n / sum(n) OVER (PARTITION BY part) ELSE 0.0 END AS share
FROM j
"""

SCORING_RANGE_SQL = f"""
WITH {WIDE_TABLE_CTE}
SELECT (SELECT s FROM split) AS first_time, max(datetime) AS last_time, CAST(count(DISTINCT datetime) AS BIGINT) AS n_times
FROM wide_table WHERE datetime >= (SELECT s FROM split)
"""

DISTINCT_MACHINES_AND_TIMES_SQL = f"""
WITH {WIDE_TABLE_CTE}
SELECT 'machine' AS kind, machineID AS value_id, CAST(NULL AS TIMESTAMP) AS value_time, CAST(count(*) AS BIGINT) AS n_rows
FROM wide_table GROUP BY machineID
UNION ALL
SELECT 'time', CAST(NULL AS BIGINT), datetime, CAST(count(*) AS BIGINT) FROM wide_table GROUP BY datetime
"""

ANY_FLAG_ROWS_SQL = f"""
SELECT machineID, datetime, CAST({" + ".join(_ERR)} AS BIGINT) AS n_errors,
       concat_ws(',', {_list("CASE WHEN {x} = 1 THEN '{x}' END", _FAIL)}) AS failed, failure
FROM flags
WHERE {" OR ".join(f"{c} = 1" for c in _ERR + _FAIL)}
"""

ANOMALY_RECONCILIATION_SQL = f"""
WITH a AS (SELECT machineID, datetime, bool_or(anomaly) AS anomaly FROM readings GROUP BY 1, 2),
e AS (SELECT machineID, datetime, bool_or({" OR ".join(f"{c} >= 1" for c in _ERR + _FAIL)}) AS event FROM flags GROUP BY 1, 2),
j AS (SELECT a.anomaly, e.event, a.machineID IS NOT NULL AND e.machineID IS NOT NULL AS both_present
      FROM a FULL JOIN e ON a.machineID = e.machineID AND a.datetime = e.datetime)
SELECT CAST(count(*) FILTER (WHERE anomaly) AS BIGINT) AS anomaly_rows,
       CAST(count(*) FILTER (WHERE event) AS BIGINT) AS event_rows,
       CAST(count(*) FILTER (WHERE both_present AND anomaly AND event) AS BIGINT) AS both,
       CAST(count(*) FILTER (WHERE both_present AND anomaly AND NOT event) AS BIGINT) AS anomaly_only,
       CAST(count(*) FILTER (WHERE both_present AND event AND NOT anomaly) AS BIGINT) AS event_only
FROM j
"""

_TEL_REASON = f"""
CASE WHEN NOT coalesce({valid_time()}, false) THEN 'bad_time'
     WHEN machineID IS NULL THEN 'null_machine'
     WHEN machineID NOT IN (SELECT machineID FROM machines) THEN 'unknown_machine' END"""

INGEST_TELEMETRY_LOG_SQL = f"""
WITH g AS (
  SELECT datetime, machineID, volt, rotate, pressure, vibration, count(*) AS n, {_TEL_REASON} AS base
  FROM telemetry GROUP BY ALL
),
r AS (
  SELECT coalesce(base, 'valid') AS reason, n - CASE WHEN base IS NULL THEN n - 1 ELSE 0 END AS k FROM g
  UNION ALL SELECT 'repeat', CASE WHEN base IS NULL THEN n - 1 ELSE 0 END FROM g
)
SELECT reason, CAST(sum(k) AS BIGINT) AS n_rows FROM r GROUP BY reason HAVING sum(k) > 0
"""


def _log_reason_sql(log: str, label: str, vocab) -> str:
    values = ", ".join(f"'{v}'" for v in vocab)
    return f"""
SELECT '{log}' AS log, machineID, datetime, lower(trim({label})) AS label,
       CASE WHEN NOT coalesce({valid_time()}, false) THEN 'bad_time'
            WHEN machineID IS NULL THEN 'null_machine'
            WHEN machineID NOT IN (SELECT machineID FROM machines) THEN 'unknown_machine'
            WHEN lower(trim({label})) IS NULL OR lower(trim({label})) NOT IN ({values}) THEN 'bad_label' END AS base
FROM {log}"""


INGEST_EVENT_LOGS_SQL = f"""
WITH raw AS (
  {_log_reason_sql("errors", "errorID", _ERR)}
  UNION ALL {_log_reason_sql("maint", "comp", _COMPS)}
  UNION ALL {_log_reason_sql("failures", "failure", _COMPS)}
),
g AS (SELECT log, machineID, datetime, label, base, count(*) AS n FROM raw GROUP BY ALL),
r AS (
  SELECT log, coalesce(base, 'valid') AS reason, CASE WHEN base IS NULL THEN 1 ELSE n END AS k FROM g
  UNION ALL SELECT log, 'repeat', CASE WHEN base IS NULL THEN n - 1 ELSE 0 END FROM g
)
SELECT log, reason, CAST(sum(k) AS BIGINT) AS n_rows FROM r GROUP BY log, reason HAVING sum(k) > 0
"""

INGEST_WIDE_TABLES_SQL = """
SELECT 'readings' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (machineID, datetime)) AS BIGINT) AS n_machine_hours,
       CAST(count(*) - count(DISTINCT (machineID, datetime)) AS BIGINT) AS n_repeated,
       CAST(count(DISTINCT machineID) AS BIGINT) AS n_machines, min(datetime) AS first_time, max(datetime) AS last_time,
       CAST(count(*) FILTER (WHERE datetime <> date_trunc('hour', datetime)) AS BIGINT) AS off_hour
FROM readings
UNION ALL
SELECT 'flags', count(*), count(DISTINCT (machineID, datetime)), count(*) - count(DISTINCT (machineID, datetime)),
       count(DISTINCT machineID), min(datetime), max(datetime),
       count(*) FILTER (WHERE datetime <> date_trunc('hour', datetime))
FROM flags
"""

COMPONENT_LIFETIMES_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT f.machineID, f.datetime, f.label AS component,
       (SELECT max(m.datetime) FROM maint_valid m WHERE m.machineID = f.machineID AND m.label = f.label AND m.datetime < f.datetime) AS last_replacement,
       date_diff('second', (SELECT max(m.datetime) FROM maint_valid m WHERE m.machineID = f.machineID AND m.label = f.label AND m.datetime < f.datetime), f.datetime) / 86400.0 AS days_in_service
FROM fail_valid f
"""

COMPONENT_SURVIVAL_SQL = f"""
WITH {VALID_EVENTS_CTE},
events AS (
  SELECT machineID, label, datetime, bool_or(failed) AS failed, bool_or(NOT failed) AS replaced
  FROM (SELECT *, false AS failed FROM maint_valid UNION ALL SELECT *, true FROM fail_valid) GROUP BY ALL
),
lives AS (
  SELECT label, replaced, datetime, lead(datetime) OVER w AS next_time, coalesce(lead(failed) OVER w, false) AS failed
  FROM events WINDOW w AS (PARTITION BY machineID, label ORDER BY datetime)
),
ages AS (
  SELECT label AS component, failed,
         date_diff('second', datetime, coalesce(next_time, (SELECT max(datetime) FROM events))) // 86400 AS days
  FROM lives WHERE replaced
),
steps AS (
  SELECT component, days, (SELECT count(*) FROM ages b WHERE b.component = a.component AND b.days >= a.days) AS at_risk,
         count(*) FILTER (WHERE failed) AS failed
  FROM ages a GROUP BY component, days HAVING count(*) FILTER (WHERE failed) > 0
)
SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY component ORDER BY days) AS survival FROM steps
"""

_FEATURES = [f"{s}{k}" for k in ("mean_3h", "sd_3h", "mean_24h", "sd_24h") for s in _SENSORS] + ["age"] + _E_COLS

FEATURE_DRIFT_REPORT_SQL = f"""
WITH {WIDE_TABLE_CTE},
months AS (SELECT DISTINCT strftime(datetime, '%Y-%m') AS month FROM wide_table, split WHERE datetime >= s),
long AS (
  SELECT datetime, unnest([{_list("'{x}'", _FEATURES)}]) AS feature, unnest([{_list("CAST({x} AS DOUBLE)", _FEATURES)}]) AS value
  FROM wide_table
),
marked AS (
  SELECT feature, month, value, datetime < s AS old, datetime >= s AND strftime(datetime, '%Y-%m') = month AS new
  FROM long, months, split
),
shares AS (
  SELECT *, count(*) FILTER (WHERE old) OVER upto / count(*) FILTER (WHERE old) OVER everything AS old_share,
         count(*) FILTER (WHERE new) OVER upto / count(*) FILTER (WHERE new) OVER everything AS new_share
  FROM marked
  WINDOW everything AS (PARTITION BY feature, month),
         upto AS (PARTITION BY feature, month ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT feature, month, count(*) FILTER (WHERE new) AS n_rows, avg(value) FILTER (WHERE old) AS train_mean,
       avg(value) FILTER (WHERE new) AS month_mean, max(abs(old_share - new_share)) AS drift
FROM shares GROUP BY feature, month
"""

_EVENT_NAMES = {"err_valid": ("", _ERR), "maint_valid": ("maint_", _COMPS), "fail_valid": ("failure_", _COMPS)}
_COUNTS = [f"(SELECT count(*) FROM {t} e WHERE e.machineID = m.machineID AND e.label = '{x}' AND date_trunc('hour', e.datetime) = h.datetime)"
           for t, (_, names) in _EVENT_NAMES.items() for x in names]
_MARKS = [f"{prefix}{x}" for prefix, names in _EVENT_NAMES.values() for x in names]

WIDE_TABLES_FROM_LOGS_SQL = f"""
WITH {HOURLY_CTE}, {VALID_EVENTS_CTE},
known AS (SELECT * FROM r_hour WHERE machineID IN (SELECT machineID FROM machines)),
marks AS (
  SELECT m.machineID, h.datetime, {", ".join(f"CAST({'least(1, ' + c + ')' if '_' in x else c} AS INTEGER) AS {x}" for c, x in zip(_COUNTS, _MARKS))}
  FROM (SELECT DISTINCT machineID FROM known) m CROSS JOIN (SELECT DISTINCT datetime FROM known) h
),
attributes AS (SELECT machineID, max(lower(trim(model))) AS model, max(age) AS age FROM machines GROUP BY machineID)
SELECT k.machineID, k.datetime, r.machineID IS NOT NULL AS reported, {_list("r.{x}", _SENSORS)}, a.model, a.age,
       {" + ".join(_ERR + [f"failure_{c}" for c in _COMPS])} > 0 AS anomaly, {_list("k.{x}", _MARKS)},
       {" + ".join(f"failure_{c}" for c in _COMPS)} > 0 AS failure
FROM marks k JOIN attributes a ON a.machineID = k.machineID
LEFT JOIN known r ON r.machineID = k.machineID AND r.datetime = k.datetime
"""

TIME_BETWEEN_FAILURES_SQL = f"""
WITH {VALID_EVENTS_CTE},
gaps AS (
  SELECT label, date_diff('second', lag(datetime) OVER (PARTITION BY machineID, label ORDER BY datetime), datetime) / 86400.0 AS gap
  FROM fail_valid
),
per AS (SELECT label, count(*) AS n_failures, count(gap) AS n_intervals, avg(gap) AS mean_days, median(gap) AS median_days FROM gaps GROUP BY label)
SELECT c.component, CAST(coalesce(n_failures, 0) AS BIGINT) AS n_failures, CAST(coalesce(n_intervals, 0) AS BIGINT) AS n_intervals,
       mean_days, median_days
FROM (VALUES ('comp1'), ('comp2'), ('comp3'), ('comp4')) c(component) LEFT JOIN per ON per.label = c.component
"""

ERRORS_BEFORE_FAILURE_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT f.machineID, f.datetime, f.label AS component,
       {_list("(SELECT CAST(count(*) AS BIGINT) FROM err_valid e WHERE e.machineID = f.machineID AND e.label = '{x}' AND e.datetime > f.datetime - INTERVAL 24 HOURS AND e.datetime <= f.datetime) AS {x}", _ERR)}
FROM fail_valid f
"""

REPLACEMENT_COUNTS_SQL = f"""
WITH {VALID_EVENTS_CTE},
r AS (
  SELECT m.machineID, m.label, m.datetime,
         EXISTS (SELECT 1 FROM fail_valid f WHERE f.machineID = m.machineID AND f.label = m.label AND f.datetime = m.datetime) AS at_f
  FROM maint_valid m
)
SELECT machineID, label AS component, CAST(count(*) AS BIGINT) AS replacements,
       CAST(count(*) FILTER (WHERE at_f) AS BIGINT) AS at_failure,
       CAST(count(*) FILTER (WHERE NOT at_f) AS BIGINT) AS scheduled,
       min(datetime) AS first_replacement, max(datetime) AS last_replacement
FROM r GROUP BY machineID, label
"""

DAILY_FLEET_HEALTH_SQL = f"""
WITH {HOURLY_CTE}, {VALID_EVENTS_CTE},
d AS (
  SELECT CAST(datetime AS DATE) AS day, count(DISTINCT machineID) AS machines_reporting, count(*) AS hours,
         {_list("avg({x}) AS {x}", _SENSORS)}
  FROM r_hour GROUP BY 1
),
ev AS (
  SELECT CAST(datetime AS DATE) AS day, 'errors' AS kind FROM err_valid
  UNION ALL SELECT CAST(datetime AS DATE), 'replacements' FROM maint_valid
  UNION ALL SELECT CAST(datetime AS DATE), 'failures' FROM fail_valid
),
e AS (
  SELECT day, count(*) FILTER (WHERE kind = 'errors') AS errors, count(*) FILTER (WHERE kind = 'replacements') AS replacements,
         count(*) FILTER (WHERE kind = 'failures') AS failures FROM ev GROUP BY day
)
SELECT coalesce(d.day, e.day) AS day, CAST(coalesce(machines_reporting, 0) AS BIGINT) AS machines_reporting,
       CAST(coalesce(hours, 0) AS BIGINT) AS hours, {_list("d.{x}", _SENSORS)},
       CAST(coalesce(errors, 0) AS BIGINT) AS errors, CAST(coalesce(replacements, 0) AS BIGINT) AS replacements,
       CAST(coalesce(failures, 0) AS BIGINT) AS failures
FROM d FULL JOIN e ON d.day = e.day
"""

TOP_ERROR_MACHINES_SQL = f"""
WITH {VALID_EVENTS_CTE},
c AS (SELECT label AS error_type, machineID, count(*) AS n FROM err_valid GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY error_type ORDER BY n DESC, machineID) AS rank FROM c)
SELECT error_type, CAST(rank AS INTEGER) AS rank, machineID, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 10
"""

MACHINE_EVENT_TIMELINE_SQL = f"""
WITH {VALID_EVENTS_CTE},
ev AS (
  SELECT datetime, 'failure' AS kind, label, 0 AS o FROM fail_valid WHERE machineID = 7
  UNION ALL SELECT datetime, 'replacement', label, 1 FROM maint_valid WHERE machineID = 7
  UNION ALL SELECT datetime, 'error', label, 2 FROM err_valid WHERE machineID = 7
)
SELECT CAST(row_number() OVER (ORDER BY datetime, o, label) AS INTEGER) AS seq, datetime, kind, label FROM ev
"""

FAILURE_COUNTS_BY_AGE_SQL = f"""
WITH {VALID_EVENTS_CTE},
f AS (SELECT machineID, count(*) AS f FROM fail_valid GROUP BY 1)
SELECT m.age, CAST(count(*) AS BIGINT) AS machines, CAST(coalesce(sum(f.f), 0) AS BIGINT) AS failures,
       coalesce(sum(f.f), 0) / count(*) AS per_machine
FROM machines m LEFT JOIN f ON f.machineID = m.machineID
WHERE m.age IS NOT NULL GROUP BY m.age
"""

FAILURE_RATES_BY_MODEL_SQL = f"""
WITH {HOURLY_CTE}, {VALID_EVENTS_CTE},
expo AS (SELECT machineID, count(*) / 8760.0 AS years FROM r_hour GROUP BY 1),
fleet AS (
  SELECT m.machineID, lower(trim(m.model)) AS model, e.years FROM machines m JOIN expo e ON e.machineID = m.machineID
  WHERE e.years > 0
),
pm AS (SELECT model, count(*) AS machines, sum(years) AS machine_years FROM fleet GROUP BY 1),
fc AS (SELECT fl.model, f.label AS component, count(*) AS failures FROM fail_valid f JOIN fleet fl ON fl.machineID = f.machineID GROUP BY 1, 2),
grid AS (
  SELECT m.model, c.component FROM (VALUES ('model1'), ('model2'), ('model3'), ('model4')) m(model),
  (VALUES ('comp1'), ('comp2'), ('comp3'), ('comp4')) c(component)
)
SELECT g.model, g.component, CAST(coalesce(pm.machines, 0) AS BIGINT) AS machines,
       coalesce(pm.machine_years, 0.0) AS machine_years, CAST(coalesce(fc.failures, 0) AS BIGINT) AS failures,
       CASE WHEN coalesce(pm.machine_years, 0) > 0 THEN coalesce(fc.failures, 0) / pm.machine_years END AS rate
FROM grid g LEFT JOIN pm ON pm.model = g.model LEFT JOIN fc ON fc.model = g.model AND fc.component = g.component
"""

AGE_HISTOGRAM_BY_MODEL_SQL = """
WITH m AS (SELECT lower(trim(model)) AS model, CAST(age AS DOUBLE) AS age FROM machines WHERE age IS NOT NULL),
r AS (SELECT min(age) AS lo, max(age) AS hi FROM m),
b AS (
  SELECT model, CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((age - r.lo) / ((r.hi - r.lo) / 20.0)) AS INTEGER) + 1, 20) END AS bin
  FROM m, r
),
c AS (SELECT model, bin, count(*) AS n FROM b GROUP BY 1, 2),
grid AS (SELECT DISTINCT model, bins.bin FROM m, range(1, 21) bins(bin))
SELECT g.model, CAST(g.bin AS INTEGER) AS bin, r.lo + (g.bin - 1) * (r.hi - r.lo) / 20.0 AS bin_start,
       r.lo + g.bin * (r.hi - r.lo) / 20.0 AS bin_end, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g CROSS JOIN r LEFT JOIN c ON c.model = g.model AND c.bin = g.bin
"""

SENSOR_SERIES_RANGE_SQL = f"""
WITH {HOURLY_CTE}
SELECT datetime, volt AS value FROM r_hour
WHERE machineID = 7 AND datetime > (SELECT min(datetime) FROM r_hour WHERE machineID = 7)
  AND datetime < (SELECT min(datetime) FROM r_hour WHERE machineID = 7) + INTERVAL 3 DAYS
"""

NEGATIVE_AGE_AUDIT_SQL = f"""
WITH {HOURLY_CTE}, {MAINT_CTE},
cutoff AS (SELECT min(datetime) AS c FROM r_hour),
days AS (
  SELECT h.machineID, h.datetime,
         {_list("date_diff('second', (SELECT max(m.datetime) FROM maint_clean m WHERE m.machineID = h.machineID AND m.label = '{x}' AND m.datetime <= h.datetime), h.datetime) / 86400.0 AS {x}", _COMPS)}
  FROM r_hour h WHERE h.datetime > (SELECT c FROM cutoff)
)
{" UNION ALL ".join(f"SELECT '{c}' AS component, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) AS n_negative, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null FROM days" for c in _COMPS)}
"""

LABEL_COUNT_RECONCILIATION_SQL = f"""
WITH {WIDE_TABLE_CTE}, {VALID_EVENTS_CTE},
grid AS (SELECT * FROM (VALUES ('comp1'), ('comp2'), ('comp3'), ('comp4')) c(component))
SELECT g.component,
       (SELECT CAST(count(*) AS BIGINT) FROM fail_valid f WHERE f.label = g.component) AS log_failures,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT machineID, datetime FROM flags WHERE
            CASE g.component WHEN 'comp1' THEN failure_comp1 WHEN 'comp2' THEN failure_comp2
                             WHEN 'comp3' THEN failure_comp3 ELSE failure_comp4 END >= 1)) AS flag_hours,
       (SELECT CAST(count(*) AS BIGINT) FROM fail_hour WHERE lab = 'failure_' || g.component) AS label_hours,
       (SELECT CAST(count(*) AS BIGINT) FROM wide_table WHERE comp_to_fail = 'failure_' || g.component) AS labelled_rows
FROM grid g
"""

