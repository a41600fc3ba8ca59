"""Declared schemas of the fleet's input tables.

Two input routes describe the same fleet: five raw logs as exported to CSV
(times are text) and two prepared wide tables with one row per machine-hour.
"""

from __future__ import annotations

from pyspark.sql import types as T

SENSORS = ("volt", "rotate", "pressure", "vibration")
ERROR_TYPES = ("error1", "error2", "error3", "error4", "error5")
COMPONENTS = ("comp1", "comp2", "comp3", "comp4")
MODELS = ("model1", "model2", "model3", "model4")
FAILURE_LABELS = ("failure_comp1", "failure_comp2", "failure_comp3", "failure_comp4")
NO_FAILURE = "none"

KEY = "machineID"
TIME = "datetime"


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


TELEMETRY = _fields(
    (TIME, T.StringType()),
    (KEY, T.LongType()),
    *[(s, T.DoubleType()) for s in SENSORS],
)
ERRORS = _fields((TIME, T.StringType()), (KEY, T.LongType()), ("errorID", T.StringType()))
MAINT = _fields((TIME, T.StringType()), (KEY, T.LongType()), ("comp", T.StringType()))
FAILURES = _fields((TIME, T.StringType()), (KEY, T.LongType()), ("failure", T.StringType()))
MACHINES = _fields((KEY, T.LongType()), ("model", T.StringType()), ("age", T.IntegerType()))

READINGS = _fields(
    (TIME, T.TimestampNTZType()),
    (KEY, T.LongType()),
    *[(s, T.DoubleType()) for s in SENSORS],
    ("model", T.StringType()),
    ("age", T.IntegerType()),
    ("anomaly", T.BooleanType()),
)
FLAGS = _fields(
    (TIME, T.TimestampNTZType()),
    (KEY, T.LongType()),
    *[(e, T.IntegerType()) for e in ERROR_TYPES],
    *[(f"maint_{c}", T.IntegerType()) for c in COMPONENTS],
    *[(f"failure_{c}", T.IntegerType()) for c in COMPONENTS],
    ("failure", T.BooleanType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "telemetry": TELEMETRY,
    "errors": ERRORS,
    "maint": MAINT,
    "failures": FAILURES,
    "machines": MACHINES,
    "readings": READINGS,
    "flags": FLAGS,
}

# The label column of each raw event log and its vocabulary.
EVENT_LOGS: dict[str, tuple[str, tuple[str, ...]]] = {
    "errors": ("errorID", ERROR_TYPES),
    "maint": ("comp", COMPONENTS),
    "failures": ("failure", COMPONENTS),
}
