"""fleetcast: next-day component failure forecasting for a machine fleet, on Spark.

Hourly sensor readings and error, replacement and failure logs become bucketed,
rolling and cumulative features per machine; the hours before each failure are
labelled; a multiclass boosted-tree model is trained on a chronological split and
used to score the fleet. Every step is a DataFrame transformation partitioned by
machine, so the work spreads with the size of the fleet.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
