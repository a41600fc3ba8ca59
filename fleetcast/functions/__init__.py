"""Column expressions shared by the feature, ingest and scoring jobs."""

from fleetcast.functions.columns import (
    epoch,
    bucket_end,
    component_number,
    elapsed_days,
    epoch_seconds,
    from_epoch_seconds,
    hour_of,
    is_valid_time_text,
    normalise_label,
    parse_time_text,
    strict_time,
)

__all__ = [
    "epoch",
    "bucket_end",
    "component_number",
    "elapsed_days",
    "epoch_seconds",
    "from_epoch_seconds",
    "hour_of",
    "is_valid_time_text",
    "normalise_label",
    "parse_time_text",
    "strict_time",
]
