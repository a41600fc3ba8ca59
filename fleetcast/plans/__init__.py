"""Feature, label, ingest, profiling, analytics and model jobs as DataFrame plans."""
