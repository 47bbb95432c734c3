"""Every job by name, for the command line and for callers that pick a job
at run time. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from encore.plans import (
    accounts,
    audience,
    catalogue,
    charts,
    churn,
    daily_load,
    drift,
    estimates,
    features,
    ingest,
    learning,
    listening,
    publish,
    quarantine,
    recommend,
    retention,
    session_reports,
    usage,
    warehouse,
)
from encore.streaming import catalogue as stream_catalogue
from encore.streaming import ingest as stream_ingest
from encore.streaming import listens as stream_listens

MODULES = (accounts, audience, catalogue, charts, churn, daily_load, drift, estimates, features, ingest, learning, listening, publish,
           quarantine, recommend, retention, session_reports, usage, warehouse, stream_catalogue, stream_ingest, stream_listens)


def _public_jobs() -> dict:
    import inspect

    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


JOBS = _public_jobs()
