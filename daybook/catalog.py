"""Registry of built-in queries and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from daybook.analytics import queries as analytics
from daybook.models import queries as models
from daybook.plans import queries as plans
from daybook.quality import queries as quality
from daybook.rates import queries as rates
from daybook.streaming.browsing import ClicksBeforePayments, HourlyPageViews, Visits
from daybook.streaming.loads import StreamingLoad, StreamingUpsert
from daybook.streaming.monitor import ValidationMonitor

# Each query takes a SparkSession and a directory of raw tables.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, rates, quality, analytics, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Each factory builds a job from a warehouse and exchange rates.
STREAMING_JOBS = {
    "load-clickstream": lambda warehouse, _: StreamingLoad(
        warehouse, warehouse.clickstream
    ),
    "load-transactions": lambda warehouse, rates: StreamingLoad(
        warehouse, warehouse.transactions, rates
    ),
    "upsert-transactions": StreamingUpsert,
    "monitor-transactions": ValidationMonitor,
    "hourly-page-views": lambda warehouse, _: HourlyPageViews(warehouse),
    "visits": lambda warehouse, _: Visits(warehouse),
    "clicks-before-payments": lambda warehouse, _: ClicksBeforePayments(warehouse),
}

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    tuple: lambda value: tuple(value.split(",")),
}


def get_query_description(name: str) -> str:
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def writes_tables(name: str) -> bool:
    """Return whether the query writes tables, i.e. accepts a warehouse root as `output`."""
    return "output" in inspect.signature(QUERIES[name]).parameters


def parse_options(name: str, assignments: Iterable[str]) -> dict[str, Any]:
    """Parse `key=value` strings into query kwargs, casting each to the type of its default."""
    parameters = inspect.signature(QUERIES[name]).parameters
    parsers = {
        key: _PARSERS.get(type(param.default)) for key, param in parameters.items()
    }
    options = {}
    for key, _, value in (assignment.partition("=") for assignment in assignments):
        if not parsers.get(key):
            valid_keys = ", ".join(key for key in parsers if parsers[key]) or "none"
            raise ValueError(f"{name} has no parameter {key!r}; it has {valid_keys}")
        options[key] = parsers[key](value)
    return options
