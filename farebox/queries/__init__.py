"""Predefined queries over a data folder. Each is a function that takes `(spark, data_dir)`.

Queries that write output use a new folder under `spark.checkpoint.dir`. To set the output path,
call the job in `plans` or `streaming` directly. Queries that can be expressed in SQL have an
independently written DuckDB reference query, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farebox.queries import (
    history,
    live,
    model_table,
    models,
    places,
    publishing,
    quality,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (publishing, quality, summaries, places, model_table, models, history, live)


def catalogue() -> dict[str, Query]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
