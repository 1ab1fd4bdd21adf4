"""Hotel weather file stream: per-city daily statistics and a running top ten of cities."""

from __future__ import annotations

from pyspark.sql import SparkSession

from staylens.plans import weather as plan
from staylens.streaming.sinks import run_changelog_tables, run_to_tables
from staylens.streaming.sources import parquet_stream


def city_weather_stream(
    spark: SparkSession,
    hotel_weather_path: str,
    work_dir: str,
    k: int = 10,
    max_files_per_trigger: int | None = None,
    output_mode: str = "update",
    compact_every: int = 10,
    only: str | None = None,
) -> dict[str, str]:
    """Stream hotel weather files; keep ``city_daily_stats``, ``top_cities`` and ``top_city_series``.

    The stream's state is the (city, day, hotel name) partial aggregate,
    and the three tables are rolled up from it.  In ``update`` mode a
    micro-batch writes only the partials it changed; they are folded into a
    state table per key every ``compact_every`` batches and at the end of
    the run.  In ``complete`` mode every micro-batch rolls up the whole state.
    ``only`` names a single table to keep; the top cities alone need no more
    state than one row per city and hotel name.
    Returns the table paths.  Calling again with the same ``work_dir``
    (and mode) resumes from the checkpoint.
    """
    if only == "top_cities":
        keys, partials = ["city", "name"], plan.name_state
    else:
        keys, partials = ["city", "day", "name"], plan.name_day_state
    schema = spark.read.parquet(hotel_weather_path).schema
    events = parquet_stream(spark, hotel_weather_path, schema, max_files_per_trigger)
    state = partials(events)
    outputs = {
        "city_daily_stats": plan.daily_stats_from_state,
        "top_cities": lambda s: plan.top_cities_from_state(s, k),
        "top_city_series": lambda s: plan.top_city_series_from_state(s, k),
    }
    outputs = {name: roll_up for name, roll_up in outputs.items() if only in (None, name)}
    if output_mode == "complete":
        return run_to_tables(state, work_dir, outputs)
    return run_changelog_tables(state, work_dir, keys, outputs, compact_every)
