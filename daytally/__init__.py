"""Daily subscription reporting and table upkeep on Spark.

The package turns the daily fact tables and the raw event log of a value-added
services business into gap-free report tables (revenue calendars, ARPU,
subscriber grids, sales-channel comparisons), and keeps the tables around them
current (CSV upserts, customer activation, event rollups, streams).

Layout:

- ``functions``: column expressions shared by every report.
- ``operators``: reusable DataFrame transforms (spines, grids, dedupe, upsert).
- ``sources``: typed reads of the input tables and the report / export sinks.
- ``plans``: the reports and jobs themselves, one function per output table.
- ``streaming``: incremental versions of the rollups and of activation.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
