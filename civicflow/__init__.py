"""civicflow: Spark jobs that turn messy civic open data into clean, publishable tables.

The package is organised by what each piece does:

* ``functions``  -- ``Column -> Column`` building blocks (normalisers, lenient casts,
  JSON extraction, array lookups, run stamps).
* ``operators``  -- ``DataFrame -> DataFrame`` steps (filters, joins, aggregations,
  data-quality checks).
* ``sources``    -- readers for landed files, versioned feeds and paginated services.
* ``sinks``      -- writers for tables, JSON feeds, CSV datasets and versioned publishes.
* ``plans``      -- the staging relations, the four published marts and the reports
  built on them, each a function of ``(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming variants of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
