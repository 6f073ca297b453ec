"""Clickstream star-schema engine on Spark.

Reads JSON behaviour events from a topic (Kafka, or a folder of Parquet files
standing in for one), validates them, quarantines the bad ones, enriches the
rest with territory, browser, operating-system and calendar keys, and keeps an
hourly product-view fact table whose counts stay correct through late data,
replays and restarts.  Batch jobs and Structured Streaming share one set of
DataFrame operators.

Layout:

* ``functions``  -- Column -> Column helpers (keys, URLs, calendar, agent rules)
* ``sources``    -- readers for topics, the country file, the product map, documents
* ``operators``  -- DataFrame -> DataFrame steps (decode, validate, enrich, dimensions, facts)
* ``sinks``      -- the warehouse on Parquet, JDBC writes, topic publishing
* ``streaming``  -- micro-batch star load, relay, streaming aggregates
* ``plans``      -- whole jobs and reports, each a function of (spark, tables_dir)
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
