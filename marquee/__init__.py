"""marquee: Spark-native ingestion and analytics for performing-arts feeds.

The library turns landed feed data (XML listing and detail documents from a
performance database API, monthly booking-ranking CSV files and daily
search-trend CSV files) into typed, checked analytics tables, and answers the
questions a data team asks of them.  Every operator is a DataFrame
transformation, source or sink; Spark plans and distributes all work.

Sub-packages:

* ``functions``  -- Column expressions (cast splitting, CSV fields, dates, text parsing).
* ``sources``    -- readers: landed tables, XML documents, CSV files, JDBC, catalog, HTTP.
* ``operators``  -- table-level operators: projection/conform, latest-by-key, upsert,
  contracts, pairs, sequences, graph algorithms and sketches.
* ``sinks``      -- writers: JDBC append/overwrite, Parquet, catalog partitions.
* ``plans``      -- the jobs and reports built from the above.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
