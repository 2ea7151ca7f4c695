"""aerowx: flight punctuality under weather, as Spark DataFrame jobs.

The package turns raw scheduled-flight records and hourly weather observations
into a validated dimensional warehouse and a set of delay and cancellation
reports.  Every step is a lazy ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans the shuffles.

Layout
------
``sources``    readers for the Parquet tables, typed CSV loads, the semicolon
               weather export and per-source ingest statistics.
``functions``  column expressions: date keys, clock buckets, exact rounding,
               range labels, name normalisation.
``operators``  generic building blocks that know nothing about flights:
               top-k filters, cleaning, label encoding, size-checked joins,
               consecutive surrogate keys, profiling and quality checks.
``plans``      the flight and weather domain: the scripted (city star) load,
               the layered (airport star) load, validation and reports.
``streaming``  Structured Streaming jobs that keep tables current as rows
               arrive, late rows included.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
