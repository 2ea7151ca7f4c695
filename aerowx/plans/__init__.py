"""The flight and weather domain: both loads, both stars, reports, profiles and quality checks.

``*_jobs`` modules hold the runnable jobs; each takes ``(spark, folder)``
and returns a DataFrame.  ``sql/`` holds DuckDB SQL stating what many of
those jobs return, used by the tests.
"""
