"""Spark-native analytics for public-transport data.

Layers:

* ``functions`` - Column expressions: label canonicalisation, exact rounding,
  threshold bands, date parsing and row checks.
* ``sources``   - readers that type the raw feeds, and table sinks.
* ``operators`` - reusable DataFrame operators (shares, period comparisons,
  seasonal profiles, pivots, fare arithmetic, quality splits, sketches).
* ``plans``     - the reports, built from the operators.
* ``streaming`` - Structured Streaming versions of ingestion and reports.
* ``jobs``      - one callable per report taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
