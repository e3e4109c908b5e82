"""cadence: incident-report and trading-sequence analytics as Spark jobs.

Subpackages:

- ``functions``: column expressions for parsing raw report text and calendar keys.
- ``sources``: declared raw schemas, current-incident selection, typed bars,
  adjacency normalization, CSV and text sinks.
- ``operators``: reusable DataFrame operators (counts, top-k, series and
  correlation, lags, decayed history features, folds, models, sketches).
- ``plans``: the queries, each a function of ``(spark, folder)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
