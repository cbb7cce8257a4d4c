"""Spark-native analytics for loan portfolios and taxi trips.

Sub-packages:

* ``functions`` - column expressions (decimal parsing, missing-value tokens,
  calendar fields) used by every job.
* ``sources`` - readers with declared schemas for the raw inputs.
* ``operators`` - lazy ``DataFrame -> DataFrame`` transformations.
* ``plans`` - whole jobs: read the tables of a data folder, run the
  operators, and (where the job calls for it) write result tables.
* ``streaming`` - Structured Streaming jobs over the raw trip feed.
"""

__version__ = "0.2.0"

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
