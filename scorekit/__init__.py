"""scorekit: seller scorecards from raw marketplace drops, on Spark.

The library turns raw order, order-line, review and seller drops into a
monthly seller scorecard (bronze -> silver -> gold), checks each layer,
serves the scorecard through load-once files and keyed upserts, and answers
the reporting questions asked of it (top sellers, late-delivery shares,
reviews falling as lateness rises).

Layout:

* ``scorekit.functions`` - Column expressions: strict parsers, row hashes,
  UTC periods, key arithmetic and seeded draws.
* ``scorekit.operators`` - DataFrame -> DataFrame building blocks for each
  layer, report, check and serving step.
* ``scorekit.sources`` - reading and writing tables, CSV drops and versioned
  snapshots.
* ``scorekit.plans`` - runnable jobs: each takes a SparkSession and a folder
  of raw tables and returns a DataFrame (and writes its tables where the job
  is a writer).
* ``scorekit.streaming`` - Structured Streaming jobs: load-once landing,
  newest-version maintenance and running counts.
"""

from scorekit.session import build_session, workspace_dir

__all__ = ["build_session", "workspace_dir"]
