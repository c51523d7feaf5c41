"""Scoring and prioritising inactive members from monthly snapshot tables, on Spark.

The package turns raw monthly loads (membership, holdings, profiles, billing,
plans, tickets, ...) into one feature row per inactive member, fits
outlier-resistant scalers into a frozen model version, scores members 0-100,
segments them Low/Medium/High, ranks the High segment for outreach, keeps a
ledger of first scores and profiles each segment.

Sub-packages:

- ``functions``: column expressions (id normalisation, text flags, month
  arithmetic, guarded maths).
- ``sources``: declared schemas, file and JDBC readers, month snapshots,
  stage and model storage.
- ``operators``: the table-level building blocks (extracts, features,
  scaling, scoring, ledger, profiling).
- ``plans``: the end-to-end jobs (extract, train, score a month, backfill).
- ``streaming``: continuously maintained load counts.
- ``jobs``: every job as a function of ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
