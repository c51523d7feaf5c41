"""End-to-end jobs: extract a period, train a model version, score a month, backfill."""
