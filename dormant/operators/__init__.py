"""Table-level building blocks: extracts, features, scaling, scoring, ledger, profiling."""
