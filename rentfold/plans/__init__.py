"""Batch jobs and queries.

Entry points have the signature `(spark, data_dir)` and run on the input tables in that directory. Where relevant, they
also accept a reporting `period` and an `out_dir` to write to instead of a new directory. The accompanying functions
implement the logic and take DataFrames and an output layout, so they can be reused with other inputs.
The `sql` directory next to each module holds equivalent DuckDB queries that the tests use for expected results.
"""
