"""Predefined queries that run each job and report on a directory of input tables.

Each public function takes `(spark, data_dir)` and returns a DataFrame. Any output it writes goes to a
new workspace in the session's shared checkpoint directory, so runs are isolated from each other.

Where a result can be expressed in plain SQL, a `..._SQL` constant next to the function holds the
reference query in DuckDB's dialect. For an approximation or a model, the query computes the exact
values to evaluate it against. The tests validate each function against its reference query.
"""
