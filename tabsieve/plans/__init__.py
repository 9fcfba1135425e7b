"""Predefined jobs and reports over a data directory containing the six input tables.

Every public function in this package takes ``(spark, data_dir)`` and returns a DataFrame. Functions that run
a full job write to a new output directory under the shared checkpoint directory.

Where a result can be expressed in SQL, a constant next to the function holds an equivalent DuckDB query. These
are independent, deliberately naive reference implementations that the tests compare the Spark results against.
"""
