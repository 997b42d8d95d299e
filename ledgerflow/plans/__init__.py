"""Predefined reports and jobs that run on an input directory.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` is a directory
of input tables, a `TableStore`, or a list of these. Functions that also take ``out_dir`` publish
tables to a store at that path, or to a new temporary directory if it is omitted.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL for the tests.
"""
