"""Predefined queries on a data directory, each a function of ``(spark, data_dir)``.

`wedgework.sources.tables` lists the directory's tables. Queries that write files or tables use a scratch
directory that lasts for the lifetime of the application; call the underlying job to choose the output path.
Where a result can be expressed in SQL, a constant next to the query holds the equivalent DuckDB SQL, and the
tests compare the two.
"""
