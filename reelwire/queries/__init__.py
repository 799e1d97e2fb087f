"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

A query that writes tables takes an ``output`` folder. By default it writes to the application's
scratch space, which is deleted when the application ends.

A ``*_SQL`` constant next to a query is its DuckDB SQL equivalent. The tests compare their results.
"""
