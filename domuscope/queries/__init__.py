"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries write intermediate outputs to the session's scratch directory; call the jobs in
:mod:`domuscope.plans` to choose the output location. Each ``*_sql`` module reimplements the
corresponding module's queries in DuckDB SQL, as an independent check.
"""
