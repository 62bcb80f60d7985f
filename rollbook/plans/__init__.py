"""Spark jobs, grouped by domain.

Each job takes ``(spark, source)`` and returns a DataFrame. ``source`` is a directory of raw
extracts, a store directory, or a dict of DataFrames keyed by table name. Unless documented
otherwise, jobs use the tables as is: null ids never match, and an id is "known" if it exists in
the table it references.
"""
