"""Composed jobs, and the named queries that run them over a folder of input tables.

Every named query takes `(spark, tables_dir)`, reads the tables it needs from
`tables_dir` and returns a DataFrame; nothing is collected.
"""
