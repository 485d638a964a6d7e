"""End-to-end jobs over a folder of tables: each takes ``(spark, root)``.

``root`` holds one dataset per table name (``<root>/<name>.parquet``). These are
the entry points a scheduler calls; the operators they compose live in
:mod:`stridelake.operators`.
"""
