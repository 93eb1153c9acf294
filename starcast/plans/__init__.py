"""Named queries: functions of ``(spark, data_dir)`` that return one DataFrame.

If a query's job writes tables or files, the query runs it in a new scratch directory and returns
the stored output. Queries expressible in SQL have a ``.sql`` file of the same name in their package.
"""
