"""Job entry points: functions of ``(spark, data_dir)`` that read a directory of input tables.

"Today" is the latest day in the data. Queries that write data use their own scratch warehouse in
the cluster's shared directory and read their results back from it. The ``sql`` directory defines
each query's expected output in DuckDB SQL.
"""
