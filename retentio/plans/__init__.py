"""Runnable jobs: each reads the raw tables of one folder and returns a result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters, builds its
plan from the operators, writes marts where the job stores them and returns
a lazy DataFrame. The SQL constants beside the jobs state the same results
in plain SQL over the raw tables; the tests compare the two.
"""
