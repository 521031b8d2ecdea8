"""Predefined queries: functions that take a session and a source table directory and return one DataFrame.

Queries that write data use a new mart in the session's shared directory, so they never modify
production tables; the jobs in :mod:`riskmart.plans` do. Each ``*_sql`` module holds the reference
SQL for the corresponding query module, which the tests run on DuckDB.
"""
