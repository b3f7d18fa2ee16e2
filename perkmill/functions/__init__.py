"""Column expressions shared by the jobs.

Arguments are column names or SQL expressions. Everything here compiles to Spark's built-in
functions, and no result depends on the session's time zone.
"""
