"""Column expressions shared by all jobs, using only built-in Spark functions.

Each cleaning rule takes column names and builds a single SQL expression. Every Column API call makes
several JVM round trips, which would add a second to each job given the dozens of rules per table.
"""
