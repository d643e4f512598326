"""Named queries, each composing sources, staging and a report for an input folder.

A query takes a session and a folder and returns a DataFrame. Queries that can be expressed in SQL
have an independent reference implementation in ``sql/<name>.sql``, and the tests compare the two.
"""
