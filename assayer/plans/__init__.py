"""Ready-made analyses. Each takes a session and the folder that holds the tables.

A module ``*_sql`` states the results of its neighbour in DuckDB's SQL, as plainly as possible
and with no regard for scale. The tests hold the two against each other.
"""
