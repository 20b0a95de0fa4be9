"""Named queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

Queries that can be expressed in plain SQL have a ``.sql`` file of the same name in the same directory; see
``skytally.plain_sql``.
"""
