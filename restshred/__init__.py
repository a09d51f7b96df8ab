"""restshred: turn paged JSON API responses into keyed relational tables on Spark.

The package reads recorded HTTP pages (or fetches them), classifies and splits them
into records, walks arbitrarily nested JSON with Spark's VARIANT type, shreds the
records into a root table plus one child table per array path, types the columns
and loads the tables to files or warehouse tables with an audit trail.
"""

__all__ = ["session"]
