"""platewise: restaurant-listing analytics on Spark.

Cleans raw listings, ranks cities and cuisines, recommends restaurants under
budget and rating limits, answers keyword questions, summarises the
city-to-cuisine graph, trains rating models, and decodes, routes and
aggregates the app's JSON event stream.  Every operator is a function from
DataFrames to DataFrames built on Spark's own expressions, so Catalyst can
prune, push down and plan it for any data size.
"""

__version__ = "0.1.0"
