"""cairn: Spark-native jobs over activity logs, shop tables, matrices and event streams.

Every job is a function from DataFrames to DataFrames, built only from Spark's
DataFrame API so that Catalyst plans it and Tungsten runs it. The caller owns
the SparkSession. ``cairn.plans`` binds the jobs to stored tables; ``cairn.cli``
runs them from the command line.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
