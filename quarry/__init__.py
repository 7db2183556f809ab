"""quarry: Spark-native analytics for catalogues, price lists, reviews, regression and vectors.

Every job is a function from DataFrames to DataFrames. The heavy work runs as Spark
joins, aggregations, windows and streaming state; only model-sized values (a
vocabulary, regression statistics, hyperplanes) ever reach the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
