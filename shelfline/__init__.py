"""shelfline: a Spark-native daily load for a retail chain's operational data.

Raw database snapshots and out-of-stock feed replies land in a dated bronze
layer, are cleaned into a columnar silver layer and published to a
warehouse.  Reports, sketches and models over the cleaned order lines run on
the same DataFrames.  Every step is a plain function over DataFrames, so the
physical plan is left to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
