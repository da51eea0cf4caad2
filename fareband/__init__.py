"""fareband: competitive price analysis of travel listings on Apache Spark.

It cleans raw listing snapshots, matches the focal operator's listings to comparable competitor
listings, measures each price against its peer median, flags prices outside a load- and
rank-adjusted band and reports the result. Every step is a DataFrame transformation.
"""

__version__ = "0.1.0"
