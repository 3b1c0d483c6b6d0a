"""reactorlens: Spark-native analytics for labelled reactor sensor readings.

The package profiles the readings per class, checks data quality, correlates the
measurements, parses raw CSV deliveries, maintains a current-readings table, trains
and compares classifiers, and runs the same jobs continuously with Structured
Streaming. Every job is a DataFrame plan, so Spark partitions, shuffles and
optimises the work.
"""

__version__ = "0.1.0"
