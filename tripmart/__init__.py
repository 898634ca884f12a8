"""tripmart: a Spark-native medallion pipeline and report suite for taxi trip records.

Raw monthly trip files and a zone lookup are loaded into a bronze layer, validated and
enriched into a silver layer with a record of data-quality issues, and published as gold
relations and reports. Every transform is a function from DataFrames to a DataFrame built
from Spark's built-in operators, so the same code runs on one month locally or on years of
trips on a cluster.
"""

__version__ = "0.1.0"
