"""cartwheel: a Spark-native customer-analytics warehouse for retail order data.

The library profiles raw order-system extracts, cleanses them into a silver
layer under declared quality rules, builds a gold star schema with stable
surrogate keys and a fiscal calendar, and computes sales, customer-value,
RFM, cohort and buy-till-you-die measures on top of it.

Every operator is a function over Spark DataFrames; work is expressed with
the DataFrame API so that Catalyst and adaptive execution plan it.
"""

__version__ = "0.1.0"
