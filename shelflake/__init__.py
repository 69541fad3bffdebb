"""shelflake: a Spark-native lakehouse for a three-store book retailer.

Raw store events stream into a date-partitioned Bronze table and are refined
into Silver sales and returns lines; bestseller lists are normalised and
upserted into a book catalog whose popularity scores are updated every day;
Gold reports summarise revenue, store trends, best sellers and popularity moves.

Layout:
  functions/  column expressions (text cleaning, pricing, basket maths, time parsing)
  sources/    table, stream, CSV, JDBC and bestseller-document readers and writers
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs that read tables from a folder and run end to end
  streaming/  the Structured Streaming jobs for Bronze and Silver
"""

__version__ = "0.1.0"
