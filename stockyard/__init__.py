"""stockyard: warehouse and logistics analytics on Spark.

Every operator is a function from DataFrames to DataFrames.  Jobs in
``stockyard.plans`` read the warehouse tables from a folder of Parquet
files and return the result of one business question as a lazy DataFrame.
"""

__version__ = "0.1.0"
