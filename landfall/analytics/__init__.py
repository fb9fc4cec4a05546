"""Reports on travellers, ports, states and news.

Each report consists of a DataFrame transformation and an entry point that takes a SparkSession
and a root directory and loads the input DataFrames.
"""
