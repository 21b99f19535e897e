"""The analyses: each takes a SparkSession and a data folder and returns a
lazy DataFrame; the ``*_frame`` functions take DataFrames instead."""
