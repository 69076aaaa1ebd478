"""shoplake: load an online shop's raw exports into typed tables and answer its
business questions with Spark DataFrames."""

__version__ = "0.1.0"
