"""Runnable jobs: each takes a SparkSession and a folder of input tables.

The functions here bind the operators to the tables of one data folder and
return a DataFrame; jobs that write take their target folders as arguments
or create a fresh one under the shared work folder.
"""
