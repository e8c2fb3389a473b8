"""Whole jobs and named queries over a folder of exported tables.

Each query function takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` folder per export, and returns a DataFrame.
"""
