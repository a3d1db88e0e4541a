"""End-to-end jobs over a data folder and one function per named query.

Each query function takes ``(spark, data_dir)``, reads the forum tables in
``data_dir`` with their declared schemas and returns a DataFrame.
"""
