"""Operators for preparing language-model training data as Spark jobs.

Every operator takes DataFrames and returns a DataFrame. Intermediate results that must outlive an
executor go to the shared folder named by `spark.checkpoint.dir`. `jobs` holds the ready-made runs
over a folder of tables.
"""
