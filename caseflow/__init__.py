"""caseflow: record integration, data-quality quarantine and dimensional loading on Spark.

The library merges the records of a regional police source system into a master
system insert-only, splits valid rows from rows that need review, assigns gap-free
surrogate keys and loads and audits a crime data mart and a star schema.  Every job
is a function from DataFrames to DataFrames built from Spark's own operators.
"""

__version__ = "0.1.0"
