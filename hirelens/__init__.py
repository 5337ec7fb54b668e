"""hirelens: job-posting analytics on Spark DataFrames.

The library loads job postings (from Parquet tables or folders of CSV
exports), derives minimum experience and skill tokens from free text, ranks
companies, titles, locations and skills, profiles and cleans the data,
groups postings with k-means on frequency ranks, and keeps running
statistics over a stream of newly arrived postings.

Every operator is a function from DataFrame(s) to DataFrame that composes
with ``DataFrame.transform``; nothing collects data rows to the driver.
"""

from hirelens.schema import FIELDS, PREPARED_COLUMNS

__all__ = ["FIELDS", "PREPARED_COLUMNS"]
