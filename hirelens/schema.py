"""Column names and schemas shared by every module."""

from pyspark.sql import types as T

# The eight free-text fields of a posting, in export order.
FIELDS = ["title", "company", "location", "type", "level", "years_exp", "country", "skills"]

# Columns of the prepared table, in display order (the row key is not listed).
PREPARED_COLUMNS = FIELDS + ["min_year"]

ROW_KEY = "posting_id"

POSTINGS_SCHEMA = T.StructType(
    [T.StructField(ROW_KEY, T.LongType(), False)]
    + [T.StructField(f, T.StringType(), True) for f in FIELDS]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField(ROW_KEY, T.LongType(), True),
        T.StructField("posted_at", T.TimestampType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
    + [T.StructField(f, T.StringType(), True) for f in FIELDS]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
