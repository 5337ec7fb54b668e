"""Folders of CSV job-board exports.

An export folder holds ``.csv`` files. Line 0 of each file is a header whose
column names vary between files; some files carry a ninth column. Fields are
bound by position, never by header name.

The pipeline is split into table steps so each can be checked and reused:

``read_export_folder``  folder -> lines ``(file_name, line_no, line)``
``parse_records``       lines -> records ``(file_name, line_no, fields, line)``
``header_widths``       lines -> ``(file_name, expected)``
``bind_fields``         lines -> the eight posting fields by position
``number_records``      records -> ``posting_id``: 0-based position in
                        (file_name, line_no) order over all files
``load_exports``        folder -> prepared postings table

Parsing rule: fields split at commas outside quotes; a field that starts with
a double quote runs to its closing quote, commas inside it are text and a
doubled quote is one quote; an empty field and a quoted empty field are null;
every other text is kept exactly. Blank lines are not records. Spark's CSV
functions bind the posting fields; a native regular expression splits lines where
all fields are wanted, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.text import min_year
from hirelens.operators.ordering import number_rows
from hirelens.schema import FIELDS, ROW_KEY

# One field per match, each introduced by a comma (one is prepended to the
# line): a quoted field with doubled quotes inside, or a run of non-commas.
# Possessive quantifiers keep the match linear on very long fields.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'

# Lines of at most ASCII whitespace are blank: they hold no record.
_BLANK = r"\A[\x00-\x20]*\z"


def _qualified(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/") + "/"


def _reject_hidden(spark: SparkSession, folder: str, glob: str) -> None:
    """Fail on export files that Spark's readers pass over in silence."""
    jvm = spark.sparkContext._jvm
    hidden = jvm.org.apache.hadoop.fs.Path(folder, "{_,.}" + glob)
    found = hidden.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hidden)
    if found:
        raise ValueError(f"rename {found[0].getPath()}: files whose names begin with _ or . are hidden and can't be read")


def read_export_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Every line of every CSV file under ``folder``: ``(file_name, line_no, line)``.

    ``file_name`` is the path relative to ``folder``. Line numbers are found
    without reading a file in one task: each input split is numbered by the
    scan's row ids, and a table with one row per split gives the number of
    lines in the earlier splits of the same file. A file scan assigns the same
    splits and ids on every evaluation, so both branches agree. A file whose
    name begins with ``_`` or ``.`` is an error.
    """
    _reject_hidden(spark, folder, glob)
    prefix = _qualified(spark, folder)
    scan = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(folder)
        .select(
            F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
            F.col("value").alias("line"),
        )
    )
    splits = scan.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_block")
    splits = splits.withColumn("_before", F.sum("_lines").over(earlier) - F.col("_lines"))
    numbered = scan.join(splits, ["_path", "_block"])
    name = F.when(F.col("_path").startswith(prefix), F.expr(f"substring(_path, {len(prefix) + 1})")).otherwise(
        F.col("_path")
    )
    return numbered.select(
        name.alias("file_name"),
        (F.col("_before") + F.col("_mid") - F.col("_first")).cast("int").alias("line_no"),
        "line",
    )


def split_fields(line: str | Column = "line") -> Column:
    """The fields of one CSV line as an array of strings (null for empty fields)."""
    text = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    return F.transform(raw, _unquote)


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substr(f, F.lit(2), F.length(f) - 2)
    inner = F.regexp_replace(inner, '""', '"')
    text = F.when(quoted, inner).otherwise(f)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def parse_records(lines: DataFrame) -> DataFrame:
    """Data records of export lines: ``(file_name, line_no, fields, line)``.

    Line 0 of each file is its header and blank lines are skipped; every
    other line is one record, with all its fields, extras included.
    """
    data = lines.where((F.col("line_no") > 0) & ~F.col("line").rlike(_BLANK))
    return data.select("file_name", "line_no", split_fields("line").alias("fields"), "line")


def header_widths(lines: DataFrame) -> DataFrame:
    """``(file_name, expected)``: the number of fields of each file's header."""
    return lines.where(F.col("line_no") == 0).select(
        "file_name", F.size(split_fields("line")).cast("int").alias("expected")
    )


def malformed_records(lines: DataFrame) -> DataFrame:
    """Records whose field count differs from their file's header, with the raw line.

    ``(file_name, line_no, expected, found, line)``. Such records are still
    loaded; this is a validation side output.
    """
    records = parse_records(lines).withColumn("found", F.size("fields").cast("int"))
    return (
        records.join(header_widths(lines), "file_name")
        .where(F.col("found") != F.col("expected"))
        .select("file_name", "line_no", "expected", "found", "line")
    )


def bind_fields(lines: DataFrame, width: int = len(FIELDS)) -> DataFrame:
    """Name the first eight fields of each record by position; drop the rest.

    Missing fields are null. A file whose header has fewer than ``width``
    fields fails the job when it runs: the filter that drops header lines
    checks them.
    """
    failure = F.raise_error(F.concat(F.lit(f"export header with fewer than {width} fields in "), "file_name"))
    header = F.when(F.size(split_fields("line")) < width, failure.cast("boolean")).otherwise(False)
    record = F.when(F.col("line_no") == 0, header).otherwise(~F.col("line").rlike(_BLANK))
    schema = ", ".join(f"`{field}` string" for field in FIELDS)
    fields = F.from_csv("line", schema, {"quote": '"', "escape": '"'})
    parsed = lines.where(record).select("file_name", "line_no", fields.alias("fields"))
    return parsed.select("file_name", "line_no", *(F.nullif(F.col("fields")[field], F.lit("")).alias(field) for field in FIELDS))


def number_records(records: DataFrame) -> DataFrame:
    """Add ``posting_id``: 0-based position in (file_name, line_no) order, no gaps.

    The result does not depend on how files were split for reading, and is kept
    in the checkpoint folder, so that later uses don't read the files again.
    """
    return number_rows(records, [F.col("file_name"), F.col("line_no")], out=ROW_KEY, start=0)


def load_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared postings table of an export folder.

    posting_id (file position), the eight fields bound by position, and
    min_year; repeated and incomplete rows are kept.
    """
    return prepare_lines(read_export_folder(spark, folder))


def prepare_lines(lines: DataFrame) -> DataFrame:
    """The prepared postings table from export lines (see ``load_exports``)."""
    bound = bind_fields(lines).withColumn("min_year", min_year("years_exp"))
    return number_records(bound).select(ROW_KEY, *FIELDS, "min_year")


def record_positions(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, posting_id)`` of every record."""
    return number_records(parse_records(lines).select("file_name", "line_no")).select(
        "file_name", "line_no", ROW_KEY
    )
