"""End-to-end pages over a folder of CSV job-board exports.

``startup_load`` reads a folder of ``.csv`` files into the prepared table and
keeps it: every raw row counts, repeated and incomplete ones too. Each page then
takes that table: the skills, locations and titles bar charts, the company pie,
the numbered table page, the summary and the cluster page. ``publish_site``
produces them all at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.text import skill_tokens
from hirelens.operators import clustering, preview, profile, ranking
from hirelens.schema import FIELDS, PREPARED_COLUMNS, ROW_KEY
from hirelens.session import cut_lineage
from hirelens.sources import csv_exports

PAGE_FIELDS = {"locations": "location", "titles": "title", "companies": "company"}


def export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every data record of the folder: file_name, line_no, fields (all of them)."""
    lines = csv_exports.read_export_folder(spark, folder)
    return csv_exports.parse_records(lines).select("file_name", "line_no", "fields")


def bound_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records with their first eight fields named as the posting fields."""
    lines = csv_exports.read_export_folder(spark, folder)
    return csv_exports.bind_fields(lines)


def record_positions(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no and the posting_id (file position) of every record."""
    return csv_exports.record_positions(csv_exports.read_export_folder(spark, folder))


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose field count differs from their file's header."""
    return csv_exports.malformed_records(csv_exports.read_export_folder(spark, folder))


def startup_load(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared table of the folder, kept for all pages: posting_id, eight fields, min_year."""
    return csv_exports.load_exports(spark, folder)


def skills_page(prepared: DataFrame) -> DataFrame:
    """The ten most required skill tokens over all raw rows."""
    return ranking.top_skills(prepared)


def locations_page(prepared: DataFrame) -> DataFrame:
    """The ten locations with the most postings."""
    return ranking.top_values(prepared, "location")


def titles_page(prepared: DataFrame) -> DataFrame:
    """The ten most common job titles."""
    return ranking.top_values(prepared, "title")


def companies_pie_page(prepared: DataFrame) -> DataFrame:
    """Top ten companies, one 'other' slice (remaining companies), and shares."""
    counts = ranking.value_counts(prepared, "company")
    return ranking.with_share(ranking.with_other(counts, "company"))


def table_page(prepared: DataFrame) -> DataFrame:
    """The first 100 raw postings, numbered from 1."""
    return preview.numbered_preview(prepared)


def summary_page(prepared: DataFrame) -> DataFrame:
    """The six summary counts of the raw rows."""
    return profile.dataset_summary(prepared)


def clusters_page(prepared: DataFrame, k: int = 10) -> DataFrame:
    """k-means fitted on all rows; the first 100 postings with their labels."""
    model = clustering.fit_clusters(prepared, k=k)
    head = preview.head_postings(prepared)
    labelled = model.assign(head, keep=[ROW_KEY, *FIELDS, "min_year"])
    position = F.row_number().over(Window.orderBy(ROW_KEY)).cast("int")
    return labelled.select(position.alias("position"), "*")


def label_counts(prepared: DataFrame) -> DataFrame:
    """``(page, label, n)``: how often every skill, location, title and company occurs, in one pass over the postings."""
    fields = [F.struct(F.lit(page).alias("page"), F.col(field).alias("label")) for page, field in PAGE_FIELDS.items()]
    skills = F.transform(skill_tokens("skills"), lambda t: F.struct(F.lit("skills").alias("page"), t.alias("label")))
    labels = prepared.select(F.inline(F.concat(F.array(*fields), skills)))
    return labels.groupBy("page", "label").agg(F.count(F.lit(1)).alias("n"))


def site_pages(counts: DataFrame) -> DataFrame:
    """``(page, position, label, n)`` of the pages that ``label_counts`` serves: three rankings, the company pie and the summary."""
    pages = {page: counts.where(F.col("page") == page).select("label", "n") for page in ("skills", *PAGE_FIELDS)}
    ready = {page: ranking.top_n(found, "label") for page, found in pages.items() if page != "companies"}
    ready["companies"] = ranking.with_other(pages["companies"], "label")
    of = lambda page: F.count_if(F.col("page") == page).alias(page)
    # Every posting has one title, null included, so their counts add up to the number of postings.
    rows = F.coalesce(F.sum(F.when(F.col("page") == "titles", F.col("n"))), F.lit(0)).alias("rows")
    totals = counts.agg(rows, F.lit(len(PREPARED_COLUMNS)).alias("columns"), of("companies"), of("titles"), of("locations"), of("skills"))
    ready["summary"] = profile.stack_metrics(totals, profile.SUMMARY_METRICS).toDF("position", "label", "n")
    return reduce(DataFrame.unionByName, (rows.select(F.lit(page).alias("page"), "position", "label", "n") for page, rows in ready.items()))


def publish_site(prepared: DataFrame, output: str) -> DataFrame:
    """Write the data of all pages below ``output``, a new folder for each publication, and return the table ``pages``.

    ``pages`` holds the rankings, the pie and the summary, ``postings`` the table
    page and ``clusters`` the cluster page. ``prepared`` is the table kept by
    ``startup_load``; labels are counted once for all pages.
    """
    spark = prepared.sparkSession
    site_pages(cut_lineage(label_counts(prepared))).coalesce(1).write.parquet(f"{output}/pages")
    table_page(prepared).write.parquet(f"{output}/postings")
    clusters_page(prepared).write.parquet(f"{output}/clusters")
    return spark.read.parquet(f"{output}/pages")
