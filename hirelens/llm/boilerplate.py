"""Remove lines that many sites share, such as licence notes, menus and notices.

What makes a line boilerplate is the number of distinct sites it stands on, not
how often it occurs: a refrain on one site stays. Each line gets a HyperLogLog
sketch of its sites; partial sketches merge while rows are aggregated, so a very
common line costs no task more than others do. A sketch settles all lines that
are clearly above or below the limit, and lines near it are counted exactly.

Short lines such as "The end." recur by chance on any number of sites, so alone
they tell nothing. They are counted together with their neighbours, as the
shortest runs of lines that are long enough: a menu repeats its entries in order.

Everything is a column expression or a join; no text leaves the executors' JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.storage import materialise, read_table

SITES = 10  # a line on this many sites is boilerplate
SHORTEST = 20  # characters of a run of lines; shorter ones recur by chance
PRECISION = 12  # base-two logarithm of a sketch's registers: a standard error of 1.6 %
MARGIN = 0.1  # six standard errors and more
KEY = ["key", "check"]


def _line(line: Column) -> Column:
    """What is compared of a line: its characters without white space at the ends."""
    return F.btrim(line, F.lit(" \t\n\x0b\f\r"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _run(line: Column, others: Column) -> Column:
    """The shortest run of ``line`` and the ``others`` next to it that has SHORTEST characters, and where it ends."""
    longer = lambda run, other: F.when(F.length(run["line"]) >= SHORTEST, run).otherwise(F.struct(F.concat(run["line"], F.lit("\n"), other["line"]).alias("line"), other["at"].alias("at")))
    return F.aggregate(others, line, longer)


def _keyed(run: Column, start: Column, way: str) -> Column:
    """96 bits of hashes for a run that can be boilerplate, and its first and last line; null for a short run."""
    text = F.concat(F.lit(way), run["line"])
    key = F.struct(F.xxhash64(text).alias("key"), F.hash(text).alias("check"), F.least(start, run["at"]).alias("first"), F.greatest(start, run["at"]).alias("last"))
    return F.when(F.length(run["line"]) >= SHORTEST, key)


def _runs(text: Column) -> Column:
    """For each line that isn't empty, the runs that begin and end with it; a long line is a run of its own."""
    reach = SHORTEST // 2  # each further line adds a line feed and a character at least

    def around(filled: Column) -> Column:
        def both(line: Column, i: Column) -> Column:
            before = F.least(i, F.lit(reach))
            down = _run(line, F.slice(filled, i + 2, F.lit(reach)))
            up = _run(line, F.reverse(F.slice(filled, i + 1 - before, before)))
            alone = F.array(_keyed(line, line["at"], ""))
            return F.when(F.length(line["line"]) >= SHORTEST, alone).otherwise(F.array(_with(down, lambda run: _keyed(run, line["at"], "")), _with(up, lambda run: _keyed(run, line["at"], "\n"))))

        return F.filter(F.flatten(F.transform(filled, both)), lambda run: run.isNotNull())

    placed = F.transform(_lines(text), lambda line, i: F.struct(_line(line).alias("line"), i.alias("at")))
    return _with(F.filter(placed, lambda line: line["line"] != ""), around)


def shared_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """Keys of the lines in ``lines`` (key, check, site) that stand on at least ``sites`` distinct sites."""
    sketched = lines.groupBy(*KEY).agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", PRECISION)).alias("sites"))
    estimated = materialise(sketched.where(F.col("sites") >= sites * (1 - MARGIN)), "line-spread")
    sure = F.col("sites") > sites * (1 + MARGIN)
    near = lines.join(estimated.where(~sure).select(*KEY), KEY, "left_semi").distinct()
    exact = near.groupBy(*KEY).agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= sites)
    return estimated.where(sure).select(*KEY).unionByName(exact.select(*KEY))


def remove_boilerplate(docs: DataFrame, sites: int = SITES) -> DataFrame:
    """``docs`` without boilerplate lines, and two more columns: n_lines before, and n_removed.

    ``docs`` has doc_id, text and source, which is the site; a null source is a
    site of its own, and other columns stay. Lines end at line feeds and are
    compared without white space at their ends. Those shorter than SHORTEST go only
    if ``sites`` sites have them in one run with the same neighbours; empty lines
    between don't count, and always stay. A null text stays null and counts as one empty line. Every
    occurrence of a boilerplate line goes, on repeated rows too.
    """
    site = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-")).alias("site")
    each = docs.select("doc_id", site, F.explode(_runs(F.col("text"))).alias("line"))
    lines = materialise(each.select("doc_id", "site", "line.key", "line.check"), "lines")
    shared = materialise(shared_lines(lines.select(*KEY, "site"), sites), "shared-lines")
    found = lines.join(shared, KEY).groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set(F.struct(*KEY)).alias("_shared"))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
    split = _lines(docs["text"])
    gone = F.filter(_runs(docs["text"]), lambda run: F.array_contains("_shared", F.struct(run["key"].alias("key"), run["check"].alias("check"))))
    inside = lambda runs, i: F.exists(runs, lambda run: i.between(run["first"], run["last"]))
    kept = _with(gone, lambda runs: F.filter(split, lambda line, i: ~inside(runs, i) | (_line(line) == "")))
    text = F.when(F.col("_shared").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    rest = [docs[c] if c != "text" else text.alias("text") for c in docs.columns if c not in ("n_lines", "n_removed")]
    removed = F.when(F.col("_shared").isNull(), 0).otherwise(F.size(split) - F.size(kept))
    return joined.select(*rest, F.size(split).alias("n_lines"), removed.alias("n_removed"))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return remove_boilerplate(read_table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")
