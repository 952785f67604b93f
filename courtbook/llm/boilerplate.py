"""Remove boilerplate lines, such as menus and footers, that repeat across a site's pages.

Only line hashes are shuffled for counting, after map-side aggregation. A host has fewer boilerplate
lines than its average lines per page divided by the ratio, regardless of page count. The hashes can
therefore be joined to its pages as a single array, with no need to explode and reassemble each
page. Only built-in DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.llm.expressions import bind, count_at_most
from courtbook.llm.rows import pack_columns, checkpoint_and_free_shuffle, unpack_columns
from courtbook.operators.joins import lookup


def drop_boilerplate_lines(
    pages: DataFrame, host: Column, max_ratio: float = 0.1, min_pages: int = 2
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so small sites do not lose all their
    content. Lines are split on line feeds and compared after trimming spaces. Each line counts once
    per page, and blank lines are always kept. Adds the columns ``n_lines`` and ``n_removed``.

    Every input row is returned once and counts as a page, including duplicates and rows with null
    text. Null text stays null and, like empty text, has zero lines. No lines are removed from pages
    with a null host.
    Empty input produces empty output, and added columns replace input columns of the same name.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("The boilerplate ratio must be above 0 and at most 1")
    packed = pack_columns(pages, host=host)
    text = F.col("row.text")
    lines = F.when(text == "", F.array()).otherwise(F.split(text, "\n"))
    pages_with_host = packed.filter(F.col("host").isNotNull()).select(
        "host", lines.alias("lines")
    )
    boilerplate = checkpoint_and_free_shuffle(
        _find_boilerplate_by_host(pages_with_host, max_ratio, min_pages)
    )

    def should_keep(fingerprint: Column) -> Column:
        boilerplate_hashes = F.col("boilerplate")
        floor_hash = F.get(
            boilerplate_hashes, count_at_most(boilerplate_hashes, fingerprint) - 1
        )
        return F.coalesce(floor_hash != fingerprint, F.lit(True))

    content_lines = F.filter(
        "lines", lambda line: bind(_fingerprint(line), should_keep)
    )
    cleaned = (
        lookup(packed, boilerplate, ["host"])
        .withColumn("lines", lines)
        .withColumn("kept", content_lines)
    )
    return unpack_columns(
        cleaned,
        text=F.array_join("kept", "\n"),
        n_lines=_line_count("lines"),
        n_removed=_line_count("lines") - _line_count("kept"),
    )


def _find_boilerplate_by_host(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return a sorted array of ``boilerplate`` line fingerprints for each host."""
    page_counts = pages.groupBy("host").agg(F.count("*").alias("total"))
    line_hash = F.explode(F.array_distinct(F.transform("lines", _fingerprint))).alias(
        "line"
    )
    line_counts = (
        pages.select("host", line_hash).dropna().groupBy("host", "line").count()
    )
    repeated_lines = lookup(
        line_counts.filter(F.col("count") >= min_pages), page_counts, ["host"], "inner"
    )
    frequent_lines = repeated_lines.filter(F.col("count") / F.col("total") > max_ratio)
    return frequent_lines.groupBy("host").agg(
        F.sort_array(F.collect_list("line")).alias("boilerplate")
    )


def _fingerprint(line: Column) -> Column:
    """Return a hash of the trimmed line, or null if the line is blank."""
    return F.when(line.rlike(r"\S"), F.xxhash64(F.trim(line)))


def _line_count(column_name: str) -> Column:
    return F.coalesce(F.array_size(column_name), F.lit(0)).cast("long")
