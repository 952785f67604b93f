"""Tests for web page parsing and per-site boilerplate removal."""

import random
from collections import Counter

from pyspark.sql import functions as F

from courtbook.llm import jobs
from courtbook.llm.boilerplate import drop_boilerplate_lines
from courtbook.llm.web_pages import host_of, visible_text
from tests.llm.support import create_df, get_executed_plan
from tests.support.comparison import values

PAGE_SCHEMA = "page_id long, site string, text string"


def test_dropped_lines_match_brute_force(spark):
    rng = random.Random(0)
    line_pool = ["", " ", *[f"line {i}" for i in range(40)], " line 0 "]
    sites = (
        ["hot"] * 200 + [f"site {i % 12}" for i in range(100)] + ["alone", None, None]
    )
    pages = [
        (i, site, "\n".join(rng.choices(line_pool, k=12)))
        for i, site in enumerate(sites)
    ]
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    pages += [
        pages[0],
        (900, "hot", None),
        (901, "hot", ""),
        *[(902, "long", long_text)] * 2,
    ]
    pages_per_site = Counter(site for _, site, _ in pages)
    pages_per_line = Counter(
        (site, line)
        for _, site, text in pages
        for line in set(map(str.strip, (text or "").split("\n")))
    )

    def should_keep(site, line):
        count = pages_per_line[site, line.strip()]
        return (
            site is None
            or not line.strip()
            or count < 2
            or count / pages_per_site[site] <= 0.25
        )

    cleaned_df = drop_boilerplate_lines(
        create_df(spark, pages, PAGE_SCHEMA), F.col("site"), max_ratio=0.25
    )
    expected = []
    for page_id, site, text in pages:
        lines = text.split("\n") if text else []
        retained_lines = [line for line in lines if should_keep(site, line)]
        num_removed = len(lines) - len(retained_lines)
        expected.append(
            (page_id, site, text and "\n".join(retained_lines), len(lines), num_removed)
        )
    assert Counter(values(cleaned_df)) == Counter(expected)
    assert "Python" not in get_executed_plan(cleaned_df)


def test_keeps_lines_at_max_ratio_and_preserves_other_columns(spark):
    texts = ["menu\nhalf", "menu\nhalf", "menu\nown", None]
    pages = create_df(
        spark, [(i, "a", text) for i, text in enumerate(texts)], PAGE_SCHEMA
    )
    pages = pages.withColumns({"lines": F.lit(1), "host": F.lit("unrelated")})
    cleaned_df = drop_boilerplate_lines(pages, F.col("site"), max_ratio=0.5)
    assert values(cleaned_df, "text") == [None, "half", "half", "own"]
    assert set(values(cleaned_df, "lines host")) == {(1, "unrelated")}
    assert drop_boilerplate_lines(pages.limit(0), F.col("site")).isEmpty()


def test_extracts_host_and_visible_text(spark):
    # The username and password are dummy test values.
    host_cases = {
        "HTTP://user:word@Blog.Example.com:8080/a@b?c": "blog.example.com",
        "//example.org#top": "example.org",
        "https://[::1]/a b": "[::1]",
        "no url": None,
        None: None,
    }
    text_cases = {
        '<P>A <b>bold</b><br/> &amp;lt; 2 < 3 </p><script>a="</p>"</script>': "A bold\n&lt; 2 < 3",
        "<!-- <p>hidden</p> --><li>a</li>\r\n<li>b<style>never closed": "a\nb",
        "": "",
        None: None,
    }
    for extract, cases in ((host_of, host_cases), (visible_text, text_cases)):
        df = create_df(spark, [(case,) for case in cases], "given string")
        assert dict(values(df.withColumn("found", extract("given")))) == cases


def test_job_detects_boilerplate_per_site(spark, corpus):
    pages = [
        (i, f"http://a.example/{i}", f"<nav>Menu</nav><p>Story {i}") for i in (0, 1)
    ]
    pages.append((2, "http://b.example/", "<nav>Menu</nav>"))
    corpus_dir = corpus(
        pages=create_df(spark, pages, "page_id long, url string, html string")
    )
    assert values(jobs.boilerplate_lines(spark, corpus_dir), "text") == [
        "Menu",
        "Story 0",
        "Story 1",
    ]
