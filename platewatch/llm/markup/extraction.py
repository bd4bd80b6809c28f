"""Extracts text from a DataFrame of web pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platewatch.llm.markup.layout import render_text
from platewatch.llm.markup.tree import parse_html
from platewatch.llm.scanning import scan_texts


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` with the ``title`` and visible ``text`` extracted from each row's ``html``.

    Navigation and footers are visible, so they are included. A missing title is null, and a null or empty page yields
    empty text. Malformed and arbitrarily nested markup is supported, and duplicate rows are preserved. Each page is
    rendered by a single task, using memory proportional to its length.
    """
    sources = pages.select("page_id", col("html").alias("text"))
    return scan_texts(
        sources, "title string, text string", lambda: partial(map, title_and_text)
    )


def title_and_text(source: bytes) -> tuple[str | None, str]:
    """Return the title and visible text of a UTF-8 encoded page."""
    page = parse_html(
        source.decode("utf-8-sig", errors="replace")
        .replace("\r\n", "\n")
        .replace("\0", "")
    )
    return page.title, render_text(page)
