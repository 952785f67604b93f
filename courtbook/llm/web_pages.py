"""Column expressions that extract the host from a URL and the visible text from HTML."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
# Unclosed elements extend to the end of the input, as in a browser. This also keeps matching linear.
_INVISIBLE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|template)\b.*?(?:</\1\s*>|\z))"
)
# HTML elements that start a new line.
_BLOCK_TAGS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h[1-6] "
    "header hr li main nav ol p pre section table td th title tr ul"
)
_LINE_BREAK_PATTERN = rf"(?i)</?(?:{'|'.join(_BLOCK_TAGS.split())})(?=[\s/>])[^<>]*>"
_TAG_PATTERN = r"</?[A-Za-z!?][^<>]*>"
# The most common HTML entities. The ampersand must come last to avoid double decoding.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def host_of(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def visible_text(html: Column | str) -> Column:
    """Extract the visible text with one trimmed line per block element, dropping blank lines."""
    visible_html = F.regexp_replace(html, _INVISIBLE_PATTERN, "")
    plain_text = F.regexp_replace(
        F.regexp_replace(visible_html, _LINE_BREAK_PATTERN, "\n"), _TAG_PATTERN, ""
    )
    decoded = reduce(
        lambda text, entity: F.replace(text, *map(F.lit, entity)),
        _HTML_ENTITIES.items(),
        plain_text,
    )
    lines = F.transform(
        F.split(decoded, "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return F.array_join(F.array_remove(lines, ""), "\n")
