"""URL host and path parsing, and extraction of links between hosts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Captures the host from an anchor's `href` if the URL is absolute or protocol-relative.
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters.

    Returns an empty string if the URL has no `://`.
    """
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, up to `?` or `#`. Returns an empty string if the URL has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Build (source, target, weight) edges between distinct hosts from `pages` (url, html).

    The weight is the number of pages on the source host that link to the target host.
    """
    targets = F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1)
    links = pages.select(
        url_host("url").alias("source"),
        F.explode(F.array_distinct(F.transform(targets, _lower_ascii))).alias("target"),
    )
    external_links = links.filter(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    )
    return external_links.groupBy("source", "target").agg(F.count("*").alias("weight"))
