"""Extract the main text of web pages by removing boilerplate shared across a host's pages."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from postlens.llm.batches import map_slices, iter_slices
from postlens.llm.html_page import Page
from postlens.llm.rows import pack_rows, unpack_rows
from postlens.llm.urls import url_host
from postlens.operators.joins import lookup_join
from postlens.sources.workspace import materialize

# Sentinel subtree added to every page, so that the same aggregation also counts pages per host.
_ANY_PAGE = -1


@dataclass(frozen=True)
class TemplateThreshold:
    """The minimum count and fraction of a host's pages that must contain a template subtree."""

    min_pages: int
    min_share: float

    def holds(self, n_pages: Column, host_pages: Column) -> Column:
        """Check whether a subtree found on `n_pages` of `host_pages` meets both thresholds."""
        return (n_pages >= self.min_pages) & (n_pages >= self.min_share * host_pages)


def detect_site_templates(
    pages: DataFrame,
    outside_article: TemplateThreshold = TemplateThreshold(min_pages=3, min_share=0.4),
    within_article: TemplateThreshold = TemplateThreshold(min_pages=5, min_share=0.8),
) -> DataFrame:
    """Return (host, template) rows with the hashes of recurring subtrees in `pages` (url, html).

    Articles quote each other, so subtrees inside article markup have a higher threshold. Pages are
    deduplicated by article text so that copies are not mistaken for boilerplate. Pages without a
    host are ignored. Only hashes are shuffled, keyed by subtree to avoid skew from large hosts. A
    host's template size is bounded by its mean subtree count per page divided by `min_share`.
    """
    page_hashes = map_slices(
        _hash_subtrees, "html", "article bigint, subtrees array<bigint>"
    )
    hashed = pages.select(url_host("url").alias("host"), "html").filter(
        F.col("host") != ""
    )
    hashed = hashed.select("host", page_hashes.alias("outline"))
    n_pages = F.col("n_pages")
    subtree = F.col("subtree")
    counts = (
        hashed.select(
            "host", "outline.article", F.explode("outline.subtrees").alias("subtree")
        )
        .groupBy("host", "subtree")
        .agg(F.count_distinct("article").alias("n_pages"))
        .filter(n_pages >= min(outside_article.min_pages, within_article.min_pages))
    )
    counts = materialize(counts, "subtree_counts")
    hosts = counts.filter(subtree == _ANY_PAGE).select(
        "host", n_pages.alias("host_pages")
    )
    page_counts = n_pages, F.col("host_pages")
    is_template = F.when(subtree % 2 == 1, within_article.holds(*page_counts))
    is_template = is_template.otherwise(outside_article.holds(*page_counts))
    recurring = lookup_join(counts.filter(subtree != _ANY_PAGE), hosts, "host").filter(
        is_template
    )
    templates = recurring.groupBy("host").agg(F.collect_list(subtree).alias("template"))
    return materialize(templates, "site_templates")


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the extracted `text` and its length `n_chars` to `pages` (url, html).

    Removes the subtrees in the host's template, which is detected from `pages` by default. Also
    removes elements marked up as a menu, header, footer, sidebar, notice, advert, form, script or
    comment, because rotating adverts and user comments do not repeat across pages. Character
    references are decoded, and blocks are joined in document order with single spaces.

    Null or empty HTML yields empty text, malformed markup is parsed on a best-effort basis, and
    pages without a host are cleaned using markup alone. All rows are preserved, including
    duplicates. Other columns are preserved unless their names match an output column.
    """
    templates = detect_site_templates(pages) if templates is None else templates
    packed = pack_rows(pages, url_host("url").alias("host"))
    text = F.arrow_udf(_strip_templates, "string").asNondeterministic()(
        "row.html", "template"
    )
    extracted = lookup_join(packed, templates, "host", "left").withColumn("text", text)
    extracted = extracted.withColumn("n_chars", F.length("text").cast("bigint"))
    return unpack_rows(extracted, "text", "n_chars")


def _hash_subtrees(htmls: pa.Array) -> pa.Array:
    articles, subtrees = [], []
    for html in htmls.to_pylist():
        page = Page(html or "")
        articles.append(xxh3_64_intdigest(page.text().encode()) >> 1)
        subtrees.append([_ANY_PAGE, *{key for key, _ in page.subtrees}])
    return pa.record_batch(
        {"article": articles, "subtrees": subtrees}
    ).to_struct_array()


def _strip_templates(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for htmls, templates in batches:
        for rows in iter_slices(htmls):
            pages = zip(
                htmls[rows].to_pylist(), templates[rows].to_pylist(), strict=True
            )
            texts = [
                Page(html or "").text(set(template or ())) for html, template in pages
            ]
            yield pa.array(texts, pa.string())
