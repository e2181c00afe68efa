"""Extract the main text of web pages using per-host wrapper induction.

Pages are parsed map-side, so only compressed trees of their visible elements are shuffled. Large
hosts are hash-partitioned into cohorts that each induce their own wrapper, so every page
contributes to induction and no task has to process an entire large host.
"""

import pickle
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    Batches,
    map_batch_slices,
    map_groups_streaming,
    to_utf8_bytes,
)
from starmart.llm.dom import parse_page
from starmart.llm.wrappers import Wrapper
from starmart.operators.joins import join_lookup
from starmart.scratch import materialize

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
)

# Buffer limits. A cohort of very large or heavily duplicated pages is processed in several parts.
_PAGE_BUFFER_BYTES = 32 << 20
_PAGE_BUFFER_COHORTS = 4


def extract_host(url: Column) -> Column:
    """Return the lowercase host without ``www.``, user info or port, or null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def extract_articles(
    pages: DataFrame,
    *,
    cohort_pages: int = 64,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, URL and extracted article ``text``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed,
    whether identified by markup or by comparison with other pages on the same host. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. A page that has no URL, or is the only one on its host, is extracted by markup alone.

    Null pages, empty pages and pages without an article return empty text. Malformed markup is
    repaired on a best-effort basis. Every input row produces an output row, including duplicates
    and rows with null ids; duplicates never cause an article to be classified as template content.
    Empty input returns an empty result.
    """
    raw_pages = pages.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(url_col).alias("url"),
        F.col(html_col).alias("html"),
    )
    host = extract_host(F.col("url"))
    site_key = (
        F.when(host.isNotNull(), F.xxhash64(host))
        .otherwise(F.xxhash64("id"))
        .alias("site")
    )
    large_sites = materialize(
        raw_pages.groupBy(site_key).count().filter(F.col("count") > cohort_pages)
    )

    trees = map_batch_slices(
        raw_pages, "html", _parse_pages, "id bigint, url string, tree binary"
    )
    keyed_trees = join_lookup(
        trees.select("*", site_key),
        large_sites,
        "site",
        "left",
        raw_pages.select(site_key),
    )
    num_cohorts = F.coalesce(F.ceil(F.col("count") / cohort_pages), F.lit(1))
    articles = map_groups_streaming(
        keyed_trees.withColumn(
            "cohort", F.pmod(F.xxhash64("id", "url"), num_cohorts)
        ).drop("count"),
        ["site", "cohort"],
        ["id", "url", F.xxhash64("tree")],
        partial(
            _extract_cohort_articles, max_pages=_PAGE_BUFFER_COHORTS * cohort_pages
        ),
        "id bigint, url string, text string",
    )
    return articles.toDF(id_col, url_col, "text")


def _parse_pages(batch: pa.RecordBatch) -> Sequence:
    trees = (
        parse_page(html.decode(errors="replace"))
        for html in to_utf8_bytes(batch["html"])
    )
    return (
        batch["id"],
        batch["url"],
        [zlib.compress(pickle.dumps(tree), 1) for tree in trees],
    )


def _extract_cohort_articles(batches: Batches, max_pages: int) -> Iterator[tuple]:
    for pages in _buffer_pages(batches, max_pages):
        wrapper = Wrapper(tree for *_, tree in pages)
        for page_id, url, tree in pages:
            yield page_id, url, "\n".join(wrapper.article(tree))


def _buffer_pages(batches: Batches, max_pages: int) -> Iterator[list[tuple]]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        for page in batch.select(["id", "url", "tree"]).to_pylist():
            pickled_tree = zlib.decompress(page["tree"])
            buffer.append((page["id"], page["url"], pickle.loads(pickled_tree)))
            buffer_bytes += len(pickled_tree)
            if buffer_bytes > _PAGE_BUFFER_BYTES or len(buffer) == max_pages:
                yield buffer
                buffer, buffer_bytes = [], 0
    yield buffer
