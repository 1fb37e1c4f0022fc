"""Main-text extraction using wrappers (page templates) inferred from all pages of each host.

Wrappers are mergeable, so no single task has to process all of a host's pages. Each task first pre-aggregates its
pages by host and tag structure. A host's structures are then merged in two stages: within salted groups, then across
those groups. Merging always follows hash order, so the result does not depend on input order or partitioning.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, regexp_extract

from wattshed.llm.batches import append_kernel_columns, map_groups, map_rows
from wattshed.llm.columns import (
    get_passthrough_columns,
    get_unused_column_name,
    sanitise_text,
)
from wattshed.llm.html_pages import Page, find_article_blocks
from wattshed.llm.wrappers import (
    Term,
    wrapper_to_json,
    collapse_repeated_records,
    generalise,
    load,
)
from wattshed.operators.joins import skew_aware_join
from wattshed.sources.scratch import materialize

_NUM_SALTS = 64
_TERMS_PER_TASK = 200_000
_PARTIAL_WRAPPER_SCHEMA = "host string, shape long, wrapper string"


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL without user info or port, or an empty string if there is no host."""
    return lower(
        regexp_extract(
            url, r"\A\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
        )
    )


def _merge_by_shape(pages: Iterator[tuple]) -> Iterator[tuple]:
    partial_wrappers: dict[tuple[str, int], Term] = {}
    term_count = 0
    for host, html in pages:
        page_wrapper = Page(html).wrapper
        key = host, xxhash.xxh3_64_intdigest(page_wrapper.expression().encode()) >> 1
        if partial_wrappers.setdefault(key, page_wrapper) is page_wrapper:
            term_count += page_wrapper.size()
        else:
            generalise(partial_wrappers[key], page_wrapper)
        if term_count > _TERMS_PER_TASK:
            yield from (
                (*key, wrapper_to_json(wrapper))
                for key, wrapper in partial_wrappers.items()
            )
            partial_wrappers, term_count = {}, 0
    yield from (
        (*key, wrapper_to_json(wrapper)) for key, wrapper in partial_wrappers.items()
    )


def _collapse_lists(term: Term) -> Term:
    term.body = collapse_repeated_records(list(map(_collapse_lists, term.body)))
    return term


def _merge_wrappers(partial_wrappers: Iterable[tuple]) -> str:
    """Merge wrappers in order, combining those with the same structure first to detect which text varies."""
    shape_wrappers = (
        reduce(generalise, (load(wrapper_json) for _, wrapper_json in group))
        for _, group in groupby(partial_wrappers, itemgetter(0))
    )
    return wrapper_to_json(reduce(generalise, map(_collapse_lists, shape_wrappers)))


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Return one row per ``host`` with its inferred ``wrapper`` as JSON, a readable ``expression``, and ``n_pages``.

    All pages are used, regardless of size. Lists of repeated records are collapsed, and elements from each additional
    layout are added to the wrapper as optional.
    """

    def merge_salted_group(
        key: tuple, partial_wrappers: Iterator[tuple]
    ) -> Iterator[tuple]:
        yield *key, _merge_wrappers(partial_wrappers)

    def merge_host_group(
        key: tuple, partial_wrappers: Iterator[tuple]
    ) -> Iterator[tuple]:
        wrapper = load(wrapper_json := _merge_wrappers(partial_wrappers))
        yield *key, wrapper_json, wrapper.expression(), wrapper.pages

    host_pages_df = pages.select(
        extract_host(sanitise_text(url)).alias("host"),
        sanitise_text(html).alias("html"),
    )
    shapes_df = map_rows(
        host_pages_df.filter((col("host") != "") & (col("html") != "")),
        _merge_by_shape,
        _PARTIAL_WRAPPER_SCHEMA,
    )
    shapes_df = shapes_df.withColumn("salt", col("shape") % _NUM_SALTS)
    salted_df = map_groups(
        shapes_df,
        ["host", "salt"],
        ["shape", "wrapper"],
        merge_salted_group,
        _PARTIAL_WRAPPER_SCHEMA,
    )
    schema = "host string, wrapper string, expression string, n_pages long"
    return map_groups(
        salted_df, ["host"], ["shape", "wrapper"], merge_host_group, schema
    )


def _extract_page_text(html: str, stored: str | None) -> str:
    page = Page(html)
    wrapper = generalise(load(stored), page.wrapper) if stored else page.wrapper
    return "\n\n".join(page.blocks[block] for block in find_article_blocks(wrapper))


def _extract_batch_texts(htmls: pa.Array, wrappers: pa.Array) -> list[list[str]]:
    return [list(map(_extract_page_text, htmls.to_pylist(), wrappers.to_pylist()))]


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    *,
    wrappers: DataFrame | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Extract each page's article and headline into ``text``. By default, ``wrappers`` are inferred from ``pages``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated by
    a blank line. Unclosed and unmatched tags are tolerated, regardless of page length or nesting depth.

    Null, empty or boilerplate-only HTML produces an empty string. A page with no host, or the only page of its host,
    uses a wrapper built from that page alone. Every row is returned, including duplicates, with its ``keep`` columns
    (all by default); an existing ``text`` column is overwritten. Pages are shuffled only if the measured size of the
    wrappers is too large to broadcast.
    """
    if wrappers is None:
        wrappers = materialize(infer_wrappers(pages, url, html), "wrappers")
    host_col = get_unused_column_name(pages, "host")
    wrapper_col = get_unused_column_name(pages, "wrapper")
    host_pages_df = pages.withColumn(host_col, extract_host(sanitise_text(url)))
    joined_df = skew_aware_join(
        host_pages_df,
        wrappers.select("host", "wrapper").toDF(host_col, wrapper_col),
        [host_col],
        "left",
    )
    passthrough_cols = get_passthrough_columns(pages, [], keep)
    return append_kernel_columns(
        joined_df,
        [sanitise_text(html), col(wrapper_col)],
        "text string",
        lambda: _extract_batch_texts,
        passthrough_cols,
    )
