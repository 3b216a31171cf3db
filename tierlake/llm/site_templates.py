"""Extract the main text of web pages by removing boilerplate repeated across a site.

The first pass hashes each block-level subtree and counts the hashes per host. The second pass
removes a host's frequent subtrees and extracts the article from the rest. Pages are parsed twice
rather than persisted, and are shuffled only if the templates are too large to broadcast. For hosts
with few templates, every page is joined to the full list. Pages of other hosts are parsed once more
to look up their own subtrees by host and digest.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tierlake.llm.columns import apply_text_udf, encode_utf8
from tierlake.llm.html_tree import INLINE_TAGS, Element, parse_html
from tierlake.llm.joins import join_salted, salted_lookup, salt_join_inputs
from tierlake.llm.main_text import Page
from tierlake.sources.scratch import materialize

# Added to every page's digests, so its count equals the host's page count.
_PAGE_SENTINEL_DIGEST = 0
_PAGES_PER_SALT = 500
# Maximum number of a host's templates to join as one array. Affects performance, not results.
_MAX_DIGESTS_PER_HOST = 500
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def site_templates(
    pages: DataFrame,
    min_pages: int = 3,
    common_fraction: float = 0.1,
    fixed_fraction: float = 0.8,
    common_pages: int = 20,
) -> DataFrame:
    """Return one row per common subtree, with its `host`, `digest` and `is_fixed` flag.

    A subtree must appear on at least `min_pages` pages. It is common at `common_fraction` of the
    host's pages and fixed at `fixed_fraction`. Appearing on `common_pages` pages makes it common
    regardless of host size, so section-level templates are detected too. Pages are deduplicated by
    article, so a repeated article is not mistaken for boilerplate.
    """
    outline = apply_text_udf(
        _extract_outline, "struct<article: long, digests: array<long>>", "html"
    )
    counts = materialize(
        pages.select(extract_host("url").alias("host"), "html")
        .filter(col("host").isNotNull())
        .select("host", outline.alias("outline"))
        .groupBy("host", "outline.article")
        .agg(F.max("outline.digests").alias("digests"))
        .select("host", explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages),
        "subtree-counts",
    )
    host_totals = counts.filter(col("digest") == _PAGE_SENTINEL_DIGEST).select(
        "host", col("pages").alias("of")
    )
    page_fraction = col("pages") / col("of")
    return (
        salted_lookup(
            counts.filter(col("digest") != _PAGE_SENTINEL_DIGEST),
            host_totals,
            "host",
            "digest",
        )
        .filter((page_fraction >= common_fraction) | (col("pages") >= common_pages))
        .select("host", "digest", (page_fraction >= fixed_fraction).alias("is_fixed"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and article `text` for each page, with blocks joined by one space.

    If omitted, `templates` are learnt from `pages`. Markup identifying menus, adverts, comments and
    similar boilerplate is also used, and is the only signal when a page has no host or its host has
    too few pages. Null HTML yields empty text. Duplicate rows and rows with null ids are preserved.
    Other columns are ignored. Empty input gives an empty result.
    """
    if templates is None:
        templates = site_templates(pages)
    pages_with_host = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        encode_utf8("html").alias("html"),
    )
    templates = materialize(templates, "common-subtrees")
    template_counts = templates.groupBy("host").count()
    large_hosts = materialize(
        template_counts.filter(col("count") > _MAX_DIGESTS_PER_HOST), "large-templates"
    )
    small_host_pages = _with_host_templates(
        *(df.join(large_hosts, "host", "anti") for df in (pages_with_host, templates))
    )
    large_host_pages = _with_matching_templates(
        *(df.join(large_hosts, "host", "semi") for df in (pages_with_host, templates))
    )
    return (
        small_host_pages.unionByName(large_host_pages)
        .select("page_id", "url", "html", "common", "fixed")
        .mapInArrow(
            _extract_articles,
            pages_with_host.select("page_id", "url").schema.add("text", "string"),
        )
    )


def _with_host_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each page to all `common` and `fixed` digests of its host."""
    host_digests = _collect_digests(templates, "host")
    salt_key = struct("page_id", "url")
    salted_pages, replicated_digests = salt_join_inputs(
        pages, host_digests, "host", salt_key, _PAGES_PER_SALT
    )
    # Materialize for accurate size statistics, so Spark can broadcast instead of shuffling pages.
    return join_salted(
        salted_pages, materialize(replicated_digests, "site-templates"), "host"
    )


def _with_matching_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each page to only those `common` and `fixed` digests of its host that it contains."""
    # A page hash collision within a host only lengthens the digest list; the output is unchanged.
    pages = pages.withColumn("page", xxhash64("page_id", "url", "html"))
    digests = apply_text_udf(_page_digests, "array<long>", "html").alias("digests")
    subtrees = materialize(
        pages.select("host", "page", digests), "page-subtrees"
    ).select("host", "page", explode("digests").alias("digest"))
    join_key = struct("host", "digest").alias("key")
    template_lookup = templates.select(join_key, "is_fixed")
    salted_inputs = salt_join_inputs(
        subtrees.select("*", join_key), template_lookup, "key", "page"
    )
    page_templates = _collect_digests(
        join_salted(*salted_inputs, "key", "inner"), "host", "page"
    )
    return pages.join(
        materialize(page_templates, "page-templates"), ["host", "page"], "left"
    ).drop("page")


def _collect_digests(templates: DataFrame, *keys: str) -> DataFrame:
    return templates.groupBy(*keys).agg(
        collect_set("digest").alias("common"),
        collect_set(when(col("is_fixed"), col("digest"))).alias("fixed"),
    )


def _extract_outline(html: bytes) -> tuple[int, list[int]]:
    page = Page(parse_html(html.decode(errors="replace")))
    article_hash = xxh64_intdigest(page.article().encode()) >> 1
    return article_hash, _block_digests(page.elements)


def _page_digests(html: bytes) -> list[int]:
    return _block_digests(parse_html(html.decode(errors="replace")))


def _block_digests(elements: list[Element]) -> list[int]:
    digests = {element.digest for element in elements if element.tag not in INLINE_TAGS}
    return sorted(digests | {_PAGE_SENTINEL_DIGEST})


def _extract_articles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_digest_set(digests: pa.ListScalar) -> set[int]:
        return set(digests.values.to_numpy().tolist()) if digests.is_valid else set()

    def extract_article(
        html: pa.Scalar, common: pa.ListScalar, fixed: pa.ListScalar
    ) -> str:
        page = Page(parse_html(html.as_py().decode(errors="replace")))
        return page.article(to_digest_set(common), to_digest_set(fixed))

    for batch in batches:
        texts = map(extract_article, batch["html"], batch["common"], batch["fixed"])
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
