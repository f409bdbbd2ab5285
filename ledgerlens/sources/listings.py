"""Stored directory-listing pages: links, their kinds, and the archives they point to.

Listing pages are fetched HTML directory indexes. Link extraction is a
regular-expression job over the stored HTML, run inside Spark; no HTML
library is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts of the HTML that never hold real links: comments and script elements.
_COMMENTS = r"(?s)<!--.*?-->"
_SCRIPTS = r"(?is)<script\b.*?</script\s*>"
# An a element's href in double quotes, single quotes or bare.
_HREF = r"""(?is)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""

DATASET_WORDS = ("demonstracoes", "contabeis")
REGISTRY_FOLDER_SUFFIX = "operadoras_de_plano_de_saude_ativas/"


def _unquote(raw: Column) -> Column:
    inner = F.expr("substring(raw, 2, length(raw) - 2)")
    return F.when(raw.startswith('"') | raw.startswith("'"), inner).otherwise(raw)


def extract_links(pages: DataFrame) -> DataFrame:
    """Every href of every page, in document order: (page_id, position, href, url).

    url is the page url followed by href, by plain concatenation.
    """
    cleaned = F.regexp_replace(F.regexp_replace(F.col("html"), _COMMENTS, ""), _SCRIPTS, "")
    raw = pages.select("page_id", F.col("url").alias("page_url"),
                       F.posexplode(F.regexp_extract_all(cleaned, F.lit(_HREF), 1)).alias("pos", "raw"))
    href = F.replace(_unquote(F.col("raw")), F.lit("&amp;"), F.lit("&"))
    return raw.select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        href.alias("href"),
        F.concat(F.col("page_url"), href).alias("url"),
    )


def link_flags(href: Column) -> dict[str, Column]:
    """Case-insensitive link kinds: dataset folder, year folder, quarter, ZIP, CSV."""
    low = F.lower(href)
    return {
        "is_dataset": low.contains(DATASET_WORDS[0]) & low.contains(DATASET_WORDS[1]),
        "is_year": href.rlike(r"^[0-9]{4}/?$"),
        "is_quarter": low.rlike("[1-4]t"),
        "is_zip": low.endswith(".zip"),
        "is_csv": low.endswith(".csv"),
    }


def classify_links(pages: DataFrame) -> DataFrame:
    """Each link with its five kind flags, never null."""
    links = extract_links(pages)
    return links.select(
        "page_id", "position", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in link_flags(F.col("href")).items()]
    )


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Only the latest fetch of each url (window partitioned by url)."""
    newest = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n")


def discover_ledger_archives(pages: DataFrame) -> DataFrame:
    """Manifest of quarterly archives: (year, quarter, period_label, url), one row per period.

    Root page (shortest url) -> first dataset-folder link -> year folders
    -> archive links ending in '.zip' that name a quarter.
    """
    current = latest_fetches(pages)
    links = extract_links(current).join(current.select("page_id", F.col("url").alias("page_url")), "page_id")
    flags = link_flags(F.col("href"))

    root = current.orderBy(F.length("url"), "url").limit(1).select(F.col("url").alias("page_url"))
    dataset = (
        links.join(root, "page_url")
        .where(flags["is_dataset"])
        .orderBy("position")
        .limit(1)
        .select(F.col("url").alias("page_url"))
    )
    years = links.join(dataset, "page_url").where(flags["is_year"]).select(
        F.col("url").alias("page_url"),
        F.regexp_extract(F.col("href"), "([0-9]{4})", 1).cast("int").alias("year"),
    )
    archives = links.join(years, "page_url").where(flags["is_zip"] & flags["is_quarter"]).select(
        "year",
        F.regexp_extract(F.lower(F.col("href")), "([1-4])t", 1).cast("int").alias("quarter"),
        F.regexp_replace(F.col("href"), "/$", "").alias("period_label"),
        "url",
        "page_id",
        "position",
    )
    first = Window.partitionBy("year", "quarter").orderBy("page_id", "position")
    return (
        archives.withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .select("year", "quarter", "period_label", "url")
    )


def latest_periods(manifest: DataFrame, n: int = 3) -> DataFrame:
    """The n latest periods of a manifest, newest first, with rank 1 for the latest.

    A top-n sort; the ranks are numbered on the n chosen rows only.
    """
    top = manifest.orderBy(F.col("year").desc(), F.col("quarter").desc()).limit(n)
    ordered = top.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("year"), -F.col("quarter"), "year", "quarter",
                                             "period_label", "url"))).alias("p")
    )
    return ordered.select(F.posexplode("p").alias("i", "r")).select(
        (F.col("i") + 1).cast("int").alias("rank"),
        F.col("r.year").alias("year"),
        F.col("r.quarter").alias("quarter"),
        F.col("r.period_label").alias("period_label"),
        F.col("r.url").alias("url"),
    )


def pick_registry_link(pages: DataFrame) -> DataFrame:
    """The registry file to download: greatest '.csv' href, else first '.zip' in page order."""
    page = latest_fetches(pages.where(F.col("url").endswith(REGISTRY_FOLDER_SUFFIX)))
    links = extract_links(page)
    low = F.lower(F.col("href"))
    best = links.agg(
        F.max(F.when(low.endswith(".csv"), F.struct("href", "url"))).alias("csv"),
        F.min(F.when(low.endswith(".zip"), F.struct("position", "href", "url"))).alias("zip"),
    )
    return best.select(
        F.coalesce(F.col("csv.href"), F.col("zip.href")).alias("href"),
        F.coalesce(F.col("csv.url"), F.col("zip.url")).alias("url"),
        F.when(F.col("csv").isNotNull(), F.lit("csv")).when(F.col("zip").isNotNull(), F.lit("zip")).alias("kind"),
    ).where(F.col("href").isNotNull())
