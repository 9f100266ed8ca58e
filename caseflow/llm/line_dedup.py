"""Removal of a site's boilerplate lines by their site-relative frequency.

A line is boilerplate of a site when more than ``ratio`` of the site's pages contain it.  The share
is taken as if the site had ``UNSEEN`` more pages without the line, so that a menu on all pages of a
small site goes, while a sentence that two of its pages quote stays.
Menus, notices and slogans go, while a sentence that many sites quote once stays.  Copies of
a page count as one page, and so do near copies, so a page that was stored many times, with
or without small changes, does not turn its own lines into boilerplate.

Near copies are told by the text around the frequent lines: each page has ``SKETCHES`` minimum
hashes of its remaining runs of ``GRAM`` words, and pages that agree in one of them count once.

Only 64-bit hashes of lines are shuffled.  A site has at most ``lines per page / ratio``
boilerplate lines, so the table of hashes is small; it is measured before use, sent to every
executor while it is below ``BROADCAST_LINES``, and otherwise joined on salted sites, so that
the pages of a large site spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.text import stored

#: License lines and section headings stand on well under a hundredth of a large site's pages.
RATIO = 0.005
#: Pages without the line that every site is taken to have besides its own; few pages alone prove little.
UNSEEN = 600
BROADCAST_LINES = 2_000_000
SALTS = 64
SKETCHES = 4
GRAM = 4


def _hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _exceeds(ratio: float) -> Column:
    """Whether a line on ``n`` of a site's ``total`` pages exceeds the ratio."""
    return F.col("n") > ratio * (F.col("total") + UNSEEN)


def _frequent(docs: DataFrame, site_col: str, text_col: str, ratio: float) -> tuple[DataFrame, DataFrame]:
    """Lines on enough different texts of their site (``site``, ``line``), and each site's number of texts (``of``, ``total``)."""
    text = F.col(text_col)
    hashes = F.array_distinct(F.transform(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), _hash))
    pages = docs.where(text.isNotNull()).select(F.col(site_col).alias("site"), F.xxhash64(text).alias("page"), hashes.alias("lines"))
    # A page without lines still counts as a page of its site; it is the row with a NULL line.
    lines = pages.select("site", "page", F.explode(F.concat("lines", F.array(F.lit(None).cast("long")))).alias("line"))
    counts = lines.groupBy("site", "line").agg(F.count_distinct("page").alias("n"))
    counts = stored(counts.where((F.col("n") > ratio * UNSEEN) | F.col("line").isNull()))
    totals = counts.where("line is null").select(F.col("site").alias("of"), F.col("n").alias("total"))
    frequent = counts.where("line is not null").join(totals, F.col("site").eqNullSafe(F.col("of")))
    return frequent.where(_exceeds(ratio)).select("site", "line"), totals


def _with_lines(docs: DataFrame, site_col: str, text_col: str, lines: DataFrame) -> DataFrame:
    """``docs`` with the hashes in ``lines`` (``site``, ``line``) of their site as ``_lines``, NULL where it has none."""
    lines = stored(lines.groupBy(F.col("site").alias("_site")).agg(F.collect_set("line").alias("_lines")))
    size = lines.agg(F.sum(F.size("_lines"))).first()[0] or 0
    same_site = F.col(site_col).eqNullSafe(F.col("_site"))
    if size <= BROADCAST_LINES:
        return docs.join(F.broadcast(lines), same_site, "left")
    salted = docs.withColumn("_salt", F.pmod(F.xxhash64(text_col), F.lit(SALTS)))
    spread = lines.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(spread, same_site & (F.col("_salt") == F.col("_part")), "left")


def _sketches(text: Column) -> Column:
    """Minimum hashes of a text's runs of words under ``SKETCHES`` orders; texts without words have equal ones."""
    grams = F.transform(F.array(F.split(F.trim(text), r"\s+")), lambda words: F.transform(
        words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, GRAM)])))[0]
    least = lambda g, order: F.array_min(F.transform(g, lambda x: x.bitwiseXOR(order)))
    return F.transform(F.array(grams), lambda g: F.array(*[least(g, F.xxhash64(F.lit(k))) for k in range(SKETCHES)]))[0]


def boilerplate(docs: DataFrame, site_col: str, text_col: str, ratio: float = RATIO) -> DataFrame:
    """Each site's boilerplate lines as hashes (``site``, ``line``); NULL is a site of its own."""
    frequent, totals = _frequent(docs, site_col, text_col, ratio)
    pages = _with_lines(docs.select(F.col(site_col).alias("site"), F.col(text_col).alias("text")), "site", "text", frequent)
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    is_frequent = lambda x: F.array_contains("_lines", _hash(x))
    found = F.array_distinct(F.transform(F.filter(lines, is_frequent), _hash))
    pages = pages.where(F.exists(lines, is_frequent)).select(
        "site", found.alias("lines"), _sketches(F.array_join(F.filter(lines, lambda x: ~is_frequent(x)), "\n")).alias("sketches"))
    names = [f"s{k}" for k in range(SKETCHES)]
    groups = pages.select("site", F.explode("lines").alias("line"), *[F.col("sketches")[k].alias(name) for k, name in enumerate(names)])
    # Pages that agree in one sketch become one row; one of them, chosen by hash, goes on with the next sketch.
    for k, name in enumerate(names):
        groups = groups.groupBy("site", "line", name).agg(F.min(F.struct(F.xxhash64(*names[k:]), *names[k + 1 :])).alias("one"))
        groups = groups.select("site", "line", *[f"one.{n}" for n in names[k + 1 :]])
    counts = groups.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(totals, F.col("site").eqNullSafe(F.col("of")))
    return counts.where(_exceeds(ratio)).select("site", "line")


def without_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text", ratio: float = RATIO) -> DataFrame:
    """The input rows with boilerplate lines removed from ``text_col``; other columns unchanged.

    A text that consists of boilerplate lines only stays whole, as nothing would be left to
    tell it from other pages.  NULL and empty texts stay as they are.
    """
    packed = docs.select(F.col(site_col).alias("site"), F.col(text_col).alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = _with_lines(packed, "site", "text", boilerplate(docs, site_col, text_col, ratio))
    kept = F.filter(F.split("text", "\n"), lambda x: (F.trim(x) == "") | ~F.array_contains("_lines", _hash(x)))
    cleaned = F.array_join(kept, "\n")
    text = F.when(F.col("_lines").isNull() | (F.trim(F.translate(cleaned, "\n", " ")) == ""), F.col("text")).otherwise(cleaned)
    return joined.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
