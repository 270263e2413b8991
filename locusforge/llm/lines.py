"""Boilerplate lines: lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from locusforge.llm.scratch import Scratch

#: Share of a site's pages above which a line is boilerplate.
BOILERPLATE_RATIO = 0.02
#: Pages that must hold a line before its share is trusted.
MIN_PAGES = 5
#: Share of the pages with a line that must differ in their other lines.  Below it they are near
#: copies of one page, some of which a min-hash takes for new ones.
LEAST_UNLIKE = 0.1
#: A line on over half of a site's pages, and on this many, is boilerplate however alike they are:
#: on pages with long menus and little text of their own, most other lines are menus too.
MAJORITY_PAGES = 20
#: Min-hash samples that tell pages apart, and the hash around which the last one is taken.
SAMPLES, CENTRE = 3, 0x52DCE729A0B428DB


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\n\x0b\f\r"))


def _key(line: Column) -> Column:
    """A line's content, without the white space around it, as 16 bytes."""
    return F.unhex(F.md5(_trimmed(line)))


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _others(lines: Column, k: int) -> Column:
    """For each of a page's ``lines``, its key and the least mark ``k`` of the other lines."""
    least = F.slice(F.array_sort(F.transform(
        lines, lambda x: F.struct(x["marks"][k].alias("mark"), x["key"].alias("key")))), 1, 2)
    # Bound once per page: a line's own mark only counts for the other lines.
    return F.flatten(F.transform(F.array(least), lambda two: F.transform(lines, lambda x: F.struct(
        F.lit(k).alias("sample"), x["key"].alias("line"),
        F.when(F.get(two, F.lit(0))["key"] == x["key"], F.get(two, F.lit(1))["mark"])
        .otherwise(F.get(two, F.lit(0))["mark"]).alias("rest")))))


def _marked(line: Column) -> Column:
    """``key, marks`` of a line: in each sample, the least hash of its pairs of words.

    The samples order the hashes upwards, downwards and by their distance from ``CENTRE``.
    """
    words = F.split(_trimmed(line), " ")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))
    return F.struct(_key(line).alias("key"), F.get(F.transform(F.array(pairs), lambda x: F.array(
        F.array_min(x), F.bitwise_not(F.array_max(x)),
        F.array_min(F.transform(x, lambda h: h.bitwiseXOR(F.lit(CENTRE)))))), F.lit(0)).alias("marks"))


def boilerplate_lines(pages: DataFrame, host: str, ratio: float, min_pages: int) -> DataFrame:
    """``site, lines``: for each site, the keys of its boilerplate lines.

    A line counts once for all pages that are alike apart from it, so neither copies nor near
    copies of a page turn its content into boilerplate.  Pages are told apart by the min-hash
    of their other lines, and most of the samples have to agree on a line.  A line on over half
    of the site's pages needs no such proof.  The pages with a line sum to the lines of the site's pages, so a site has at most a few times
    ``mean lines per page / ratio`` such lines.
    """
    texts = pages.where(F.col(host).isNotNull() & F.col("text").isNotNull()).select(
        F.col(host).alias("site"), F.md5("text").alias("page"), "text")
    totals = texts.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    distinct = texts.select("site", "page", F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), _has_word), _marked)).alias("lines"))
    held = (distinct.groupBy("site", "page").agg(F.any_value("lines").alias("lines"))
            .select("site", F.inline(F.concat(*(_others(F.col("lines"), k)
                                                for k in range(SAMPLES))))))
    unlike = (F.col("n") >= min_pages) & (F.col("n") > LEAST_UNLIKE * F.col("holders"))
    common = F.col("holders") >= max(MAJORITY_PAGES, min_pages)
    counts = (held.groupBy("site", "sample", "line", "rest").agg(F.count("*").alias("alike"))
              .groupBy("site", "sample", "line")
              .agg(F.count("*").alias("n"), F.sum("alike").alias("holders"))
              .where(unlike | common))
    return (counts.join(totals, "site")
            .where((unlike & (F.col("n") > ratio * F.col("pages")))
                   | (common & (F.col("holders") > max(ratio, 0.5) * F.col("pages"))))
            .groupBy("site", "line").count().where(F.col("count") > SAMPLES // 2)
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(documents: DataFrame, host: str = "source",
                     ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Remove from every text the lines that more than ``ratio`` of its site's pages hold.
    Near copies of a page count as one page that holds them, unless they are most of the site.

    Returns every row and column of ``documents`` with the remaining lines in ``text``, and
    ``dropped_lines``, the number removed (an existing column of that name is replaced).
    Lines without a word are never counted or removed.  A row whose site is null belongs to
    no site and keeps its text; a null text stays null with none removed.  A site with fewer
    than ``min_pages`` different pages has no boilerplate.
    """
    scratch = Scratch(documents.sparkSession, "boilerplate")
    free = "_" * (1 + max(map(len, documents.columns)))  # longer than any column's name
    site, known, kept = free + "site", free + "known", free + "kept"
    # Written first: its real size then decides whether the join has to move any text.
    frequent = scratch.save(boilerplate_lines(documents, host, ratio, min_pages), "lines").select(
        F.col("site").alias(site), F.col("lines").alias(known))
    lines = F.split("text", "\n")
    own = F.filter(lines, lambda x: ~(_has_word(x) & F.array_contains(known, _key(x))))
    judged = F.col(known).isNotNull() & F.col("text").isNotNull()
    return (documents.join(frequent, F.col(host) == F.col(site), "left")
            .withColumn(kept, F.when(judged, own))
            .withColumn("dropped_lines",
                        F.when(judged, F.size(lines) - F.size(kept)).otherwise(0))
            .withColumn("text", F.when(judged, F.array_join(kept, "\n"))
                        .otherwise(F.col("text")))
            .drop(site, known, kept))
