"""Removing lines that many sites share: menus, notices, disclaimers.

The number of distinct sites of a line is estimated from HyperLogLog sketches, built per line hash
and merged as partial aggregates.  Where an estimate lies near the threshold, the sites are counted
exactly.  Lines that only one site uses, nearly all of them, are set aside before any sketch is
built: the smallest and largest site of a line tell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.common import stored

MIN_SITES = 10
#: 2**10 registers: a relative standard error of 3.3 %.
SKETCH_BITS = 10
#: Estimates within this share of the threshold are replaced by exact counts; six standard errors.
MARGIN = 0.2
#: All white space, the carriage return that ends lines in some documents included.
BLANKS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def _bare(line: Column) -> Column:
    """A line without surrounding white space."""
    return F.trim(line, F.lit(BLANKS))


def _line_hashes(text: Column) -> Column:
    """One hash per line of a text; blank lines get null and never count as boilerplate."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(_bare(line) != "", F.xxhash64(_bare(line))))


def shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, text: str = "text", site: str = "source") -> DataFrame:
    """(line_hash, sites) of the lines found on at least ``min_sites`` distinct sites.

    Lines are compared without surrounding white space.  Rows whose site is null count for no site.
    ``sites`` is exact near the threshold and an estimate above it.
    """
    uses = docs.where(F.col(site).isNotNull()).select(
        F.col(site).cast("string").alias("site"), F.explode(F.array_distinct(_line_hashes(F.col(text)))).alias("line_hash")
    ).where(F.col("line_hash").isNotNull())
    per_site = stored(uses.groupBy("line_hash", "site").agg(F.count("*").alias("rows")), "line-sites")
    wide = (per_site.groupBy("line_hash").agg(F.min("site").alias("low"), F.max("site").alias("high"))
            .where(F.col("low") != F.col("high")).select("line_hash"))
    candidates = stored(per_site.join(wide, "line_hash", "left_semi"), "wide-lines")
    estimated = candidates.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    estimated = stored(estimated.where(F.col("sites") >= min_sites * (1 - MARGIN)), "line-spread")
    near = estimated.where(F.col("sites") <= min_sites * (1 + MARGIN))
    exact = candidates.join(near.select("line_hash"), "line_hash", "left_semi").groupBy("line_hash").agg(
        F.countDistinct("site").alias("sites"))
    clear = estimated.where(F.col("sites") > min_sites * (1 + MARGIN))
    return clear.unionByName(exact.where(F.col("sites") >= min_sites))


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, text: str = "text",
                        site: str = "source") -> DataFrame:
    """``docs`` with shared lines taken out of the text, plus ``lines_removed``.

    Null texts stay null and lose no line.  A text of shared lines alone becomes empty.  Repeated
    rows are treated alike.  Other columns pass through unchanged.
    """
    marked = stored(shared_lines(docs, min_sites, text, site), "shared-lines").select("line_hash")
    uses = docs.select(F.xxhash64(text).alias("text_hash"),
                       F.explode(F.array_distinct(_line_hashes(F.col(text)))).alias("line_hash"))
    per_text = uses.join(marked, "line_hash").groupBy("text_hash").agg(F.collect_set("line_hash").alias("shared"))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(text).alias("text_hash"))
    joined = row.join(per_text, "text_hash", "left")
    lines = F.split(F.col("row").getField(text), "\n")
    shared = F.coalesce(F.col("shared"), F.array().cast("array<long>"))
    kept = F.filter(lines, lambda line: (_bare(line) == "") | ~F.array_contains(shared, F.xxhash64(_bare(line))))
    clean = F.when(F.col("shared").isNull(), F.col("row").getField(text)).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("shared").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    columns = [clean.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns]
    return joined.select(*columns, removed.cast("long").alias("lines_removed"))
