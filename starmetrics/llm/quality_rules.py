"""Quality rules whose cutoffs limit the share of good documents they reject, per stratum.

Rules that count something (symbols, repeated words, capitals) need cutoffs, and a cutoff that is
right for one language rejects good documents of another.  Here labelled documents choose them:

* One half of the labelled good documents, the tuning half, lines up the possible cutoffs.  Level by
  level all rules of a stratum get stricter together: at level ``q`` each rule rejects the largest
  values, those of at most the share ``q`` of these documents.
* The other half, the holdout, tests every level.  When ``k`` of ``n`` good documents are rejected,
  the exact binomial tail tells how likely so few are if the true share is ``max_rejected``.
* Levels are tested from the most lenient on and the first failure ends the series, so testing many
  levels costs no confidence.  The error allowed is divided by the number of strata (Bonferroni).

So with a probability of at least ``confidence`` no stratum loses more than ``max_rejected`` of its
good documents.  A stratum with too few labels to show that keeps all its documents.

Texts are read once, by DataFrame functions alone.  Cutoffs come from counts per stratum, rule and
whole value, a table whose size doesn't depend on the number of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmetrics.llm.common import stored

#: Patterns of what separates words, and of the characters that rules count.
WHITE = r"[\x20\t-\r]+"
SYMBOLS = "[#*$%&|<>]+"
CAPITALS = "[A-Z]+"
#: Words in the windows by which repeats within a text are found; a power of two.
REPEAT_WINDOW = 8
#: Values of rules are whole numbers up to this one, which stands for all larger ones too.
TOP = 1000
#: Level by level: the largest share of good documents in the tuning half that one rule rejects, and
#: what the cutoff is multiplied by, so that the first levels reject only what lies well beyond them.
LEVELS = ((0.0, 2.0), (0.0, 1.5), (0.0, 1.25), (0.0, 1.1), (0.0, 1.0), (0.001, 1.0), (0.002, 1.0), (0.003, 1.0), (0.005, 1.0),
          (0.0075, 1.0), (0.01, 1.0), (0.015, 1.0), (0.02, 1.0), (0.03, 1.0), (0.04, 1.0), (0.05, 1.0))
MAX_REJECTED = 0.05
CONFIDENCE = 0.95
#: Base checks: fewer words, or a larger share of repeated words, fail whatever the labels say.
MIN_WORDS = 20
MAX_REPEATED = 0.3


def text_counts(docs: DataFrame, text: str, *keep: str) -> DataFrame:
    """The columns ``keep`` of every row, with counts of what its text holds.

    ``n_repeat_words`` counts the words in windows of ``REPEAT_WINDOW`` words that the text holds
    twice or more, ``n_dup_lines`` the lines with a word that equal an earlier line.  A null text
    has no words.
    """
    width = REPEAT_WINDOW

    def found(pattern: str) -> Column:
        return F.length("text") - F.length(F.regexp_replace("text", pattern, ""))

    split = docs.select(*keep, F.coalesce(text, F.lit("")).alias("text")).select(
        *keep, "text",
        F.array_remove(F.split("text", WHITE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "").alias("lines"),
    )
    counted = split.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        found(SYMBOLS).cast("long").alias("n_symbols"),
        found(CAPITALS).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > width, F.transform("words", lambda word: F.xxhash64(word))).alias("windows"),
    )
    # Joining each hash with the one that many words on doubles the words it stands for.
    reach = 1
    while reach < width:
        counted = counted.withColumn("windows", F.transform(
            "windows", lambda window, at: F.xxhash64(window, F.get("windows", at + reach))))
        reach *= 2
    counted = counted.withColumn("windows", F.slice("windows", 1, F.size("windows") - width + 1))
    # Sorted by content, a repeated window stands next to its twin.  Most texts repeat nothing and skip this.
    placed = counted.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))))

    def twin(window: Column, at: Column) -> Column:
        beside = [F.get("placed", at + step)["window"].eqNullSafe(window["window"]) for step in (-1, 1)]
        return beside[0] | beside[1]

    starts = placed.withColumn("starts", F.sort_array(F.transform(F.filter("placed", twin), lambda window: window["at"])))
    # A window adds its words up to the start of the next repeated one.
    added = F.transform("starts", lambda start, k: F.least(F.coalesce(F.get("starts", k + 1) - start, F.lit(width)), F.lit(width)))
    repeated = F.coalesce(F.aggregate(added, F.lit(0).cast("long"), lambda total, words: total + words), F.lit(0).cast("long"))
    return starts.withColumn("n_repeat_words", repeated).drop("windows", "placed", "starts")


def base_failed() -> Column:
    """Whether the counts of a text fail the checks that need no labels."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def rules() -> dict[str, Column]:
    """The value of every rule: the larger, the worse."""
    def share(part: Column, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.least(F.lit(TOP), F.floor(TOP * part / F.col(whole)))).otherwise(0).cast("int")

    return {
        "symbols": share(F.col("n_symbols"), "word_chars"),
        "capitals": share(F.col("n_capitals"), "word_chars"),
        "repeated_words": share(F.col("n_repeat_words"), "n_words"),
        "repeated_lines": share(F.col("n_dup_lines"), "n_lines"),
        "short_words": share(F.col("n_words"), "word_chars"),
        "long_words": share(F.col("word_chars") / 100, "n_words"),
    }


def lower_tail(k: Column, n: Column, share: float) -> Column:
    """The probability of at most ``k`` hits in ``n`` trials that each hit with ``share``; 1 if ``k`` is above the mean."""
    odds = math.log(share / (1 - share))
    none = n * F.lit(math.log1p(-share))

    def add(state: Column, hits: Column) -> Column:
        log_term = state["log_term"] + F.log((n - hits + 1) / hits) + F.lit(odds)
        return F.struct(log_term.alias("log_term"), (state["total"] + F.exp(log_term)).alias("total"))

    # sequence(1, 0) would count down, so the sum starts at 0 hits and the first number is cut off.
    hits = F.slice(F.sequence(F.lit(0).cast("long"), k), F.lit(2), F.greatest(k, F.lit(0)).cast("int"))
    total = F.aggregate(hits, F.struct(none.alias("log_term"), F.exp(none).alias("total")), add, lambda state: state["total"])
    return F.when(k < n * share, total).otherwise(1.0)


def _strictness(cutoffs: str, values: dict[str, Column]) -> Column:
    """The first level that rejects a document; the number of levels if none does."""
    def allowing(rule: str, value: Column) -> Column:
        return F.size(F.filter(F.col(cutoffs)[rule], lambda cutoff: cutoff >= value))

    return F.least(*(allowing(rule, value) for rule, value in values.items()))


def tuned_cutoffs(good: DataFrame) -> DataFrame:
    """(stratum, cutoffs): per rule an array with the cutoff of every level; larger values are rejected."""
    values = F.array(*(F.struct(F.lit(rule).alias("rule"), value.alias("value")) for rule, value in rules().items()))
    counts = good.select("stratum", F.inline(values)).groupBy("stratum", "rule", "value").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("stratum", "rule")
    above = F.sum("n").over(whole.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    shares = counts.select("stratum", "rule", "value", (above / F.sum("n").over(whole)).alias("above"))
    cutoffs = shares.groupBy("stratum", "rule").agg(
        F.array(*(factor * F.min(F.when(F.col("above") <= share, F.col("value"))) for share, factor in LEVELS)).alias("levels"))
    by_rule = F.struct(*(F.max(F.when(F.col("rule") == rule, F.col("levels"))).alias(rule) for rule in rules()))
    return cutoffs.groupBy("stratum").agg(by_rule.alias("cutoffs"))


def tested_levels(holdout: DataFrame, max_rejected: float, confidence: float) -> DataFrame:
    """(stratum, passed): how many levels, counted from the most lenient, the holdout allows.

    ``holdout`` has a row (stratum, strictness) for every good document.
    """
    levels = F.array(*(F.count_if(F.col("strictness") <= level) for level in range(len(LEVELS))))
    counts = holdout.groupBy("stratum").agg(F.count("*").alias("n"), levels.alias("rejected"))
    allowed = F.lit(1 - confidence) / F.count("*").over(Window.partitionBy(F.lit(0)))
    tested = counts.select("stratum", allowed.alias("allowed"), "n", F.posexplode("rejected").alias("level", "k")).select(
        "stratum", "level", (lower_tail(F.col("k"), F.col("n"), max_rejected) > F.col("allowed")).alias("failed"))
    return tested.groupBy("stratum").agg(
        F.coalesce(F.min(F.when(F.col("failed"), F.col("level"))), F.lit(len(LEVELS))).alias("passed"))


def judge_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", stratum: str = "lang",
    max_rejected: float = MAX_REJECTED, confidence: float = CONFIDENCE,
) -> DataFrame:
    """(id, stratum, counts, base_failed, kept) for every row of ``docs``; other columns are left out.

    ``labels`` has (id, quality), 1 for good documents; ids with different labels, or none, count as
    unlabelled.  Documents that fail the base checks are rejected and take no part in choosing
    cutoffs.  Null and empty texts have no words, so they fail.  A null stratum is a stratum of its
    own.  Repeated rows are judged alike, each for itself.  Without labels only the base checks reject.
    """
    named = docs.select(F.col(id_col).alias("doc"), F.col(text).alias("text"), F.struct(F.col(stratum).alias("name")).alias("stratum"))
    counted = stored(text_counts(named, "text", "doc", "stratum"), "text-counts").withColumn("base_failed", base_failed())
    judged = labels.groupBy(F.col(id_col).alias("doc")).agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
    good = counted.where(~F.col("base_failed")).join(judged.where("low = 1 AND high = 1").select("doc"), "doc", "left_semi")
    half = F.pmod(F.xxhash64("doc", F.lit("half")), F.lit(2))
    cutoffs = stored(tuned_cutoffs(good.where(half == 0)), "cutoffs")
    holdout = good.where(half == 1).join(cutoffs, "stratum").select("stratum", _strictness("cutoffs", rules()).alias("strictness"))
    chosen = stored(cutoffs.join(tested_levels(holdout, max_rejected, confidence), "stratum"), "tested-cutoffs")
    rejected = F.coalesce(_strictness("cutoffs", rules()) < F.col("passed"), F.lit(False))
    return counted.join(chosen, "stratum", "left").select(
        F.col("doc").alias(id_col), F.col("stratum.name").alias("stratum"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
        "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))
