"""Quality rules whose cutoffs have a bounded risk for good documents.

Each rule rejects documents with too much of something: marks, capitals,
repeated lines or repeated passages. Labelled documents serve as a holdout. For
every stratum (language) and rule, cutoffs are tested from the laxest down. A
cutoff holds if an exact binomial test shows that it rejects at most the
allowed share of good documents; the first that does not ends the sequence.
Within a sequence no correction is needed, and over strata and rules the error
is divided (Bonferroni). A stratum with too few labels gets no cutoff and loses
nothing. All steps are SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.llm.tables import write_once
from gamelens.llm.words import SPACES, count_characters, let, window_hashes, words_of

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!?=~^_{}[]\\/@+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RULES = ("marks", "capitals", "dup_lines", "repeats")
STEPS = 64


def repeated_words(hashes: Column) -> Column:
    """The number of words in windows that occur more than once."""
    def covered(ordered: Column) -> Column:
        same = lambda at, other: F.coalesce(F.get(ordered, other)["hash"] == F.get(ordered, at)["hash"], F.lit(False))
        twice = F.filter(F.transform(ordered, lambda item, at: F.when(
            same(at, at - 1) | same(at, at + 1), item["at"])), lambda at: at.isNotNull())
        # Windows overlap: each adds the words up to the next one's start.
        return let(F.sort_array(twice), lambda starts: F.aggregate(
            F.transform(starts, lambda start, k: F.least(
                F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, k + 1) - start, F.lit(WINDOW_WORDS)))),
            F.lit(0), lambda total, words: total + words))

    numbered = F.sort_array(F.transform(hashes, lambda value, at: F.struct(value.alias("hash"), at.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(numbered, covered))


def measure_documents(docs: DataFrame, id_column: str, text_column: str, stratum_column: str) -> DataFrame:
    """The counts and rule values of every document; a null text has no words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    words = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        let(window_hashes(words, WINDOW_WORDS), repeated_words).cast("bigint").alias("n_repeat_words")))
    counted_lines = let(lines, lambda lines: F.struct(
        F.size(lines).alias("lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines")))
    measured = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"),
        words.alias("words"), counted_lines.alias("lines"),
        (F.length(text) - count_characters(text, SPACES)).cast("bigint").alias("word_chars"),
        count_characters(text, SYMBOLS).alias("n_symbols"), count_characters(text, MARKS).alias("n_marks"),
        count_characters(text, CAPITALS).alias("n_capitals"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return (measured.select("doc_id", "stratum", "words.*", "lines.*", "word_chars", "n_symbols", "n_marks", "n_capitals")
            .select("doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    share("n_marks", "word_chars").alias("marks"), share("n_capitals", "word_chars").alias("capitals"),
                    share("n_dup_lines", "lines").alias("dup_lines"), share("n_repeat_words", "n_words").alias("repeats"),
                    ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed")))


def log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, shifted to where it is exact to 1e-12."""
    x = n + 9.0
    series = ((x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x))
    shifted = n + 1.0
    for step in range(2, 9):
        shifted = shifted * (n + float(step))
    return series - F.log(shifted)


def binomial_tail(n: Column, k: Column, chance: float) -> Column:
    """P(X <= k) of a binomial X, for k up to its mean.

    Terms are added from k down; they only shrink, so those more than twelve
    deviations away do not change the sum.
    """
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k)
                  + k * math.log(chance) + (n - k) * math.log1p(-chance))
    terms = F.least(k, F.ceil(12 * F.sqrt(n * chance) + 40)).cast("int")
    odds = (1 - chance) / chance
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(sums: Column, step: Column) -> Column:
        term = sums["term"] * odds * (k - step + 1) / (n - k + step)
        return F.struct(term.alias("term"), (sums["total"] + term).alias("total"))

    total = F.aggregate(F.sequence(F.lit(1), terms), start, add)["total"]
    return first * F.when(terms >= 1, total).otherwise(1.0)


def select_cutoffs(measured: DataFrame, labels: DataFrame, allowed_share: float, error: float) -> DataFrame:
    """``stratum`` and the cutoff of each rule (null: the rule rejects nothing).

    ``labels`` has ``doc_id, quality``; documents labelled 1 are good. Together
    the rules reject at most ``allowed_share`` of a stratum's good documents,
    in all strata at once with a chance of at least ``1 - error``.
    """
    good = (measured.where(~F.col("base_failed"))
            .join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi"))
    # Cutoff k is (k / STEPS)^2: fine steps where most documents lie. A value
    # exceeds all cutoffs below its own step.
    step = lambda rule: F.ceil(F.sqrt(F.col(rule)) * STEPS).cast("int")
    values = good.select("stratum", F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), step(rule).alias("step"))
                                                        for rule in RULES))).alias("value"))
    counted = values.groupBy("stratum", "value.rule", "value.step").agg(F.count("*").alias("n"))
    sequences = (counted.groupBy("stratum", "rule").agg(F.sum("n").alias("total"))
                 .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(STEPS)))))
    down = Window.partitionBy("stratum", "rule").orderBy(F.col("step").desc())
    tested = (sequences.join(counted, ["stratum", "rule", "step"], "left")
              .withColumn("rejected", F.sum(F.coalesce("n", F.lit(0))).over(down) - F.coalesce("n", F.lit(0))))
    tests = max(1, counted.select("stratum").distinct().count() * len(RULES))
    allowed = allowed_share / len(RULES)
    holds = (F.col("rejected") <= F.col("total") * allowed) & (
        binomial_tail(F.col("total").cast("double"), F.col("rejected").cast("double"), allowed) <= error / tests)
    passed = (tested.withColumn("failures", F.sum((~holds).cast("int")).over(down)).where("failures = 0")
              .groupBy("stratum", "rule").agg(F.min("step").alias("step")))
    return passed.groupBy("stratum").agg(*(
        F.max(F.when(F.col("rule") == rule, F.pow(F.col("step") / STEPS, 2))).alias(f"most_{rule}") for rule in RULES))


def judge_documents(docs: DataFrame, labels: DataFrame, allowed_share: float = 0.04, error: float = 0.1,
                    id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """Counts, verdict and reasons for every document.

    A null or empty text has no words and fails the base rules. A null stratum
    is a stratum of its own. Rows that repeat an id are judged one by one; rows
    with a null id are judged too, but never serve as labelled ones. Without
    labels only the base rules reject. Other columns are not read.
    """
    measured = write_once(measure_documents(docs, id_column, text_column, stratum_column), "measures")
    cutoffs = write_once(select_cutoffs(measured, labels, allowed_share, error), "cutoffs")
    failed = [F.when(F.col(rule) > F.col(f"most_{rule}"), F.lit(rule)) for rule in RULES]
    return (measured.join(cutoffs, "stratum", "left")
            .select(F.col("doc_id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", F.array_compact(F.array(*failed)).alias("failed_rules"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))
