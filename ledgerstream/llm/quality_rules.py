"""Quality rules whose cutoffs provably reject few good documents.

Each rule turns away documents whose measure reaches a cutoff. Cutoffs are
chosen for every stratum of documents from labelled ones: a cutoff is allowed if
an exact binomial bound shows, at the given confidence, that at most a given
share of good documents reaches it. The allowed error is shared out over all
rules and strata tested together. Within a rule no further share is needed,
because stricter cutoffs are only allowed where all laxer ones are. The bound
holds for documents drawn independently, so a text and its near copies count once.

Everything here is Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.llm import text_statistics as stats
from ledgerstream.llm.line_templates import near_copies
from ledgerstream.llm.staging import staged, text_key

#: Measures of a document, as SQL over its counts.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "exclamations": "n_exclamations / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_words, 1)",
}


def _thousandths(measure: str) -> Column:
    return F.floor(1000 * F.expr(measure))


def document_counts(docs: DataFrame, stratum: Column) -> DataFrame:
    """doc_id, text_id, stratum and the counts of every row's whole text; a null text has no words."""
    text, words = F.col("text"), F.col("words")
    return docs.select("doc_id", stratum.cast("string").alias("stratum"), "text", stats.words(text).alias("words")).select(
        "doc_id", F.xxhash64(text_key(text)).alias("text_id"), F.coalesce("stratum", F.lit("")).alias("stratum"),
        F.size(words).cast("long").alias("n_words"),
        stats.word_characters(words).alias("word_chars"),
        stats.matches(text, stats.SYMBOLS).alias("n_symbols"),
        stats.matches(text, "!+").alias("n_exclamations"),
        stats.duplicate_lines(stats.lines_with_words(text)).alias("n_dup_lines"),
        stats.words_in_repeated_windows(stats.window_hashes(words)).alias("n_repeat_words"))


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series eight places on, where it is exact to nine digits."""
    m = n + 8.0
    series = m * F.log(m) - m + 0.5 * F.log(2 * math.pi * m) + 1 / (12 * m) - 1 / (360 * m * m * m)
    return series - sum((F.log(n + float(i)) for i in range(1, 9)), F.lit(0.0))


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """P(X <= hits) for X binomial(trials, rate); 1 if hits reach the mean.

    Below the mean the terms fall towards zero, so the sum starts at ``hits`` and
    may end twenty standard deviations further down.
    """
    k, n = hits.cast("double"), trials.cast("double")
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(rate) + (n - k) * math.log1p(-rate))
    steps = F.least(k, F.ceil(20 * F.sqrt(n * rate)) + 50).cast("long")

    def add(seen: Column, i: Column) -> Column:
        at = k - i.cast("double") + 1
        term = seen.term * at * (1 - rate) / ((n - at + 1) * rate)
        return F.struct(term.alias("term"), (seen.total + term).alias("total"))

    terms = F.when(steps >= 1, F.sequence(F.lit(1).cast("long"), steps)).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(terms, F.struct(first.alias("term"), first.alias("total")), add, lambda seen: seen.total)
    return F.when(k >= n * rate, 1.0).otherwise(total)


def certified_cutoffs(labelled: DataFrame, false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, <rule>...) with each rule's cutoff in thousandths, null where none is allowed.

    ``labelled`` has stratum, quality (1 good, 0 bad), the counts, and as
    ``document`` one value for all near copies of a text. They count as one
    document, which a cutoff turns away if it turns away any of them. With
    probability ``1 - error`` no stratum loses more than the share
    ``false_rejection`` of its good documents to all rules together. Of the
    allowed cutoffs a rule takes the one that turns away most bad documents
    net of good ones, the laxest of equals; with nothing to gain it has none.
    """
    measures = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _thousandths(m).alias("cutoff")) for r, m in RULES.items()]))
    different = (labelled.where("quality in (0, 1)").select("stratum", "quality", "document", measures.alias("m"))
                 .groupBy("stratum", "quality", "document", "m.rule").agg(F.max("m.cutoff").alias("cutoff")))
    counts = staged(different.groupBy("stratum", "rule", "cutoff")
                    .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")), "cutoff_counts")
    tests = max(1, counts.select("stratum").distinct().count() * len(RULES))
    rule = Window.partitionBy("stratum", "rule")
    reached = rule.orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, 0)
    allowed = (
        counts.withColumns({"all_good": F.sum("good").over(rule), "good": F.sum("good").over(reached), "bad": F.sum("bad").over(reached)})
        .where((F.col("cutoff") > 0) & (F.col("bad") > F.col("good")))
        .where(binomial_tail(F.col("good"), F.col("all_good"), false_rejection / len(RULES)) <= error / tests))
    best = F.max(F.struct((F.col("bad") - F.col("good")).alias("gain"), "cutoff"))
    chosen = allowed.groupBy("stratum", "rule").agg(best.alias("best"))
    return chosen.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == r, F.col("best.cutoff"))).alias(f"{r}_cutoff") for r in RULES])


def judge(docs: DataFrame, labels: DataFrame, stratum: Column, false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """Counts and verdict of every row of ``docs(doc_id, text, ...)``.

    ``base_failed`` marks texts under 50 words or more than half in repeated
    three-word windows; they are never kept and take no part in choosing cutoffs.
    ``labels`` has doc_id and quality. Rows with a null stratum form one of
    their own. Without labels every text that passes the base rules is kept.
    """
    counted = staged(document_counts(docs, stratum).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))), "document_counts")
    known = labels.select("doc_id", "quality").where("doc_id is not null")
    labelled = counted.where("not base_failed").join(known, "doc_id")
    texts = docs.select(F.xxhash64(text_key(F.col("text"))).alias("text_id"), "text").join(labelled.select("text_id").distinct(), "text_id", "left_semi")
    labelled = labelled.join(near_copies(texts), "text_id", "left").withColumn("document", F.coalesce("document", "text_id"))
    cutoffs = staged(certified_cutoffs(labelled, false_rejection, error), "cutoffs")
    passed = [F.coalesce(_thousandths(m) < F.col(f"{r}_cutoff"), F.lit(True)) for r, m in RULES.items()]
    kept = ~F.col("base_failed")
    for rule in passed:
        kept = kept & rule
    return counted.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "stratum")


def judged_documents(spark, sf_dir: str) -> DataFrame:
    """Verdicts on all documents in the folder ``sf_dir``, with cutoffs for each language."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"), F.col("lang"))
