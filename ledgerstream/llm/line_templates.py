"""Dropping boilerplate lines by their log template.

Lines are sorted into a tree of fixed depth, as log parsers do: by token count,
then by leading tokens, with any token that holds a digit taken as a variable
field. In a leaf, a line of some length also stands for four templates, each
with a quarter of its other tokens as one more variable field. A template is
boilerplate if it recurs in documents that are otherwise different. Near copies
count as one document, which is what sets a licence line apart from the lines of a
document that was copied many times over.

Everything here is Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.components import connected_components
from ledgerstream.llm.staging import staged, text_key, unused_name
from ledgerstream.llm.text_statistics import SPACES, once, window_hashes, words

#: Levels of the tree below the token count.
LEADING_TOKENS = 2
#: Shorter lines recur by their exact tokens only.
LEAST_TOKENS = 4
#: From this length on a stretch of plain words may vary too.
GENERAL_TOKENS = 12
STRETCHES = 4
VARIABLE = "<*>"
#: How many different documents make a line boilerplate, by its least number of plain words.
#: The less a line says, the likelier it recurs by chance.
DOCUMENTS_NEEDED = {8: 2, 4: 3, 0: 12}
#: Smallest window hashes that stand for a text, and how many of them are looked up to find its near copies.
SKETCH = 32
LOOKED_UP = 8


def _templates(tokens: Column, line: Column) -> Column:
    """Keys of the templates that a line is an instance of; none for a short line without letters."""
    n = F.size(tokens)
    leaf = [n, *[F.get(tokens, F.lit(i)) for i in range(LEADING_TOKENS)]]

    def stretch(part: int) -> Column:
        begin, end = (F.floor((n - LEADING_TOKENS) * p / STRETCHES).cast("int") + LEADING_TOKENS for p in (part, part + 1))
        return F.xxhash64(F.slice(tokens, begin + 1, end - begin))

    def without_each(stretches: Column) -> Column:
        return F.array(*[F.xxhash64(*leaf, F.lit(part), *[F.get(stretches, F.lit(p)) for p in range(STRETCHES) if p != part]) for part in range(STRETCHES)])

    return (F.when(n >= GENERAL_TOKENS, once(F.array(*[stretch(p) for p in range(STRETCHES)]), without_each))
            .when(n >= LEAST_TOKENS, F.array(F.xxhash64(*leaf, tokens)))
            .when(line.rlike(r"\p{L}"), F.array(F.xxhash64(n, words(line)))).otherwise(F.array().cast("array<bigint>")))


def _with_fields(text: Column) -> Column:
    """The text with every token that holds a digit as a variable field."""
    return F.regexp_replace(text, rf"(?<![^{SPACES}])[^{SPACES}0123456789]*+[0123456789][^{SPACES}]*+", VARIABLE)


def parsed_lines(docs: DataFrame) -> DataFrame:
    """(text_key, text_id, line, templates, needed) of every line that has templates.

    ``needed`` is the number of different documents that make the line boilerplate.
    """
    def needed(tokens: Column) -> Column:
        plain = F.size(F.array_remove(tokens, VARIABLE))
        return F.coalesce(*[F.when(plain >= least, F.lit(n)) for least, n in DOCUMENTS_NEEDED.items()])

    def describe(lines: Column) -> Column:
        return F.transform(F.split(_with_fields(F.col("text")), "\n"), lambda fields, i: once(words(fields), lambda tokens: F.struct(
            _templates(tokens, F.get(lines, i)).alias("templates"), needed(tokens).alias("needed"))))

    described = once(F.split("text", "\n"), describe)
    return (docs.where("text is not null").select(text_key(F.col("text")).alias("text_key"), F.posexplode(described).alias("line", "parsed"))
            .select("text_key", F.xxhash64("text_key").alias("text_id"), "line", "parsed.*").where(F.size("templates") > 0))


def near_copies(docs: DataFrame) -> DataFrame:
    """(text_id, document) of texts that have near copies; those of one document are near copies of each other.

    A text's sketch is its smallest hashes of three words in a row, numbers
    taken as equal. Texts are near copies if half of their sketches agree.
    Each is compared with one text for each hash that is looked up, so
    a group of any size costs no more than its number of texts.
    """
    sketch = F.slice(F.sort_array(F.array_distinct(window_hashes(words(_with_fields(F.col("text")))))), 1, SKETCH)
    sketches = staged(docs.select("text_id", sketch.alias("sketch")).dropDuplicates(["text_id"]), "sketches")
    keys = sketches.select("text_id", F.explode(F.slice("sketch", 1, LOOKED_UP)).alias("hash"))
    first = keys.groupBy("hash").agg(F.min("text_id").alias("a"), F.max("text_id").alias("z")).where("a < z")
    pairs = keys.join(first, "hash").select(F.col("text_id").alias("b"), F.explode(F.array("a", "z")).alias("a")).where("a <> b").distinct()
    both = (pairs.join(sketches.select(F.col("text_id").alias("a"), F.col("sketch").alias("one")), "a")
            .join(sketches.select(F.col("text_id").alias("b"), F.col("sketch").alias("two")), "b"))
    alike = 2 * F.size(F.array_intersect("one", "two")) >= F.greatest(F.size("one"), F.size("two"))
    return connected_components(both.where(alike).select("a", "b")).select(F.col("node").alias("text_id"), F.col("component").alias("document"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """(text_key, line) of every line with a template that recurs in enough different documents."""
    lines = staged(parsed_lines(docs), "parsed_lines")
    each = lines.select("text_key", "text_id", "line", "needed", F.explode("templates").alias("template"))
    shared = each.groupBy("template").agg(F.min("text_id").alias("a"), F.max("text_id").alias("z")).where("a < z").select("template")
    hits = staged(each.join(shared, "template", "left_semi"), "shared_lines")
    texts = docs.where("text is not null").select(F.xxhash64(text_key(F.col("text"))).alias("text_id"), "text")
    copies = near_copies(texts.join(hits.select("text_id").distinct(), "text_id", "left_semi"))
    held = hits.groupBy("template", "text_id").agg(F.max("needed").alias("needed")).join(copies, "text_id", "left")
    recurring = (held.groupBy("template", F.coalesce("document", "text_id").alias("document")).agg(F.max("needed").alias("needed"))
                 .groupBy("template").agg(F.count("*").alias("documents"), F.max("needed").alias("needed")).where("documents >= needed"))
    return hits.join(recurring, "template", "left_semi").select("text_key", "line")


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``, and their number as ``dropped_lines``.

    Every row stays, with an empty text if it held boilerplate only. Texts
    without any, and null texts, are left as they are. Equal texts are treated
    alike, whatever the other columns hold.
    """
    key, cut = unused_name(docs, "key"), unused_name(docs, "cuts")
    cuts = staged(recurring_lines(docs).groupBy("text_key").agg(F.collect_set("line").alias(cut)), "cut_lines")

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(cut))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col(cut).isNull(), F.col("text")).otherwise(once(F.split("text", "\n"), rest))
    others = [c for c in docs.columns if c != "dropped_lines"]
    return (docs.select(*others, text_key(F.col("text")).alias(key)).join(cuts.withColumnRenamed("text_key", key), key, "left")
            .select(*[text.alias("text") if c == "text" else c for c in others],
                    F.coalesce(F.size(cut), F.lit(0)).alias("dropped_lines")))


def documents_without_boilerplate(spark, sf_dir: str) -> DataFrame:
    """All documents in the folder ``sf_dir`` without their recurring lines."""
    return drop_recurring_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
