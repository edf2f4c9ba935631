"""Boilerplate goes and document text stays, on made-up corpora."""

import re
import time

from pyspark.sql import functions as F

from ledgerstream.llm.line_templates import VARIABLE, _with_fields, drop_recurring_lines
from ledgerstream.llm.text_statistics import words
from tests.llm.rows import documents


def text(i, lines=3):
    return [" ".join(f"w{chr(97 + (i * 7 + j) % 26)}{chr(97 + (i * j) % 26)}{'x' * (i % 5)}" for j in range(5 + (i * 3 + k) % 40)) for k in range(lines)]


def cleaned(spark, docs):
    return {r.doc_id: r for r in drop_recurring_lines(documents(spark, docs)).collect()}


def test_recurring_templates_go(spark):
    fixed = "Published under licence version {} of the year {}."
    wordy = "This page was last edited by {} and may be used under the terms that the site states below"
    own = {i: text(i) for i in range(60)}
    docs = {i: "\n".join([fixed.format(i, 1990 + i), own[i][0], wordy.format("ana bob cleo dan".split()[i % 4]), *own[i][1:]]) for i in own}
    found = cleaned(spark, docs)
    assert {i: found[i].text for i in docs} == {i: "\n".join(own[i]) for i in own}
    assert all(r.dropped_lines == 2 for r in found.values())


def test_fixed_blocks_and_short_lines_go(spark):
    block = ["", "The shop is open on all days but Sunday and closes at noon", "Orders are sent out on the day after they were paid",
             "Goods can be given back within a month of their purchase", "", "All rights reserved."]
    own = {i: text(i, 8) for i in range(30, 60)}
    found = cleaned(spark, {i: "\n".join([*own[i], *block]) for i in own})
    assert {i: r.text for i, r in found.items()} == {i: "\n".join([*own[i], "", ""]) for i in own}


def test_passage_of_two_documents_goes_unless_they_are_near_copies(spark):
    passage = " ".join(f"passage{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(20))
    own = {i: text(i, 8) for i in (31, 47, 58)}
    docs = {i: "\n".join([*own[i][:4], passage, *own[i][4:]]) for i in (31, 47)}
    copy = "\n".join(own[58])
    docs |= {2: copy, 3: copy + "\nand one more line at the end"}
    found = cleaned(spark, docs)
    assert {i: r.text for i, r in found.items()} == docs | {i: "\n".join(own[i]) for i in (31, 47)}


def test_copies_of_a_document_keep_their_lines(spark):
    docs = {i: "\n".join(text(3, 12)) for i in range(200)}
    docs |= {500 + i: "\n".join([*text(5, 6), f"edited {chr(97 + i % 26)} at the end of it", *text(9, 6)]) for i in range(60)}
    found = cleaned(spark, docs)
    assert all(found[i].text == docs[i] and not found[i].dropped_lines for i in docs)


def test_refrain_of_one_text_stays(spark):
    own = text(4, 80)
    docs = {0: "\n".join(f"{line}\nand so the river runs on" for line in own), 1: "\n".join(text(6, 20))}
    assert {i: r.text for i, r in cleaned(spark, docs).items()} == docs


def test_odd_rows(spark):
    docs = {0: None, 1: "", 2: "\n\n", 3: "x" * 100_000, 4: "a b c d\r\n\ta  b ", 5: "\n".join(text(8, 3000))}
    found = cleaned(spark, docs)
    assert {i: found[i].text for i in docs} == docs
    assert cleaned(spark, []) == {}
    table = documents(spark, docs)
    assert drop_recurring_lines(table).columns == [*table.columns, "dropped_lines"]


def test_tokens_with_digits_are_fields(spark):
    text = "a1 1a\tb2b\x0bplain\x0c9\r\n7\xa0x\u2003y é٣ ab\x1c3 \n\n -0- no"
    found = documents(spark, [text]).select(_with_fields(F.col("text"))).first()[0]
    assert found == re.sub("[^ \t\n\x0b\x0c\r]+", lambda m: VARIABLE if re.search("[0-9]", m[0]) else m[0], text)


def test_finding_fields_takes_little_more_than_finding_words(spark):
    table = spark.range(0, 300, 1, 2).select(F.repeat(F.concat(F.lit("lines of plain words and a field "), "id", F.lit("\n")), 2000).alias("text"))

    def seconds(column):
        begun = time.perf_counter()
        table.select(column).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - begun

    fields, split = (min(seconds(c) for _ in range(5)) for c in (_with_fields(F.col("text")), words(F.col("text"))))
    assert fields < 2 * split
