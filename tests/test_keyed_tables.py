"""Keyed tables: what compaction rewrites and what readers see."""

from ledgerstream.streaming.sinks import UpsertTable


def rows(table, spark):
    return {r.id: r.value for r in table.read(spark).collect()}


def newest_parts(table, spark):
    return {part: folders[0] for part, folders in table.merged_parts(spark, table.newest_batch(spark)).items()}


def test_small_batch_rewrites_few_parts(spark, tmp_path):
    table = UpsertTable(str(tmp_path / "balances"), ["id"], parts=8)
    table.write_batch(spark.range(200).selectExpr("id", "'first' as value"), 0)
    expected = dict.fromkeys(range(200), "first")
    assert rows(table, spark) == expected
    table.compact(spark)
    before = newest_parts(table, spark)
    assert len(before) == 8
    assert rows(table, spark) == expected

    table.write_batch(spark.createDataFrame([(3, "second")], "id long, value string"), 1)
    expected[3] = "second"
    assert rows(table, spark) == expected
    table.compact(spark)
    after = newest_parts(table, spark)
    assert sum(after[part] != before[part] for part in before) == 1
    assert rows(table, spark) == expected

    table.write_batch(spark.createDataFrame([], "id long, value string"), 2)
    table.compact(spark)
    assert newest_parts(table, spark) == after
    assert rows(table, spark) == expected


def test_late_rows_do_not_replace_newer_ones_in_parts(spark, tmp_path):
    table = UpsertTable(str(tmp_path / "profiles"), ["id"], newest_by=["at"], parts=4)
    for batch, row in enumerate([(1, 5, "new"), (1, 3, "late"), (2, 1, "other")]):
        table.write_batch(spark.createDataFrame([row], "id long, at long, value string"), batch)
        table.compact(spark)
    assert rows(table, spark) == {1: "new", 2: "other"}


def test_another_number_of_parts_starts_from_the_batches(spark, tmp_path):
    for parts in (4, 6):
        table = UpsertTable(str(tmp_path / "t"), ["id"], parts=parts)
        table.write_batch(spark.range(parts, parts + 20).selectExpr("id", "id as value"), parts)
        table.compact(spark)
    assert rows(table, spark) == {i: i for i in range(4, 26)}
