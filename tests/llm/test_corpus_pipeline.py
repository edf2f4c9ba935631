"""The stages one after another, on made-up rows with oddities."""

import corpus_pipeline
from tests.llm.rows import DOCUMENTS


def test_stages(spark, tmp_path):
    plain = [f"the word{i} of that and number{i * 7} for this with name{i * 3} to end it " * (i % 9 + 3) for i in range(40)]
    rows = [(i, t, "en", "s", len(t), 1, "x", None) for i, t in enumerate(plain)]
    rows += [(100 + i, plain[i % 3], "en", "s", 1, 1, "x", None) for i in range(30)]
    rows += [(200, None, None, None, None, None, None, None), (201, "", None, None, 0, 1, "", 1), (202, "12 34", "en", "s", 5, 1, "x", 1),
             (203, "write to jo.doe@mail.example.com for the and of that", "en", "s", 5, 1, "x", 1)]
    docs = table = spark.createDataFrame(rows, DOCUMENTS)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns
    assert {r.doc_id for r in docs.collect()} == {*range(40), 203}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(40), 203}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_columns_with_any_name_keep_their_values(spark, tmp_path):
    names = ["row", "_row", "key", "_key", "cuts", "_cuts", "new", "_new", "found", "_found", "group", "component_id", "first"]
    docs = spark.createDataFrame([(i, f"some plain words of text number {i} for you", "en", *[f"{n}{i}" for n in names]) for i in range(3)],
                                 f"doc_id long, text string, lang string, {', '.join(f'`{n}` string' for n in names)}")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        assert {r.doc_id: tuple(r)[3:] for r in found.collect()}.items() <= {i: tuple(f"{n}{i}" for n in names) for i in range(3)}.items()
