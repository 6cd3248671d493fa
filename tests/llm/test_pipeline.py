import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridtally.storage.workspace import stage_to_parquet
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    replace_words,
    make_df,
    make_text,
)

# The insult and the password are synthetic test data.
TOXIC_DOCS = [(n, f"quabbrock {make_text(n)} quabbrock") for n in range(100, 120)]
SECRET_DOC = (302, f"{make_text(302)} password = hunter2hunter2")
CLEAN_DOCS = [(n, make_text(n)) for n in range(120, 300)]
NEAR_DUPLICATE_DOC = (300, replace_words(make_text(120), 0))
CONTAMINATED_DOC = (301, f"{make_text(301)} {make_text(1000, 30)}")


@pytest.fixture
def folder(tmp_path):
    labels = [*((n, 1, 1) for n, _ in TOXIC_DOCS), *((n, 1, 0) for n, _ in CLEAN_DOCS)]
    items = [(1, make_text(1000, 30))]
    return corpus.write_corpus(
        tmp_path, documents=TOXIC_DOCS + CLEAN_DOCS, labels=labels, benchmark=items
    )


def test_each_stage_transforms_previous_stage_output(spark, folder):
    rows = [
        *EDGE_CASE_ROWS,
        *TOXIC_DOCS,
        *CLEAN_DOCS,
        CLEAN_DOCS[1],
        NEAR_DUPLICATE_DOC,
        CONTAMINATED_DOC,
        SECRET_DOC,
        (None, make_text(303)),
    ]
    docs_df = make_df(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    input_dtypes = docs_df.dtypes
    results = [index_by_doc_id(docs_df)]

    for _, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage_to_parquet(run_stage(spark, docs_df, folder))
        results.append(index_by_doc_id(docs_df))

    dropped_ids = [
        set(before) - set(after) for before, after in zip(results, results[1:])
    ]
    assert dropped_ids == [set(range(100, 120)), {300, 2**62}, {301}, set(), set()]
    assert [n for n in results[4] if results[4][n] != results[3][n]] == [302]
    assert results[4][302]["text"].endswith("password = [SECRET]")
    assert results[4][302]["n_chars"] == len(results[4][302]["text"])
    assert docs_df.count() == len(results[5]) and all(
        row["lossless"] for row in results[5].values()
    )


def test_empty_tables_return_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, corpus.write_corpus(tmp_path))

    assert "lossless" in result_df.columns and result_df.count() == 0
