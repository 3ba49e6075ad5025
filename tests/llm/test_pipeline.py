"""End-to-end tests for the corpus pipeline, with each stage's output feeding the next."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from clickledger.llm import bpe
from clickledger.llm.corpus import materialize
from clickledger.llm.simhash import near_duplicates
from clickledger.llm.substring_dedup import remove_repeated_words
from tests.llm.support import (
    SCHEMA,
    make_corpus_df,
    make_document,
    make_documents,
    random_lines,
    random_text,
    split_words,
)
from tests.support import assert_same_rows


def test_each_stage_removes_its_target_content(spark, vocabulary, tmp_path):
    benchmark_item = random_text(900, 20)
    long_line = random_text(901, 3000)
    rows = [
        *(
            make_document(n, f"{random_lines(n, 6)}\nAll rights reserved.")
            for n in range(1, 8)
        ),
        make_document(10, "too short"),
        make_document(11, random_lines(1, 6), source="mirror"),
        make_document(12, f"{random_lines(2, 4)}\n{random_lines(12, 5)}"),
        make_document(13, long_line),
        make_document(14, f"{long_line} indeed"),
        make_document(15, f"{random_lines(15, 5)} {benchmark_item.upper()}"),
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )
    result = bpe.decode(corpus_pipeline.run(spark, str(tmp_path)), vocabulary)
    assert {row.doc_id: row.text for row in result.collect()} == {
        **{n: random_lines(n, 6) for n in range(1, 8)},
        12: random_lines(12, 5),
        13: long_line,
    }


def test_stages_preserve_schema_on_edge_cases(
    spark, awkward_rows, sample_dir, tmp_path
):
    shutil.copy(f"{sample_dir}/benchmark.parquet", tmp_path)
    docs = input_docs = make_corpus_df(spark, awkward_rows)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
    output_ids = [row.doc_id for row in docs.collect()]
    has_words = any(split_words(row["text"]) for row in awkward_rows)
    assert (
        output_ids.count(20)
        == output_ids.count(None)
        == output_ids.count(16)
        == has_words
    )
    assert not {8, 9, 10, 11} & set(output_ids)


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_words])
def test_task_retries_do_not_change_results(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")

    docs = make_corpus_df(
        spark, make_documents(random_lines(n % 5, 3) for n in range(15))
    ).select(SCHEMA.names)
    retried_df = operator(docs.mapInArrow(fail_first_attempt, docs.schema))
    assert_same_rows(retried_df.collect(), operator(docs).collect())
