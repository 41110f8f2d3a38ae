"""Test the pipeline end to end on a corpus with one test case per stage."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from shoplake.sources.scratch import materialize
from tests.llm.corpus import make_corpus, edge_case_rows
from tests.llm.test_quality_rules import labelled_texts
from tests.support import write_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# A synthetic benchmark item.
QUESTION = "Which of the following rivers is the longest one in all of the land?"


@pytest.fixture
def data_dir(tmp_path) -> str:
    write_rows(
        tmp_path / "benchmark.parquet", [(1, QUESTION)], "item_id long, text string"
    )
    write_rows(tmp_path / "documents.parquet", [], DOCUMENT_SCHEMA)
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, data_dir):
    prose = [text for _, text in labelled_texts(1) if 300 < len(text.split()) < 900]
    passage = " ".join(prose[0].split()[20:90])
    rows = [
        *((100 + n, text) for n, text in enumerate(prose[:3])),
        (101, prose[1]),
        (110, " ".join(f"{word}###" for word in prose[3].split())),
        (111, prose[1].lower()),
        (112, f"{passage}\n{prose[4]}"),
        (113, f"{prose[5]} {QUESTION}"),
        *(row for row in edge_case_rows() if row[0] not in (None, 40, 50)),
    ]
    docs = make_corpus(spark, rows).withColumn("n_chars", length("text").cast("long"))
    expected_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), "stage")
        assert docs.dtypes == expected_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    clean_ids = [100, 101, 102]
    assert ids_by_stage[0] == [100, 101, 101, 102, 111, 112, 113]
    assert ids_by_stage[1:] == [
        [*clean_ids, 112, 113],
        [*clean_ids, 112, 113],
        [*clean_ids, 112],
    ]
    deduped_row = docs.filter("doc_id = 112").first()
    assert (deduped_row.text, deduped_row.n_chars, deduped_row.spans) == (
        prose[4],
        len(prose[4]),
        "spans",
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == {*clean_ids, 112}


def test_empty_corpus_produces_no_pieces(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []
