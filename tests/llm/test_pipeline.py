"""Test the corpus pipeline end to end."""

import pytest

from corpus_pipeline import STAGES, run
from riskloom.llm.corpus import read_documents
from riskloom.storage.files import exists
from riskloom.storage.workspace import checkpoint_rows
from tests.comparing import rows_of
from tests.llm.conftest import write_corpus
from tests.llm.made_up import (
    collect_multiset,
    odd_documents,
    generate_text,
    replace_random_words,
)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean_docs = {1_000 + i: generate_text(1_000 + i, 200, line=40) for i in range(20)}
    dirty_docs = {
        900: generate_text(900, 200).replace(" ", "*** "),
        901: clean_docs[1_001],
        2_000: replace_random_words(clean_docs[1_002], 1, 2),
        2_001: f"{generate_text(2_001, 100)} {' '.join(clean_docs[1_003].split(' ')[50:110])} {generate_text(2_002, 100)}",
    }
    input_corpus = write_corpus(
        tmp_path, [*odd_documents(), *clean_docs.items(), *dirty_docs.items()]
    )
    packed_df = run(spark, input_corpus.folder, f"{tmp_path}/out")

    *stage_dfs, _ = (spark.read.parquet(f"{tmp_path}/out/{name}") for name, _ in STAGES)
    assert all(
        df.dtypes == read_documents(spark, input_corpus.folder).dtypes
        for df in stage_dfs
    )
    outputs = [
        dict(rows_of(df.where("doc_id BETWEEN 900 AND 2001"), "doc_id text"))
        for df in stage_dfs
    ]
    assert [sorted(dirty_docs.keys() & output) for output in outputs] == [
        [901, 2_000, 2_001],
        [2_000, 2_001],
        [2_001],
        [2_001],
    ]
    assert (
        clean_docs.items() <= outputs[-1].items()
        and outputs[-1][2_001]
        == f"{generate_text(2_001, 100)}  {generate_text(2_002, 100)}"
    )
    assert stage_dfs[-1].where("n_chars != length(text)").isEmpty()
    assert collect_multiset(packed_df.where("piece = 0"), "doc_id") == collect_multiset(
        stage_dfs[-1], "doc_id"
    )


def test_handles_empty_input(spark, empty):
    packed_df = run(spark, empty.folder)
    assert packed_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    checkpoint_files = []

    def fake_stage(spark, docs, sf_dir):
        checkpointed_df = checkpoint_rows(docs)
        checkpoint_files.append(checkpointed_df.inputFiles()[0])
        if len(checkpoint_files) == 3:
            raise InterruptedError
        return checkpointed_df.withColumn("doc_id", checkpointed_df.doc_id + 1)

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [(name, fake_stage) for name in "abc"]
    )
    input_dir = write_corpus(tmp_path, [(0, "one"), (10, "two")]).folder
    with pytest.raises(InterruptedError):
        run(spark, input_dir, f"{tmp_path}/out")
    assert (
        rows_of(run(spark, input_dir, f"{tmp_path}/out"), "doc_id") == [(3,), (13,)]
        and len(checkpoint_files) == 4
    )
    (tmp_path / "documents.parquet" / "0.parquet").unlink()
    assert (
        rows_of(run(spark, input_dir, f"{tmp_path}/out"), "doc_id") == [(13,)]
        and len(checkpoint_files) == 7
    )
    assert not any(exists(spark, path) for path in checkpoint_files)
