"""End-to-end tests for the corpus pipeline, checking each stage against the previous stage's output."""

from collections import Counter
from pathlib import Path

import corpus_pipeline
from spendcast.llm.tables import DOCUMENT_COLUMNS, load_corpus
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_dicts,
    with_conflicting_columns,
)
from tests.stops import list_data_files


def collect_texts(docs_df):
    rows = collect_sorted_dicts(docs_df)
    assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
    return {row["doc_id"]: row["text"] for row in rows}, len(rows)


def test_each_stage_processes_previous_stage_output(spark, tiny, tmp_path, out):
    sample_df = load_corpus(spark, tiny)
    longest_doc = sample_df.orderBy(-sample_df.n_chars).first().asDict()
    edge_case_rows = [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_rows += [
        longest_doc,
        longest_doc | {"doc_id": None},
        longest_doc | {"doc_id": 10**6, "lang": None, "source": None},
    ]
    input_df = sample_df.unionByName(make_documents_df(spark, edge_case_rows))
    with_conflicting_columns(input_df, "score", "kept", "epoch").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    chunks = collect_sorted_dicts(corpus_pipeline.run(spark, str(tmp_path), out))
    stage_outputs = (
        collect_texts(spark.read.parquet(f"{out}/{name}/*"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    (
        (identified, _),
        (deduplicated, deduplicated_count),
        (pseudonymized, _),
        (mixed, mixed_count),
    ) = stage_outputs
    raw, _ = collect_texts(input_df)

    assert identified.items() <= raw.items() and not {-1, -2, -3, -7} & set(identified)
    assert {
        doc_id for doc_id, text in raw.items() if len(brute_force.tokenize(text)) >= 200
    } <= set(identified)
    del identified[None]
    assert deduplicated == {
        row[0]: identified[row[0]]
        for row in brute_force.near_duplicates(identified)
        if row[3]
    }
    assert deduplicated_count == len(deduplicated) < len(identified)
    assert pseudonymized.keys() == deduplicated.keys() and all(
        pseudonymized[doc_id] != deduplicated[doc_id]
        for doc_id in deduplicated
        if "@" in deduplicated[doc_id]
    )

    word_counts = [
        sum(len(brute_force.tokenize(text)) for text in texts.values())
        for texts in (mixed, pseudonymized)
    ]
    assert (
        mixed.items() < pseudonymized.items()
        and mixed_count == len(mixed)
        and word_counts[0] >= 0.799 * word_counts[1]
    )
    packed_token_counts = Counter()
    for chunk in chunks:
        packed_token_counts[chunk["doc_id"]] += len(chunk["ids"]) // 4
    assert (
        packed_token_counts
        == {chunk["doc_id"]: chunk["doc_tokens"] for chunk in chunks}
        and packed_token_counts.keys() == mixed.keys()
    )


def test_empty_input_returns_no_rows_and_interrupted_run_resumes(spark, tmp_path, out):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    Path(out, "pii/attempt-0").mkdir(parents=True)
    assert corpus_pipeline.run(spark, str(tmp_path), out).count() == 0
    written_files = list_data_files(out)
    assert (
        corpus_pipeline.run(spark, str(tmp_path), out).count() == 0
        and list_data_files(out) == written_files
    )
