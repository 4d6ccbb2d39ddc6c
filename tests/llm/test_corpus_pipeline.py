from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from arrival_stability.llm.corpus import stored
from arrival_stability.sources.dataset import read_table
from tests.llm.corpora import make_documents_df, make_edge_case_documents, make_text


def run_stages(spark, docs, sf_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = stored(stage(spark, docs, sf_dir), name)
    return results


@pytest.fixture(scope="module")
def planted(spark, medium_folder):
    benchmark_text = read_table(spark, medium_folder, "benchmark").first().text
    toxic_labels_df = read_table(spark, medium_folder, "labels").filter("toxic = 1")
    toxic_rows = (
        read_table(spark, medium_folder, "documents")
        .join(toxic_labels_df, "doc_id")
        .orderBy("doc_id")
        .take(8)
    )
    rows = [
        (1, make_text(200, "clean")),
        (2, " ".join(row.text for row in toxic_rows)),
        (3, make_text(200, "clean").replace(" ", "\n")),
        (4, f"{make_text(30, 4)} four {make_text(60, 'passage')}"),
        (5, f"{make_text(30, 5)} five {make_text(60, 'passage')}"),
        (6, make_text(60, "passage")),
        (7, f"{make_text(30, 7)} {benchmark_text}"),
        *make_edge_case_documents(),
    ]
    extra_columns = {
        name: F.lit(name)
        for name in ("row", "original", "spans", "score", "matches", "col", "length")
    }
    docs = make_documents_df(spark, rows).withColumns(
        {"n_chars": F.length("text").cast("long"), **extra_columns}
    )
    return docs, run_stages(spark, docs, medium_folder)


def test_each_stage_drops_expected_documents(planted):
    docs, results = planted
    id_counts = [
        Counter(row.doc_id for row in df.collect()) for df in (docs, *results.values())
    ]
    dropped = [before - after for before, after in zip(id_counts, id_counts[1:])]
    assert dropped == [
        Counter(expected_ids)
        for expected_ids in ([2], [3, 901, 902, None, None, 906, 2**62], [6], [7], [])
    ]


def test_preserves_schema_and_only_modifies_documents_with_duplicate_passages(planted):
    docs, results = planted
    assert all(
        df.dtypes == docs.dtypes for name, df in results.items() if name != "packing"
    )
    (changed_row,) = results["decontamination"].exceptAll(docs).collect()
    assert changed_row[:3] == (5, f"{make_text(30, 5)} five ", len(changed_row.text))


def test_all_stages_handle_empty_input(spark, small_folder):
    empty_df = read_table(spark, small_folder, "documents").limit(0)
    assert all(
        df.isEmpty() for df in run_stages(spark, empty_df, small_folder).values()
    )


def test_run_retains_most_documents_and_packs_all_their_tokens(spark, small_folder):
    pieces_df = corpus_pipeline.run(spark, small_folder)
    token_counts = (
        pieces_df.groupBy("doc_id", "doc_tokens")
        .agg(F.sum(F.length("ids") / 4))
        .collect()
    )
    assert all(expected == packed for _, expected, packed in token_counts)
    assert (
        0.6
        < len(token_counts) / read_table(spark, small_folder, "documents").count()
        < 0.95
    )
