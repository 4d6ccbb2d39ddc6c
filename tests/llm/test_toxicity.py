"""Tests for the toxicity classifier. All "toxic" terms are made-up words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrival_stability.llm import kneser_ney, queries, toxicity
from arrival_stability.session import create_small_df
from arrival_stability.sources.dataset import read_table, table_path
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_documents,
    make_text,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(num_words, seed, endings=SYLLABLES[:12]):
    rng = random.Random(str(seed))
    tokens = words(num_words, seed)
    for pos in rng.sample(range(num_words), num_words // 25):
        tokens[pos] = "grrrk" + rng.choice(endings)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_toxic_text(100, n) if n % 5 == 0 else make_text(100, n))
        for n in range(400)
    ] + make_edge_case_documents(100)
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (900, 0),
        (906, 0),
    ]
    return toxicity.fit(
        make_documents_df(spark, rows), create_small_df(spark, labels, LABELS_SCHEMA)
    )


def test_probabilities_of_both_models_sum_to_one_in_every_context(model):
    tables = kneser_ney.LogProbTables(*model.tables.value)
    unknown_token = 2**31 - 1
    next_tokens = np.append(tables.tokens, unknown_token)
    scorer = kneser_ney.LikelihoodScorer(tables)
    for context in {
        kneser_ney.START,
        unknown_token,
        *(tables.bigrams >> kneser_ney.TOKEN_BITS).tolist(),
    }:
        log_probs = scorer.log_probabilities(
            np.full(len(next_tokens), context), next_tokens
        )
        assert np.exp(log_probs.astype(float)).sum(axis=0) == pytest.approx(
            [1, 1], abs=1e-4
        )


def test_scores_unseen_documents_on_full_text_and_word_stems(spark, model):
    rows = [
        (1, make_toxic_text(100, "new")),
        (2, make_toxic_text(20_000, "long").upper()),
        (3, make_toxic_text(100, "unseen endings", endings=["qq", "zzz"])),
        (4, make_text(3000, "clean start") + " grrrkba" * 200),
        (5, make_text(20_000, "one slip") + " grrrkba"),
        *make_edge_case_documents(),
    ]
    scored_rows = toxicity.with_toxicity(
        make_documents_df(spark, rows), model
    ).collect()
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == {1, 2, 3, 4}
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.score for row in scored_rows if row.doc_id in (900, 901, 902)} == {0}
    assert sorted(
        map(
            tuple, toxicity.drop_toxic(make_documents_df(spark, rows), model).collect()
        ),
        key=repr,
    ) == sorted(rows[4:], key=repr)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_drops_nothing_when_trained_without_toxic_examples(spark, labels):
    docs_df = make_documents_df(
        spark, [(1, make_text(50, 1)), (2, make_toxic_text(50, 2))]
    )
    assert (
        toxicity.drop_toxic(
            docs_df,
            toxicity.fit(docs_df, create_small_df(spark, labels, LABELS_SCHEMA)),
        ).count()
        == 2
    )


def test_training_selection_drops_only_exact_and_near_duplicates(spark):
    shared_prefix = make_text(100, "shared")
    original = make_text(200, "original")
    distinct_texts = [f"{shared_prefix} {make_text(100, n)}" for n in range(100)]
    texts = [
        *distinct_texts,
        *distinct_texts[:20],
        *(f"{original} edit{n}" for n in range(30)),
    ]
    labels_df = create_small_df(
        spark, [(n, 0) for n in range(len(texts))], LABELS_SCHEMA
    )
    examples_df = toxicity._select_training_examples(
        make_documents_df(spark, list(enumerate(texts))),
        labels_df,
        toxicity.MAX_EXAMPLES,
    )
    selected_texts = [row.text for row in examples_df.collect()]
    assert len(set(selected_texts) & set(distinct_texts)) == 100
    assert len(selected_texts) == 101


def test_pruning_keeps_rare_discriminative_ngrams(spark):
    # "zork" and "blip" are neutral as unigrams; only the bigram "zork blip" is toxic.
    endings = ["grrrk"] * 8 + ["zork blip"] * 8 + ["blip zork"] * 184 + [""] * 200
    docs_df = make_documents_df(
        spark,
        [(n, f"{make_text(100, n)} {ending}") for n, ending in enumerate(endings)],
    )
    labels_df = create_small_df(
        spark, [(n, int(n < 16)) for n in range(len(endings))], LABELS_SCHEMA
    )
    pruned_model = toxicity.fit(docs_df, labels_df, max_entries=20)
    scored_df = toxicity.with_toxicity(
        make_documents_df(spark, [(1, "grrrk"), (2, "zork blip"), (3, "blip zork")]),
        pruned_model,
    )
    assert {row.doc_id for row in scored_df.collect() if row.score >= 0.5} == {1, 2}


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_folder):
    scored_df = queries.toxicity_scores(spark, large_folder).filter("held_out")
    rows = scored_df.join(read_table(spark, large_folder, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, medium_folder, tmp_path):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = read_table(spark, medium_folder, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(table_path(str(tmp_path), "labels"))
    read_table(spark, medium_folder, "documents").repartition(5).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    expected, actual = (
        sorted(queries.toxicity_scores(spark, data_dir).collect())
        for data_dir in (medium_folder, str(tmp_path))
    )
    assert expected == actual
