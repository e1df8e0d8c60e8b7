"""Test the rule ensemble's held-out accuracy and the counts and verdicts of the unsupervised quality rules."""

import math
import operator
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, expr, when

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan
from twofold.llm import queries
from twofold.llm.quality_classifier import Rule, RuleEnsemble, RuleSettings
from twofold.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon_distance,
    build_language_profiles,
)
from twofold.llm.text_statistics import text_statistics
from twofold.plans.tables import read_table
from twofold.runtime import create_small_df

LABEL_SCHEMA = "doc_id bigint, quality int"
DOCUMENT_WITH_LANG_SCHEMA = "doc_id bigint, text string, lang string"
METHOD_COLUMNS = ("kept", "character_distance", "word_distance")


@pytest.fixture(scope="module")
def corpus(spark, medium_tables):
    return read_table(spark, medium_tables, "documents")


@pytest.fixture(scope="module")
def labels(spark, medium_tables):
    return read_table(spark, medium_tables, "labels")


@pytest.fixture(scope="module")
def model(spark, corpus, medium_tables):
    return queries.fit_quality_model(spark, corpus, medium_tables)


@pytest.fixture(scope="module")
def profiles(corpus):
    return build_language_profiles(corpus)


def test_sparse_ensemble_has_high_recall_on_held_out_documents(model, corpus, labels):
    held_out = model.score(corpus).join(labels, "doc_id").filter(queries.is_held_out())
    recalls = dict(
        held_out.groupBy("quality").agg(avg(expr("int(predicted = quality)"))).collect()
    )
    assert recalls[1] >= 0.98 and recalls[0] >= 0.9
    assert 0 < len(model.weights) < 60 and " if " in str(model)


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, model, corpus, labels, tmp_path
):
    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    corpus.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = dict(
        queries.quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert scores == pytest.approx(
        dict(model.score(corpus).select("doc_id", "score").collect()), abs=1e-6
    )


def test_compiled_expression_sums_rule_weights_on_edge_case_rows(spark, model):
    rows = [(None, text, "old", 1) for text in EDGE_CASE_TEXTS] * 2
    docs = create_small_df(
        spark, rows, "doc_id bigint, text string, score string, _statistics int"
    )
    scored = model.score(docs)
    assert (
        scored.columns == [*docs.columns, "predicted"]
        and get_physical_plan(scored).count("ArrowEvalPython") == 1
    )
    comparators = {"<=": operator.le, ">": operator.gt}
    actual = scored.withColumn("stats", text_statistics("text")).collect()
    assert len(actual) == len(rows)
    for row in actual:
        matched_weights = [
            weight
            for rule, weight in model.weights.items()
            if all(
                comparators[op](row.stats[feature], bound)
                for feature, op, bound in rule.conditions
            )
        ]
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(matched_weights)))
        )
        assert row.predicted == (row.score >= 0.5) and all(
            map(math.isfinite, row.stats)
        )


def test_text_statistics_match_known_values(spark):
    stats = (
        create_documents_df(spark, [(1, "Go go go 42.\nGo go go 42.\n##")])
        .select(text_statistics("text"))
        .first()[0]
    )
    assert (stats.n_words, stats.words_per_line, stats.repeated_line_share) == (
        9,
        3,
        1 / 3,
    )
    assert (stats.stutter_share, stats.letterless_word_share) == pytest.approx(
        (2 / 9, 3 / 9)
    )
    assert (stats.symbol_share, stats.digit_share, stats.upper_share) == pytest.approx(
        (2 / 28, 4 / 28, 2 / 28)
    )


def test_rule_keeps_only_tightest_bounds():
    rule = Rule().narrowed("b", "<=", 9).narrowed("a", ">", 1).narrowed("b", "<=", 5)
    assert str(rule) == "a > 1 and b <= 5"


@pytest.mark.parametrize(
    ("rows", "given", "score"),
    [
        ([], [(1, 1)], 0.5),
        ([(1, "a")], [], 0.5),
        (
            [(1, "a"), (1, "a"), (2, None), (None, "b")],
            [(1, 1), (1, 1), (2, 1), (2, None), (None, 0), (9, 0)],
            0.75,
        ),
        (
            [(doc_id, "a") for doc_id in range(20)],
            [(doc_id, 0) for doc_id in range(20)],
            0.1,
        ),
    ],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, rows, given, score
):
    settings = RuleSettings(max_training_rows=8)
    model = RuleEnsemble.fit(
        create_documents_df(spark, rows),
        create_documents_df(spark, given, LABEL_SCHEMA),
        settings,
    )
    assert_same_rows(
        model.score(create_documents_df(spark, rows)).select("score"),
        [(score,)] * len(rows),
    )


def test_base_counts_match_sql_on_typical_documents(spark, small_tables):
    verdicts = queries.quality_verdicts(spark, small_tables)
    assert_matches_sql(
        verdicts.drop(*METHOD_COLUMNS), small_tables, queries.BASE_QUALITY_COUNTS_SQL
    )


def test_base_counts_match_sql_on_edge_case_documents(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a\na\n \n \na \na",
        *(generate_text(rng, 60, 4) for _ in range(30)),
    ]
    rows = [
        (i % 20 or None, text, rng.choice(["xx", "", None]))
        for i, text in enumerate(texts * 2)
    ]
    pq.write_table(
        create_documents_df(spark, rows, DOCUMENT_WITH_LANG_SCHEMA).toArrow(),
        tmp_path / "documents.parquet",
    )
    verdicts = queries.quality_verdicts(spark, str(tmp_path))
    assert_matches_sql(
        verdicts.drop(*METHOD_COLUMNS), str(tmp_path), queries.BASE_QUALITY_COUNTS_SQL
    )
    assert verdicts.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_distance_rules_reject_low_quality_documents_that_pass_base_rules(
    corpus, labels, profiles
):
    verdicts = (
        apply_quality_rules(corpus, profiles)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        verdicts.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_uses_declared_language_profile_or_falls_back_to_nearest(
    spark, corpus, labels, profiles
):
    clean_docs = corpus.join(labels, "doc_id").filter(
        "quality = 1 AND lang = 'de' AND n_chars > 2000"
    )
    text = clean_docs.orderBy("doc_id").first().text
    rows = [
        (1, text, "de", 0),
        (2, text, "en", 0),
        (3, text, None, 0),
        (4, text, "xx", 0),
    ]
    rows.append((5, "1 2 3 4 5 6 7 8 9 0", "de", 0))
    verdicts = apply_quality_rules(
        create_documents_df(spark, rows, f"{DOCUMENT_WITH_LANG_SCHEMA}, kept int"),
        profiles,
    )
    assert_same_rows(
        verdicts.select("doc_id", "kept", col("word_distance").isNull()),
        [
            (1, True, False),
            (2, False, False),
            (3, True, False),
            (4, True, False),
            (5, True, True),
        ],
    )


def test_empty_corpus_has_no_profiles_and_falls_back_to_base_rules(spark):
    assert (
        build_language_profiles(
            create_documents_df(spark, [], DOCUMENT_WITH_LANG_SCHEMA)
        )
        == {}
    )
    docs = create_documents_df(
        spark,
        [(1, "a b c d e f g h i j", "en"), (2, "a", "en")],
        DOCUMENT_WITH_LANG_SCHEMA,
    )
    assert_same_rows(
        apply_quality_rules(docs, {}).select("doc_id", "kept"), [(1, True), (2, False)]
    )


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 7], [5, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
