"""Test language identification from page text, with markup and URL signals resolving ambiguous cases.

All URLs and pages here are synthetic.
"""

import pytest
from pyspark.sql.functions import avg, crc32, expr, min_by

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_same_rows
from twofold.llm import queries
from twofold.llm.language_id import TrigramModel, identify_languages
from twofold.plans.tables import read_table

PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def corpus(spark, medium_tables):
    return read_table(spark, medium_tables, "documents").withColumn(
        "is_held_out", crc32("text") % 2 == 1
    )


@pytest.fixture(scope="module")
def model(corpus):
    return TrigramModel.fit(corpus.filter("NOT is_held_out"))


@pytest.fixture(scope="module")
def sample(corpus):
    return dict(
        corpus.filter("n_chars BETWEEN 500 AND 900")
        .groupBy("lang")
        .agg(min_by("text", "doc_id"))
        .collect()
    )


def test_text_only_accuracy_on_held_out_documents(corpus, model):
    pages = corpus.filter("is_held_out").selectExpr(
        "lang", "string(NULL) AS url", "text AS html"
    )
    predictions = identify_languages(pages, model, id_column="lang")
    assert predictions.agg(avg(expr("int(language = lang)"))).first()[0] >= 0.98


def test_page_languages_accuracy_on_typical_pages(spark, medium_tables):
    pages = read_table(spark, medium_tables, "pages")
    predictions = queries.page_languages(spark, medium_tables)
    rows = predictions.join(pages, "page_id").collect()
    assert len(rows) == pages.count()
    assert sum(f"/{row.language}/" in row.url for row in rows) >= 0.98 * len(rows)


def test_uses_url_markup_and_text_signals(spark, as_on_a_cluster, model, sample):
    crawl = [("http://big.example.com/", sample["en"])] * 100
    crawl += [("https://a.blogs.example.co.uk/", sample["fr"])] * 30 + [
        ("http://b.example.co.uk", sample["es"])
    ] * 20
    crawl += [("http://liar.example/", f"<html lang='xx'>{sample['es']}")] * 40
    noise = sample["en"] * 9
    cases = [
        ("en", None, None),
        ("es", "HTTP://user@B.example.co.uk.:8080/known?host", "<p>2024</p>"),
        ("fr", "//new.example.co.uk/only-the-domain-is-known", ""),
        ("de", "new.example.de/only-the-suffix-is-known", ""),
        ("fr", None, '<!DOCTYPE html><HTML class="a" xml:lang=FR-ca>'),
        ("de", None, '<meta content="de" http-equiv="Content-Language">'),
        ("es", None, "<html lang='xx'>"),
        ("de", "http://big.example.com/", f'<html lang="en"><p>{sample["de"]}'),
        (
            "fr",
            None,
            f"<script>{noise}</script>{sample['fr']}<nav>{noise}</nav><!--{noise}",
        ),
    ]
    rows = [(None, *page) for page in crawl] + [
        (page_id, *page) for page_id, (_, *page) in enumerate(cases)
    ]
    predictions = identify_languages(
        create_documents_df(spark, rows, PAGE_SCHEMA), model
    ).filter("page_id IS NOT NULL")
    predictions = sorted(predictions.collect())
    assert [row.language for row in predictions] == [language for language, *_ in cases]
    assert predictions[1][3:] == (None, None, "b.example.co.uk", "uk")


def test_page_is_excluded_from_its_own_url_prior(spark, model):
    def get_confidence(url):
        return (
            identify_languages(
                create_documents_df(spark, [(1, url, "de")], PAGE_SCHEMA), model
            )
            .first()
            .confidence
        )

    assert (
        get_confidence("http://alone.example/") == pytest.approx(get_confidence(None))
        and get_confidence(None) < 0.9
    )


def test_assigns_language_to_all_edge_case_rows(spark, model):
    urls = [
        None,
        "",
        "not an address",
        "http://192.0.2.1/",
        "http://[::1]/",
        "x" * 5000,
    ]
    rows = [
        (None, url, html, "old")
        for url in urls
        for html in [*EDGE_CASE_TEXTS[:-1], "<" * 50_000, "<html " * 9000]
    ]
    predictions = identify_languages(
        create_documents_df(spark, rows, f"{PAGE_SCHEMA}, host string"), model
    ).collect()
    assert len(predictions) == len(rows) and all(
        row.language in model.languages and 0 < row.confidence <= 1
        for row in predictions
    )


def test_handles_empty_input_and_untrained_model(spark, model):
    assert identify_languages(
        create_documents_df(spark, [], PAGE_SCHEMA), model
    ).isEmpty()
    untrained_model = TrigramModel.fit(
        create_documents_df(spark, [("some text", None)], "text string, lang string")
    )
    predictions = identify_languages(
        create_documents_df(spark, [(1, None, "text")], PAGE_SCHEMA), untrained_model
    )
    assert_same_rows(
        predictions.select("page_id", "language", "confidence"), [(1, None, None)]
    )
