"""Tests that language identification relies on the text and uses metadata to resolve ambiguity."""

import pytest
from pyspark.sql import functions as F

from sluicebox.llm.jobs import document_languages, page_languages
from sluicebox.llm.language.evidence import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_tld,
)
from sluicebox.llm.language.fusion import identify_languages, keep_languages
from sluicebox.llm.language.text_model import fit_text_model
from sluicebox.sources.datasets import read_table
from tests.compare import collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    to_multiset,
    documents,
    generate_text,
    read_stored_rows,
)

SHARED_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(300, n, lang)[:1000] + f" {SHARED_WORD}" * 5, lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    return fit_text_model(documents(spark, rows))


def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    hosts = {
        "de": "http://www.eins.example/",
        "fr": "https://deux.example/x",
        "en": "three",
    }
    corpus = [
        (None, generate_text(30, n, lang), lang, hosts[lang])
        for lang in hosts
        for n in range(30)
    ]
    cases = [
        (SHARED_WORD, "FR-ca", None, "fr"),
        (SHARED_WORD, None, "http://unseen.fr/", "fr"),
        (SHARED_WORD, None, "http://unseen.co.uk/", "en"),
        (SHARED_WORD, None, "http://DEUX.example:80/y", "fr"),
        (SHARED_WORD, None, "http://new.deux.example/", "fr"),
        (SHARED_WORD, "tlh", "three", "en"),
        (generate_text(30, 0, "de"), "fr", "http://deux.example/", "de"),
        ("Совсем другой язык, которого модель не знает", "en", "three", "und"),
        ("12 + 30 = 42", "en", "three", "und"),
    ]
    docs = documents(spark, corpus + [(n, *case[:3]) for n, case in enumerate(cases)])
    predictions = sorted(collect_rows(identify_languages(docs, model).dropna()))
    assert [row[1] for row in predictions] == [case[3] for case in cases]
    same_host_confidence = predictions[3][2]
    same_domain_confidence = predictions[4][2]
    assert 1 > same_host_confidence > same_domain_confidence > 0.5


def test_document_is_excluded_from_its_own_host_evidence(spark, model):
    rows = [(1, "taxi th", None, "http://alone.example/"), (2, "taxi th", None, None)]
    with_host, without_host = collect_rows(
        identify_languages(documents(spark, rows), model)
    )
    assert with_host[2] == pytest.approx(without_host[2]) and without_host[2] < 1


def test_extracts_declared_language_and_url_parts(spark):
    rows = [
        ("<HTML class=x LANG='de-AT'>", "https://me@News.Example.co.uk.:8080/a?b"),
        ('<html><meta content="fr" http-equiv="Content-Language">', "http://10.0.0.1/"),
        ('<html><p lang="es">', "src7"),
        (None, None),
    ]
    host = extract_host(F.col("url"))
    pages = spark.createDataFrame(rows, "html string, url string")
    actual = pages.select(
        extract_declared_language(F.col("html")),
        host,
        extract_domain(host),
        extract_tld(host),
    )
    assert collect_rows(actual) == [
        ("de-AT", "news.example.co.uk", "example.co.uk", "uk"),
        ("fr", "10.0.0.1", "10.0.0.1", None),
        (None, "src7", "src7", None),
        (None, None, None, None),
    ]


def test_keep_languages_filters_and_relabels_edge_case_rows(spark, odd_docs, model):
    extra_rows = [
        (8, generate_text(40, 0, "de"), "en", "a"),
        (8, generate_text(40, 0, "fr"), "fr", "a"),
    ]
    docs = odd_docs.unionByName(documents(spark, extra_rows), allowMissingColumns=True)
    filtered = keep_languages(docs, model, wanted=["en", "de"])
    expected = [
        (doc_id, text, "en", source) for doc_id, text, _, source in EDGE_CASE_ROWS[3:9]
    ]
    assert filtered.columns == docs.columns
    actual = collect_rows(filtered.select(*docs.columns[:4]))
    assert to_multiset(actual) == to_multiset(
        [*expected, (8, generate_text(40, 0, "de"), "de", "a")]
    )


def test_language_is_undetermined_without_training_data(odd_docs, no_docs):
    empty_model = fit_text_model(no_docs)
    assert {
        row.language for row in identify_languages(odd_docs, empty_model).collect()
    } == {"und"}
    assert identify_languages(no_docs, empty_model).isEmpty()


def test_identifies_held_out_documents_without_declared_language(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    model = fit_text_model(docs.filter("doc_id % 2 = 0"), examples_per_language=20)
    predictions = identify_languages(
        docs.filter("doc_id % 2 = 1"), model, declared=None, keep=["lang"]
    )
    assert predictions.selectExpr("avg(int(language = lang))").first()[0] > 0.98


def test_language_jobs_classify_every_row(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_stored_rows(sample_dir)}
    predictions = dict(
        collect_rows(document_languages(spark, sample_dir).select("doc_id", "language"))
    )
    assert predictions.keys() == labels.keys()
    assert len(predictions.items() & labels.items()) > 0.99 * len(labels)
    pages = page_languages(spark, sample_dir).collect()
    assert len(pages) == len(read_stored_rows(sample_dir, "pages"))
    assert sum(page.language == page.declared for page in pages) > 0.98 * len(pages)
