"""Damaged archives, pages with stray quotes, phrases that many benchmark items share, and rare credentials."""

import glob
import gzip
import random
import time

from tidewatch.llm import decontamination, html_content, secret_scan, warc


def test_a_cut_off_archive_gives_the_records_before_the_cut(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"http://example.org/{k}", random.Random(k).randbytes(3000).hex()) for k in range(20)], "page_id long, url string, html string")
    warc.register(spark)
    warc.page_records(pages).coalesce(1).write.format("warc").mode("append").save(str(tmp_path))
    (path,) = glob.glob(f"{tmp_path}/*.warc.gz")
    whole = open(path, "rb").read()
    for cut in (len(whole) // 2, len(whole) - 5, 10):
        open(path, "wb").write(whole[:cut])
        for payload in ("true", "false"):
            found = spark.read.format("warc").option("payload", payload).load(str(tmp_path)).where("record_type = 'response'").count()
            assert found == 19 if cut == len(whole) - 5 else found == 0 if cut == 10 else 5 < found < 15


def test_records_of_other_tools(spark, tmp_path):
    # Made-up: extracted text has no web headers of its own, and its first blank line belongs to it.
    text = b"first\r\n\r\nsecond"
    head = b"WARC/1.0\r\nWARC-Type: conversion\r\nContent-Type: text/plain\r\nContent-Length: %d\r\n\r\n" % len(text)
    member = gzip.compress(head + text + b"\r\n\r\n")
    (tmp_path / "a.warc.gz").write_bytes(member * 2 + member[:-20])
    warc.register(spark)
    assert [bytes(r.payload) for r in spark.read.format("warc").load(str(tmp_path)).select("payload").collect()] == [text] * 2


def test_stray_quotes_take_no_time_and_leave_no_markup():
    start = time.monotonic()
    html_content.main_text("<a " * 100_000 + '"', {})
    html_content.main_text("<p title='x>y " * 50_000, {})
    assert time.monotonic() - start < 5
    page = '<article><p>One <a href="/x>two</a> three <b class="y">four</b> <img alt="5 > 4"> five don\'t.</p></article>'
    assert html_content.main_text(page, {}) == "One two three four five don't."


def test_learns_from_the_few_pages_that_mark_their_article(spark):
    rows = [(k, "<div>menu</div>" if k else "<article><p>some words here</p></article>") for k in range(200)]
    assert html_content.learn_weights(spark.createDataFrame(rows, "page_id long, html string"), sample=5)


def test_a_sentence_that_many_items_and_texts_share(spark):
    shared = "which of the following statements about the passage above is not true at all"
    items = [(k, f"{shared} w{k}") for k in range(1500)]
    documents = spark.createDataFrame([(k, f"x {shared} y") for k in range(1500)], "doc_id long, text string").coalesce(1)
    found = decontamination.benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert found.selectExpr("n_hit", "size(items) AS n").distinct().collect() == [(14, 1500)]


def test_a_credential_in_one_document_of_many_gives_a_format(spark):
    # Made-up credentials.
    texts = [(k, "nothing but words " * 3) for k in range(20_000)] + [(-1, "AKIA" + "B7" * 8)]
    assert "access" in secret_scan.infer_formats(spark.createDataFrame(texts, "doc_id long, text string"))
