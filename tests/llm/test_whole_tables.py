"""The text queries and the corpus pipeline over small tables that the test writes, and over empty ones.

All texts, addresses and credentials are made up.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from flowsurge.llm import queries

WORDS = "river stone bright window table seven night morning quiet garden paper letter market summer voice road".split()
SECRET = "password = 'Abcdef123456+/=' then AKIAQQQQQQQQQQQQQQ and deadbeefdeadbeef00"

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
EXPECTED = {
    queries.page_main_text: ["page_id", "url", "text", "n_chars"],
    queries.benchmark_leaks: ["doc_id", "item_id", "n_edits"],
    queries.passage_dedup: ["doc_id", "n_words", "n_removed", "kept_sha256"],
    queries.document_pieces: ["doc_id", "n_pieces", "piece_ids", "is_exact"],
    queries.quality_verdicts: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "bad_chunks", "kept"],
    queries.page_url_verdicts: ["page_id", "host", "path", "rule", "verdict"],
    queries.document_quality: ["doc_id", "held_out", "score", "predicted"],
    queries.near_duplicate_groups: ["doc_id", "n_shingles", "component_id"],
    queries.document_secrets: ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    queries.token_lengths: ["n_tokens", "n_docs", "docs_longer", "docs_within", "tokens_within", "share_within", "tokens_cut_here", "tokens_total"],
    queries.source_mix: ["doc_id", "size", "source_size", "target", "taken", "positions"],
}


def write(spark, folder, rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """(folder, texts): good prose, shouted noise, copies, a benchmark passage, secrets, NULLs and a repeated row."""
    rng = random.Random(1)

    def prose(n):
        return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(n))

    texts = {i: prose(rng.randint(60, 200)) if i % 2 == 0 else " ".join(rng.choice(WORDS).upper() + "***" for _ in range(120)) for i in range(240)}
    item = prose(40)
    texts |= {300: prose(90), 302: prose(50) + " " + item + " " + prose(20), 304: prose(60) + " " + SECRET + " " + prose(60), 305: None, 306: ""}
    texts[301] = texts[300]
    documents = [(i, text, "en" if i % 3 else None, f"src{i % 4}" if i % 5 else None, len(text or "")) for i, text in texts.items()]
    page = "<body><nav>Home</nav><article><h1>Title</h1><p>A &amp; b</p></article></body>"
    rows = {
        "documents": [*documents, documents[-3]],
        "pages": [(1, "https://Sub.Example.org/en/12?x", page), (2, "no address", page), (3, None, None), (3, None, None)],
        "benchmark": [(7, item), (8, None), (7, item)],
        "labels": [(i, 1 - i % 2, None) for i in range(240)] + [(1000, None, 1)],
    }
    return write(spark, str(tmp_path_factory.mktemp("tables")), rows), texts


def by_key(df):
    return {r[0]: r for r in df.collect()}


def test_every_query_has_its_columns_and_rows(spark, tables):
    folder, texts = tables
    for query, columns in EXPECTED.items():
        assert query(spark, folder).columns == columns

    pages = by_key(queries.page_main_text(spark, folder))
    assert (pages[1].text, pages[1].n_chars, pages[3].text) == ("Title\n\nA & b", 12, "")
    urls = by_key(queries.page_url_verdicts(spark, folder))
    assert tuple(urls[1])[1:] == ("sub.example.org", "/en/12", "example.org/en/1", "block") and tuple(urls[3])[1:4] == ("", "", None)
    assert {tuple(r) for r in queries.benchmark_leaks(spark, folder).collect()} == {(302, 7, 0)}
    pieces = queries.document_pieces(spark, folder).collect()
    assert len(pieces) == len(texts) + 1 and all(r.is_exact for r in pieces) and {r.n_pieces for r in pieces if r.doc_id > 304} == {0}
    groups = by_key(queries.near_duplicate_groups(spark, folder))
    assert groups[301].component_id == 300 and groups[302].component_id == 302 and groups[305].n_shingles == 0
    passages = by_key(queries.passage_dedup(spark, folder))
    assert passages[301].n_removed == 90 and passages[300].n_removed == 0 and passages[306].kept_sha256 == hashlib.sha256(b"").hexdigest()
    lengths = queries.token_lengths(spark, folder).collect()
    assert sum(r.n_docs for r in lengths) == len(texts) + 1
    verdicts = by_key(queries.quality_verdicts(spark, folder))
    assert verdicts[300].n_words == 90 and verdicts[305].base_failed and not verdicts[305].kept
    quality = [r for r in queries.document_quality(spark, folder).collect() if r.doc_id < 240 and r.held_out]
    assert sum(r.predicted == 1 - r.doc_id % 2 for r in quality) >= 0.95 * len(quality) > 0
    mix = by_key(queries.source_mix(spark, folder))
    assert mix[300]["size"] == 90 and mix[305].taken == 0 and len(mix) == len(texts)


def test_secrets_are_counted_by_kind(spark, tables):
    folder, texts = tables
    found = by_key(queries.document_secrets(spark, folder))
    text, spans = texts[304], []
    for kind, pattern in (("assign", r"password = '([A-Za-z0-9+/=]+)"), ("access", "AKIA[A-Z0-9]+"), ("hex", "deadbeef[0-9a-f]+")):
        spans += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text)]
    row = found[304]
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 1, 1)
    assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest() and set(spans) <= set(row.spans.split(","))
    assert (found[300].n_assign, found[300].n_access, found[300].n_hex, found[305].spans) == (0, 0, 0, "")


def test_the_pipeline_keeps_what_each_stage_should(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        kept[name] = {r.doc_id for r in docs.collect()}
        if name == "secret scan":
            clean = {r.doc_id: r for r in docs.collect()}
    good = {i for i in texts if i % 2 == 0 and i < 240}
    quality, single, without, redacted, encoded = kept.values()
    assert len(quality & good) >= 0.95 * len(good) and len(quality - good - {300, 301, 302, 304, 305, 306}) <= 6
    assert 300 in single and 301 not in single and quality - single == {301}
    assert single - without == {302} and redacted == encoded == without
    assert "AKIA" not in clean[304].text and clean[304].n_chars == len(clean[304].text) and clean[300].text == texts[300]
    assert docs.columns == ["doc_id", "lang", "source", "piece_ids"]


def test_empty_tables_give_no_rows(spark, tmp_path):
    folder = write(spark, str(tmp_path / "empty"), {})
    for query in EXPECTED:
        assert query(spark, folder).count() == 0
    assert corpus_pipeline.run(spark, folder).count() == 0
