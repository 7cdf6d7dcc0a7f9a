"""Operators that work on one text at a time, against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import base64
import collections
import os
import random
import re

import pytest
import zstandard
from pyspark.sql import functions as F

from flowsurge.llm import decontamination, pieces, quality_classifier, quality_rules, secrets, token_lengths

WORDS = "river stone the a of bright Élan 漢字 window and quickly table seven #tag $5 night".split()


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", "  ", "\n", ". "]) for _ in range(n))


def table(spark, texts):
    """Rows with an extra column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_give_back_every_text(spark, vocabulary):
    rng = random.Random(1)
    texts = [None, "", " ", "▁ literal ▁▁ marks", "a\x00b\n\t", "🙂 漢  字", "x" * 30_000, *(prose(rng, 60) for _ in range(20))]
    ids = table(spark, texts).select("doc_id", pieces.encode_pieces(F.col("text"), vocabulary).alias("ids"))
    back = {r.doc_id: r.t for r in ids.select("doc_id", pieces.decode_pieces(F.col("ids"), vocabulary).alias("t")).collect()}
    assert back == dict(enumerate(texts))


def test_segments_have_the_best_score():
    spelled = {"▁": -2.0, "▁a": -1.5, "a": -1.2, "b": -1.3, "ab": -2.2, "ba": -2.9, "aba": -3.1, "▁ab": -4.0}
    small = pieces.Pieces({p: (i, s) for i, (p, s) in enumerate(spelled.items())}, tuple(range(100, 356)))
    segmenter, names = pieces.Segmenter(small), list(spelled)

    def best(text):
        found = {0: 0.0}
        for end in range(1, len(text) + 1):
            found[end] = max(found[s] + spelled[text[s:end]] for s in range(end) if text[s:end] in spelled)
        return found[len(text)]

    for word in ("a", "abab", "baab", "abaabba"):
        assert sum(spelled[names[i]] for i in segmenter.encode(word)) == pytest.approx(best("▁" + word))


def test_quality_rules_match_plain_counts(spark):
    rng = random.Random(2)
    passage = prose(rng, 12)
    texts = [None, "", "one", " \x0b ", "same line\nsame line\n\n\n", "word " * 40, passage * 3 + prose(rng, 90), prose(rng, 200)]
    texts += [rng.randbytes(900).hex(), "THE SAME SHOUT!! " * 500]
    rules = quality_rules.text_rules(F.col("text")).alias("r")
    found = {r.doc_id: r.r for r in table(spark, texts).select("doc_id", rules).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        repeated = {j + k for j in range(len(words) - 7) if windows[tuple(words[j : j + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i])[:5] == expected
        assert found[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert found[7].kept and not found[9].kept


def test_encoded_data_is_no_prose():
    codec = zstandard.ZstdCompressor(level=3)

    def keeps(text, width):
        return quality_rules.compression(" ".join(text[i : i + width] for i in range(0, len(text), width)).encode(), codec)[2]

    rng = random.Random(8)
    for size in (450, 900, 1200, 4000, 15_000, 40_000):
        for width in (6, 76):
            assert not keeps(base64.b64encode(rng.randbytes(size * 3 // 4)).decode(), width)
            assert size < 4000 or not keeps(rng.randbytes(size // 2).hex(), width)


def test_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(3)
    good = [prose(rng, rng.randint(30, 120)) for _ in range(300)]
    bad = [" ".join(rng.choice(WORDS).upper() + "***" for _ in range(rng.randint(30, 120))) for _ in range(300)]
    rows = [t for pair in zip(good, bad) for t in pair]
    docs = table(spark, rows + ["", None])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    assert quality_classifier.fit(docs, labels.where("quality = 1")) is None and quality_classifier.fit(docs.limit(0), labels) is None
    assert {r[0] for r in docs.select(quality_classifier.quality_score(F.col("text"), None)).collect()} == {0.5}
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_classifier.quality_score(F.col("text"), model).alias("s")).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 2 == 0) for i in range(400, 600)) >= 190


def test_secrets_match_a_full_search(spark):
    rng = random.Random(4)
    hidden = [  # invented credentials
        "password = 'Abcdef123456+/='", "API_KEY: zzzzzzzzzzzz", "token: short", "secret=token=abcdefghijkl", "password: token: abcdefghijklmn",
        "AKIA" + "Q" * 14, "AKIA" + "Q" * 13, "deadbeef" * 4, "ghp_" + "a1" * 18, "passwd=\"deadbeefdeadbeef00\"",
    ]
    texts = [None, "", *hidden, *("é " + prose(rng, 20) + h + prose(rng, 9) + rng.choice(hidden) for h in hidden)]
    texts.append(" é\n".join(rng.choice(hidden) for _ in range(1_000)))
    rules = secrets.BASE_RULES + secrets.MORE_RULES
    found = secrets.find_secrets(table(spark, texts)).withColumn("clean", secrets.redacted(F.col("text"), F.col("spans")))
    for row in found.collect():
        text = texts[row.doc_id]
        expected = sorted(
            (m.start(), rank, m.end()) for rank, r in enumerate(rules) for m in re.finditer(r.pattern, text or "") if len(m[r.group]) >= r.least
        )
        assert [tuple(s) for s in row.spans] == expected
        clean = list(text or "")
        for start, _, end in expected:
            clean[start:end] = ["\0"] * (end - start)
        assert re.sub("(\\[SECRET\\])+", "\0", row.clean or "") == re.sub("\0+", "\0", "".join(clean))


def test_edits_to_test_items_are_found(spark):
    rng = random.Random(5)
    items = [prose(rng, 30) for _ in range(6)]
    edited = items[1][:50] + "X" + items[1][51:90] + items[1][92:]
    texts = [prose(rng, 40) + items[0].upper().replace(" ", "\n") + "end", prose(rng, 400) + edited, prose(rng, 900), None, ""]
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "short")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.n_edits for r in decontamination.find_test_items(table(spark, texts), bench).collect()}
    assert set(found) == {(0, 0), (1, 1)} and found[0, 0] == 0 and 1 <= found[1, 1] <= 3
    assert {r.doc_id for r in decontamination.without_test_items(table(spark, texts), bench).collect()} == {2, 3, 4}
    assert decontamination.find_test_items(table(spark, texts), bench.limit(0)).count() == 0


def test_short_test_items_are_found_as_whole_words(spark):
    items = ["What is 7 x 8?", "who was  Ada", "水的沸点是多少", "", " "]
    texts = ["Quiz: what is\n7 X 8? Easy.", "who was Adam", "Who was Ada", "who was Adam, and who was Ada?", "请问水的沸点是多少度", "what is 7 x 9?"]
    bench = spark.createDataFrame([*enumerate(items)], "item_id int, text string")
    found = {tuple(r) for r in decontamination.find_test_items(table(spark, texts), bench).collect()}
    assert found == {(0, 0, 0), (2, 1, 0), (3, 1, 0), (4, 2, 0)}
    assert {r.doc_id for r in decontamination.without_test_items(table(spark, texts), bench).collect()} == {1, 5}


def test_fewest_edits_matches_the_textbook():
    rng = random.Random(6)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (12, 30))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            above, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        assert decontamination.fewest_edits(item, text) == min(row)


def test_length_table_answers_for_every_limit(spark):
    rng = random.Random(7)
    lengths = [0, 0, 5000, *(rng.randint(0, 3000) for _ in range(300))]
    table_ = token_lengths.length_table(spark.createDataFrame([(n,) for n in lengths] + [(None,)], "n_tokens long"))
    for row in table_.collect():
        assert row.tokens_cut_here == sum(min(n, row.n_tokens) for n in lengths)
        assert row.docs_within == sum(n <= row.n_tokens for n in lengths) and row.tokens_total == sum(lengths)
    for row in token_lengths.at_limits(table_, [1, 1024, 9999]).collect():
        assert row.tokens_kept == sum(min(n, row.max_tokens) for n in lengths)
    ranks = token_lengths.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    counts = table(spark, [None, "", "hello world"]).orderBy("doc_id").select(token_lengths.token_count(F.col("text"), ranks))
    assert [r[0] for r in counts.collect()] == [0, 0, 2]
    once = token_lengths.length_table(table(spark, ["a b"]).select(token_lengths.token_count(F.col("text"), ranks).alias("n_tokens")))
    assert "ArrowEvalPython" not in once._jdf.queryExecution().toString()  # texts are encoded before, and only once
