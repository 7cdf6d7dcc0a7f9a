"""Manifest, source mix and conversation repair against plain Python versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from flowsurge.llm.conversation_repair import cheapest_edits, conversation_digests, find_repairs, repaired_turns
from flowsurge.llm.dataset_manifest import DOCUMENT, folded, leaf_digest, merkle_manifest, siblings
from flowsurge.llm.source_mixing import Schedule, in_training_order, mix_sources

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, size int, steps int"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """Root, and each leaf's (left, right) siblings from the bottom up."""
    nodes, at, steps = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            first = place // 8 * 8
            steps[leaf].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 8])))
            at[leaf] = place // 8
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], steps


def leaf_of(row):
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in DOCUMENT))


def test_manifest_matches_plain_trees(spark):
    rng = random.Random(1)
    sizes = {None: 3, "": 1, "de": 8, "en": 1100, "é": 65}  # more than two blocks, full and short runs
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i, rng.choice([None, "", "Ä b", "x" * 5000, f"text {i}"]), lang, rng.choice([None, "web"]), None, "", 0, 0) for i, lang in enumerate(langs)]
    rows += [rows[-1], (None, None, "de", None, 7, "", 0, 0)]  # a repeated row, and one without doc_id
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    found = merkle_manifest(docs, keep={"changed": leaf_digest("doc_id", "source", "lang", "n_chars", F.lower("text"))})
    found = found.withColumns({"back": folded(F.col("leaf"), F.col("steps")), "other": folded(F.col("changed"), F.col("steps")), "all": siblings(F.col("steps"))})

    table = sorted((r.asDict() for r in docs.collect()), key=lambda r: ((r["lang"] or "").encode(), r["lang"] is not None, r["doc_id"] if r["doc_id"] is not None else -1))
    groups = [(lang, list(group)) for lang, group in itertools.groupby(table, lambda r: r["lang"])]
    groups.sort(key=lambda g: (g[0] is not None, (g[0] or "").encode()))
    trees = [tree([leaf_of(r) for r in group]) for _, group in groups]
    root, above = tree([top for top, _ in trees])
    expected = sorted(
        (str(r["doc_id"]), leaf_of(r), top, root, "".join(a + b for a, b in steps + more), root)
        for (_, group), (top, proofs), more in zip(groups, trees, above)
        for r, steps in zip(group, proofs)
    )
    got = found.collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r["all"], r.back) for r in got) == expected
    altered = {r["doc_id"] for r in table if (r["text"] or "") != (r["text"] or "").lower()}
    assert {r.doc_id for r in got if r.other != r.root} == altered
    assert merkle_manifest(docs.limit(0)).count() == 0
    alone = merkle_manifest(docs.where("lang = ''")).first()
    assert alone.leaf == alone.subroot == alone.root and alone.steps == []


def test_schedules_give_the_time_of_any_part(spark):
    for points in (((0, 3.0), (1, 3.0)), ((0, 0.0), (1, 2.0)), ((0, 4.0), (0.25, 0.0), (0.5, 0.0), (1, 5.0))):
        schedule = Schedule(points)
        parts = [i / 40 for i in range(41)]
        times = [r[0] for r in spark.createDataFrame([(p,) for p in parts], "p double").select(schedule.time_of(F.col("p"))).collect()]
        for part, time in zip(parts, times):
            area = 0.0  # under the lines up to `time`
            for (start, a), (end, b) in itertools.pairwise(points):
                width = min(max(time - start, 0), end - start)
                area += width * (a + (b - a) * width / (end - start) / 2)
            assert area == pytest.approx(part * schedule.weight, abs=1e-9)
    for points in (((0, 1.0),), ((0, 0.0), (1, 0.0)), ((0, -1.0), (1, 3.0)), ((0.5, 1.0), (1, 1.0))):
        with pytest.raises(ValueError):
            Schedule(points)


def test_mix_gives_each_source_its_target(spark):
    rng = random.Random(2)
    texts = [None, "", " \x0b ", *(" ".join("word" for _ in range(rng.randint(1, 90))) for _ in range(30))]
    sources = {"a": 300, "b": 40, "c": 90, "é": 60, None: 20, "silent": 0}
    rows = [(rng.choice(texts), source) for source, n in sources.items() for _ in range(n)] + [(None, "silent")] * 3
    rows = [(i, text, "en", source, 1, "", 5, 0) for i, (text, source) in enumerate(rows)] + [(9999, "twice the same", "en", "a", 1, "", 5, 0)] * 2
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(4)
    schedules = [Schedule(((0, 4.0), (1, 2.0))), Schedule(((0, 0.5), (1, 1.5))), Schedule(((0, 2.0), (1, 2.0)))]
    mixed = mix_sources(docs, schedules)
    got = mixed.collect()

    words = dict.fromkeys(sources, 0)
    for row in rows:
        words[row[3]] += len((row[1] or "").split())
    order = sorted(words, key=lambda s: (s is None, (s or "").encode()))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(order)}
    target, left, open_ = dict.fromkeys(words, 0.0), 1.5 * sum(words.values()), set(words)
    while left > 1e-9:
        total, given, left = sum(weights[s] for s in open_), left, 0.0
        for source in sorted(open_, key=str):
            target[source] += given * weights[source] / total
            if target[source] >= 2 * words[source]:
                left += target[source] - 2 * words[source]
                target[source] = 2 * words[source]
                open_.discard(source)
    taken = dict.fromkeys(words, 0)
    for row in got:
        taken[row.source] += sum(use.words for use in row.uses)
        assert row.source_size == words[row.source] and row.target == pytest.approx(target[row.source])
        assert sum(use.words for use in row.uses) <= 2 * row["size"]
    assert len(got) == len(rows) and all(target[s] - 1 <= taken[s] <= target[s] + 1e-6 for s in words)

    run = in_training_order(mixed).collect()
    assert [r.position for r in run] == sorted(r.position for r in run) and 0 <= run[0].position <= run[-1].position <= 1
    assert sorted(map(str, mix_sources(docs.repartition(7), schedules).collect())) == sorted(map(str, got))
    early = sum(r.words for r in run if r.source == "a" and r.position < 0.5)
    assert early / taken["a"] == pytest.approx(3.5 / 6, abs=0.03)  # its weight falls from 4 to 2
    assert mix_sources(docs.limit(0), schedules).count() == 0


def plain_repair(turns):
    """Least (cost, edits) by going through all speakers after every turn; turns as `cheapest_edits` takes them."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    found = {"": (0, "")}
    for turn in [*turns, None]:
        for _ in range(3):
            for last, (cost, edits) in list(found.items()):
                found[follows[last]] = min(found.get(follows[last], (999, "")), (cost + 3, edits + "I"))
        if turn is None:
            return min(found[""] if "" in found else (999, ""), found.get("a", (999, "")))
        after = {}
        for last, (cost, edits) in found.items():
            ways = [(cost + 4, edits + "D", last)]
            if turn != "-":
                extra = 3 * turn.isupper()
                ways.append((cost + extra + 3, edits + "R", follows[last]))
                if turn.lower() == follows[last] or turn.lower() == "s" and not last:
                    ways.append((cost + extra, edits + "K", turn.lower()))
            for more, path, to in ways:
                after[to] = min(after.get(to, (999, "")), (more, path))
        found = after


def test_cheapest_edits_match_all_paths():
    rng = random.Random(3)
    for _ in range(3000):
        turns = "".join(rng.choice("suaSUAxX-uaua") for _ in range(rng.randint(0, 10)))
        assert cheapest_edits(turns) == plain_repair(turns)
    assert cheapest_edits("s" + "ua" * 5000) == (0, "K" * 10_001)


def test_conversations_are_repaired(spark):
    rows = [  # made-up chat turns, with faults on purpose
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 1, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "and then"), (2, 5, "user", " \n"),
        (3, None, None, None), (3, None, "user", "Why?"),
        (None, 0, "assistant", "Lost answer. " * 9000),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id int, turn int, role string, text string, place int").repartition(3)
    repairs = find_repairs(turns)
    assert {r[0]: tuple(r)[1:] for r in repairs.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 1, 11, "KDKD"),
        3: (0, 1, 0, 0, 1, 7, "DKI"),
        None: (0, 0, 0, 0, 0, 3, "IK"),
    }
    repaired = repaired_turns(turns, repairs)
    got = {}
    for r in repaired.collect():
        assert r.place == len(got.setdefault(r.conv_id, []))
        got[r.conv_id].append(f"{r.role}:{r.text}")
    assert got[2] == ["user:One.", "assistant:and then"] and got[3] == ["user:Why?", "assistant:"] and len(got[None]) == 2
    assert {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()} == {k: digest("\n".join(v)) for k, v in got.items()}
    assert find_repairs(turns.limit(0)).count() == 0
    assert re.fullmatch("[DIKR]*", "".join(r.audit for r in repairs.collect()))
