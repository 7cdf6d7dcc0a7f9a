r"""Secret scans: regex rules over texts, with a trigram index to skip texts that cannot match.

From each rule's regex a Boolean query is derived: the trigrams of the literal
strings, one of which every match contains. The postings of those trigrams (which
documents hold them) are intersected, and only documents that pass are searched with
the regex. A rule without mandatory trigrams is searched in every text.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its regex, and the least length of `group` for a match to count."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

_GAP = "\0"  # between literal strings: anything may stand here
_MOST_STRINGS = 64
_SPAN = "struct<start: int, rank: int, end: int>"
_RUN = 200


def _strings(nodes: list) -> list[str]:
    """Literal strings that a parsed regex can match, with gaps for what is not literal."""
    found = [""]
    for kind, value in nodes:
        if kind is op.LITERAL:
            here = [chr(value)]
        elif kind is op.SUBPATTERN:
            here = _strings(value[3])
        elif kind is op.BRANCH:
            here = [s for branch in value[1] for s in _strings(branch)]
        elif kind is op.IN and len(value) <= 6 and all(k is op.LITERAL for k, _ in value):
            here = [chr(code) for _, code in value]
        elif kind is op.MAX_REPEAT:
            least, most, body = value
            here = [s + _GAP for s in _strings(body)] if least else [_GAP]
            if (least, most) == (0, 1) and len(body) == 1 and body[0][0] is op.LITERAL:
                here = ["", chr(body[0][1])]
        else:
            here = [_GAP]
        found = [a + b for a, b in itertools.product(found, here)]
        if len(found) > _MOST_STRINGS:
            found = [_GAP]
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """Lower-case trigrams of which every match holds one whole list; empty if nothing is mandatory."""
    choices = {
        frozenset(run[i : i + 3] for run in s.lower().split(_GAP) for i in range(len(run) - 2))
        for s in _strings(list(parser.parse(pattern)))
    }
    if frozenset() in choices:
        return []
    return sorted(sorted(c) for c in choices if not any(other < c for other in choices))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], key: str, text: str) -> DataFrame:
    """(key, kinds): for each document that the index cannot rule out, the kinds of indexed rules to search.

    A posting is a (trigram, document) pair. Only trigrams that a rule asks for are indexed.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    asked = sorted({t for query in queries.values() for choice in query for t in choice})
    wanted = F.array(*(F.when(F.contains(F.col("lowered"), F.lit(t)), F.lit(t)) for t in asked))
    postings = docs.select(F.col(key).alias("key"), F.lower(text).alias("lowered")).select(
        "key", F.explode(F.array_compact(wanted)).alias("trigram")
    )
    terms: dict[str, list[Column]] = {t: [] for t in asked}
    for kind, query in queries.items():
        for n, choice in enumerate(query):
            term = F.struct(F.lit(kind).alias("kind"), F.lit(n).alias("choice"), F.lit(len(choice)).alias("size"))
            for trigram in choice:
                terms[trigram].append(term)
    lookup = F.create_map(*(x for t, found in terms.items() for x in (F.lit(t), F.array(*found))))
    return (
        postings.distinct()
        .select("key", F.explode(lookup[F.col("trigram")]).alias("term"))
        .groupBy("key", "term")
        .agg(F.count("*").alias("held"))
        .where("held = term.size")
        .groupBy("key")
        .agg(F.collect_set("term.kind").alias("kinds"))
    )


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of a rule that count, leftmost and without overlap, as (start, rank, end) in code points.

    The pieces between matches tell where each match begins. They are added up in runs of _RUN matches, and then
    run by run, as a growing list is copied with every addition.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, 0).alias("match")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["before"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        counts = F.length(F.regexp_extract(part["match"], rule.pattern, rule.group)) >= rule.least
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    def runs(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(_RUN))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(parts, first, F.lit(_RUN)), start, step))

    def place(state: Column, run: Column) -> Column:
        placed = F.struct(state["at"].alias("at"), run["found"].alias("found"))
        return F.struct((state["at"] + run["at"]).alias("at"), F.concat(state["runs"], F.array(placed)).alias("runs"))

    def moved(run: Column) -> Column:
        return F.transform(
            run["found"],
            lambda span: F.struct((run["at"] + span["start"]).alias("start"), span["rank"].alias("rank"), (run["at"] + span["end"]).alias("end")),
        )

    no_runs = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<at: int, found: array<{_SPAN}>>>").alias("runs"))
    # An array of one names `parts`, so that the text is split once and not for every run.
    found = F.get(F.transform(F.array(parts), runs), F.lit(0))
    return F.flatten(F.aggregate(found, no_runs, place, lambda state: F.transform(state["runs"], moved)))


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`docs` with a column `spans`: its secrets as array of (start, rank, end), sorted; replaces one of that name.

    `rank` is the rule's place in `rules`; positions count code points, `end` is
    exclusive. NULL and empty texts have no spans. Rows that share a key, or have none, are
    each searched in their own text.
    """
    kinds = candidates(docs, rules, key, text).select(F.col("key").alias("_key"), F.col("kinds").alias("_kinds"))
    marked = docs.join(kinds, F.col(key).eqNullSafe(F.col("_key")), "left")
    none = F.array().cast(f"array<{_SPAN}>")
    found = [
        F.when(F.array_contains("_kinds", rule.kind), _spans(F.col(text), rule, rank)).otherwise(none)
        if trigram_query(rule.pattern)
        else F.when(F.regexp_like(text, F.lit(rule.pattern)), _spans(F.col(text), rule, rank)).otherwise(none)
        for rank, rule in enumerate(rules)
    ]
    return marked.withColumn("spans", F.array_sort(F.concat(*found))).drop("_key", "_kinds")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by a mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = (span["start"] >= state["at"]) & (span["end"] > state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], kept, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    rest = F.length(text)
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, rest)))
    )
