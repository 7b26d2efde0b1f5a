"""Personal data in texts: patterns find candidates, weak labelers vote, a classifier decides.

Everything that touches rows is a DataFrame expression. Patterns give candidate spans. Three
labelers (shape, gazetteer, context) each vote yes, no or nothing on every candidate. The
votes fall into few combinations, so Spark counts those, and expectation-maximisation over
the counts estimates how far each labeler can be trusted. Its posteriors train a logistic
span classifier, which goes back into the plan as an expression.

Spans of ``BASE_KINDS`` that pass their checks are always kept; the classifier decides on the
kinds of ``ADDED_KINDS``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spotflow.llm.texts import stored

BASE_KINDS = ["email", "ip", "card", "phone"]
ADDED_KINDS = ["secret", "ssn"]
KINDS = BASE_KINDS + ADDED_KINDS

#: Candidates by kind. Look-behinds and possessive repeats only spare the engine hopeless
#: starts inside a run of characters; the matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Well-formed values; others get a "no" from the shape labeler.
SHAPES = {
    "email": r"@.*\.[A-Za-z]{2,24}$",
    "ip": r"^(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*)){3}$",
    "card": r"^([0-9]{4}[ -]?){3}[0-9]{3,4}$",
    "phone": r"^\+[1-9]",
    "secret": r"^([0-9a-f]+|[0-9A-F]+|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9]+)$",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
}
#: Known good and known harmless values (for secrets and numbers: names just before them).
GAZETTEER = {
    "email": (r"@([a-z0-9-]+\.)*(gmail|outlook|hotmail|yahoo|icloud|gmx|web|proton|mail[0-9]*)\.", r"^(no-?reply|info|support|postmaster)@"),
    "ip": (r"^([1-9]|[1-9][0-9]|1[0-9][0-9]|2[0-1][0-9]|22[0-3])\.", r"^(0|10|127|192\.168|169\.254|22[4-9]|2[3-5][0-9])\."),
    "card": (r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)", r"^0"),
    "phone": (r"^\+(1|7|2[07]|3[0-4,69]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])", r"^\+0"),
    "secret": (r"(?i)(password|passwd|pwd|token|secret|api.?key|credential)\W{0,5}$", r"(?i)(sha-?[0-9]*|md5|commit|checksum|digest|revision|uuid|isbn)\W{0,5}$"),
    "ssn": (r"(?i)(ssn|social security( number| no)?)\W{0,5}$", r"(?i)(part|order|model|invoice)( number| no)?\W{0,5}$"),
}
#: What stands just before personal data, and before other numbers.
CONTEXT = (
    r"(?i)(mail|contact|write to|call|phone|tel|fax|mobile|card|visa|account|login|host|address|from|ssn|=|:)\W{0,4}$",
    r"(?i)(version|section|figure|isbn|doi|chapter|page|release)\W{0,4}$",
)
SECRET_BEFORE = ("secret", "ssn")
#: Matches of a text that are added up in one go.
GROUP = 64
VOTES = ["shape", "gazetteer", "context"]
#: How often each labeler is first thought to say yes to other text, and to personal data.
FIRST_RATES = [(0.6, 0.95), (0.1, 0.9), (0.2, 0.8)]


def _no_spans() -> Column:
    return F.expr("array_repeat(named_struct('kind', 0, 'start', 0L, 'end', 0L, 'value', '', 'before', ''), 0)")


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind: (kind, start, end, value, before), in code points.

    The text splits at the matches, so a match starts where the pieces and matches before it
    end. ``aggregate`` copies what it has gathered at every step, so the pieces are added up in
    groups of ``GROUP``, and the groups are then moved to their places. That keeps texts with
    many thousands of matches quick.
    """
    pattern = F.lit(PATTERNS[kind])
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        found = F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"),
            piece["value"].alias("value"), F.right(piece["gap"], F.lit(40)).alias("before"),
        )
        more = F.when(piece["value"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(found)))
        return F.struct(F.coalesce(end, start).cast("long").alias("at"), more.alias("found"))

    def grouped(all_pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(all_pieces), F.lit(GROUP))
        begin = F.struct(F.lit(0).cast("long").alias("at"), _no_spans().alias("found"))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(all_pieces, first, F.lit(GROUP)), begin, step))

    def placed(groups: Column) -> Column:
        none = F.array(F.lit(0).cast("long"))
        ends = F.aggregate(groups, none, lambda sums, group: F.concat(sums, F.array(F.element_at(sums, -1) + group["at"])))
        moved = F.transform(F.array(ends), lambda offsets: F.transform(groups, lambda group, i: F.transform(
            group["found"],
            lambda span: F.struct(
                span["kind"].alias("kind"), (span["start"] + F.get(offsets, i)).alias("start"),
                (span["end"] + F.get(offsets, i)).alias("end"), span["value"].alias("value"), span["before"].alias("before"),
            ),
        )))
        return F.flatten(F.get(moved, F.lit(0)))

    # a lambda's argument is worked out once, however often it is used
    groups = F.transform(F.array(pieces), grouped)
    return F.get(F.transform(groups, placed), F.lit(0))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits' check sum fits."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(r"^0*([0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def candidates(docs: DataFrame) -> DataFrame:
    """(id, found): every document's candidate spans that pass their kind's checks."""
    text = F.coalesce("text", F.lit(""))
    needs = {"email": "@", "phone": "+"}  # a character that every match has

    def spans(kind: str) -> Column:
        there = text.contains(needs[kind]) if kind in needs else text.rlike("[0-9]")
        valid = F.filter(_matches(text, kind), lambda span: _valid(kind, span["value"]))
        return F.when(there, valid).otherwise(_no_spans())

    whole = F.concat(*map(spans, KINDS))
    return docs.select("id", whole.alias("found"))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(no, 0).when(yes, 1).otherwise(-1)


def _by_kind(span: Column, make) -> Column:
    chosen = F.lit(-1)
    for i, kind in enumerate(KINDS):
        chosen = F.when(span["kind"] == i, make(kind)).otherwise(chosen)
    return chosen


def _votes(span: Column) -> list[Column]:
    """The labelers' votes on a span: 1 yes, 0 no, -1 nothing."""

    def gazetteer(kind: str) -> Column:
        where = span["before"] if kind in SECRET_BEFORE else span["value"]
        return _vote(*(where.rlike(p) for p in GAZETTEER[kind]))

    shape = _by_kind(span, lambda kind: F.when(span["value"].rlike(SHAPES[kind]), 1).otherwise(0))
    return [shape, _by_kind(span, gazetteer), _vote(*(span["before"].rlike(p) for p in CONTEXT))]


def estimate(counts: list[Row], turns: int = 40) -> tuple[dict[tuple, float], list[list[float]]]:
    """Expectation-maximisation over vote combinations (kind, votes..., count).

    Returns the chance that each combination is personal data, and per labeler how often it
    says yes to other text and to personal data. Both start from ``FIRST_RATES``, which count
    as some imagined votes, so that few candidates can't turn a labeler around.
    """
    rates, prior = [list(r) for r in FIRST_RATES], dict.fromkeys(range(len(KINDS)), 0.5)
    chance: dict[tuple, float] = {}
    for _ in range(turns):
        for kind, *votes, _ in counts:
            both = [1 - prior[kind], prior[kind]]
            for vote, rate in zip(votes, rates, strict=True):
                if vote >= 0:
                    both = [b * (r if vote else 1 - r) for b, r in zip(both, rate, strict=True)]
            chance[kind, *votes] = both[1] / sum(both)
        for i, first in enumerate(FIRST_RATES):
            voted = [(chance[tuple(row[:-1])], row[1 + i], row[-1]) for row in counts if row[1 + i] >= 0]
            for true in (0, 1):
                weights = [(n * (p if true else 1 - p), vote) for p, vote, n in voted]
                rates[i][true] = (sum(w for w, vote in weights if vote) + 20 * first[true]) / (sum(w for w, _ in weights) + 20)
        for kind in prior:
            own = [(chance[tuple(row[:-1])], row[-1]) for row in counts if row[0] == kind]
            prior[kind] = (sum(p * n for p, n in own) + 5) / (sum(n for _, n in own) + 10)
    return chance, rates


def features(kind: int, votes: tuple[int, ...]) -> list[float]:
    return [float(kind == k) for k in range(len(KINDS))] + [float(v == side) for v in votes for side in (0, 1)]


def train(chance: dict[tuple, float], counts: list[Row], turns: int = 400) -> list[float]:
    """Weights of a logistic classifier over ``features``, fitted to the estimated chances."""
    rows = [(features(row[0], tuple(row[1:-1])), chance[tuple(row[:-1])], math.log1p(row[-1])) for row in counts]
    weights = [0.0] * (len(KINDS) + 2 * len(VOTES))
    total = sum(n for *_, n in rows) or 1
    for _ in range(turns):
        slope = [1e-3 * w for w in weights]
        for x, y, n in rows:
            error = (1 / (1 + math.exp(-sum(map(float.__mul__, weights, x)))) - y) * n / total
            slope = [s + error * v for s, v in zip(slope, x, strict=True)]
        weights = [w - 2 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def _accepted(span: Column, weights: list[float]) -> Column:
    """The classifier as an expression; base kinds are always accepted."""
    score = F.element_at(F.array(*map(F.lit, weights[: len(KINDS)])), span["kind"] + 1)
    for i, vote in enumerate(_votes(span)):
        no, yes = weights[len(KINDS) + 2 * i : len(KINDS) + 2 * i + 2]
        score = score + F.when(vote == 0, no).when(vote == 1, yes).otherwise(0.0)
    return (span["kind"] < len(BASE_KINDS)) | (score > 0)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, found): the spans of personal data in each document, by start and kind.

    Each span has ``kind`` (a place in ``KINDS``), ``start`` and ``end`` (code points, end
    exclusive), ``value`` and ``before``. Null and empty texts have none. Repeated rows stay;
    other columns are ignored.
    """
    rows = stored(candidates(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))))
    span = F.col("span")
    cast = rows.select(F.explode("found").alias("span")).select(span["kind"].alias("kind"), *(v.alias(n) for v, n in zip(_votes(span), VOTES, strict=True)))
    counts = cast.groupBy("kind", *VOTES).count().collect()  # at most 6 * 27 combinations
    weights = train(estimate(counts)[0], counts)
    kept = F.filter("found", lambda s: _accepted(s, weights))
    ordered = F.array_sort(F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value"))))
    return rows.select(F.col("id").alias(id_column), ordered.alias("found"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as text."""
    names = F.array(*map(F.lit, KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    found = find_personal_data(docs)
    base = F.filter("found", lambda s: s["kind"] < len(BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [
        (F.size("found") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(BASE_KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def mask_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in ``[EMAIL]``.

    Where spans overlap, the first one's name stands for all. Other columns, and texts without
    personal data, stay as they are. Rows are matched to their spans by id and text.
    """
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"), F.col(text_column).alias("text"))
    found = find_personal_data(rows, "key").where(F.size("found") > 0).dropDuplicates(["key"])
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        inside = span["start"] < state["at"]
        made = F.when(inside, state["made"]).otherwise(F.concat(state["made"], F.array(gap, F.element_at(names, span["kind"] + 1))))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), made.alias("made"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.expr("array_repeat('', 0)").alias("made"))

    def end(state: Column) -> Column:
        return F.concat(F.array_join(state["made"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    masked = F.when(F.col("found").isNull(), text).otherwise(F.aggregate("found", begin, step, end))
    columns = (masked if c == text_column else F.col("row")[c] for c in docs.columns)
    return rows.join(found, "key", "left").select(*columns).toDF(*docs.columns)
