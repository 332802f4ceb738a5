r"""Find and mask personal data, with rules for plain kinds and weak supervision for secrets.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed patterns with a
check each; what passes is always reported. Passwords, tokens and keys have no such pattern.
For them every long string of letters and digits is a candidate, and four labelers vote on it:
a pattern of known key shapes, a gazetteer of names before it, the punctuation before it, and
how letters and digits alternate. Expectation-maximisation estimates from the counted vote
patterns how far each labeler can be trusted. The resulting probabilities train a small naive
Bayes classifier on the candidate's own form, which decides; it is a Spark expression. All
detection is DataFrame functions, and only counts of vote patterns and features are collected.

A match is found where splitting the text at the pattern leaves off, so positions are counted in
code points. Repetitions are possessive, which keeps matching linear in the text.

Defined cases: a null or empty text has no spans and stays as it is. Spans that overlap are
masked as one. A candidate that overlaps a span of the fixed kinds is no secret. Without any
candidate the classifier accepts none.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barstack.llm import tables

#: Kinds with fixed patterns, in reporting order, and the check each match must pass.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SECRET = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+"
KINDS = ["email", "ip", "card", "phone", "secret"]
CONTEXT = 24

SPAN = "struct<start: int, kind: int, end: int>"
FOUND = "struct<start: int, end: int, value: string, before: string>"


def _found(text: Column, pattern: str) -> Column:
    """Each match of ``pattern`` with its place, its text and the characters before it."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.slice(F.split(text, pattern, -1), 1, F.size(values))
    none = F.array().cast(f"array<{FOUND}>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["part"])
        end = start + F.length(x["value"])
        one = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), F.right(x["part"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(one)).alias("out"))

    zipped = F.arrays_zip(parts.alias("part"), values.alias("value"))
    placed = F.aggregate(zipped, F.struct(F.lit(0).alias("at"), none.alias("out")), add, lambda done: done["out"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _rule_spans(text: Column, kind: str, pattern: str) -> Column:
    """The matches of ``pattern`` that pass the check of their kind."""
    number = F.lit(KINDS.index(kind))
    good = F.filter(_found(text, pattern), lambda x: _passes(kind, x["value"]))
    return F.transform(good, lambda x: F.struct(x["start"].alias("start"), number.alias("kind"), x["end"].alias("end")))


def detected(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_base``, the spans of the fixed kinds, and ``_candidates``, possible secrets."""
    text = F.coalesce("text", F.lit(""))
    digits, at_sign = text.rlike("[0-9]"), F.contains(text, F.lit("@"))
    rules = {"email": (EMAIL, at_sign), "ip": (IP, digits), "card": (CARD, digits), "phone": (PHONE, digits & F.contains(text, F.lit("+")))}
    none = F.array().cast(f"array<{SPAN}>")
    spans = [F.when(possible, _rule_spans(text, kind, pattern)).otherwise(none) for kind, (pattern, possible) in rules.items()]
    candidates = F.when(digits, _found(text, SECRET)).otherwise(F.array().cast(f"array<{FOUND}>"))
    with_base = docs.withColumn("_base", F.array_sort(F.concat(*spans))).withColumn("_found", candidates)
    apart = F.filter("_found", lambda x: ~F.exists("_base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    return with_base.withColumn("_candidates", apart).drop("_found")


def votes(value: Column, before: Column) -> list[Column]:
    """1 for a secret, 0 against, null for no opinion; one column per labeler."""
    shape = value.rlike("^(AKIA[A-Z0-9]{16}|gh[a-z]_[A-Za-z0-9]{20,}|[0-9a-f]{18,}|[A-Za-z0-9_-]{32,})$")
    named = F.regexp_extract(F.lower(before), "([a-z]+)[^a-z]*$", 1)
    for_it = named.isin("password", "passwd", "pwd", "token", "secret", "key", "apikey", "auth", "bearer", "credential")
    against = named.isin("commit", "revision", "sha", "checksum", "digest", "isbn", "uuid", "version", "order", "invoice")
    assigned = before.rlike("[=:]\\s*[\"']?$")
    changes = F.size(F.split(value, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])"))
    return [
        shape.cast("int"),
        F.when(for_it, 1).when(against, 0),
        F.when(assigned, 1),
        (changes * 5 >= F.length(value)).cast("int"),
    ]


def features(value: Column, before: Column) -> list[Column]:
    """The candidate's own form, as small whole numbers."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    case = F.when(value == F.lower(value), 0).when(value == F.upper(value), 1).otherwise(2)
    return [
        F.least(F.floor(F.length(value) / 4), F.lit(16)).cast("int"),
        F.floor(5 * digits / F.length(value)).cast("int"),
        case,
        F.when(before.rlike("[=:\"']$"), 1).otherwise(0),
        F.when(value.rlike("[_-]"), 1).otherwise(0),
    ]


@dataclass
class SecretClassifier:
    """``bias`` and, for each feature, the log-odds of its values; a sum above 0 means a secret."""

    bias: float = -1.0
    weights: list[dict[int, float]] = field(default_factory=list)

    def accepts(self, value: Column, before: Column) -> Column:
        scores = [
            reduce(lambda done, kv: F.when(x == kv[0], kv[1]).otherwise(done), sorted(known.items()), F.lit(0.0))
            for x, known in zip(features(value, before), self.weights)
        ]
        return sum(scores, F.lit(self.bias)) > 0


def reliabilities(patterns: dict[tuple, int], rounds: int = 30) -> dict[tuple, float]:
    """Probability of a secret for each vote pattern, by expectation-maximisation over their counts.

    Each labeler has a chance to say yes on secrets and one on other strings, starting at 0.8
    and 0.2; votes are taken as independent given the truth, and missing votes say nothing.
    """
    labelers = range(max(map(len, patterns), default=0))
    yes, prior = {i: (0.8, 0.2) for i in labelers}, 0.5
    chance: dict[tuple, float] = {}
    for _ in range(rounds):
        for votes_cast in patterns:
            odds = math.log(prior / (1 - prior))
            for i, v in enumerate(votes_cast):
                if v is not None:
                    good, bad = yes[i]
                    odds += math.log(good / bad) if v else math.log((1 - good) / (1 - bad))
            chance[votes_cast] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        total = sum(patterns.values())
        prior = (1 + sum(n * chance[p] for p, n in patterns.items())) / (total + 2)
        for i in labelers:
            cast = [(p, n) for p, n in patterns.items() if p[i] is not None]
            good = (4 + sum(n * chance[p] * p[i] for p, n in cast)) / (5 + sum(n * chance[p] for p, n in cast))
            bad = (1 + sum(n * (1 - chance[p]) * p[i] for p, n in cast)) / (5 + sum(n * (1 - chance[p]) for p, n in cast))
            yes[i] = (good, bad)
    return chance


def train(found: DataFrame) -> SecretClassifier:
    """Fit the classifier to the candidates of a table that ``detected`` made."""
    one = found.select(F.explode("_candidates").alias("c")).select("c.value", "c.before")
    names = [f"v{i}" for i in range(4)]
    shaped = tables.written(
        one.select(*[v.alias(n) for v, n in zip(votes(F.col("value"), F.col("before")), names)], F.array(*features(F.col("value"), F.col("before"))).alias("features"))
        .groupBy(*names, "features").count(),
        "secret-votes",
    )
    patterns = {tuple(r[:4]): r[4] for r in shaped.groupBy(*names).agg(F.sum("count")).collect()}
    if not patterns:
        return SecretClassifier()
    chances = reliabilities(patterns)
    rows = shaped.sparkSession.createDataFrame([(*p, c) for p, c in chances.items()], ", ".join(f"{n} int" for n in names) + ", chance double")
    match = reduce(lambda a, b: a & b, [shaped[n].eqNullSafe(rows[n]) for n in names])
    soft = shaped.join(F.broadcast(rows), match).select("features", "count", "chance")
    good, bad = F.sum(F.col("count") * F.col("chance")), F.sum(F.col("count") * (1 - F.col("chance")))
    counted = soft.select(F.posexplode("features").alias("feature", "value"), "count", "chance").groupBy("feature", "value").agg(good, bad).collect()
    totals = [sum(r[i] for r in counted if r[0] == 0) for i in (2, 3)]
    weights: list[dict[int, float]] = [{} for _ in range(5)]
    for feature, value, g, b in counted:
        weights[feature][value] = math.log((g + 1) / (totals[0] + 2)) - math.log((b + 1) / (totals[1] + 2))
    return SecretClassifier(math.log((totals[0] + 1) / (totals[1] + 1)), weights)


def all_spans(classifier: SecretClassifier) -> Column:
    """Spans of every kind from the columns of ``detected``, by start and kind."""
    secrets = F.filter("_candidates", lambda x: classifier.accepts(x["value"], x["before"]))
    number = F.lit(KINDS.index("secret"))
    return F.array_sort(F.concat("_base", F.transform(secrets, lambda x: F.struct(x["start"].alias("start"), number.alias("kind"), x["end"].alias("end")))))


def written_out(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        new = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.element_at(names, s["kind"] + 1))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], new).otherwise(done["out"]).alias("out"))

    rebuilt = F.aggregate(spans, start, add, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and secrets in ``text`` masked."""
    classifier = train(detected(docs.select("text")).select("_candidates"))
    found = detected(docs).withColumn("_spans", all_spans(classifier))
    return found.select(*[masked(F.col("text"), F.col("_spans")).alias(c) if c == "text" else F.col(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = detected(tables.documents(spark, folder).select("doc_id", "text")).select("doc_id", "_base", "_candidates")
    found = tables.written(found, "personal-data")
    kinds = F.transform("_base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(written_out(F.col("_base")), 256).alias("base_sha256"), written_out(all_spans(train(found))).alias("spans"))
