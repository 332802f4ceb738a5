r"""Text statistics, and readable quality rules learned from labelled ones.

A decision list is a sequence of rules; each is a conjunction of thresholds on shares such as
symbols per character, and the first that holds rejects the text. Rules are learned by sequential
covering: grow a conjunction that separates rejected from accepted texts on two thirds of the
labelled rows, prune its last conditions on the other third, keep it if it is precise there, take
out the rows it covers, and start again. A rule that is not precise ends the use of its first share. Growing needs only counts per statistic and range of
values, which Spark sums; texts stay where they are. The list is a Spark conditional expression.

Defined cases: a null or empty text has all statistics 0. Without labels of both kinds the list is
empty and rejects nothing. Statistics that tie in gain are taken in the order of ``SHARES``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barstack.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
SEPARATORS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines"]
#: What rules compare with thresholds.
SHARES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "n_words": "double(n_words)",
}


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with the statistics named in ``COUNTS``."""
    others = [c for c in docs.columns if c != "text" and c not in COUNTS]
    text = F.coalesce("text", F.lit(""))
    without = lambda characters: F.length(F.translate(text, characters, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    first = docs.select(
        *others,
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
        lines.alias("_lines"),
        without(SEPARATORS).alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).alias("n_symbols"),
        (F.length(text) - without("!?.,;:")).alias("n_marks"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("n_upper"),
    )
    windows = F.transform(F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))
    second = first.withColumn("_windows", F.when(F.size("_words") >= WINDOW, windows).otherwise(F.array().cast("array<long>")))
    placed = F.sort_array(F.transform("_windows", lambda value, i: F.struct(value.alias("value"), i.alias("at"))))
    third = second.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    value_at = lambda i: F.get("_placed", i)["value"]
    repeated = F.transform("_placed", lambda x, i: F.when((value_at(i - 1) == x["value"]) | (value_at(i + 1) == x["value"]), x["at"]))
    fourth = third.withColumn("_starts", F.sort_array(F.array_compact(repeated)))
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, at: F.struct((at + WINDOW).alias("end"), (done["n"] + at + WINDOW - F.greatest(at, done["end"])).alias("n")),
        lambda done: done["n"],
    )
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_upper": F.col("n_upper"),
        "n_marks": F.col("n_marks"),
        "n_lines": F.size("_lines"),
    }
    return fourth.select(*others, *[c.cast("long").alias(n) for n, c in counts.items()])


@dataclass(frozen=True)
class Condition:
    share: str
    above: bool
    threshold: float

    def expression(self) -> Column:
        value = F.expr(SHARES[self.share])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.share} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.expression() for c in rule], F.lit(True))


def accepted(rules: list[Rule]) -> Column:
    """False for the first rule that holds, true if none does."""
    return reduce(lambda rest, rule: F.when(_holds(rule), False).otherwise(rest), reversed(rules), F.lit(True))


def learn(labelled: DataFrame, most_rules: int = 6, most_conditions: int = 3, precision: float = 0.9, steps: int = 32) -> list[Rule]:
    """A decision list from measured texts with ``doc_id`` and ``quality`` (0: reject)."""
    cuts = [F.percentile_approx(F.expr(e), [i / steps for i in range(1, steps)], 1000).alias(n) for n, e in SHARES.items()]
    thresholds = labelled.agg(*cuts).first().asDict()
    if not all(thresholds.values()):
        return []
    thresholds = {n: sorted(set(v)) for n, v in thresholds.items()}
    bin_of = [F.size(F.filter(F.array(*map(F.lit, thresholds[n])), F.expr(e).__gt__)).alias(n) for n, e in SHARES.items()]
    part = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(3)) == 0
    rows = tables.written(labelled.where("quality in (0, 1)").select("*", F.array(*bin_of).alias("_bins"), part.alias("_pruning")), "labelled-statistics")
    bad, good = F.sum((F.col("quality") == 0).cast("int")), F.sum((F.col("quality") == 1).cast("int"))
    rules: list[Rule] = []
    shares = list(SHARES)
    while shares and len(rules) < most_rules:
        left = rows.where(accepted(rules))
        rule = _grown(left.where("not _pruning"), thresholds, shares, most_conditions, precision / (1 - precision))
        if not rule:
            break
        held = [F.struct(F.sum((_holds(rule[:k]) & (F.col("quality") == 0)).cast("int")).alias("bad"), F.sum(_holds(rule[:k]).cast("int")).alias("all")) for k in range(1, len(rule) + 1)]
        counts = left.where("_pruning").agg(*[h.alias(str(k)) for k, h in enumerate(held)]).first()
        worth = [((c["bad"] or 0) + 1) / ((c["all"] or 0) + 2) for c in counts]
        best = max(range(len(rule)), key=lambda k: (worth[k], -k))
        if not counts[best]["bad"] or counts[best]["bad"] < precision * counts[best]["all"]:
            shares.remove(rule[0].share)
        else:
            rules.append(rule[: best + 1])
    return rules


def _grown(rows: DataFrame, thresholds: dict[str, list[float]], shares: list[str], most_conditions: int, cost: float) -> Rule:
    """Add the condition that raises the rule's worth most, until none does.

    Worth is the number of rejected texts that the rule covers, less ``cost`` for each accepted one.
    """
    names, rule, worth = list(SHARES), (), 0.0
    while len(rule) < most_conditions:
        counted = rows.where(_holds(rule)).select("quality", F.posexplode("_bins").alias("share", "bin")).groupBy("share", "bin").agg(
            F.sum(1 - F.col("quality")).alias("bad"), F.sum("quality").alias("good")
        )
        cells = {(r.share, r.bin): (r.bad, r.good) for r in counted.collect()}
        found = []
        for share, name in enumerate(names):
            for above in (True, False) if name in shares else ():
                for i, threshold in enumerate(thresholds[name]):
                    inside = [v for (s, b), v in cells.items() if s == share and (b > i) == above]
                    found.append((sum(v[0] - cost * v[1] for v in inside), Condition(name, above, threshold)))
        best = max(found, key=lambda x: x[0])
        if best[0] <= worth:
            break
        worth, rule = best[0], (*rule, best[1])
    return rule


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document; too short or repetitive ones fail before the learned rules."""
    measured = tables.written(measure(tables.documents(spark, folder).select("doc_id", "text")), "text-statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rules = learn(measured.join(labels, "doc_id"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select(*first, failed.alias("base_failed"), (~failed & accepted(rules)).alias("kept"))
