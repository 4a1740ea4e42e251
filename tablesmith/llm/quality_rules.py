"""Quality rules: a learned, readable decision list over text statistics.

The list is learned by sequential covering.  Each rule is grown condition by condition on
two thirds of the labelled rows it still has to explain, always taking the threshold that
gains most information, then pruned on the last third, and the rows it covers are set
aside.  The rules become one ordered conditional expression, so scoring needs no model.

Statistics and scoring are DataFrame operations only.  The rules themselves are learned on
the driver from the statistics of at most SAMPLE labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm._shared import WORD_SPLIT, own_columns, set_aside
from tablesmith.tables import load

#: Most labelled documents that rules are learned from.
SAMPLE = 20_000
#: A rule is taken only if so much of what it rejects, on rows it was not grown on, is labelled bad.
LEAST_PRECISION = 0.9
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_distinct_words", "n_marks"]
#: Statistics that rules may test, computed from the counts.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "upper_per_char": ("n_upper", "word_chars"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
}


def with_text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the COUNTS of every whole text, as long columns; a null text counts as empty.

    n_words: stretches without white space.  word_chars: their code points.  n_symbols:
    characters of ``#*$%&|<>``.  n_dup_lines: lines with a word that equal an earlier line.
    n_repeat_words: words inside five-word windows that occur twice or more, first included.
    n_upper: upper-case letters.  n_marks: exclamation and question marks.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    count = lambda kept: F.char_length(F.regexp_replace(body, f"[^{kept}]++", "")).cast("long")
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    out = df.withColumns({"__words": F.array_remove(F.split(body, WORD_SPLIT), ""), "__lines": lines})
    last = F.size("__words") - WINDOW
    window = lambda i: F.xxhash64(*[F.get("__words", i + k) for k in range(WINDOW)])
    out = out.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.char_length(F.array_join("__words", "")).cast("long"),
        "n_symbols": count("#*$%&|<>"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_upper": count("\\p{Lu}"),
        "n_distinct_words": F.size(F.array_distinct("__words")).cast("long"),
        "n_marks": count("!?"),
        "__windows": F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(F.array().cast("array<bigint>"))})
    # Equal windows meet when sorted; only texts that have any are sorted.
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    ordered = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("__sorted", F.when(repeats, ordered))
    same = lambda x, i, by: F.coalesce(F.get("__sorted", i + by)["h"] == x["h"], F.lit(False))
    twice = F.filter("__sorted", lambda x, i: same(x, i, -1) | same(x, i, 1))
    out = out.withColumn("__starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    # Each start covers WINDOW words, or those up to the next start.
    covered = F.transform("__starts", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("__starts", i + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return out.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).select(*df.columns, *COUNTS)


@dataclass(frozen=True)
class Condition:
    """One threshold test of a ratio in RATIOS."""

    name: str
    above: bool
    threshold: float

    def test(self, values: dict) -> np.ndarray:
        return values[self.name] >= self.threshold if self.above else values[self.name] <= self.threshold

    def column(self) -> Column:
        top, bottom = RATIOS[self.name]
        ratio = F.col(top) / F.greatest(F.col(bottom), F.lit(1))
        return ratio >= self.threshold if self.above else ratio <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>=' if self.above else '<='} {self.threshold:.6g}"


Rule = list[Condition]


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12, cuts: int = 64) -> list[Rule]:
    """Learn an ordered list of rules that reject bad rows.  Without bad or good rows there are none."""
    fold = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), dtype=bool)
    rules: list[Rule] = []
    while len(rules) < most_rules and (left & bad & ~fold).any():
        rule = _grow(values, bad, left & ~fold, cuts)
        rule = _prune(rule, values, bad, left & fold)
        hit = _covers(rule, values, left)
        proof = hit & fold
        if not rule or proof.sum() < 3 or (bad & proof).sum() < LEAST_PRECISION * proof.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def _covers(rule: Rule, values: dict, rows: np.ndarray) -> np.ndarray:
    for c in rule:
        rows = rows & c.test(values)
    return rows


def _grow(values: dict, bad: np.ndarray, rows: np.ndarray, cuts: int) -> Rule:
    rule: Rule = []
    while len(rule) < 4 and (rows & ~bad).any():
        p, n = (rows & bad).sum(), (rows & ~bad).sum()
        best, gain = None, 1e-9
        for name, v in values.items():
            for threshold in np.unique(np.quantile(v[rows & bad], np.linspace(0, 1, cuts))):
                for above in (True, False):
                    c = Condition(name, above, float(threshold))
                    hit = rows & c.test(values)
                    p1, n1 = (hit & bad).sum(), (hit & ~bad).sum()
                    g = p1 * (np.log2((p1 + 1e-9) / (p1 + n1 + 1e-9)) - np.log2(p / (p + n)))
                    if g > gain:
                        best, gain = c, g
        if best is None:
            break
        rule.append(best)
        rows = rows & best.test(values)
    return rule


def _prune(rule: Rule, values: dict, bad: np.ndarray, rows: np.ndarray) -> Rule:
    def worth(r: Rule) -> float:
        hit = _covers(r, values, rows)
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        return (p - n) / (p + n + 1)
    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=rule)


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[Rule]:
    """Learn rules from documents with a label in ``labels(doc_id, quality)``; 0 means bad.

    At most ``sample`` labelled documents are used, chosen by a hash of their ids.  Null
    labels are ignored, and of repeated labels for an id the lowest counts.
    """
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    counted = with_text_counts(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality"))
    rows = counted.select("doc_id", "quality", *COUNTS).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()
    if not rows:
        return []
    of = lambda name: np.array([r[name] for r in rows], dtype=float)
    usable = of("n_words") > 0
    values = {k: (of(a) / np.maximum(of(b), 1))[usable] for k, (a, b) in RATIOS.items()}
    return learn_rules(values, (of("quality") == 0)[usable])


def rejecting_rule(rules: list[Rule]) -> Column:
    """The ordered conditional expression of a rule list: the number of the first rule that rejects a row, else null."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        test = F.lit(True)
        for c in rule:
            test = test & c.column()
        out = F.when(test, F.lit(number)).otherwise(out)
    return out


#: What judging adds to documents.
VERDICT = (*COUNTS, "base_failed", "rejected_by", "kept")


def judge(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """Add the COUNTS, ``base_failed``, ``rejected_by`` and ``kept`` to documents.

    ``base_failed``: fewer than ten words, or over a fifth of them in repeated windows; null
    and empty texts fail.  ``kept``: neither that nor rejected by a rule.  Own columns of
    these names get ``_before`` at their end.
    """
    docs, names = set_aside(docs, *VERDICT)
    return with_text_counts(docs, names.get(text, text)) \
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))) \
        .withColumn("rejected_by", rejecting_rule(rules)) \
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def accepted(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """The documents that :func:`judge` keeps, with their own columns.

    The row number stops the optimiser from copying the nested statistics into the filter,
    where they would be computed once for every mention.
    """
    numbered = judge(docs, rules, text).withColumn("__row", F.monotonically_increasing_id())
    return numbered.where("kept AND __row >= 0").select(*own_columns(docs.columns, set_aside(docs, *VERDICT)[1]))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by rules learned from the labelled ones."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, fit_rules(docs, load(spark, folder, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")
