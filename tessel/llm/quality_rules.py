"""Weak supervision of text quality: rules vote or abstain, and their accuracies are estimated.

A filter that asks for every rule to pass drops good texts for one unusual trait. Here each rule
votes good, bad or not at all. Expectation-maximisation over the counts of vote patterns finds how
often each rule is right on good and on bad texts, without labels, and each document gets its posterior probability of being
good. Everything runs as DataFrame expressions; only pattern counts, at most 3 to the power of the
number of rules, are aggregated.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessel.llm.tables import pin

SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!?=+{}[]^~@_/"
N_RULES = 7


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` over a value that is computed once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words, given as hashes, that lie in a run of three which occurs twice or more in the text."""
    triples = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(ordered: Column) -> Column:
        again = lambda t, i: (F.get(ordered, i - 1)["h"] == t["h"]) | (F.get(ordered, i + 1)["h"] == t["h"])
        places = F.transform(F.filter(ordered, lambda t, i: F.coalesce(again(t, i), F.lit(False))), lambda t: t["i"])
        return let(F.sort_array(places), lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.coalesce(F.get(p, k + 1) - at, F.lit(3)), F.lit(3))), F.lit(0), lambda a, b: a + b))

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(ordered, covered))

    return let(triples, count)


def measures(text: Column) -> Column:
    """A struct of counts over the whole text; a null text counts as empty.

    Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
    carriage return.
    """
    text = F.coalesce(text, F.lit(""))
    blanks = F.translate(text, "\t\n\x0b\f\r", "     ")
    words = F.array_remove(F.split(blanks, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
    without = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    counts = lambda w, ln: F.struct(  # w holds a hash for each word
        F.size(w).cast("long").alias("n_words"),
        F.length(F.translate(blanks, " ", "")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(ln) - F.size(F.array_distinct(ln))).cast("long").alias("n_dup_lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
        F.size(ln).cast("long").alias("n_lines"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
        without(MARKS).cast("long").alias("n_marks"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"))
    return let(F.transform(words, lambda word: F.xxhash64(word)), lambda w: let(lines, lambda ln: counts(w, ln)))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    """1 for good, -1 for bad, 0 for no opinion; also 0 where the value is undefined."""
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def votes() -> Column:
    """What each rule says of a row that has the measures as columns."""
    share = lambda part, whole: F.expr(f"try_divide({part}, {whole})")
    length, symbols = share("word_chars", "n_words"), share("n_symbols", "n_words")
    capitals, repeats = share("n_capitals", "word_chars"), share("n_repeat_words", "n_words")
    marks = share("n_marks", "n_words")
    copies, variety = share("n_dup_lines", "n_lines"), share("n_distinct_words", "n_words")
    return F.array(
        _vote(length, length.between(2.5, 12), (length < 1.5) | (length > 25)),
        _vote(symbols, symbols < 0.05, symbols > 0.2),
        _vote(marks, marks < 0.15, marks > 0.3),
        _vote(capitals, capitals < 0.15, capitals > 0.4),
        _vote(repeats, repeats < 0.2, repeats > 0.45),
        _vote(copies, (copies < 0.1) & (F.col("n_lines") > 2), copies > 0.4),
        _vote(variety, variety > 0.35, variety < 0.1),
    )


@dataclass
class RuleModel:
    """The share of good documents and how each rule votes on good and on bad ones.

    `says[k][v]` holds the probabilities that rule k casts vote v on a good and on a bad document.
    """

    good: float
    says: list[dict[int, tuple[float, float]]]

    def posterior(self, vote: Column) -> Column:
        """The probability that a document with these votes is good."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for k, rule in enumerate(self.says):
            weight = {v: math.log(g / b) for v, (g, b) in rule.items()}
            odds = odds + F.when(F.get(vote, F.lit(k)) == 1, weight[1]).when(F.get(vote, F.lit(k)) == -1, weight[-1]).otherwise(weight[0])
        return 1 / (1 + F.exp(-odds))


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The input's columns but for the text, plus the measures as a struct `m`."""
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text_column, "m")], measures(F.col(f"`{text_column}`")).alias("m"))


def fit_rules(measured: DataFrame, tolerance: float = 1e-4) -> RuleModel:
    """Estimates how often each rule is right over all measured documents, without labels.

    It starts from the belief that a rule's bad vote is mostly right. A vote can lose its weight but
    never turn round: a good vote never counts against a document, nor a bad one for it, and
    abstaining counts neither way. With no documents the starting belief is returned.
    """
    patterns = pin(measured.select("m.*").select(votes().alias("vote")).groupBy("vote").agg(F.count("*").alias("n")).coalesce(1))
    model = RuleModel(0.9, [{1: (0.9, 0.5), 0: (1.0, 1.0), -1: (0.01, 0.3)}] * N_RULES)
    while True:
        p = model.posterior(F.col("vote"))
        is_vote = lambda k, v: F.when(F.get("vote", F.lit(k)) == v, F.col("n")).otherwise(0)
        cells = [F.sum(weight * is_vote(k, v)) for k in range(N_RULES) for v in (1, -1) for weight in (F.col("p"), 1 - F.col("p"))]
        row = patterns.withColumn("p", p).agg(F.sum(F.col("n") * F.col("p")), F.sum(F.col("n") * (1 - F.col("p"))), *cells).first()
        if row[0] is None:
            return model
        good, bad = row[0] + 1, row[1] + 1
        says = []
        for k in range(N_RULES):
            up_good, up_bad, down_good, down_bad = row[2 + 4 * k:6 + 4 * k]
            up, down = ((up_good + 1) / (good + 2), (up_bad + 1) / (bad + 2)), ((down_good + 0.01) / (good + 2), (down_bad + 0.3) / (bad + 2))
            says.append({1: up if up[0] >= up[1] else (1.0, 1.0), 0: (1.0, 1.0), -1: down if down[1] >= down[0] else (1.0, 1.0)})
        new = RuleModel(good / (good + bad), says)
        if abs(new.good - model.good) < tolerance:
            return new
        model = new


def judge(measured: DataFrame, model: RuleModel, least: float = 0.5) -> DataFrame:
    """Replaces the measures `m` by `quality`: the measures, `base_failed`, `p_good` and `kept`.

    A document fails outright with under 50 words, or when over half of its words lie in repeated
    three-word runs. Of the others, those with a posterior of at least `least` are kept. Empty and
    null texts fail. Rows are judged one by one, so repeated rows get equal results; an input column
    named `quality` is replaced.
    """
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    names = [c for c in measured.columns if c not in ("quality", "m")]
    rows = measured.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("d"), "m", "m.*")
    voted = rows.select("d", "m", failed.alias("base_failed"), model.posterior(votes()).alias("p_good"))
    quality = F.struct("m.*", "base_failed", "p_good", (~F.col("base_failed") & (F.col("p_good") >= least)).alias("kept"))
    return voted.select(*[F.col("d")[c].alias(c) for c in names], quality.alias("quality"))
