"""Toxicity scoring with a weighted finite-state grammar over clauses.

Five small transducers read the word classes of a clause: an insult, a
threat, a person addressed, a negation and reported speech.  Their product is
one machine, composed once, whose path weight is the clause's score: an insult
or threat starts it, an addressed person raises it, and a negation just before
or reported speech takes all of it away, so such a clause counts for nothing.  The insult vocabulary is learned from labelled
texts as word beginnings that occur in toxic texts far more often than chance.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfline.llm.labelled import fit_logistic, held_out, labelled_sample, logistic
from shelfline.session import table_path

# Word classes that the machines read; any other word belongs to OTHER.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

WORDS = {
    INSULT: "idiot moron loser scum trash stupid worthless pathetic disgusting clown",
    THREAT: "kill hurt destroy beat burn strangle",
    TARGET: "you your they them he she him her du ihr sie tu vous toi usted ustedes ellos",
    NEGATION: "not never isn't aren't nicht kein keine ne jamais nunca",
    REPORT: "said says called wrote quoted claimed sagte schrieb déclaré écrit dijo escribió",
}

CLAUSE_END = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


class Machine:
    """A deterministic weighted transducer: (state, class) -> (state, weight)."""

    def __init__(self, states: int, arcs: dict[tuple[int, int], tuple[int, float]], stay: float = 0.0):
        self.states = states
        self.arcs = {(s, c): arcs.get((s, c), (s, stay)) for s in range(states) for c in range(6)}


# An insult scores wherever it stands, a threat only when a person is named after it within the clause.
INSULTS = Machine(1, {(0, INSULT): (0, 1.0)})
THREATS = Machine(2, {(0, THREAT): (1, 0.0), (1, TARGET): (0, 1.0)})
# A person followed by an insult adds weight, once per person.
TARGETS = Machine(2, {(0, TARGET): (1, 0.0), (1, INSULT): (0, 0.5)})
# What no insult or threat outweighs, however it is addressed.
CANCEL = -1.5
# A negation holds for the next two words; a negated threat still waits for its person.
NEGATIONS = Machine(4, {(0, NEGATION): (1, 0.0)} | {(1, c): (2, 0.0) for c in range(6)} | {(2, c): (0, 0.0) for c in range(6)}
                    | {(s, INSULT): (0, CANCEL) for s in (1, 2)} | {(s, THREAT): (3, 0.0) for s in (1, 2)} | {(3, TARGET): (0, CANCEL)})
# After a reporting verb, what follows in the clause is someone else's wording.
REPORTS = Machine(2, {(0, REPORT): (1, 0.0), (1, INSULT): (1, CANCEL), (1, TARGET): (1, CANCEL)})


def compose(machines: list[Machine]) -> tuple[list[list[int]], list[list[float]]]:
    """The product machine: next state and summed weight, at least zero, for every state and word class."""
    states = list(itertools.product(*(range(m.states) for m in machines)))
    number = {s: i for i, s in enumerate(states)}
    nexts, weights = [], []
    for state in states:
        steps = [[m.arcs[s, c] for m, s in zip(machines, state)] for c in range(6)]
        nexts.append([number[tuple(to for to, _ in step)] for step in steps])
        weights.append([max(0.0, sum(w for _, w in step)) for step in steps])
    return nexts, weights


@dataclass
class ToxicityGrammar:
    """Word classes, learned insult beginnings and the calibration of clause scores."""

    stems: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.array([4.0, 0.0, -2.0]))

    def __post_init__(self):
        self.nexts, self.costs = compose([INSULTS, THREATS, TARGETS, NEGATIONS, REPORTS])
        self.classes = {w: c for c, text in WORDS.items() for w in text.split()}
        lengths = sorted({len(s) for s in self.stems})
        self.lengths = lengths
        parts = sorted(self.stems, key=lambda s: (-len(s), s)) + sorted(
            w for w, c in self.classes.items() if c in (INSULT, THREAT))
        # Only clauses that hold an insult or a threat can score, so the rest is skipped by one search.
        self.trigger = re.compile(r"(?<![^\W\d_])(?:" + "|".join(map(re.escape, parts)) + ")")

    def word_class(self, word: str) -> int:
        known = self.classes.get(word)
        if known is not None:
            return known
        return INSULT if any(word[:n] in self.stems for n in self.lengths if n <= len(word)) else OTHER

    def clause_score(self, clause: str) -> float:
        state, total = 0, 0.0
        for word in WORD.findall(clause):
            c = self.word_class(word)
            total += self.costs[state][c]
            state = self.nexts[state][c]
        return total

    def features(self, text: str | None) -> tuple[float, float]:
        """The strongest clause and the number of scoring clauses, both damped; zeros for no text."""
        if not text:
            return 0.0, 0.0
        text = text.lower()
        scores, end = [], -1
        for hit in self.trigger.finditer(text):
            if hit.start() < end:
                continue
            before = max(text.rfind(c, 0, hit.start()) for c in ".!?;:\n")
            stop = CLAUSE_END.search(text, hit.start())
            end = stop.start() if stop else len(text)
            scores.append(self.clause_score(text[before + 1:end]))
        scores = [s for s in scores if s > 0]
        return (math.sqrt(max(scores)), math.log1p(len(scores))) if scores else (0.0, 0.0)

    def score(self, texts) -> np.ndarray:
        found = np.array([self.features(t) for t in texts], dtype=float).reshape(-1, 2)
        return logistic(found, self.weights)


def learn_stems(sample: list[tuple[str, int]], shortest: int = 4, longest: int = 10) -> frozenset[str]:
    """Word beginnings whose share of toxic texts chance does not explain.

    The binomial tail of a beginning's count in toxic texts is compared with
    the number of beginnings tried, and at most one text in twenty that hold it
    may be clean.  What passes is counted again by the pairs of neighbouring
    words it stands between, so that copies of one passage lend it no weight.
    """
    toxic, clean, size = Counter(), Counter(), [0, 0]
    for text, y in sorted(sample, key=lambda row: -row[1]):
        words = WORD.findall(text.lower())
        size[y] += len(words)
        starts = {w[:n] for w in set(words) for n in range(shortest, min(len(w), longest) + 1)}
        if y:
            toxic.update(starts)
        else:
            clean.update(s for s in starts if s in toxic)
    if not size[0] or not size[1]:
        return frozenset()
    share, tried = size[1] / sum(size), len(toxic)

    def telling(k: int, other: int) -> bool:
        n = k + other
        tail = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                + k * math.log(share) + (n - k) * math.log1p(-share))
        return n <= 20 * k / 19 and tail < math.log(1e-3 / tried)

    kept = {s for s, k in toxic.items() if telling(k, clean[s])}
    places: dict[str, set] = {s: set() for s in kept}
    for text, y in sample:
        words = ["", *WORD.findall(text.lower()), ""]
        for left, word, right in zip(words, words[1:], words[2:]) if y else ():
            for n in range(shortest, min(len(word), longest) + 1):
                if word[:n] in kept:
                    places[word[:n]].add((left, right))
    kept = {s for s in kept if telling(min(toxic[s], len(places[s])), clean[s])}
    return frozenset(_longest_shared(s, toxic, longest) for s in kept
                     if not any(s[:n] in kept for n in range(shortest, len(s))))


def _longest_shared(stem: str, counts: dict[str, int], longest: int) -> str:
    """Lengthen a beginning while nearly all of its occurrences go on with the same letter."""
    while len(stem) < longest:
        further = max((s for s in counts if len(s) == len(stem) + 1 and s.startswith(stem)),
                      key=lambda s: (counts[s], s), default=None)
        if further is None or counts[further] < 0.9 * counts[stem]:
            break
        stem = further
    return stem


def fit_toxicity(sample: list[tuple[str, int]]) -> ToxicityGrammar:
    """Learn the insult vocabulary and calibrate; without both classes the built-in words and weights stay."""
    stems = learn_stems(sample)
    grammar = ToxicityGrammar(stems)
    y = np.array([y for _, y in sample], dtype=float)
    if len(set(y)) == 2:
        found = np.array([grammar.features(t) for t, _ in sample])
        grammar = ToxicityGrammar(stems, fit_logistic(found, y))
    return grammar


def toxicity_score(grammar: ToxicityGrammar, text: Column) -> Column:
    """The probability that a text is toxic, from its whole text; null and empty texts get the base score."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(grammar.score(texts))

    return score(text)


def toxicity_scores(documents: DataFrame, grammar: ToxicityGrammar) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted`` (1 from a score of 0.5)."""
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity_score(grammar, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a grammar fitted on the labelled ones."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity_scores(documents, fit_toxicity(labelled_sample(documents, labels, "toxic")))
