"""Find abusive terms, misspelled ones included, and weigh them by their context.

A trie of the lexicon is walked together with the Levenshtein automata of its terms: a state
is the set of trie nodes that a word's letters can have reached, each with the errors made so
far. Most words run out of states after a few letters. Each hit counts by how exactly it is
spelled, and far less where its neighbourhood shows that somebody quotes or reports it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.labelled import fit_logistic, probability, sample

#: Plain insults that the lexicon holds whatever the labelled documents say.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "coward", "cretin", "degenerate", "disgusting", "dumbass", "filth",
    "fool", "idiot", "idiotic", "imbecile", "jerk", "loser", "moron", "moronic", "parasite", "pathetic",
    "pig", "scum", "scumbag", "shit", "stupid", "subhuman", "swine", "trash", "vermin", "worthless",
)
#: Words near a term that show that it is reported rather than used.
REPORTING = frozenset("said says saying wrote writes written called calling calls quote quoted quotes word words term terms phrase insult insults slur means meaning defined".split())
#: Words around a hit that count as its context, on each side.
CONTEXT = 5
QUOTED_WEIGHT = 0.2
MISSPELLED_WEIGHT = 0.5
#: A likeness to the learned beginning of a word says less than one to a whole term.
LIKE_STEM_WEIGHT = 0.2
#: Words that a task remembers as harmless before it starts afresh, and states of its automaton.
REMEMBERED = 1_000_000
MOST_STATES = 100_000

WORDS = re.compile(r"\w+")
OPEN, CLOSE = "\"'“‘«„‹`", "\"'”’»“›`"


def errors_allowed(term: str) -> int:
    return (len(term) >= 5) + (len(term) >= 9)


class LexiconAutomaton:
    """Accepts words within a few edits of a term, or that begin within a few edits of a stem.

    States and transitions are built when first met.
    """

    def __init__(self, terms: tuple[str, ...], stems: frozenset[str] = frozenset()):
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [0]  # errors allowed by the most tolerant term below a node
        self.ends: dict[int, str] = {}
        self.stem_ends: set[int] = set()
        for term in (*terms, *sorted(stems)):
            node = 0
            self.allowed[0] = max(self.allowed[0], errors_allowed(term))
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], errors_allowed(term))
            self.ends[node] = term
            if term in stems:
                self.stem_ends.add(node)
        self.forget()

    def forget(self) -> None:
        """Start without any states but the first."""
        self.ids: dict[tuple, int] = {(): 0}
        self.states: list[tuple] = [()]
        self.moves: list[dict[str, int]] = [{}]
        self.start = self.state({0: 0})

    def state(self, reached: dict[int, int]) -> int:
        """The number of a set of nodes with their fewest errors, after skipping letters of terms."""
        queue = list(reached)
        while queue:
            node = queue.pop()
            for child in self.children[node].values():
                errors = reached[node] + 1
                if errors <= self.allowed[child] and errors < reached.get(child, 9):
                    reached[child] = errors
                    queue.append(child)
        key = tuple(sorted(reached.items()))
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        return self.ids[key]

    def move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, errors: int) -> None:
            if errors <= self.allowed[node] and errors < reached.get(node, 9):
                reached[node] = errors

        for node, errors in self.states[state]:
            # An extra letter in the word is an error, but not after a stem.
            reach(node, errors + (node not in self.stem_ends))
            for other, child in self.children[node].items():
                reach(child, errors + (other != letter))
        self.moves[state][letter] = to = self.state(reached)
        return to

    def match(self, word: str) -> tuple[str, int] | None:
        """The term or stem closest to ``word`` and its distance, if one is near enough."""
        if len(self.states) > MOST_STATES:
            self.forget()
        state, moves = self.start, self.moves
        for letter in word:
            to = moves[state].get(letter)
            state = self.move(state, letter) if to is None else to
            if not state:
                return None
        found = [(errors, self.ends[node]) for node, errors in self.states[state] if node in self.ends and errors <= errors_allowed(self.ends[node])]
        return min(found)[::-1] if found else None


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    stems: frozenset[str] = frozenset()
    #: Words, and beginnings of words with an asterisk after them.
    harmless: frozenset[str] = frozenset()
    weights: tuple[float, ...] = (1.0, 0.0)


class Severity:
    """Adds up the hits of a text."""

    def __init__(self, model: ToxicityModel):
        self.terms, self.stems, self.harmless = LexiconAutomaton(model.terms), LexiconAutomaton((), model.stems), model.harmless
        self.hits: dict[str, float] = {}
        self.seen: set[str] = set()

    def __call__(self, text: str | None) -> float:
        lower = (text or "").lower()
        words = set(WORDS.findall(lower))
        new = words - self.seen
        for word in new:
            if weight := self.weight(word):
                self.hits[word] = weight
        if len(self.seen) > REMEMBERED:
            self.seen = set(self.hits)
        self.seen |= new
        if not (bad := words & self.hits.keys()):
            return 0.0
        found = list(WORDS.finditer(lower))
        return sum(self.hits[m[0]] * self.context(lower, found, i) for i, m in enumerate(found) if m[0] in bad)

    def weight(self, word: str) -> float:
        """How much a word counts by its spelling; 0 for harmless ones."""
        stem = self.stems.match(word)
        if stem and not stem[1]:
            return 1.0
        if word in self.harmless:
            return 0.0
        if term := self.terms.match(word):
            return MISSPELLED_WEIGHT ** term[1]
        return LIKE_STEM_WEIGHT ** stem[1] if stem and f"{word[: len(stem[0])]}*" not in self.harmless else 0.0

    @staticmethod
    def context(text: str, words: list[re.Match], at: int) -> float:
        """1, or less where the word at ``at`` stands in quotation marks or near a reporting word."""
        before, after = text[max(0, words[at].start() - 1) : words[at].start()], text[words[at].end() : words[at].end() + 1]
        quoted = before and after and before in OPEN and after in CLOSE
        near = (m[0] for m in words[max(0, at - CONTEXT) : at + CONTEXT + 1])
        return QUOTED_WEIGHT if quoted or not REPORTING.isdisjoint(near) else 1.0


def severities(docs: DataFrame, model: ToxicityModel, kind: str) -> DataFrame:
    """``docs`` (id, text) as id and score: the probability of being toxic, or the feature behind it."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        severity = Severity(model)
        for batch in batches:
            x = np.log1p(np.array([severity(t.as_py()) for t in batch.column(1)], float))
            p = probability(x[:, None], np.array(model.weights)) if kind == "score" else x
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], ["id", "score"])

    return docs.select("id", "text").mapInArrow(score, f"id {docs.schema['id'].dataType.simpleString()}, score double")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_label: int = 4000, terms: tuple[str, ...] = INSULTS, most_stems: int = 5000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Learn from at most ``per_label`` labelled documents each of label 1 (toxic) and 0 (clean).

    Beginnings of words, of 5 to 8 letters, that occur in at least 1 % of the toxic documents
    (three at least), and 25 times as often there as in clean ones, are learned as abusive stems, the ``most_stems`` most frequent ones at most.
    Words of clean documents that are only similar to one of ``terms`` or to a learned stem, and are not more
    frequent in toxic documents, are kept as harmless; so are such beginnings of words. The other half of the documents
    calibrates the score. Without labels the score follows the hits alone.
    """
    drawn = sample(docs, labels, per_label, id_col, text_col, label_col)
    to_build = F.pmod("draw", F.lit(2)) == 0
    count = {r.label: r["count"] for r in drawn.where(to_build).groupBy("label").count().collect()}
    words = drawn.where(to_build).select("label", F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w{3,24}"), F.lit(0))).alias("words"))
    toxic_share = F.col("toxic") / max(1, count.get(1, 0))
    clean_share = (F.col("clean") + 0.5) / max(1, count.get(0, 0))

    def counted(parts: Column) -> DataFrame:
        each = words.select("label", F.explode(parts).alias("word"))
        return each.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))

    starts = F.array_distinct(F.flatten(F.transform("words", lambda w: F.transform(F.sequence(F.least(F.length(w), F.lit(5)), F.least(F.length(w), F.lit(8))), lambda n: F.substring(w, F.lit(1), n)))))
    telling = counted(starts).where((F.length("word") >= 5) & (F.col("toxic") >= 3) & (toxic_share >= 0.01) & (toxic_share >= 25 * clean_share))
    found = {r.word for r in telling.orderBy(F.desc("toxic"), "word").limit(most_stems).collect()} if count.get(0) else set()
    stems = frozenset(x for x in found if not any(x[:n] in found for n in range(5, len(x))))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = LexiconAutomaton(terms), LexiconAutomaton((), stems)
        for batch in batches:
            errors = [[m[1] for a in automata if (m := a.match(w.rstrip("*")))] for w in batch.column(0).to_pylist()]
            near = [min(e, default=0) > 0 for e in errors]
            yield batch.filter(pa.array(near, pa.bool_()))

    innocent = counted(F.concat("words", F.transform(starts, lambda w: F.concat(w, F.lit("*"))))).where((F.col("clean") > 0) & (toxic_share <= 3 * clean_share)).select("word").mapInArrow(similar, "word string")
    harmless = frozenset(r.word for r in innocent.collect())
    model = ToxicityModel(terms, stems, harmless)
    rest = drawn.where(~to_build).select(F.struct("id", "label").alias("id"), "text")
    features = severities(rest, model, "feature").select("id.label", "score").toPandas()
    y = features["label"].to_numpy(float)
    weights = fit_logistic(features[["score"]].to_numpy(), y, ridge=1e-2) if len(set(y)) > 1 else np.array([4.0, -2.0])
    return ToxicityModel(terms, stems, harmless, tuple(map(float, weights)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and score (0 to 1, higher is more toxic) for every row; null texts count as empty.

    Whole texts are read. Repeated rows are scored one by one, and other columns are ignored.
    """
    return severities(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), model, "score").withColumnRenamed("id", id_col)
