"""Quality and toxicity scores by held-out accuracy; the automaton by plain edit distance."""

from __future__ import annotations

import random

import pytest

from fleetpulse.llm.queries import document_quality, document_toxicity
from fleetpulse.llm.quality import fit_quality, score_quality
from fleetpulse.llm.toxicity import INSULTS, LexiconAutomaton, Severity, ToxicityModel, errors_allowed, fit_toxicity, score_toxicity


@pytest.mark.parametrize(("query", "label", "least"), [(document_quality, "quality", 0.93), (document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, query, label, least):
    folder = f"{data_root}/sf0.1"
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = query(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    own = [r for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    assert sum(r.predicted == truth[r.doc_id] for r in own) / len(own) >= least
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows_and_missing_labels(spark):
    # Made up: null ids, empty and very long texts, repeated rows, and labels that are null or missing.
    docs = spark.createDataFrame([(1, None, 0.5), (None, "a", 0.5), (2, "", 0.5), (2, "", 0.5), (3, "you idiot " * 40_000, 0.5)], "doc_id long, text string, score double")
    for labels in ([], [(1, 1), (2, None), (None, 0)], [(1, 0), (2, 1), (3, 1)]):
        known = spark.createDataFrame(labels, "doc_id long, quality int")
        assert score_quality(docs, fit_quality(docs, known)).count() == 5
        toxic = known.withColumnRenamed("quality", "toxic")
        assert score_toxicity(docs, fit_toxicity(docs, toxic)).count() == 5
    assert score_quality(docs.limit(0), fit_quality(docs, known)).collect() == []


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_matches_edit_distance():
    rng, automaton = random.Random(1), LexiconAutomaton(INSULTS)
    words = list(INSULTS)
    for _ in range(3000):
        w = list(rng.choice(INSULTS))
        for _ in range(rng.randint(0, 3)):
            k = rng.randint(0, len(w))
            w[k : k + rng.randint(0, 1)] = rng.choice(["", "x", "o", "e"])
        words.append("".join(w))
    for w in words:
        near = [distance(w, t) for t in INSULTS if distance(w, t) <= errors_allowed(t)]
        found = automaton.match(w)
        assert (found and found[1]) == min(near, default=None), w


def test_stems_match_misspelled_beginnings():
    rng, stems = random.Random(3), frozenset(["dummk", "abrutis", "cretino", "idiot"])
    automaton = LexiconAutomaton(("idiotic", "moron"), stems)
    for _ in range(2000):
        w = list(rng.choice([*stems, "idiotic", "moron"]) + rng.choice(["", "s", "opf", "erie"]))
        for _ in range(rng.randint(0, 3)):
            k = rng.randint(0, len(w))
            w[k : k + rng.randint(0, 1)] = rng.choice(["", "x", "o", "e"])
        word = "".join(w)
        near = [distance(word, t) for t in ("idiotic", "moron")] + [min(distance(word[:n], t) for n in range(len(word) + 1)) for t in stems]
        found = automaton.match(word)
        assert (found and found[1]) == (min(near) if min(near) <= 1 else None), word


def test_misspelled_learned_terms_count_in_every_language(spark):
    # Made up: abusive and clean sentences in three languages; the abusive words are in no fixed list.
    said = {"Du bist ein {} und bleibst es": "dummkopf", "Tu es vraiment un {} mon vieux": "abruti", "Eres un {} y nada cambia": "gilipollas"}
    rows = [(6 * i + 2 * k + toxic, text.format(term if toxic else "freund"), toxic) for i in range(40) for k, (text, term) in enumerate(said.items()) for toxic in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.drop("text"))
    wrong = ["dumkopf", "abrutti", "gillipollas", "freund"]
    new = spark.createDataFrame([(i, f"Ein {w} da") for i, w in enumerate(wrong)], "doc_id long, text string")
    *misspelled, clean = [r.score for r in score_toxicity(new, model).orderBy("doc_id").collect()]
    assert min(misspelled) > clean


def test_quotation_counts_less_than_abuse():
    # Made up: the same term used, misspelled, quoted and reported.
    severity = Severity(ToxicityModel(INSULTS))
    assert severity("You are a moron, go away") == 1
    assert 0 < severity("You are a morron, go away") < 1
    assert severity('They used "moron" in court') < 0.5
    assert severity("Somebody called them a moron yesterday") < 0.5
    assert severity("A fine day") == severity(None) == 0


def test_context_is_counted_in_words():
    # Made up: two very long words between the reporting word and the insult.
    severity = Severity(ToxicityModel(INSULTS))
    long = f"called {'a' * 50} {'b' * 50} {INSULTS[0]}"
    assert severity(long) < severity(long.replace("called", "praised")) == 1
