"""Toxicity of texts from a weighted finite-state grammar of clauses.

Small transducers read the words of a clause: insults and threats are worth something,
and a person addressed, a negation just before or reported speech scale what follows.
Composed, they are one transducer, so a clause is judged as a whole and in one pass.
Which words insult, and how much each is worth, is learned from labelled texts: a trie
walk finds the words and stems that set toxic texts apart. A logistic function of the
clauses' sum and its density turns it into a chance.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

# Words of the grammar in English, German, French and Spanish.
WORDS = {
    THREAT: "kill murder hurt stab shoot strangle töten umbringen verprügeln erstechen tuer égorger frapper matar apuñalar golpear",
    TARGET: "you your yours yourself he him she her they them du dich dir dein euch tu toi te vous tú ti usted ustedes",
    NEGATION: "not never no don isn aren wasn nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says wrote called quoted reported sagte schrieb nannte dit écrit cité dijo escribió citó",
}
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
ENDS = frozenset(".!?;:\n")
STEM, LONGEST_STEM = 3, 9  # letters of the shortest and the longest stem that is learned
PIECE = 1 << 20  # characters cut into words at a time

# By state and class of word: (next state, factor, share of an insult's worth, own worth).
# A class that a state doesn't list is read like OTHER.
Rules = list[dict[int, tuple[int, float, float, float]]]
PLAIN = (0, 1.0, 0.0, 0.0)
THREAT_WORTH = 6.0

insults: Rules = [{OTHER: PLAIN, INSULT: (0, 1.0, 1.0, 0.0)}]
threats: Rules = [  # need a person: before the threat (state 1) or after it (state 2)
    {OTHER: PLAIN, TARGET: (1, 1.0, 0.0, 0.0), THREAT: (2, 1.0, 0.0, 0.0)},
    {OTHER: (1, 1.0, 0.0, 0.0), THREAT: (1, 1.0, 0.0, THREAT_WORTH)},
    {OTHER: (2, 1.0, 0.0, 0.0), TARGET: (1, 1.0, 0.0, THREAT_WORTH)},
]
targets: Rules = [{OTHER: PLAIN, TARGET: (1, 1.0, 0.0, 0.0)}, {OTHER: (1, 1.25, 0.0, 0.0)}]
negations: Rules = [{OTHER: PLAIN, NEGATION: (3, 1.0, 0.0, 0.0)}] + [
    {OTHER: (left - 1, 0.5, 0.0, 0.0), NEGATION: (3, 0.5, 0.0, 0.0)} for left in (1, 2, 3)]
reports: Rules = [{OTHER: PLAIN, REPORT: (1, 1.0, 0.0, 0.0)}, {OTHER: (1, 0.7, 0.0, 0.0)}]


def compose(first: Rules, second: Rules) -> Rules:
    """One transducer that reads as both do side by side: factors multiply, worths add."""
    numbers, out, todo = {(0, 0): 0}, [], [(0, 0)]
    for a, b in todo:  # grows while new pairs of states turn up
        row = {}
        for kind in range(6):
            to_a, factor_a, share_a, own_a = first[a].get(kind, first[a][OTHER])
            to_b, factor_b, share_b, own_b = second[b].get(kind, second[b][OTHER])
            if (to_a, to_b) not in numbers:
                numbers[to_a, to_b] = len(numbers)
                todo.append((to_a, to_b))
            row[kind] = (numbers[to_a, to_b], factor_a * factor_b, share_a + share_b, own_a + own_b)
        out.append(row)
    return out


GRAMMAR = compose(compose(compose(compose(insults, threats), targets), negations), reports)


@dataclass
class Model:
    """``worth`` of each insulting word (ending in ``$``) or stem, and the logistic function's weights."""
    worth: dict[str, float]
    weights: tuple[float, float, float] = (-4.5, 1.5, 1.0)
    classes: dict[str, int] = field(init=False)
    heads: frozenset[str] = field(init=False)

    def __post_init__(self):
        self.classes = {word: kind for kind, words in WORDS.items() for word in words.split()}
        known = [*self.classes, *(term.rstrip("$") for term in self.worth)]
        self.heads = frozenset(term[:STEM] for term in known) | ENDS


def insult_worth(word: str, worth: dict[str, float]) -> float:
    """Worth of the word itself or of the longest known stem that it goes on from; else 0."""
    if found := worth.get(word + "$"):
        return found
    return next((worth[word[:k]] for k in range(min(len(word) - 1, LONGEST_STEM), STEM - 1, -1) if word[:k] in worth), 0.0)


def clause_worths(text: str, model: Model) -> tuple[list[float], int]:
    """Worth of every clause that has any, and the number of words of the text."""
    state, total, out, words = 0, 0.0, [], 0
    at, heads = 0, model.heads
    while at < len(text):
        end = at + PIECE
        while end < len(text) and not text[end].isspace():
            end += 1
        tokens = TOKEN.findall(text[at:end].lower())
        at, before = end, -1
        for i in [i for i, token in enumerate(tokens) if token[:STEM] in heads]:
            token = tokens[i]
            if token in ENDS:
                words -= 1
                if total:
                    out.append(total)
                state, total, before = 0, 0.0, i
                continue
            kind = model.classes.get(token, OTHER)
            worth = 0.0 if kind else insult_worth(token, model.worth)
            if not kind and not worth:
                continue
            state = _after_others(state, i - before - 1)
            state, factor, share, own = GRAMMAR[state][kind or INSULT]
            total += factor * (share * worth + own)
            before = i
        state = _after_others(state, len(tokens) - before - 1)
        words += len(tokens)
    return out + [total] * (total > 0), words


def _after_others(state: int, count: int) -> int:
    """State after ``count`` words of no class; it soon stays the same."""
    while count and (after := GRAMMAR[state][OTHER][0]) != state:
        state, count = after, count - 1
    return state


def features(text: str | None, model: Model) -> tuple[float, float, float]:
    worths, words = clause_worths(text or "", model)
    total = sum(worths)
    return 1.0, math.log1p(total), math.log(100 * (total + 0.2) / (words + 20))


def sampled(labels: DataFrame, per_label: int = 5000, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of the id, with the ``weight`` each stands for."""
    known = labels.where(F.col(label_col).isNotNull())
    counts = {int(label): n for label, n in known.groupBy(label_col).count().collect()}
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col(label_col) == label, min(1.0, per_label / n)).otherwise(share)
    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit("toxicity sample")), F.lit(1_000_000)) / 1_000_000
    return known.select(id_col, label_col, (1 / share).alias("weight")).where(chance < share)


def terms(word: str) -> list[str]:
    """The word, marked as whole, and its stems: what it starts with and goes on from."""
    return [word + "$", *(word[:k] for k in range(STEM, min(len(word), LONGEST_STEM + 1)))]


def _count_terms(sample: DataFrame, text_col: str, label_col: str) -> tuple[dict, dict]:
    """Texts and words of each label; then, of terms in three toxic texts or more, the texts and places by label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, places = Counter(), Counter()
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                words = Counter(t for t in TOKEN.findall((text or "").lower()) if t not in ENDS)
                found = Counter()
                for word, n in words.items():
                    for term in terms(word):
                        found[term] += n
                found[""] = words.total()
                for term, n in found.items():
                    texts[term, label] += 1
                    places[term, label] += n
            keys = list(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([int(k[1]) for k in keys], pa.int32()),
                 pa.array([texts[k] for k in keys], pa.int64()), pa.array([places[k] for k in keys], pa.int64())],
                names=["term", "label", "texts", "places"])

    def total(name, label):
        return F.sum(F.when(F.col("label") == label, F.col(name)).otherwise(0)).alias(f"{name}{label}")

    counted = (sample.select(text_col, label_col).mapInArrow(run, "term string, label int, texts long, places long")
               .groupBy("term").agg(*[total(n, label) for n in ("texts", "places") for label in (0, 1)])
               .where("term = '' or texts1 >= 3").collect())
    found = {r.term: r for r in counted}
    return found.pop("", None), found


def evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Likelihood ratio statistic for a term being more frequent in toxic texts; 0 if it isn't."""
    if toxic * all_clean <= clean * all_toxic:
        return 0.0
    share = (toxic + clean) / (all_toxic + all_clean)
    cells = [(toxic, share * all_toxic), (clean, share * all_clean),
             (all_toxic - toxic, (1 - share) * all_toxic), (all_clean - clean, (1 - share) * all_clean)]
    return 2 * sum(seen * math.log(seen / usual) for seen, usual in cells if seen)


def insult_terms(every, found: dict, least: float = 16.0) -> dict[str, float]:
    """Walk the trie of terms down from its shortest stems and keep those that tell toxic texts.

    A stem gives way to a longer one that keeps four fifths of its toxic texts. If the
    evidence is below ``least``, the terms below it are tried one by one. A term's worth
    is the logarithm of how much more frequent it is in toxic texts.
    """
    below: dict[str, list[str]] = {}
    for term in found:
        stem = term[:-1][:LONGEST_STEM] if term.endswith("$") else term[:-1]
        if term.endswith("$") and len(term) - 1 <= LONGEST_STEM:
            stem = term[:-2]
        below.setdefault(stem if stem in found else "", []).append(term)
    worth, todo = {}, below.get("", [])
    for term in todo:
        while near := [t for t in below.get(term, []) if found[t].texts1 >= 0.8 * found[term].texts1]:
            term = max(near, key=lambda t: (found[t].texts1, t))
        r = found[term]
        if evidence(r.texts1, r.texts0, every.texts1, every.texts0) >= least:
            more = (r.places1 + 0.5) / every.places1 / ((r.places0 + 0.5) / max(every.places0, 1))
            worth[term] = min(8.0, max(0.0, math.log(more)))
        else:
            todo.extend(below.get(term, []))
    return {term: w for term, w in worth.items() if w}


def train(sample: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit on labelled texts with a ``weight`` (see ``sampled``), all of which the executors read whole.

    Only frequent terms and three numbers a text reach the driver. Without texts of both
    labels the model knows no insults and has built-in weights.
    """
    every, found = _count_terms(sample, text_col, label_col)
    if every is None or not every.texts0 or not every.texts1:
        return Model({})
    model = Model(insult_terms(every, found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py(), model) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).cast(pa.float64()), batch.column(2).cast(pa.float64()),
                 *(pa.array([r[k] for r in rows], pa.float64()) for k in (1, 2))], names=["label", "weight", "total", "density"])

    rows = sample.select(text_col, label_col, "weight").mapInArrow(
        run, "label double, weight double, total double, density double").collect()
    x = np.array([(1.0, r.total, r.density) for r in rows])
    label, weight = np.array([r.label for r in rows]), np.array([r.weight for r in rows])
    weight /= weight.mean()
    fit, shrink = np.zeros(3), np.array([1e-3, 1.0, 1.0])
    for _ in range(30):  # Newton's method
        chance = 1 / (1 + np.exp(-x @ fit))
        bend = (x * (weight * chance * (1 - chance))[:, None]).T @ x + np.diag(shrink)
        fit += np.linalg.solve(bend, x.T @ (weight * (label - chance)) - shrink * fit)
    model.weights = tuple(fit.tolist())
    return model


def toxicity(text: Column, model: Model) -> Column:
    """Chance from 0 to 1 that each whole text is toxic; null counts as empty."""
    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        sums = (sum(w * f for w, f in zip(model.weights, features(t.as_py(), model))) for t in texts)
        return pa.array([1 / (1 + math.exp(-max(-700.0, s))) for s in sums], pa.float64())

    return run(text)
