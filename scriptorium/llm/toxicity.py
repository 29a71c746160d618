"""Toxicity scores from a lexicon matched with spelling errors and read in context.

The lexicon is learned from labelled documents: word beginnings that toxic
documents hold and others don't, chosen so that together they cover the toxic
ones. Its terms form a trie. A Levenshtein automaton walks the trie, so a
misspelled term is caught in one pass over the letters of a word, unless other
documents use the word too. Every match
is weighed by its window of words: inside quotation marks or beside a
reporting verb it speaks about abuse, elsewhere it is abuse.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scriptorium.llm.tables import labelled_sample

WORD = re.compile(r"[^\W\d_]+")
QUOTES = frozenset("\"“”„«»‹›")
# Common insults that start the lexicon; labelled documents add to it.
SEEDS = (
    "idiot moron stupid imbecile pathetic worthless disgusting loser scum trash clown "
    "bastard bitch asshole dumbass retard shithead wanker"
).split()
# Words that report what somebody else said.
REPORTING = frozenset("said says wrote called quoted quote sagte schrieb zitat dit écrit citation dijo escribió cita".split())


def errors_allowed(term: str) -> int:
    """Long terms stay recognizable with two errors, short ones with one."""
    return 2 if len(term) >= 8 else 1


class FuzzyTrie:
    """Finds the lexicon term that a word begins with, despite spelling errors.

    A missing, extra or wrong letter is one error, and so are two neighbouring
    letters that changed places. Writers seldom get the first letter wrong, so
    such a word counts only if all the rest is right. States hold a trie node, the errors spent so
    far, and the letter still due after a swap. They are worked out when first
    reached and kept, so a word costs one table lookup per letter.
    """

    def __init__(self, terms: list[str]):
        self.nodes: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.most = [0]  # errors that the longest term through a node may have
        for term in terms:
            node = 0
            self.most[0] = max(self.most[0], errors_allowed(term))
            for letter in term:
                if letter not in self.nodes[node]:
                    self.nodes[node][letter] = len(self.nodes)
                    self.nodes.append({})
                    self.most.append(0)
                node = self.nodes[node][letter]
                self.most[node] = max(self.most[node], errors_allowed(term))
            self.ends[node] = term
        self.letters = frozenset("".join(terms))
        self.tails = {term[1:]: term for term in terms}
        self.terms = frozenset(terms)
        self.start = frozenset({(0, 0, "")})
        self.steps: dict[tuple[frozenset, str], tuple[frozenset, str | None]] = {}
        self.begun: dict[str, tuple[frozenset, str | None]] = {}

    def _with_skips(self, states: set[tuple[int, int, str]]) -> frozenset:
        """Adds the states reached by letters that the word leaves out."""
        reached = new = {s for s in states if s[1] <= self.most[s[0]]}
        while new:
            skipped = {(n, spent + 1, "") for node, spent, due in new if not due for n in self.nodes[node].values()}
            new = {s for s in skipped if s[1] <= self.most[s[0]]} - reached
            reached = reached | new
        return frozenset(reached)

    def _term(self, states: set | frozenset, shortest: int = 0) -> str | None:
        """A term that ends in one of the states with no more errors than it may have."""
        ended = [(spent, self.ends[n]) for n, spent, due in states if not due and n in self.ends]
        return min(((e, t) for e, t in ended if e <= errors_allowed(t) and len(t) >= shortest), default=(0, None))[1]

    def _step(self, states: frozenset, letter: str) -> tuple[frozenset, str | None]:
        """The next states, and a term whose last letter was just read, which may have an ending."""
        right, wrong = set(), set()
        for node, spent, due in states:
            children = self.nodes[node]
            if due:
                if letter == due:
                    right.add((node, spent, ""))
                continue
            if letter in children:
                right.add((children[letter], spent, ""))
            if node:
                wrong.add((node, spent + 1, ""))  # a letter too many
                wrong.update((n, spent + 1, "") for n in children.values())  # a wrong letter
            for first, n in children.items():
                if letter != first and letter in self.nodes[n]:
                    wrong.add((self.nodes[n][letter], spent + 1, first))  # two swapped letters
        return self._with_skips(right | wrong), self._term(right, shortest=5)

    def _walk(self, states: frozenset, letters: str) -> tuple[frozenset, str | None]:
        for letter in letters:
            if not states:
                break
            seen = letter if letter in self.letters else ""
            step = self.steps.get((states, seen))
            if step is None:
                step = self.steps[states, seen] = self._step(states, seen)
            states, term = step
            if term:
                return states, term
        return states, None

    def match(self, word: str) -> tuple[str, bool] | None:
        """The term and whether it is spelled right.

        Both may have an ending. A misspelled term of four letters, or one
        whose error is in its last letter, must fill the word.
        """
        head = word[:4]
        begun = self.begun.get(head)
        if begun is None:
            if len(self.begun) > 200_000:
                self.begun.clear()
            begun = self.begun[head] = self._walk(self.start, head)
        states, term = begun
        node = 0
        for letter in word if states else "":
            node = self.nodes[node].get(letter)
            if node is None:
                break
            if node in self.ends:
                return self.ends[node], True
        if not term:
            states, term = self._walk(states, word[4:])
            term = term or self._term(states) or self._wrong_start(word)
        return (term, False) if term else None

    def _wrong_start(self, word: str) -> str | None:
        """The term that a word equals but for a missing, wrong or extra first letter."""
        rest = word[1:]
        return self.tails.get(word) or self.tails.get(rest) or (rest if rest in self.terms else None)


def learn_lexicon(
    words: list[set[str]], toxic: np.ndarray, seeds: list[str] = SEEDS, shortest: int = 4, longest: int = 12
) -> list[str]:
    """Word beginnings that tell toxic documents from others.

    Takes the distinct words of each document. A beginning qualifies when it
    is at least fifty times likelier in toxic documents. The one that covers
    most uncovered toxic documents is taken first, until the rest cover fewer
    than two. Seeds start the lexicon unless other documents use them as much.
    """
    n_bad, n_good = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    bad_docs = [doc for doc, y in zip(words, toxic, strict=True) if y]
    good_docs = [doc for doc, y in zip(words, toxic, strict=True) if not y]
    bad, good, met = Counter(), Counter(), set()
    # Longer beginnings are counted only where the shorter ones occur twice, which keeps the counts few.
    for n in range(shortest, longest + 1):
        in_bad = Counter()
        for doc in bad_docs:
            in_bad.update({w[:n] for w in doc if len(w) >= n and (n == shortest or w[: n - 1] in met)})
        met = {s for s, count in in_bad.items() if count >= 2} | {s[:n] for s in seeds if len(s) >= n}
        in_good = Counter()
        for doc in good_docs:
            in_good.update({w[:n] for w in doc if len(w) >= n} & met)
        for s in met:
            if in_bad[s] / n_bad >= 50 * in_good[s] / n_good or s in seeds:
                bad[s], good[s] = in_bad[s], in_good[s]
    likely = {s for s, count in bad.items() if count >= 2 and count / n_bad >= 50 * good[s] / n_good}
    chosen = [s for s in seeds if good[s] / n_good <= bad[s] / n_bad / 50]
    told = [{w[:n] for w in doc for n in range(shortest, min(len(w), longest) + 1)} & (likely | set(chosen)) for doc in bad_docs]
    left = [doc & likely for doc in told if doc.isdisjoint(chosen)]
    while left:
        covers = Counter(s for doc in left for s in doc)
        # Of beginnings that cover as much, the longest says most.
        best = max(covers, key=lambda s: (covers[s], bad[s], len(s), s), default=None)
        if best is None or covers[best] < 2:
            break
        longer = [s for s in covers if s.startswith(best) and bad[s] >= 0.98 * bad[best]]
        best = max(longer, key=lambda s: (len(s), s))
        chosen.append(best)
        left = [doc for doc in left if best not in doc]
    return chosen


@dataclass
class ToxicityModel:
    """A lexicon and the weights of its matches."""

    terms: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.array([-4.0, 4.0, 1.0, 0.0]))
    window: int = 5
    ordinary: frozenset[str] = frozenset()  # words of their own that only look like misspelled terms

    def __post_init__(self):
        self.trie = FuzzyTrie(self.terms)
        self.clean: set[str] = set()

    def matches(self, text: str) -> dict[str, bool]:
        """The distinct words of a text that match a term, and whether they are spelled right."""
        if len(self.clean) > 300_000:
            self.clean.clear()
        found = {}
        for word in set(WORD.findall(text.lower())) - self.clean:
            match = self.trie.match(word)
            if match and (match[1] or word not in self.ordinary):
                found[word] = match[1]
            else:
                self.clean.add(word)
        return found

    def features(self, text: str | None) -> np.ndarray:
        """A one, then log counts of right, misspelled and quoted matches."""
        counts = [0, 0, 0]
        hits = self.matches(text or "")
        if hits:
            words = text.split()
            opened = [w[0] in QUOTES for w in words]
            closed = [w.rstrip(".,;:!?")[-1:] in QUOTES for w in words]
            inside = np.cumsum(opened) - np.cumsum([0, *closed[:-1]])
            for at, word in enumerate(words):
                for run in WORD.findall(word.lower()):
                    if run in hits:
                        counts[2 if self.quoted(words, at, inside[at]) else 0 if hits[run] else 1] += 1
        return np.r_[1.0, np.log1p(counts)]

    def quoted(self, words: list[str], at: int, open_marks: int) -> bool:
        """Whether a match stands in an open quotation whose marks or reporting verb are within the window."""
        near = words[max(0, at - self.window) : at + self.window + 1]
        marked = any(w[0] in QUOTES or w.rstrip(".,;:!?")[-1:] in QUOTES for w in near)
        reported = any(w.strip(".,;:!?\"").lower() in REPORTING for w in near)
        return bool(marked and (open_marks > 0 or reported))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.features(text) @ self.weights)))


def ordinary_words(model: ToxicityModel, words: list[set[str]], toxic: np.ndarray) -> frozenset[str]:
    """Words like misspelled terms that two or more other documents use, and toxic ones not fifty times as much."""
    counts = Counter(), Counter()
    for doc, y in zip(words, toxic, strict=True):
        counts[int(y)].update(doc)
    n_good, n_bad = max(1, int((1 - toxic).sum())), max(1, int(toxic.sum()))
    common = [w for w, n in counts[0].items() if n >= 2 and counts[1][w] / n_bad < 50 * n / n_good]
    return frozenset(w for w, right in model.matches(" ".join(common)).items() if not right)


def with_misspelled(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The examples, and each toxic one again as if its author had misspelled every term.

    Few examples hold misspelled terms only, so without these the weight of a misspelled term would be near zero.
    """
    again = x[(y == 1) & (x[:, 1] > 0)].copy()
    again[:, 2] = np.log1p(np.expm1(again[:, 1]) + np.expm1(again[:, 2]))
    again[:, 1] = 0
    return np.vstack([x, again]), np.r_[y, np.ones(len(again))]


def fit_logistic(x: np.ndarray, y: np.ndarray, start: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression held near ``start``, by Newton steps. Classes weigh the same."""
    balance = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    w = start.astype(float)

    def loss(w: np.ndarray) -> float:
        return float(balance @ (np.logaddexp(0, x @ w) - y * (x @ w)) + ridge / 2 * ((w - start) ** 2).sum())

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (balance * (p - y)) + ridge * (w - start)
        step = np.linalg.solve((x * (balance * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), gradient)
        # A whole step can overshoot where the classes are far apart.
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
    return w


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 2_000) -> ToxicityModel:
    """Learns lexicon and weights from up to ``per_class`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic``. Documents of the held-out fold
    are never read. Without toxic examples the lexicon is empty and every
    score is low.
    """
    rows = labelled_sample(docs, labels, "toxic", per_class).orderBy("doc_id").toLocalIterator()
    texts, toxic = [], []
    for row in rows:
        texts.append(" ".join((row.text or "").split()))
        toxic.append(row.label)
    y = np.array(toxic, float)
    words = [set(WORD.findall(t.lower())) for t in texts]
    model = ToxicityModel(learn_lexicon(words, y) if len(y) else [])
    model.ordinary = ordinary_words(model, words, y)
    if 0 < y.sum() < len(y):
        model.weights = fit_logistic(*with_misspelled(np.array([model.features(t) for t in texts]), y), model.weights)
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every document; a higher score is likelier toxic.

    Whole texts are read. A null or empty text has no match and scores low.
    Repeated rows are scored each, a null ``doc_id`` stays null, and other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.terms, model.weights, model.window, model.ordinary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            scores = [own.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def reject(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast((model.terms, model.weights, model.window, model.ordinary))
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            yield batch.filter(pa.array([own.score(t) < limit for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
