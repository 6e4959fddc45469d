"""Scores texts for abuse by a lexicon that tolerates misspellings and tells quotation from insult.

The lexicon is learned from labelled texts: the fewest words and word beginnings that explain the toxic
ones. It is held as a trie. Walking the trie with the Levenshtein automaton of every term at once gives
one automaton that accepts each term and its misspellings; its states are worked out when a text first
needs them, and all words of a slice of text take each step together. What stands around a match then
decides how much it counts: a term inside quotation marks, or among words that mostly accompany harmless
uses, counts less.
"""

from __future__ import annotations

import heapq
import json
import math
from bisect import bisect_left
from collections import Counter
from dataclasses import asdict, dataclass, field
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessel.llm.tables import sample_texts
from tessel.llm.words import Slice, slices

#: Lengths of word beginnings that may become terms.
STEMS = range(3, 9)
#: Words on either side of a match that make its context.
WINDOW = 8
QUOTES = frozenset('"“”„«»‹›')
#: Counted as one more word of the context when a match stands in quotation marks.
QUOTED = '"'
#: Share of uses of a term that are taken to be misspelt.
MISSPELT = 0.05


def allowed_errors(term: str) -> int:
    """Letters that may be missing, added or wrong: none in short terms, where they'd make other words."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case form if it is a letter or digit, else 0."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalnum() else 0 for i in range(0x110000)], np.uint32)


@dataclass
class Tokens:
    """The words of a slice in lower case, by their places among its characters."""

    raw: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def word(self, i: int) -> str:
        return self.codes[self.starts[i]:self.ends[i]].tobytes().decode("utf-32-le")


def tokens(part: Slice) -> Tokens:
    raw = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    bounds = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.bounds]
    codes = _letters()[raw]
    inside = np.zeros(len(codes) + 1, bool)
    inside[:-1] = codes > 0
    starts_text = np.zeros(len(codes) + 1, bool)
    starts_text[bounds] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | starts_text))
    ends = np.flatnonzero(before & (~inside | starts_text))
    return Tokens(raw, codes, starts, ends, np.searchsorted(bounds, starts, "right") - 1)


class Automaton:
    """Accepts every term of a trie with its allowed errors; open terms are word beginnings.

    A state is the set of trie nodes that the letters so far can have reached, each with the fewest
    errors. State 0 has none left and state 1 is the start.
    """

    def __init__(self, terms: list[tuple[str, bool]]):
        self.terms = terms
        self.letters = {ord(c): i + 1 for i, c in enumerate(sorted({c for term, _ in terms for c in term}))}
        self.children, self.ends, self.room = [{}], [[]], [0]
        for number, (term, is_open) in enumerate(terms):
            errors, node = 0 if is_open else allowed_errors(term), 0
            self.room[0] = max(self.room[0], errors)
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({}), self.ends.append([]), self.room.append(0)
                node = self.children[node][c]
                self.room[node] = max(self.room[node], errors)
            self.ends[node].append((number, is_open, errors))
        self.known, self.states, self.found = {}, [], []
        self.steps = np.full((1024, len(self.letters) + 1), -1, np.int32)
        self._state({})
        self._state({0: 0})
        self.class_of = np.zeros(0x110000, np.uint8 if len(self.letters) < 255 else np.int32)
        for code, i in self.letters.items():
            self.class_of[code] = i
        self.letter = [None, *map(chr, sorted(self.letters))]

    def _state(self, reached: dict[int, int]) -> int:
        """The number of a state, after adding the nodes that missing letters lead to."""
        pending = list(reached.items())
        while pending:
            node, errors = pending.pop()
            for child in self.children[node].values() if node >= 0 else ():
                if errors < self.room[child] and errors + 1 < reached.get(child, 99):
                    reached[child] = errors + 1
                    pending.append((child, errors + 1))
        key = frozenset(reached.items())
        if key not in self.known:
            self.known[key] = len(self.states)
            self.states.append(reached)
            ends = [(errors, number) for node, errors in reached.items() if node >= 0 for number, _, most in self.ends[node] if errors <= most]
            ends += [(0, -1 - node) for node in reached if node < 0]  # an open term that has been passed
            self.found.append(min(ends, default=(0, -1)))
            if len(self.states) > len(self.steps):
                self.steps = np.concatenate([self.steps, np.full_like(self.steps, -1)])
        return self.known[key]

    def _step(self, state: int, letter: str | None) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, errors: int) -> None:
            if errors <= (self.room[node] if node >= 0 else 0) and errors < reached.get(node, 99):
                reached[node] = errors

        for node, errors in self.states[state].items():
            if node < 0:
                reach(node, 0)
                continue
            for number, is_open, _ in self.ends[node]:
                if is_open and errors == 0:
                    reach(-1 - number, 0)
            reach(node, errors + 1)
            for c, child in self.children[node].items():
                reach(child, errors + (c != letter))
        return self._state(reached)

    def match(self, words: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words that match, with their term and number of errors."""
        state = np.ones(len(words.starts), np.int32)
        active, depth = np.arange(len(state)), 0
        final = np.zeros(len(state), np.int32)
        while len(active):
            ended = words.starts[active] + depth >= words.ends[active]
            final[active[ended]] = state[active[ended]]
            active = active[~ended]
            letter = self.class_of[words.codes[words.starts[active] + depth]]
            following = self.steps[state[active], letter]
            width = self.steps.shape[1]
            for pair in np.unique(state[active[following < 0]].astype(np.int64) * width + letter[following < 0]).tolist():
                to = self._step(pair // width, self.letter[pair % width])  # may replace the table by a larger one
                self.steps[pair // width, pair % width] = to
            state[active] = self.steps[state[active], letter]
            active, depth = active[state[active] > 0], depth + 1
        kinds = np.array(self.found, np.int32).reshape(-1, 2)
        hit = np.flatnonzero(kinds[final, 1] >= 0)
        return hit, kinds[final[hit], 1], kinds[final[hit], 0]


def context(words: Tokens, at: int) -> set[str]:
    """The words around a match within its text, and whether it stands in quotation marks."""
    low, high = max(at - WINDOW, 0), min(at + WINDOW + 1, len(words.rows))
    near = [i for i in range(low, high) if words.rows[i] == words.rows[at]]
    part = lambda a, b: words.raw[a:b].tobytes().decode("utf-32-le", "replace")
    left, right = part(words.starts[near[0]] - (near[0] == low and low > 0), words.starts[at]), part(words.ends[at], words.ends[near[-1]] + 1)
    found = {words.word(i) for i in near if i != at}
    if sum(c in QUOTES for c in left) % 2 and any(c in QUOTES for c in right):
        found.add(QUOTED)
    return found


@dataclass
class AbuseModel:
    """A lexicon with how far each term can be trusted, in its own spelling and in others."""

    terms: list[tuple[str, bool]] = field(default_factory=list)
    exact: list[float] = field(default_factory=list)
    misspelt: list[float] = field(default_factory=list)
    harmless: list[str] = field(default_factory=list)  # other words that happen to be close to a term
    around: dict[str, float] = field(default_factory=dict)  # factors of context words, up to 1
    base: float = 0.0  # score of a text without any match
    slope: float = 1.0  # of the log-odds of abuse over the evidence
    start: float = 0.0

    @cached_property
    def automaton(self) -> Automaton:
        return Automaton([(term, is_open) for term, is_open in self.terms])

    @cached_property
    def _harmless(self) -> frozenset[str]:
        return frozenset(self.harmless)

    def matches(self, words: Tokens):
        """Word, term and errors of every match that isn't a harmless word."""
        if not self.terms:
            return
        for at, term, errors in zip(*(part.tolist() for part in self.automaton.match(words))):
            if not errors or words.word(at) not in self._harmless:
                yield at, term, errors

    def evidence(self, words: Tokens, n_rows: int) -> np.ndarray:
        """How much every text speaks of abuse: each different matching word counts once, at its worst."""
        worst: dict[tuple[int, str], float] = {}
        for at, term, errors in self.matches(words):
            weight = self.misspelt[term] if errors else self.exact[term]
            key = int(words.rows[at]), words.word(at)
            if weight > worst.get(key, 0):
                for word in context(words, at):
                    weight *= self.around.get(word, 1.0)
                worst[key] = max(weight, worst.get(key, 0))
        total = np.zeros(n_rows)
        for (row, _), weight in worst.items():
            total[row] -= math.log(max(1 - weight, 1e-3))
        return total

    def score(self, words: Tokens, n_rows: int) -> np.ndarray:
        evidence = self.evidence(words, n_rows)
        return np.where(evidence > 0, 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.start, -50, 50))), self.base)


def _distinct(texts: list[set[str]]) -> list[int]:
    """Leaves one of each group of texts that hold nearly the same words, as found by minimum hashes."""
    numbers: dict[str, int] = {}
    odd = np.random.default_rng(5).integers(1, 1 << 62, 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    seen, kept = set(), []
    for i, words in enumerate(texts):
        ids = np.array([numbers.setdefault(w, len(numbers) + 1) for w in sorted(words)], np.uint64)
        if not len(ids):
            continue
        mixed = ids[:, None] * odd
        mixed = (mixed ^ (mixed >> np.uint64(29))) * odd[::-1]
        least = mixed.min(0)
        bands = {(b, *least[b:b + 4].tolist()) for b in (0, 4, 8)}
        if not bands & seen:
            kept.append(i)
        seen |= bands
    return kept


def _gain(toxic: float, clean: float, share: float) -> float:
    """How much better a term's own share of toxic texts explains them than the overall share."""
    own = toxic / (toxic + clean) if toxic else 0.0
    if own <= share:
        return 0.0
    return toxic * math.log(own / share) + (clean * math.log((1 - own) / (1 - share)) if clean else 0.0)


def choose_terms(toxic: list[set[str]], clean: list[set[str]]) -> list[tuple[str, bool, int, int]]:
    """The terms that explain the toxic texts, greedily, with the texts of both kinds that hold them.

    A text needs two terms to be explained. A term must explain more than the best of as many random
    words would. Every different word of a text that starts with a beginning is evidence for it, in
    texts of both kinds, but a single text is never enough.
    """
    in_toxic, in_clean = Counter(w for words in toxic for w in words), Counter(w for words in clean for w in words)
    share = len(toxic) / (len(toxic) + len(clean))
    telling = {w for w, n in in_toxic.items() if len(w) > 2 and n * len(clean) > 4 * in_clean[w] * len(toxic)}
    stems = lambda words: [w[:n] for w in words & telling for n in STEMS if n < len(w)]
    stemmed = Counter(s for words in toxic for s in stems(words))
    ordered = sorted(in_clean)
    before = np.concatenate([[0], np.cumsum([in_clean[w] for w in ordered])])
    begins = lambda s: int(before[bisect_left(ordered, s + "\U0010ffff")] - before[bisect_left(ordered, s)])
    counts = {(w, False): (in_toxic[w], in_clean[w]) for w in telling if in_toxic[w] > 1}
    counts |= {(s, True): (n, begins(s)) for s, n in stemmed.items() if n > 1}
    least = math.log(max(len(counts), 1)) + 1
    counts = {term: n for term, n in counts.items() if _gain(*n, share) > least}
    held: dict[tuple[str, bool], list[int]] = {term: [] for term in counts}
    for i, words in enumerate(toxic):
        for term in [(w, False) for w in words] + [(s, True) for s in set(stems(words))]:
            if term in held:
                held[term].append(i)
    held = {term: texts for term, texts in held.items() if len(texts) > 1}
    # A whole word is preferred to a beginning that explains hardly more, and a long one to a short one.
    worth = lambda term, part: part * _gain(*counts[term], share) * (0.9 if term[1] else 1)
    needed, chosen = np.ones(len(toxic)), []
    queue = [(-worth(term, 1.0), -len(term[0]), term) for term in held]
    heapq.heapify(queue)
    while queue:
        stale, length, term = heapq.heappop(queue)
        now = -worth(term, float(needed[held[term]].mean()))
        if -now < least or any(s[1] and (s[0].startswith(term[0]) or term[0].startswith(s[0])) for s in chosen):
            continue
        if queue and (now, length, term) > queue[0]:
            heapq.heappush(queue, (now, length, term))
            continue
        chosen.append((*term, len(held[term]), counts[term][1]))
        needed[held[term]] -= 0.5
        needed = np.maximum(needed, 0)
    return chosen


def fit(texts: pa.Array, toxic: np.ndarray, share: float) -> AbuseModel:
    """Learns a model from labelled texts; `share` is that of toxic texts among all labelled ones."""
    words: list[set[str]] = []
    for part in slices(texts):
        found = tokens(part)
        own: list[set[str]] = [set() for _ in range(part.rows)]
        for i, row in enumerate(found.rows.tolist()):
            own[row].add(found.word(i))
        words += own
    kinds = [[i for i in np.flatnonzero(toxic == kind)] for kind in (True, False)]
    bad, good = ([rows[i] for i in _distinct([words[j] for j in rows])] for rows in kinds)
    if not bad or not good:
        return AbuseModel(base=share)
    terms = choose_terms([words[i] for i in bad], [words[i] for i in good])
    rate = lambda n_toxic, n_clean: share * n_toxic / len(bad) / (share * n_toxic / len(bad) + (1 - share) * n_clean / len(good))
    model = AbuseModel([(t, o) for t, o, _, _ in terms], [rate(n + 1, c + 0.5) for _, _, n, c in terms])
    # Words of harmless texts that are close to a term are known from here on; as many as were seen
    # just once are still to be expected, which limits the trust in unknown spellings.
    close: dict[str, tuple[int, set[int]]] = {}
    uses: list[tuple[int, bool, set[str]]] = []
    wanted = set(bad) | set(good)
    first = 0
    for part in slices(texts):
        found = tokens(part)
        for at, term, errors in model.matches(found):
            text = first + int(found.rows[at])
            if text in wanted and errors == 0:
                uses.append((term, bool(toxic[text]), context(found, at)))
            elif text in wanted and not toxic[text]:
                close.setdefault(found.word(at), (term, set()))[1].add(text)
        first += part.rows
    model.harmless = sorted(close)
    once = Counter(term for term, texts_with in close.values() if len(texts_with) == 1)
    model.misspelt = [rate(MISSPELT * n, once[i] + 0.5) for i, (_, _, n, _) in enumerate(terms)]
    # A context word gets a factor if harmless uses around it are more frequent than chance allows.
    all_toxic = (sum(t for _, t, _ in uses) + 1) / (len(uses) + 1)
    around: dict[str, list[int]] = {QUOTED: [0, 0]}
    for _, is_toxic, near in uses:
        for word in near:
            around.setdefault(word, [0, 0])[is_toxic] += 1
    for word, (harmless, meant) in around.items():
        # Until texts say otherwise, four in five quoted terms are taken to be harmless.
        before = 0.8 if word == QUOTED else 1 - all_toxic
        if word == QUOTED or _gain(harmless, meant, 1 - all_toxic) > math.log(len(around)) + 1:
            model.around[word] = min((meant + 4 * (1 - before)) / (harmless + meant + 4) / all_toxic, 1.0)
    evidence = np.concatenate([model.evidence(tokens(part), part.rows) for part in slices(texts)])
    silent = [sum(evidence[i] == 0 for i in rows) for rows in (bad, good)]
    model.base = rate(silent[0] + 0.5, silent[1] + 0.5)
    some = np.array([i for i in (*bad, *good) if evidence[i] > 0], int)
    weight = np.where(toxic[some], share / len(bad), (1 - share) / len(good)) * len(some)
    model.slope, model.start = _log_odds(evidence[some], toxic[some], weight)
    return model


def _log_odds(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and start of a logistic curve by Newton's method, held near (2, -1) where data are few."""
    at = before = np.array([2.0, -1.0])
    columns = np.column_stack([x, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ at, -30, 30)))
        gradient = columns.T @ (weight * (p - y)) + 0.1 * (at - before)
        step = np.linalg.solve((columns * (weight * p * (1 - p))[:, None]).T @ columns + 0.1 * np.eye(2), gradient)
        at = at - step * min(1.0, 2 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-9:
            break
    return float(max(at[0], 0.0)), float(at[1])


def learn_abuse(docs: DataFrame, labels: DataFrame, is_toxic: Column, max_rows: int = 8_000, id_column: str = "doc_id", text_column: str = "text") -> AbuseModel:
    """Fits a model in one task on at most `max_rows` labelled texts, up to a third of them toxic.

    `labels` holds ids and what `is_toxic` needs; rows where that is null are left out. Texts are chosen
    by the hashes of their ids before any text is read. Of several texts with one id the first in order
    is taken. Without labelled texts of both kinds every text gets the same score.
    """
    key = F.col(f"`{id_column}`")
    marked = labels.select(key.alias("id"), is_toxic.cast("boolean").alias("toxic"), F.xxhash64(key).alias("rank")).where("toxic is not null and id is not null")
    n_toxic, n = marked.agg(F.count_if(F.col("toxic")), F.count("*")).first()
    draw = lambda kind, rows: marked.where(F.col("toxic") == kind).orderBy("rank").limit(rows).drop("rank")
    chosen = draw(True, max_rows // 3).unionAll(draw(False, max_rows - max_rows // 3))
    def train(batches):
        parts = list(batches)
        if parts:
            table = pa.Table.from_batches(parts).sort_by("text").combine_chunks()
            toxic = table["toxic"].to_numpy().astype(bool)
            yield pa.RecordBatch.from_arrays([pa.array([json.dumps(asdict(fit(table["text"].combine_chunks(), toxic, n_toxic / n)))])], ["model"])

    found = sample_texts(docs, chosen, id_column, text_column).mapInArrow(train, "model string").first()
    return AbuseModel(**json.loads(found[0])) if found else AbuseModel(base=n_toxic / n if n else 0.0)


def score_abuse(docs: DataFrame, model: AbuseModel, text_column: str = "text") -> DataFrame:
    """Adds `score`, the probability from 0 to 1 that the text is abusive, judged on all of it.

    Null and empty texts, and others without a match, get the model's base score. Repeated rows get equal
    scores; an input column named `score` is replaced.
    """
    docs = docs.drop("score")
    at = docs.columns.index(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in slices(batch.column(at)):
                score = shared.value.score(tokens(part), part.rows)
                yield pa.RecordBatch.from_arrays([*batch.slice(part.first, part.rows).columns, pa.array(score)], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
