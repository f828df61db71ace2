"""Toxicity of documents by a weighted finite-state grammar over their clauses.

Each word is an insult, a threat, a person ("they", "them", "you"), a negation, a
word of reporting ("said") or none of these. Small transducers read a clause from
left to right: one marks what a negation denies, one what is only reported, and
others what is aimed at somebody named before. Composed, they are one machine,
and what it writes is read backwards by a second one, for somebody named after. So
each insult and threat becomes a finding such as "aimed insult" or "denied
insult". A threat is aimed at its object: "I will kill you" is, "you kill time" is
not. A document's score follows from how often each finding occurs, with weights
learned from labelled documents, as are insults that the word lists lack.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.texts import map_texts
from tablewright.session import ensure_checkpoint_dir

# Words by class, in English, German, French and Spanish.
WORDS = {
    "insult": "idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting clown "
              "dummkopf abschaum dumm wertlos imbécile crétin débile minable estúpido imbécil basura inútil",
    "threat": "kill hurt destroy beat burn töten umbringen verletzen tuer frapper détruire matar golpear destruir",
    # "you" may be subject or object; objects of the other languages stand before the verb, English ones after it.
    "subject": "your they he she these those du ihr sie tu ils elles tú usted ustedes ellos",
    "you": "you u",
    "object": "dich dir euch te toi vous ti os",
    "them": "them him her",
    "not": "not never no isn't aren't don't nicht kein keine nie pas jamais aucun nunca ningún",
    "said": "said says wrote claimed called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}

_TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;:|\n]")
_CLAUSE_ENDS = frozenset(".!?;:|\n")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Transducer:
    """A deterministic machine: (state, symbol) gives (next state, symbol written). Others pass, and lead to ``rest``."""
    rules: Mapping[tuple[int, str], tuple[int, str]]
    rest: Mapping[int, int]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.rules.get((state, symbol), (self.rest.get(state, 0), symbol))


def marks(trigger: str, mark: str, reach: int | None, marked: tuple[str, ...]) -> Transducer:
    """Marks the ``marked`` symbols within ``reach`` words after a trigger (None: up to the clause's end)."""
    far = reach or 1
    rules = {(s, trigger): (far, trigger) for s in range(far + 1)}
    rest = {s: s - 1 if reach else s for s in range(1, far + 1)}
    rules |= {(s, x): (rest[s], f"{mark} {x}") for s in range(1, far + 1) for x in marked}
    return Transducer(rules, rest)


class Grammar:
    """Transducers composed into one table, filled in as pairs of states and symbols occur."""

    def __init__(self, *machines: Transducer):
        self.machines, self.table = machines, {}

    def read(self, symbols: list[str]) -> list[str]:
        """What the composed machine writes for the symbols of one clause."""
        state, out = (0,) * len(self.machines), []
        for symbol in symbols:
            key = state, symbol
            if key not in self.table:
                states, written = [], symbol
                for machine, own in zip(self.machines, state):
                    own, written = machine.step(own, written)
                    states.append(own)
                self.table[key] = tuple(states), written
            state, written = self.table[key]
            out.append(written)
        return out


HARM = ("insult", "threat")
FINDINGS = tuple(f"{a}{h}" for h in HARM for a in ("", "aimed ", "denied ", "reported "))


def grammar() -> tuple[Grammar, Grammar]:
    """The machines that read forwards and backwards. What is denied or reported stays so, whoever it is aimed at."""
    return (Grammar(marks("not", "denied", 3, HARM), marks("said", "reported", None, HARM),
                    marks("subject", "aimed", 4, ("insult",)), marks("you", "aimed", 4, ("insult",)),
                    marks("object", "aimed", 4, HARM)),
            Grammar(marks("you", "aimed", 3, HARM), marks("them", "aimed", 3, HARM)))


class Tagger(dict):
    """The class of each word: from the word lists, or a learned insult or beginning of one."""

    def __init__(self, learned: frozenset[str]):
        super().__init__({w: kind for kind, words in WORDS.items() for w in words.split()})
        self.learned, self.most = learned, 250_000

    def __missing__(self, word: str) -> str:
        kind = "insult" if any(t in self.learned for t in terms(word)) else ""
        if len(self) < self.most:
            self[word] = kind
        return kind


def terms(word: str) -> list[str]:
    """A word and its beginnings of 4 to 8 letters, marked with a star."""
    return [word, *[word[:n] + "*" for n in range(4, 9) if len(word) > n]]


def findings(text: str | None, tagger: Tagger, machines: tuple[Grammar, Grammar]) -> Counter:
    """How often each finding occurs in a text."""
    forwards, backwards = machines

    def of_clause(kinds: list[str]) -> list[str]:
        return [x for x in backwards.read(forwards.read(kinds)[::-1]) if x.endswith(HARM)] if kinds else []

    tokens = _TOKEN.findall((text or "").lower().replace("\u2019", "'"))
    kinds = list(map(tagger.__getitem__, tokens))
    if "insult" not in kinds and "threat" not in kinds:
        return Counter()
    out, clause = Counter(), []
    for token, kind in zip(tokens, kinds):
        if token in _CLAUSE_ENDS:
            out.update(of_clause(clause))
            clause = []
        else:
            clause.append(kind)
    out.update(of_clause(clause))
    return out


def _features(found: Counter) -> list[float]:
    return [math.log1p(found[f]) for f in FINDINGS]


@dataclass(frozen=True)
class ToxicityModel:
    learned: frozenset[str]
    weights: tuple[float, ...]  # of FINDINGS, then the constant

    def scorer(self):
        tagger, machines, weights = Tagger(self.learned), grammar(), np.array(self.weights)

        def score(texts):
            rows = np.array([_features(findings(t, tagger, machines)) for t in texts]).reshape(-1, len(FINDINGS))
            return (1 / (1 + np.exp(-(rows @ weights[:-1] + weights[-1])))).tolist()
        return score


def _signature(text: str | None) -> int:
    """The least hash of the text's runs of five words; near copies mostly share it."""
    words = _WORD.findall((text or "").lower())
    return min((hash5(words[i:i + 5]) for i in range(max(1, len(words) - 4))), default=0)


def hash5(words: list[str]) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(" ".join(words)) >> 1


def _fit(rows: np.ndarray, toxic: np.ndarray, penalty: float = 1.0) -> tuple[float, ...]:
    """Logistic regression by Newton steps, drawn towards cautious weights rather than towards zero.

    Without rows these weights are the result, and texts without findings score 0.12.
    """
    prior = np.array([2.0 if f == "insult" or f.startswith("aimed") else 0.0 for f in FINDINGS] + [-2.0])
    x = np.column_stack([rows, np.ones(len(rows))])
    pull = np.diag([penalty] * len(FINDINGS) + [1e-6])
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, x.T @ (toxic - p) - pull @ (w - prior))
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
                 most: int = 20_000) -> ToxicityModel:
    """Learn insults and weights from at most ``most`` labelled documents, picked by a hash of their ids.

    A word, or a beginning of words, counts as an insult if at least 80% of the
    documents with it are toxic and chance would hardly explain that. Documents
    that are near copies count once. Where labels are missing or all alike, the word
    lists and cautious weights are used as they are.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = (labels.where(F.col(id).isNotNull() & F.col(label).isNotNull()).groupBy(id)
              .agg(F.max(F.col(label).cast("int")).alias("__toxic")).orderBy(F.xxhash64(id), id).limit(most))
    sample = docs.select(id, text).join(marked, id).checkpoint()
    signed = map_texts(sample, text, [id], lambda: lambda texts: {"signature": list(map(_signature, texts))}, "signature bigint")
    kept = signed.groupBy("signature").agg(F.min(id).alias(id)).select(id)
    sample = sample.join(kept, id).dropDuplicates([id]).checkpoint()
    total = sample.agg(F.count("*").alias("n"), F.sum("__toxic").alias("toxic")).first()
    base = (total["toxic"] or 0) / max(1, total["n"])
    if not 0 < base < 1:
        return ToxicityModel(frozenset(), _fit(np.zeros((0, len(FINDINGS))), np.zeros(0)))

    def count():
        def of(texts):
            held = [sorted({t for w in set(_WORD.findall((x or "").lower())) if len(w) > 2 for t in terms(w)}) for x in texts]
            return {"terms": held}
        return of

    counted = (map_texts(sample, text, ["__toxic"], count, "terms array<string>")
               .select("__toxic", F.explode("terms").alias("term")).groupBy("term")
               .agg(F.count("*").alias("n"), F.sum("__toxic").alias("toxic")))
    share = F.col("toxic") / F.col("n")
    learned = frozenset(r["term"] for r in counted.where(
        (share >= 0.8) & (F.col("toxic") * F.log(share / base) >= 14)).select("term").collect())

    def features():
        tagger, machines = Tagger(learned), grammar()
        return lambda texts: {"features": [_features(findings(t, tagger, machines)) for t in texts]}

    rows = map_texts(sample, text, ["__toxic"], features, "features array<double>").collect()
    return ToxicityModel(learned, _fit(np.array([r["features"] for r in rows]), np.array([r["__toxic"] for r in rows])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text",
                   name: str = "score") -> DataFrame:
    """The ``keep`` columns with a score from 0 to 1, called ``name``, for every document.

    Null and empty texts get the score of a text without findings. Repeated rows are
    scored one by one, and an empty table gives an empty one.
    """
    def make():
        score = model.scorer()
        return lambda texts: {name: score(texts)}

    return map_texts(docs, text, keep, make, f"`{name}` double")


def held_out(id: Column) -> Column:
    """Whether a document is kept from training: one in four, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
