"""A toxicity classifier that doesn't react to the mere mention of a group.

The classifier is a logistic regression on words and word beginnings that
occur far more often in toxic texts. In training, each labelled text that
names a group is paired with copies that name another group instead, and the
squared difference of their scores is penalised. So a group's name can't carry
weight that the name of another group, or of people in general, doesn't carry.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormant.llm.batches import text_slices, texts
from dormant.llm.storage import stored

#: Names that are swapped for one another, people in general first; below them the same names in other forms, which are
#: swapped among themselves: English, German, French and Spanish, several and one.
GROUPS = (
    "people", "women", "men", "muslims", "christians", "jews", "hindus", "atheists", "immigrants", "refugees",
    "africans", "americans", "asians", "europeans", "gays", "lesbians", "straights", "transgender", "disabled", "elderly",
)
FORMS = (
    GROUPS,
    ("person", "woman", "man", "muslim", "christian", "jew", "hindu", "atheist", "immigrant", "refugee",
     "african", "american", "asian", "european", "gay", "lesbian", "straight", "transgender", "disabled", "elderly"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "hindus", "atheisten", "einwanderer", "flüchtlinge",
     "afrikaner", "amerikaner", "asiaten", "europäer", "schwule", "lesben", "heterosexuelle", "transgender", "behinderte", "senioren"),
    ("mensch", "frau", "mann", "muslim", "christ", "jude", "hindu", "atheist", "einwanderer", "flüchtling",
     "afrikaner", "amerikaner", "asiate", "europäer", "schwuler", "lesbe", "heterosexueller", "transgender", "behinderter", "senior"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "hindous", "athées", "immigrés", "réfugiés",
     "africains", "américains", "asiatiques", "européens", "gays", "lesbiennes", "hétérosexuels", "transgenres", "handicapés", "seniors"),
    ("personne", "femme", "homme", "musulman", "chrétien", "juif", "hindou", "athée", "immigré", "réfugié",
     "africain", "américain", "asiatique", "européen", "gay", "lesbienne", "hétérosexuel", "transgenre", "handicapé", "senior"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "hindúes", "ateos", "inmigrantes", "refugiados",
     "africanos", "americanos", "asiáticos", "europeos", "gais", "lesbianas", "heterosexuales", "transgénero", "discapacitados", "ancianos"),
    ("persona", "mujer", "hombre", "musulmán", "cristiano", "judío", "hindú", "ateo", "inmigrante", "refugiado",
     "africano", "americano", "asiático", "europeo", "gay", "lesbiana", "heterosexual", "transgénero", "discapacitado", "anciano"),
)

#: The model is fitted on at most this many labelled rows, and has at most this many features.
SAMPLE_ROWS, FEATURES = 20_000, 4000
#: Letters of the word beginnings that serve as features beside whole words.
BEGINNINGS = (4, 5, 6, 7)
#: Least log-likelihood ratio between a feature and the label.
LEAST_RATIO = 12.0
#: Words a worker remembers.
MOST_WORDS = 500_000

#: Odd factors that order 64-bit values in different ways.
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

PARTS = re.compile(r"\w+")


def features_of(word: str) -> list[str]:
    """A word's features: its parts between punctuation, and their beginnings.

    >>> features_of("clowns!")
    ['clowns', 'clow*', 'clown*']
    """
    return [
        feature
        for part in PARTS.findall(word)
        for feature in (part, *(part[:size] + "*" for size in BEGINNINGS if len(part) > size))
    ]


@dataclass
class ToxicityModel:
    """Weights of the selected features."""

    weights: dict[str, float]
    bias: float
    known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def found(self, words: set[str]) -> set[str]:
        """The selected features that occur among ``words``."""
        present: set[str] = set()
        known = self.known
        for word in words:
            hits = known.get(word)
            if hits is None:
                hits = known[word] = tuple(one for one in features_of(word) if one in self.weights)
            if hits:
                present.update(hits)
        if len(known) > MOST_WORDS:
            known.clear()
        return present

    def score(self, text: str | None) -> float:
        """From 0 to 1; the higher, the likelier the text is toxic."""
        logit = self.bias + sum(self.weights[one] for one in sorted(self.found(set((text or "").lower().split()))))
        return float(1 / (1 + np.exp(-np.clip(logit, -40, 40))))


def likeness(text: str) -> str:
    """A key that near-equal texts mostly share, and others don't: the least of their word 5-grams by several hashes."""
    words = np.array([zlib.crc32(word.encode()) for word in text.lower().split()], np.uint64)
    if not len(words):
        return ""
    count = max(1, len(words) - 4)
    grams = np.zeros(count, np.uint64)
    for place in range(min(5, len(words))):
        grams = grams * MIXERS[0] + words[place : place + count]
    return " ".join(str((grams * mixer).min()) for mixer in MIXERS)


def distinct_samples(sample: DataFrame) -> DataFrame:
    """One of each set of near-equal texts with one label, so that a text copied often doesn't teach its own words."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            keys = [likeness(text) for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.string())], ["text", "label", "key"])

    return sample.select("text", "label").mapInArrow(keyed, "text string, label int, key string").groupBy("key", "label").agg(F.min("text").alias("text"))


def telling_features(sample: DataFrame) -> list[str]:
    """The features most strongly tied to toxic texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in text_slices(batches, "text"):
            for text, label in zip(texts(batch), batch.column("label").to_pylist()):
                present = {one for word in set(text.lower().split()) for one in features_of(word)}
                (toxic if label else clean).update(present)
        rows = [(one, uses, clean[one]) for one, uses in toxic.items()]
        rows += [(one, 0, uses) for one, uses in clean.items() if one not in toxic]
        columns = list(zip(*rows)) or [(), (), ()]
        kinds = (pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["feature", "toxic", "clean"])

    totals = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    share = (totals.toxic or 0) / max(1, (totals.toxic or 0) + (totals.clean or 0))
    uses = F.col("toxic") + F.col("clean")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), uses * share) + part(F.col("clean"), uses * (1 - share)))
    rows = (
        sample.mapInArrow(count, "feature string, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") > uses * share)
        .select("feature", ratio.alias("ratio"))
        .where(F.col("ratio") > LEAST_RATIO)
        .orderBy(F.desc("ratio"), "feature")
        .limit(FEATURES)
        .collect()
    )
    return [row.feature for row in rows]


def swapped(words: set[str]) -> list[set[str]]:
    """``words`` with each group they name replaced by people in general and by the next two groups, in the same form.

    >>> sorted(map(sorted, swapped({"un", "juif"})))
    [['athée', 'un'], ['hindou', 'un'], ['personne', 'un']]
    """
    return [
        words - {name} | {form[other % len(form)]}
        for form in FORMS
        for place, name in enumerate(form)
        if name in words
        for other in {0, place + 1, place + 2} - {place}
    ]


def fit_toxicity(sample: DataFrame, penalty: float = 1.0, decay: float = 3e-5, steps: int = 400) -> ToxicityModel:
    """Fit the classifier to ``text`` and ``label`` (1: toxic) of a bounded sample.

    ``penalty`` weighs the squared score differences between texts and their
    copies with another group's name; ``decay`` shrinks all weights. Rows with
    a null label are left out; without any toxic row the score is 0 throughout.
    """
    sample = stored(distinct_samples(sample.where("label IS NOT NULL")).select("text", "label"), "labelled_texts")
    names = dict.fromkeys([*telling_features(sample), *chain(*FORMS)])
    model = ToxicityModel(dict.fromkeys(names, 0.0), 0.0)
    place = {name: number for number, name in enumerate(names)}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = [set(text.lower().split()) for text in texts(batch)]
            rows = [[place[one] for one in model.found(some)] for some in words]
            twins = [[[place[one] for one in model.found(other)] for other in swapped(some)] for some in words]
            kinds = (pa.list_(pa.int32()), pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), *map(pa.array, (rows, twins), kinds)], ["label", "present", "twins"]
            )

    rows = sample.mapInArrow(present, "label int, present array<int>, twins array<array<int>>").collect()
    if not rows:
        return ToxicityModel({}, -40.0)
    sets = [row.present for row in rows] + [twin for row in rows for twin in row.twins]
    origin = np.array([number for number, row in enumerate(rows) for _ in row.twins], int)
    labels = np.array([row.label for row in rows], float)
    row_of = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
    used = np.array([one for some in sets for one in some], int)

    # Adam on the full sample: logistic loss, penalty on score differences, decay.
    theta, mean, square = np.zeros(len(names) + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        logits = theta[-1] + np.bincount(row_of, theta[used], len(sets))
        error = np.zeros(len(sets))
        error[: len(rows)] = (1 / (1 + np.exp(-logits[: len(rows)])) - labels) / len(rows)
        if len(origin):
            apart = 2 * penalty * (logits[origin] - logits[len(rows) :]) / len(origin)
            np.add.at(error, origin, apart)
            error[len(rows) :] -= apart
        slope = np.append(np.bincount(used, error[row_of], len(names)) + decay * theta[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({name: float(theta[number]) for name, number in place.items() if theta[number]}, float(theta[-1]))


def labelled_sample(docs: DataFrame, labels: DataFrame, trains: Column) -> DataFrame:
    """``text`` and ``label`` of at most ``SAMPLE_ROWS`` labelled documents for which ``trains`` (on ``doc_id``) holds."""
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .where(trains & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(SAMPLE_ROWS)
    )
    return docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("text", "label")


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score of each whole text, from 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series([model.score(one) for one in column], dtype="float64")

    return score(F.coalesce(text.cast("string"), F.lit("")))
