"""A class-based bigram language model in which every word of the training texts has a learned class.

The most frequent words are sorted into classes by exchange clustering: a word
moves to the class that raises the likelihood of the corpus most, until a
sweep over all words is done. How many words and classes there are grows with
the corpus. Each other word then joins the class that explains best which
classes stand before and after it. A text's probability is the product, over
its words, of the probability of the word's class after the class before it
and of the word in its class.

Counts cover every training text and are summed in Spark. Frequent words'
classes are held by every task and rarer ones' are joined to the texts, so no
task or driver holds the whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormant.llm.batches import text_slices, texts
from dormant.llm.storage import stored

#: Most frequent words whose classes every task holds; those of all others are joined.
FREQUENT = 1 << 17
#: Sweeps of exchange clustering.
SWEEPS = 3
#: Taken off each word's uses for unknown words.
DISCOUNT = 0.5
#: Uses that a class gains in every row of transitions, dealt out by how often classes follow at all.
PRIOR = 10.0
#: The token after each text; it holds white space, so no word equals it.
END = b"\n"
#: Distinct words or bigrams a task sums up before it passes them on.
HELD = 400_000


def tokens(text: str) -> list[bytes]:
    """The words between ASCII white space with A-Z lower-cased, then the end token.

    >>> tokens("It is. ")
    [b'it', b'is.', b'\\n']
    """
    return [*text.encode().lower().split(), END]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word and its uses, summed as far as the task's memory allows."""

    def rows() -> pa.RecordBatch:
        columns = [pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())]
        held.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "uses"])

    held: Counter[bytes] = Counter()
    for batch in text_slices(batches, "text"):
        for text in texts(batch):
            held.update(tokens(text))
        if len(held) > HELD:
            yield rows()
    yield rows()


def spread(x: np.ndarray) -> np.ndarray:
    """x log x, 0 at 0."""
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, clustered: int, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each symbol, from the counts of each pair of neighbouring symbols.

    The first ``clustered`` symbols are moved between ``classes`` classes; each
    further symbol keeps a class of its own.
    """
    symbols = len(bigrams)
    of = np.where(np.arange(symbols) < clustered, np.arange(symbols) % classes, classes + np.arange(symbols) - clustered)
    count = classes + symbols - clustered
    member = np.zeros((symbols, count))
    member[np.arange(symbols), of] = 1
    after, before = bigrams @ member, bigrams.T @ member  # by symbol: uses before and after each class
    pairs = member.T @ after
    single = pairs.sum(axis=1)
    uses = bigrams.sum(axis=1)
    for _ in range(sweeps):
        moved = 0
        for word in range(clustered):
            if not uses[word]:
                continue
            old, own = of[word], bigrams[word, word]
            right, left = after[word].copy(), before[word].copy()
            right[old] -= own
            left[old] -= own
            pairs[old] -= right
            pairs[:, old] -= left
            pairs[old, old] -= own
            single[old] -= uses[word]
            known = spread(pairs)
            rows, columns = spread(pairs[:classes] + right) - known[:classes], spread(pairs[:, :classes].T + left) - known[:, :classes].T
            some = np.arange(classes)
            gain = rows.sum(axis=1) - rows[some, some] + columns.sum(axis=1) - columns[some, some]
            gain += spread(pairs[some, some] + right[some] + left[some] + own) - known[some, some]
            gain -= 2 * (spread(single[:classes] + uses[word]) - spread(single[:classes]))
            new = int(np.argmax(gain))
            pairs[new] += right
            pairs[:, new] += left
            pairs[new, new] += own
            single[new] += uses[word]
            if new != old:
                moved += 1
                of[word] = new
                after[:, old] -= bigrams[:, word]
                after[:, new] += bigrams[:, word]
                before[:, old] -= bigrams[word]
                before[:, new] += bigrams[word]
        if not moved:
            break
    return of


def sizes(total: int) -> tuple[int, int]:
    """How many words are clustered, and into how many classes, for so many training tokens.

    >>> sizes(20_000), sizes(80_000_000), sizes(5_000_000_000)
    ((362, 26), (1903, 61), (4352, 92))
    """
    clustered = int(50 * total**0.2)
    return clustered, int(1.4 * clustered**0.5)


def learn_bigrams(training: DataFrame, core: list[bytes]) -> np.ndarray:
    """How often each core word follows each other one; other words share the last row and column. A text begins after an end."""
    numbers, size = {word: number for number, word in enumerate(core)}, len(core) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, found = len(numbers), np.zeros(size * size, np.int64)
        for batch in text_slices(batches, "text"):
            ordered = np.array([numbers.get(word, rest) for text in texts(batch) for word in tokens(text)])
            before = np.append(numbers.get(END, rest), ordered[:-1])
            pairs, uses = np.unique(before * size + ordered, return_counts=True)
            found[pairs] += uses
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["pair", "uses"])

    summed = training.select("text").mapInArrow(count, "pair long, uses long").groupBy("pair").agg(F.sum("uses").alias("uses"))
    table = summed.toArrow()  # at most size * size rows
    bigrams = np.zeros(size * size)
    bigrams[table.column("pair").to_numpy()] = table.column("uses").to_numpy()
    return bigrams.reshape(size, size)


def transitions(pairs: np.ndarray) -> np.ndarray:
    """Natural log probabilities of each column's class after each row's, smoothed; the last row stands for words of unknown class."""
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + pairs.shape[1])
    return np.log((pairs + PRIOR * share) / (pairs.sum(axis=1, keepdims=True) + PRIOR))


def find_neighbours(training: DataFrame, class_of: dict[bytes, int], classes: int) -> DataFrame:
    """For each word without a class: how often which class stands before it, or, from ``classes + 1`` on, after it."""
    width = 2 * (classes + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            keys, uses = np.unique(np.concatenate([np.zeros(0, int), *held]), return_counts=True)
            starts = np.append(np.searchsorted(keys, np.arange(len(numbers)) * width), len(keys)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(starts, pa.array(values, pa.int32())) for values in (keys % width, uses)]
            batch = pa.RecordBatch.from_arrays([pa.array(numbers, pa.binary()), *lists], ["word", "beside", "times"])
            numbers.clear()
            held.clear()
            return batch

        for batch in text_slices(batches, "text"):
            words = [END, *chain.from_iterable(tokens(text) for text in texts(batch)), END]
            of = np.array([class_of.get(word, classes) for word in words])
            places = np.flatnonzero(of[1:-1] == classes) + 1
            found = np.array([numbers.setdefault(words[place], len(numbers)) for place in places], int) * width
            held += [found + of[places - 1], found + classes + 1 + of[places + 1]]
            if len(numbers) > HELD or sum(map(len, held)) > 10 * HELD:
                yield rows()
        yield rows()

    return training.select("text").mapInArrow(count, "word binary, beside array<int>, times array<int>")


def join_classes(neighbours: DataFrame, pairs: np.ndarray, uses: np.ndarray) -> DataFrame:
    """The class in which each word of ``neighbours`` is likeliest: ``word``, ``class`` and ``uses``.

    ``pairs`` counts neighbouring classes and ``uses`` the words of each class.
    Further rows have no word: their ``class`` numbers a pair of classes in
    ``pairs``, and their ``uses`` are those that the words add to it.
    """
    classes = len(pairs) - 1
    steps = transitions(pairs)
    # By what stands beside a word and by the word's class; each use has one class before it, and is one of many in its own.
    likely = np.concatenate([steps[:, :classes] - np.log(uses + 1), steps[:classes].T])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = np.zeros((classes, len(likely)))
        last: tuple[bytes, np.ndarray] | None = None  # a word's counts may go on in the next batch

        def rows(words: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
            best = np.argmax(counts @ likely, axis=1)
            np.add.at(added, best, counts)
            return batch_of(words, best, counts[:, : classes + 1].sum(axis=1))

        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                some = batch.slice(start, 4096)
                words = some.column("word").to_pylist()
                new = np.array([one != other for one, other in zip(words, [last[0] if last else None, *words])])
                place = np.cumsum(new) - (0 if last else 1)
                beside, times = (some.column(name) for name in ("beside", "times"))
                cell = np.repeat(place, beside.value_lengths().to_numpy()) * len(likely) + beside.flatten().to_numpy()
                counts = np.bincount(cell, times.flatten().to_numpy(), (place[-1] + 1) * len(likely)).reshape(-1, len(likely))
                if last:
                    counts[0] += last[1]
                found = ([last[0]] if last else []) + [word for word, first in zip(words, new) if first]
                last = found[-1], counts[-1]
                if len(found) > 1:
                    yield rows(found[:-1], counts[:-1])
        if last:
            yield rows([last[0]], last[1][None])
        more = np.zeros((classes + 1, classes + 1))
        more[:, :classes] += added[:, : classes + 1].T
        more[:classes] += added[:, classes + 1 :]
        used = np.flatnonzero(more)
        yield batch_of([None] * len(used), used, more.ravel()[used])

    def batch_of(words: list[bytes | None], numbers: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), *(pa.array(np.asarray(column).astype(np.int64)) for column in (numbers, uses))], ["word", "class", "uses"])

    return neighbours.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word binary, class long, uses long")


@dataclass(frozen=True)
class ClassModel:
    """Every training word with its uses and class, and natural log probabilities.

    ``steps`` has those of each class after each other one, and after a word of
    unknown class in the last row; ``unknown`` has those of an unknown word
    after the same. ``in_class`` holds how often words of each class are used.
    """

    words: DataFrame
    total: int
    distinct: int
    steps: np.ndarray
    in_class: np.ndarray
    unknown: np.ndarray


def learn(training: DataFrame) -> ClassModel:
    """Count words, cluster the most frequent ones and find a class for all others."""
    counts = stored(
        training.select("text").mapInArrow(count_words, "word binary, uses long").groupBy("word").agg(F.sum("uses").alias("uses")),
        "word_counts",
    )
    totals = counts.agg(F.sum("uses").alias("total"), F.count("word").alias("distinct")).first()
    clustered, classes = sizes(totals.total or 0)
    top = counts.orderBy(F.desc("uses"), "word").limit(clustered).collect()
    core = [bytes(row.word) for row in top]
    classes = max(1, min(classes, len(core)))
    bigrams = learn_bigrams(training, core)
    of = exchange(bigrams, len(core), classes)
    pairs = np.zeros((classes + 1, classes + 1))
    np.add.at(pairs, (of[:, None], of[None, :]), bigrams)
    uses = np.bincount(of[:-1], [row.uses for row in top], classes)

    others = stored(join_classes(find_neighbours(training, dict(zip(core, of.tolist())), classes), pairs, uses), "word_classes")
    spark = training.sparkSession
    known = [(word, int(number), row.uses) for word, number, row in zip(core, of, top)]
    words = others.where("word IS NOT NULL").unionByName(spark.createDataFrame(known, others.schema))
    # What other words have beside them takes the place of the pairs in which their class wasn't known.
    added = others.where("word IS NULL").groupBy("class").agg(F.sum("uses").alias("uses")).toArrow()
    pairs[classes], pairs[:, classes] = 0, 0
    pairs.ravel()[added.column("class").to_numpy()] += added.column("uses").to_numpy()
    after_other = (pairs[classes, :classes] + 1e-9) / (pairs[classes, :classes] + 1e-9).sum()
    pairs[:classes, :classes] += pairs[:classes, classes:] * after_other
    steps = transitions(pairs[:, :classes])
    by_class = words.groupBy("class").agg(F.sum("uses").alias("uses"), F.count("word").alias("words")).toArrow()
    in_class, members = np.zeros(classes), np.zeros(classes)
    in_class[by_class.column("class").to_numpy()] = by_class.column("uses").to_numpy()
    members[by_class.column("class").to_numpy()] = by_class.column("words").to_numpy()
    left = DISCOUNT * members / np.maximum(in_class, 1)
    unknown = np.log(np.exp(steps) @ left + 1e-300) - np.log(totals.distinct + 1)
    return ClassModel(words, totals.total or 0, totals.distinct, steps, in_class, unknown)


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Learn the model from the rows for which ``trains`` holds and score every row.

    Returns per row: ``doc_id``, ``held_out`` (``trains`` doesn't hold),
    ``n_tokens``, ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` and ``score``: the log10 probability of
    the whole text by single words with add-one smoothing, and by the model.

    Null texts count as empty and consist of the end token. If ``trains`` is
    null, the row is a training row. Rows that share an id are scored each,
    and repeated rows count as often in training. Without training rows, all
    words are unknown. Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(~trains, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    model = learn(docs.where(~F.col("held_out")))
    steps, unknown, in_class, other = model.steps, model.unknown, model.in_class, len(model.steps) - 1
    top = model.words.orderBy(F.desc("uses"), "word").limit(FREQUENT).toArrow()
    numbers = {word: number for number, word in enumerate(top.column("word").to_pylist())}
    uses, classes = top.column("uses").to_numpy(), top.column("class").to_numpy()
    total = float(model.total + model.distinct + 1)
    # The last place of each is for words that aren't among the frequent ones.
    class_of, likely, base = np.append(classes, other), np.append(np.log((uses - DISCOUNT) / in_class[classes]), 0.0), np.append(np.log10((uses + 1) / total), 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, row_id = len(numbers), TaskContext.get().partitionId() << 33
        end = class_of[numbers.get(END, rest)]
        for batch in text_slices(batches, "text"):
            rows = []
            for text in texts(batch):
                words = tokens(text)
                found = np.array([numbers.get(word, rest) for word in words])
                of = class_of[found]
                before, after = np.append(end, of[:-1]), np.append(of[1:], other)
                both = (before != other) & (of != other)
                rare = np.flatnonzero(of == other)
                sure = steps[before[both], of[both]].sum() + likely[found].sum()
                rows.append((row_id, len(words), len(words) - len(rare), base[found].sum(), sure, [words[place] for place in rare], before[rare], after[rare]))
                row_id += 1
            kinds = [pa.int64()] * 3 + [pa.float64()] * 2 + [pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), *map(pa.array, zip(*rows), kinds)],
                ["doc_id", "held_out", "row_id", "n_tokens", "n_known", "base_score", "score", "word", "before", "after"],
            )

    scored = stored(
        docs.mapInArrow(
            score,
            "doc_id long, held_out boolean, row_id long, n_tokens long, n_known long, base_score double, score double,"
            " word array<binary>, before array<long>, after array<long>",
        ),
        "scored_texts",
    )

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a rarer word adds: its class after the one before, the word in its class, and the class after it."""
        for batch in batches:
            before, after, of, times = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("before", "after", "class", "uses"))
            known, follows = times > 0, after != other
            value = unknown[before]
            value[known] = steps[before[known], of[known]] + np.log((times[known] - DISCOUNT) / in_class[of[known]])
            value[follows] += steps[of[follows], after[follows]]
            columns = [batch.column("row_id"), *map(pa.array, (known.astype(np.int64), np.log10((times + 1) / total), value))]
            yield pa.RecordBatch.from_arrays(columns, ["row_id", "known", "base", "likely"])

    rare = scored.select("row_id", F.explode(F.arrays_zip("word", "before", "after")).alias("one")).select("row_id", "one.*")
    summed = (
        rare.join(model.words, "word", "left")
        .select("row_id", "before", "after", F.coalesce("class", F.lit(other)).alias("class"), F.coalesce("uses", F.lit(0)).alias("uses"))
        .mapInArrow(score_rare, "row_id long, known long, base double, likely double")
        .groupBy("row_id")
        .agg(*[F.sum(name).alias(name) for name in ("known", "base", "likely")])
    )
    more = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(summed, "row_id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + more("known")).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more("base")).alias("base_score"),
        ((F.col("score") + more("likely")) / log(10)).alias("score"),
    )
