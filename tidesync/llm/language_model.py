"""Log-probability of texts under a small causal self-attention model.

The model reads and predicts subword ids, each with an embedding of its own.
A prediction has two steps, both from the context: a class, then the subword
among those of its class.  It starts from the subwords' shares of the training
texts and learns from every window of them.  Tasks train copies of the model
side by side on their own documents, and after each round the copies are
averaged.

Texts of any length are cut into windows that overlap, so that every subword
is scored once and has earlier ones to look back at.

A plain word model is the yardstick: word counts over all training texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesync.llm.byte_pairs import SPLIT_PATTERN, Memory, encoded_rows, shared_ranks
from tidesync.llm.words import count_words, slices, split_words
from tidesync.session import new_run_dir

#: The most frequent subwords are classes of their own; the others share
#: classes of so many, by frequency.
OWN, GROUP = 128, 256
#: Width of the model, inputs of a window, and those that only give context.
WIDTH, HIDDEN, WINDOW, CONTEXT = 32, 64, 32, 8
STEP = WINDOW - CONTEXT
#: Subwords whose windows a task holds at a time while it trains.
HELD = STEP << 14
#: Each round trains on its own share of all windows.
ROUNDS, BATCH, RATE = 4, 256, 0.05
#: Frequent words whose counts every task holds; the others are joined.
HEAD = 1 << 14
#: Weights that are averaged together.
BLOCK = 1 << 14

_SCALE = np.float32(WIDTH**-0.5)
#: For each scored place, 1 at itself and at the places before it.
_PAST = np.tri(STEP, WINDOW, CONTEXT, dtype=np.float32)
#: Exponents above this count as this.
_HIGHEST = np.float32(40)

Weights = dict[str, np.ndarray]


def class_of(subwords: np.ndarray) -> np.ndarray:
    """The class of subwords that are numbered by falling frequency."""
    return np.where(subwords < OWN, subwords, OWN + (subwords - OWN) // GROUP)


def initial_weights(often: np.ndarray) -> Weights:
    """Weights that predict each subword by its share of the texts, whatever
    stands before it.  ``often`` falls from the first subword to the last."""
    random, size = np.random.default_rng(3), len(often)
    classes = class_of(np.arange(size))
    by_class = np.bincount(classes, often)
    shapes = {
        "embed": (size + 1, WIDTH),
        "place": (WINDOW, WIDTH),
        "query": (WIDTH, WIDTH),
        "key": (WIDTH, WIDTH),
        "value": (WIDTH, WIDTH),
        "up": (WIDTH, HIDDEN),
        "down": (HIDDEN, WIDTH),
        "out": (WIDTH, len(by_class)),
    }
    w = {name: random.normal(0, 0.15, shape).astype(np.float32) for name, shape in shapes.items()}
    w["class_bias"] = np.log(by_class / by_class.sum()).astype(np.float32)
    w["bias"] = np.log(often / by_class[classes]).astype(np.float32)
    return w


def windows(text: np.ndarray, begin: int, before: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and targets of one text's windows, and which targets are real.
    ``begin`` stands before every text; for a later part of a text, ``before``
    holds what the windows look back at."""
    n = len(text)
    count = -(-n // STEP)
    line = np.full(CONTEXT + 1 + count * STEP, begin, np.int64)
    line[CONTEXT + 1 : CONTEXT + 1 + n] = text
    if before is not None:
        line[: CONTEXT + 1] = before
    at = np.arange(count)[:, None] * STEP + np.arange(WINDOW)
    real = (np.arange(count * STEP) < n).reshape(count, STEP)
    # Places after the end have no target; the first subword stands in for it.
    return line[at], np.where(real, line[at[:, CONTEXT:] + 1], 0), real


def portions(texts: Iterable[np.ndarray], begin: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The windows of all texts, about ``HELD`` subwords at a time."""
    cut, held = [], 0
    for text in texts:
        for a in range(0, len(text), HELD):
            part = text[a : a + HELD]
            cut.append(windows(part, begin, text[a - CONTEXT - 1 : a] if a else None))
            held += len(part)
            if held >= HELD:
                yield tuple(np.concatenate(x) for x in zip(*cut))
                cut, held = [], 0
    if cut:
        yield tuple(np.concatenate(x) for x in zip(*cut))


def _odds(scores: np.ndarray) -> np.ndarray:
    """Exponents are bounded, so that no sum overflows."""
    return np.exp(np.minimum(scores, _HIGHEST, out=scores), out=scores)


def _forward(w: Weights, inputs: np.ndarray):
    """Attention of the scored places to all before them, and the state from
    which each place predicts."""
    x = w["embed"][inputs]
    x += w["place"]
    late = x[:, CONTEXT:]
    q, k, v = late @ (w["query"] * _SCALE), x @ w["key"], x @ w["value"]
    weight = _odds(q @ k.transpose(0, 2, 1))
    weight *= _PAST
    weight /= weight.sum(axis=2, keepdims=True)
    seen = (weight @ v + late).reshape(-1, WIDTH)
    hidden = np.maximum(seen @ w["up"], 0)
    return x, q, k, v, weight, seen, hidden, hidden @ w["down"]


def _members(w: Weights, state: np.ndarray, targets: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """For each shared class: the places whose target is in it, its subwords,
    and their odds at these places."""
    classes = class_of(targets)
    order = np.argsort(classes, kind="stable")
    order = order[np.searchsorted(classes[order], OWN) :]
    for at in np.split(order, np.flatnonzero(np.diff(classes[order])) + 1) if len(order) else []:
        first = OWN + (classes[at[0]] - OWN) * GROUP
        own = slice(first, min(first + GROUP, len(w["bias"])))
        yield at, own, _odds(state[at] @ w["embed"][own].T + w["bias"][own])


def subword_scores(w: Weights, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural logarithms of the targets' probabilities."""
    out = np.empty(targets.shape, np.float64)
    for a in range(0, len(inputs), BATCH):
        state, target = _forward(w, inputs[a : a + BATCH])[-1], targets[a : a + BATCH].reshape(-1)
        odds = _odds(state @ w["out"] + w["class_bias"])
        score = np.log(odds[np.arange(len(odds)), class_of(target)] / odds.sum(axis=1))
        for at, own, odds in _members(w, state, target):
            score[at] += np.log(odds[np.arange(len(at)), target[at] - own.start] / odds.sum(axis=1))
        out[a : a + BATCH] = score.reshape(-1, STEP)
    return out


def slopes(w: Weights, inputs: np.ndarray, targets: np.ndarray, real: np.ndarray) -> Weights:
    """The gradient of the mean loss."""
    x, q, k, v, weight, seen, hidden, state = _forward(w, inputs)
    target, share = targets.reshape(-1), (real.reshape(-1, 1) / max(1, real.sum())).astype(np.float32)

    def error(odds: np.ndarray, at: np.ndarray, own: np.ndarray) -> np.ndarray:
        odds /= odds.sum(axis=1, keepdims=True)
        odds[np.arange(len(odds)), own] -= 1
        odds *= share[at]
        return odds

    wrong = error(_odds(state @ w["out"] + w["class_bias"]), np.arange(len(target)), class_of(target))
    d = {"out": state.T @ wrong, "class_bias": wrong.sum(axis=0)}
    d["embed"], d["bias"] = np.zeros_like(w["embed"]), np.zeros_like(w["bias"])
    d_state = wrong @ w["out"].T
    for at, own, odds in _members(w, state, target):
        wrong = error(odds, at, target[at] - own.start)
        d["embed"][own], d["bias"][own] = wrong.T @ state[at], wrong.sum(axis=0)
        d_state[at] += wrong @ w["embed"][own]

    d["down"] = hidden.T @ d_state
    d_hidden = (d_state @ w["down"].T) * (hidden > 0)
    d["up"] = seen.T @ d_hidden
    d_seen = (d_hidden @ w["up"].T).reshape(q.shape)
    d_weight = d_seen @ v.transpose(0, 2, 1)
    d_weight = weight * (d_weight - (d_weight * weight).sum(axis=2, keepdims=True))
    d_x = np.zeros_like(x)
    d_x[:, CONTEXT:] = d_seen
    for name, source, slope in (
        ("query", x[:, CONTEXT:], d_weight @ k * _SCALE),
        ("key", x, d_weight.transpose(0, 2, 1) @ q),
        ("value", x, weight.transpose(0, 2, 1) @ d_seen),
    ):
        d[name] = source.reshape(-1, WIDTH).T @ slope.reshape(-1, WIDTH)
        d_x[:, WINDOW - source.shape[1] :] += slope @ w[name].T
    d["place"] = d_x.sum(axis=0)
    order = np.argsort(inputs, axis=None, kind="stable")
    read = inputs.reshape(-1)[order]
    first = np.flatnonzero(np.append(True, read[1:] != read[:-1]))
    d["embed"][read[first]] += np.add.reduceat(d_x.reshape(-1, WIDTH)[order], first)
    return d


def train(w: Weights, squares: Weights, inputs: np.ndarray, targets: np.ndarray, real: np.ndarray) -> None:
    """One pass over the windows in random order; changes the weights.  A
    weight's steps shrink with the ``squares`` of its slopes so far."""
    order = np.random.default_rng(len(inputs)).permutation(len(inputs))
    for a in range(0, len(order), BATCH):
        own = order[a : a + BATCH]
        for name, slope in slopes(w, inputs[own], targets[own], real[own]).items():
            step = np.square(slope)
            squares[name] += step
            np.sqrt(squares[name], out=step)
            step += np.float32(1e-8)
            np.divide(slope, step, out=step)
            step *= np.float32(RATE)
            w[name] -= step


@dataclass
class Model:
    """Weights, and the number of each subword id by falling frequency.  The
    end of a text is the last subword id."""

    weights: Weights
    number: np.ndarray

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each text, given as subword ids."""
        size = len(self.number)
        ended = [self.number[np.append(ids, size - 1)] for ids in texts]
        out = np.zeros(len(ended))
        inputs, targets, real = (np.concatenate(x) for x in zip(*(windows(text, size) for text in ended)))
        row = np.repeat(np.arange(len(ended)), [-(-len(text) // STEP) for text in ended])
        np.add.at(out, row, (subword_scores(self.weights, inputs, targets) * real).sum(axis=1))
        return out / np.log(10)


def _split(text: Column) -> Column:
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(SPLIT_PATTERN), F.lit(0))


def _average(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted mean of one block of weights over all copies."""
    block, total, weight = 0, 0.0, 0.0
    for part in parts:
        for one in part.to_pylist():
            block, weight = one["block"], weight + one["weight"]
            total = total + np.array(one["part"]) * one["weight"]
    mean = pa.array([(total / weight).astype(np.float32)], pa.list_(pa.float32()))
    yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), mean], ["block", "part"])


def fit(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None) -> Model:
    """Count the subwords of all texts and train on all their windows.  Without
    any document the model knows no difference between subwords."""
    spark = docs.sparkSession
    ranks = shared_ranks(docs, ranks_path)
    size = ranks.value.size + 1
    words = docs.select(_split(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = Memory(ranks.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                ids = [np.append(x, size - 1) for x in encoded_rows(batch.column("words").slice(row, 256), memory)]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([lists], ["ids"])

    folder = new_run_dir(spark, "language-model")
    words.mapInArrow(encode, "ids array<int>").write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    # At most one row for each subword of the vocabulary.
    counted = encoded.select(F.explode("ids").alias("id")).groupBy("id").count().toPandas()
    often = np.full(size, 0.1)
    often[counted["id"]] += counted["count"]
    order = np.argsort(-often, kind="stable")
    number = np.empty(size, np.int64)
    number[order] = np.arange(size)

    weights = initial_weights(often[order])
    for turn in range(ROUNDS if len(counted) else 0):
        shared = spark.sparkContext.broadcast((weights, number))

        def learn(batches: Iterable[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            weights, number = shared.value
            own, seen = {name: x.copy() for name, x in weights.items()}, 0
            squares = {name: np.zeros_like(x) for name, x in weights.items()}
            texts = (number[x.values.to_numpy()] for batch in batches for x in batch.column("ids"))
            for portion in portions(texts, size):
                inputs, targets, real = (x[turn::ROUNDS] for x in portion)
                train(own, squares, inputs, targets, real)
                seen += int(real.sum())
            if seen:
                flat = np.concatenate([x.reshape(-1) for x in own.values()])
                parts = np.split(flat, range(BLOCK, len(flat), BLOCK))
                columns = [
                    pa.array(np.arange(len(parts), dtype=np.int32)),
                    pa.array(np.full(len(parts), float(seen))),
                    pa.array(parts, pa.list_(pa.float32())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["block", "weight", "part"])

        copies = encoded.mapInArrow(learn, "block int, weight double, part array<float>")
        mean = copies.groupBy("block").applyInArrow(_average, "block int, part array<float>").toArrow().sort_by("block")
        if mean.num_rows:
            flat = mean.column("part").combine_chunks().flatten().to_numpy()
            cuts = np.split(flat, np.cumsum([x.size for x in weights.values()])[:-1])
            weights = {name: part.reshape(x.shape) for (name, x), part in zip(weights.items(), cuts)}
        shared.unpersist()
    return Model(weights, number)


def score(
    docs: DataFrame,
    learnt_from: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
) -> DataFrame:
    """Score every text by the model and by word counts.

    Both learn from the rows that ``learnt_from`` marks.  Returns ``doc_id``,
    ``learnt`` (whether the row was among them), ``n_tokens`` and ``n_known``
    (words and one end; those that the training texts hold), ``train_tokens``,
    ``base_score`` and ``score``, both log10 probabilities.  A to Z count
    as a to z, and no other letters change.  Null texts are empty.
    Repeated rows each keep their own row.
    """
    spark = docs.sparkSession
    docs = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(learnt_from, F.lit(False)).alias("learnt")
    )
    training = docs.where("learnt")
    folder = new_run_dir(spark, "word-counts")
    count_words(training).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    texts = training.count()
    total, distinct = words.agg(F.coalesce(F.sum("often"), F.lit(0)) + texts, F.count("*") + int(texts > 0)).first()
    head = words.orderBy(F.desc("often"), "word").limit(HEAD).toPandas().sort_values("word")
    model = fit(training, "text", ranks_path)
    shared = spark.sparkContext.broadcast((head["word"].to_numpy(), head["often"].to_numpy(), model))
    ranks = shared_ranks(docs, ranks_path)
    floor = 0.1 * (distinct + 1) + total

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often, model = shared.value
        memory = Memory(ranks.value)
        row_key = TaskContext.get().partitionId() << 40
        for part in slices(batches, "text", most=1 << 20):
            found = split_words(part.column("text"))
            row = np.repeat(np.arange(part.num_rows), np.diff(found.row))
            word = found.hash.view(np.int64)
            at = np.minimum(np.searchsorted(known, word), max(0, len(known) - 1))
            hit = known[at] == word if len(known) else np.zeros(len(word), bool)
            base = np.bincount(row[hit], np.log10((often[at[hit]] + 0.1) / floor), part.num_rows)
            base += np.log10((texts + 0.1) / floor)
            order = np.argsort(row[~hit], kind="stable")
            rare = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(np.bincount(row[~hit], minlength=part.num_rows))), pa.int32()),
                pa.array(word[~hit][order]),
            )
            scores = model.score(list(encoded_rows(part.column("words"), memory)))
            columns = {
                "row": row_key + np.arange(part.num_rows),
                "n_tokens": np.diff(found.row) + 1,
                "n_known": np.bincount(row[hit], minlength=part.num_rows) + int(texts > 0),
                "base": base,
                "score": scores,
            }
            row_key += part.num_rows
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("learnt"), *map(pa.array, columns.values()), rare],
                ["id", "learnt", *columns, "rare"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, learnt boolean, row long, n_tokens long, n_known long, base double, score double, rare array<long>"
    docs.withColumn("words", _split(F.col("text"))).mapInArrow(run, schema).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    # Words outside the head meet their counts in a join.
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").count()
    by_row = (
        rare.join(words, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("count") * F.log10((F.coalesce("often", F.lit(0)) + 0.1) / F.lit(floor))).alias("rare_base"),
            F.sum(F.when(F.col("often").isNotNull(), F.col("count")).otherwise(0)).alias("rare_known"),
        )
    )
    return (
        scored.drop("rare")
        .join(by_row, "row", "left")
        .select(
            F.col("id").alias("doc_id"),
            "learnt",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
            "score",
        )
    )
