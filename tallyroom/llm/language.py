"""Language identification by a bidirectional gated recurrent network over UTF-8 bytes.

One network reads each stretch of text forwards and one backwards; their states together
label every byte with a language. A document's probabilities are the normalised geometric
mean of those of its bytes. The network is small enough to be trained in numpy, by
backpropagation through time, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroom.llm.common import packed, packed_column, with_result
from tallyroom.llm.texthash import slices

#: Bytes that the network reads in a row; longer texts are cut, and all parts count.
STRETCH = 64


class Gated:
    """A gated recurrent unit over bytes, for many stretches at once (states are hidden x stretches)."""

    def __init__(self, hidden: int, rng: np.random.Generator):
        self.x = rng.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32)
        self.u = rng.normal(0, hidden**-0.5, (3 * hidden, hidden)).astype(np.float32)
        self.hidden = hidden

    def step(self, byte: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        k = 2 * self.hidden
        x, u = self.x.take(byte, 1), self.u @ h
        gates = np.tanh(0.5 * (x[:k] + u[:k])) * 0.5 + 0.5
        keep, reset = gates[:self.hidden], gates[self.hidden:]
        new = np.tanh(x[k:] + reset * u[k:])
        return new + keep * (h - new), keep, reset, new, u[k:]

    def run(self, stretches: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte (length x hidden x stretches), and what `gradients` needs."""
        h, states, tape = np.zeros((self.hidden, stretches.shape[1]), np.float32), [], []
        for byte in stretches:
            after, *parts = self.step(byte, h)
            tape.append((byte, h, *parts))
            states.append(h := after)
        return np.stack(states), tape

    def gradients(self, tape: list, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of `x` and `u` from those of the states, back through time."""
        dx, du, dh = np.zeros_like(self.x), np.zeros_like(self.u), np.zeros_like(outer[0])
        for (byte, h, keep, reset, new, u), out in zip(reversed(tape), outer[::-1]):
            dh = dh + out
            dnew = dh * (1 - keep) * (1 - new * new)
            dkeep = dh * (h - new) * keep * (1 - keep)
            dreset = dnew * u * reset * (1 - reset)
            into = np.concatenate([dkeep, dreset, dnew])
            one = np.zeros((len(byte), 256), np.float32)
            one[np.arange(len(byte)), byte] = 1
            dx += into @ one
            into[2 * self.hidden:] *= reset
            du += into @ h.T
            dh = dh * keep + self.u.T @ into
        return dx, du


@dataclass
class Model:
    languages: list[str]
    forward: Gated
    backward: Gated
    out: np.ndarray  # languages x (2 * hidden + 1); the last column is the bias

    def pooled(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probabilities of each text's languages (texts x languages)."""
        size = np.diff(ends)
        parts = np.maximum(-(-size // STRETCH), 1)
        text = np.repeat(np.arange(len(size)), parts)
        start = ends[:-1][text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
        length = np.minimum(ends[1:][text] - start, STRETCH)
        order = np.argsort(-length, kind="stable")
        text, start, length = text[order], start[order], length[order]
        totals = []
        for unit, first, way in ((self.forward, start, 1), (self.backward, start + length - 1, -1)):
            h = np.zeros((unit.hidden, len(text)), np.float32)
            total = np.zeros_like(h)
            for i in range(int(length[0]) if len(length) else 0):
                n = int(np.searchsorted(-length, -i, "left"))  # stretches that are longer than i
                h = unit.step(data[first[:n] + way * i], h[:, :n])[0]
                total[:, :n] += h
            totals.append(total)
        states = np.concatenate(totals)
        sums = np.stack([np.bincount(text, s, len(size)) for s in states]) / np.maximum(size, 1)
        return _softmax(self.out[:, :-1] @ sums + self.out[:, -1:]).T

    def positions(self, text: str) -> list[str]:
        """The language of every byte of a text, read as one stretch."""
        data = np.frombuffer(text.encode(), np.uint8)[:, None]
        states = np.concatenate([self.forward.run(data)[0], self.backward.run(data[::-1])[0][::-1]], 1)[..., 0]
        return [self.languages[i] for i in (states @ self.out[:, :-1].T + self.out[:, -1]).argmax(1)]


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(0, keepdims=True))
    return e / e.sum(0, keepdims=True)


def train(samples: list[tuple[str, str]], *, hidden: int = 8, steps: int = 300, batch: int = 192, seed: int = 1) -> Model:
    """Fit a model to (text, language) pairs; each language is drawn equally often.

    Without samples it knows no language, and identify() gives 'und' for every text.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in samples})
    model = Model(languages, Gated(hidden, rng), Gated(hidden, rng),
                  rng.normal(0, 0.1, (len(languages), 2 * hidden + 1)).astype(np.float32))
    texts = {x: [t.encode() for t, language in samples if language == x and t] or [b" "] for x in languages}
    weights = [model.forward.x, model.forward.u, model.backward.x, model.backward.u, model.out]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def stretch(own: list[bytes]) -> np.ndarray:
        text = own[rng.integers(len(own))]
        at = rng.integers(max(1, len(text) - STRETCH))
        piece = (text[at:at + STRETCH] + b" ") * (STRETCH // (len(text) + 1) + 1)
        return np.resize(np.frombuffer(piece, np.uint8), STRETCH)

    for step in range(1, steps + 1 if languages else 1):
        label = rng.integers(len(languages), size=batch)
        data = np.stack([stretch(texts[languages[i]]) for i in label], 1)
        (ahead, tape), (back, tape_back) = model.forward.run(data), model.backward.run(data[::-1])
        states = np.concatenate([ahead, back[::-1], np.ones((STRETCH, 1, batch), np.float32)], 1)
        error = np.stack([_softmax(model.out @ s) for s in states])
        error[:, label, np.arange(batch)] -= 1
        error /= batch * STRETCH
        outer = np.einsum("lh,tlb->thb", model.out[:, :-1], error, optimize=True)
        grads = [*model.forward.gradients(tape, outer[:, :hidden]),
                 *model.backward.gradients(tape_back, outer[::-1, hidden:]), np.einsum("tlb,thb->lh", error, states, optimize=True)]
        for w, g, m, v in zip(weights, grads, mean, square):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.02 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def labelled_sample(docs: DataFrame, *, doc_id: str, text: str, language: str, use: Column, size: int) -> list[tuple[str, str]]:
    """About `size` labelled texts, chosen by a hash of their id, never more than twice as many."""
    rows = docs.where(use & F.col(text).isNotNull() & F.col(language).isNotNull())
    share = size / max(1, rows.count())
    chosen = rows.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share)) + 1)
    return [tuple(r) for r in chosen.select(text, language).limit(2 * size).collect()]


def identify(docs: DataFrame, model: Model, *, text: str = "text") -> DataFrame:
    """`docs` with lang_pred and score (0 to 1), from the whole text of each row.

    Null texts and texts without a letter are 'und' with score 0. Columns of `docs` named
    lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = [own.pooled(data, ends) for _, data, ends in slices(packed_column(batch["row"], text))]
            p = np.concatenate(found) if found else np.zeros((0, len(own.languages)))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array([own.languages[i] for i in p.argmax(1)], pa.string()), pa.array(p.max(1).astype(float))],
                ["row", "best", "p"])

    rows = docs.select(packed(docs).alias("row"))
    if model.languages:
        rows = rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, best string, p double")
    else:
        rows = rows.select("row", F.lit(None).cast("string").alias("best"), F.lit(0.0).alias("p"))
    known = F.coalesce(F.col("row").getField(text).rlike(r"\p{L}"), F.lit(False)) & F.col("best").isNotNull()
    return with_result(rows, docs, "row", lang_pred=F.when(known, F.col("best")).otherwise("und"),
                       score=F.when(known, F.col("p")).otherwise(0.0))
