"""Toxicity of whole texts by a bidirectional gated recurrent network, trained in numpy.

Each word enters as two vectors: one of the word itself, if the training texts
hold it often enough, and the mean of its character trigrams' vectors, which any
word has.  A gated recurrent network reads a window of words in both directions,
attention pools its states, and a logistic unit scores the window.  Windows
overlap and cover the whole text, so every passage is read with context; a text
scores as its most toxic window.

Labels are given per document, not per window.  Training therefore repeats two
steps: find each document's highest window, then fit the network to those
windows.  Word vectors start from the words' log-odds in the training texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.text import documents, map_texts, words_of
from rowsmith.session import read_table

WINDOW_WORDS = 64
WINDOW_STEP = 48
HIDDEN = 8
WORD_SIZE = 6
CHAR_SIZE = 6
CHAR_BUCKETS = 4096
SAMPLE_PER_LABEL = 3000
SAMPLE_CHARS = 10_000_000
SHORT_CHARS = 6000
VOCABULARY = 60_000
MIN_DOCUMENTS = 3
TOXIC_FROM = 0.7
EDGE = b".,;:!?\"'()[]"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def tokens(text: bytes | None) -> list[bytes]:
    """Words as the network reads them: A to Z lower-cased, without punctuation at either end."""
    return [w.strip(EDGE) or w for w in words_of(text.lower() if text else None)]


def window_starts(n: int) -> range:
    """Starts of overlapping windows that cover ``n`` words."""
    return range(0, max(1, n - WINDOW_WORDS + WINDOW_STEP), WINDOW_STEP)


def char_slots(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character trigrams of words with their edges marked, and how many each word has."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    marked = np.frombuffer(b"<" + b"><".join(words) + b">", dtype=np.uint8).astype(np.int64)
    slots = (marked[:-2] * 961 + marked[1:-1] * 31 + marked[2:] * 7919) % CHAR_BUCKETS
    whole = np.ones(len(slots), dtype=bool)
    ends = np.cumsum(counts + 2)[:-1]
    whole[ends - 2] = whole[ends - 1] = False  # these reach into the next word
    return slots[whole], counts


def sum_rows(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of ``values`` that go to the same place."""
    out, order = np.zeros((size, values.shape[1]), values.dtype), np.argsort(at, kind="stable")
    at = at[order]
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    out[at[first]] = np.add.reduceat(values[order], first, axis=0)
    return out


@dataclass
class Network:
    """Parameters; ``vocabulary`` maps words to rows of ``words``, whose row 0 stands for all others."""

    vocabulary: dict[bytes, int]
    p: dict[str, np.ndarray]
    cache: dict[bytes, int] = field(default_factory=dict)

    @staticmethod
    def fresh(vocabulary: dict[bytes, int], odds: np.ndarray, seed: int = 7) -> "Network":
        rng = np.random.default_rng(seed)
        size, h = WORD_SIZE + CHAR_SIZE, HIDDEN
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        words = 0.05 * rng.standard_normal((len(odds), WORD_SIZE)).astype(np.float32)
        words[:, 0] = odds / 3
        p = {"words": words, "chars": 0.05 * rng.standard_normal((CHAR_BUCKETS, CHAR_SIZE)).astype(np.float32),
             "attention": 0.1 * draw(2 * h), "out": draw(2 * h), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            p |= {f"w{way}": draw(size, 3 * h), f"u{way}": draw(h, 3 * h), f"b{way}": np.zeros(3 * h, np.float32)}
        return Network(vocabulary, p)

    def inputs(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For distinct words: their vocabulary rows, all their character buckets, and how many each has."""
        return np.array([self.vocabulary.get(w, 0) for w in words], dtype=np.int64), *char_slots(words)

    def embed(self, rows: np.ndarray, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(self.p["chars"][slots], np.cumsum(counts) - counts, axis=0)
        return np.concatenate([self.p["words"][rows], sums / counts[:, None]], axis=1).astype(np.float32)

    def read(self, projected: np.ndarray, mask: np.ndarray, way: str, keep: bool = False):
        """States ``(steps, windows, hidden)`` of one direction over projected inputs; ``keep`` for training."""
        h, u = HIDDEN, self.p[f"u{way}"]
        state = np.zeros((projected.shape[1], h), np.float32)
        states, trace = np.empty((*projected.shape[:2], h), np.float32), []
        order = range(len(projected)) if way == "f" else range(len(projected) - 1, -1, -1)
        for t in order:
            from_state = state @ u
            gates = _sigmoid(projected[t, :, :2 * h] + from_state[:, :2 * h])
            z, r = gates[:, :h] * mask[t][:, None] + (1 - mask[t][:, None]), gates[:, h:]
            new = np.tanh(projected[t, :, 2 * h:] + r * from_state[:, 2 * h:])
            if keep:
                trace.append((t, state, z, gates[:, :h], r, new, from_state[:, 2 * h:]))
            state = new + z * (state - new)
            states[t] = state
        return states, trace

    def pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        energy = np.where(mask > 0, states @ self.p["attention"], -1e9)
        weight = np.exp(energy - energy.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return pooled @ self.p["out"] + self.p["bias"][0], weight, pooled

    def scores(self, ids: np.ndarray, table_f: np.ndarray, table_b: np.ndarray) -> np.ndarray:
        """Logits of windows given as word numbers ``(steps, windows)``, -1 for padding.

        The same function as ``read`` and ``pool``, but each state is reduced at
        once to the two numbers that pooling needs: its energy and its vote.
        """
        h, logits = HIDDEN, np.empty(ids.shape[1], np.float32)
        for a in range(0, ids.shape[1], 1024):
            part = ids[:, a:a + 1024]
            padded = part < 0
            some, n = padded.any(axis=1), part.shape[1]
            reduced = np.zeros((len(part), n, 2), np.float32)
            for way, table, side in (("f", table_f, slice(0, h)), ("b", table_b, slice(h, None))):
                u = self.p[f"u{way}"]
                heads = np.stack([self.p["attention"][side], self.p["out"][side]], axis=1)
                state, recurrent = np.zeros((n, h), np.float32), np.empty((n, 3 * h), np.float32)
                for t in range(len(part)) if way == "f" else range(len(part) - 1, -1, -1):
                    np.dot(state, u, out=recurrent)
                    x = table.take(part[t], axis=0, mode="wrap")
                    gates = x[:, :2 * h]
                    gates += recurrent[:, :2 * h]
                    gates = np.exp(-gates)
                    gates += 1
                    np.reciprocal(gates, out=gates)
                    new = recurrent[:, 2 * h:] * gates[:, h:]
                    new += x[:, 2 * h:]
                    np.tanh(new, out=new)
                    z = gates[:, :h]
                    if some[t]:
                        z[padded[t]] = 1
                    state -= new
                    state *= z
                    state += new
                    reduced[t] += state @ heads
            energy = np.where(padded, np.float32(-1e9), reduced[:, :, 0])
            weight = np.exp(energy - energy.max(axis=0))
            logits[a:a + 1024] = (weight * reduced[:, :, 1]).sum(axis=0) / weight.sum(axis=0) + self.p["bias"][0]
        return logits

    def gradients(self, ids: np.ndarray, parts: tuple, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy of labelled windows, and its gradient for each parameter."""
        p, h, n = self.p, HIDDEN, ids.shape[1]
        rows, slots, counts = parts
        x = self.embed(rows, slots, counts)
        mask = (ids >= 0).astype(np.float32)
        ways = {w: self.read((x @ p[f"w{w}"] + p[f"b{w}"])[ids], mask, w, keep=True) for w in "fb"}
        states = np.concatenate([ways["f"][0], ways["b"][0]], axis=2)
        logit, weight, pooled = self.pool(states, mask)
        guess = _sigmoid(logit)
        loss = float(-np.mean(label * np.log(guess + 1e-9) + (1 - label) * np.log(1 - guess + 1e-9)))
        error = ((guess - label) / n).astype(np.float32)
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pool = error[:, None] * p["out"]
        pull = weight * (np.einsum("tbh,bh->tb", states, to_pool) - (pooled * to_pool).sum(axis=1))
        g["attention"] = np.einsum("tb,tbh->h", pull, states)
        to_states = weight[:, :, None] * to_pool + pull[:, :, None] * p["attention"]
        to_x = np.zeros_like(x)
        for w, side in (("f", slice(0, h)), ("b", slice(h, None))):
            to_inputs = np.zeros((*ids.shape, 3 * h), np.float32)
            g[f"u{w}"], carry = np.zeros_like(p[f"u{w}"]), np.zeros((n, h), np.float32)
            for t, state, z, gate, r, new, recurrent in reversed(ways[w][1]):
                d = carry + to_states[t][:, side]
                to_new = d * (1 - z) * (1 - new * new)
                to_z = d * (state - new) * mask[t][:, None] * gate * (1 - gate)
                to_r = to_new * recurrent * r * (1 - r)
                to_inputs[t] = np.concatenate([to_z, to_r, to_new], axis=1)
                back = np.concatenate([to_z, to_r, to_new * r], axis=1)
                g[f"u{w}"] += state.T @ back
                carry = d * z + back @ p[f"u{w}"].T
            at = ids.ravel()
            used = at >= 0
            summed = sum_rows(at[used], to_inputs.reshape(-1, 3 * h)[used], len(x))
            g[f"w{w}"], g[f"b{w}"] = x.T @ summed, summed.sum(axis=0)
            to_x += summed @ p[f"w{w}"].T
        g["words"] = sum_rows(rows, to_x[:, :WORD_SIZE], len(p["words"]))
        g["chars"] = sum_rows(slots, np.repeat(to_x[:, WORD_SIZE:] / counts[:, None], counts, axis=0), CHAR_BUCKETS)
        return loss, g


def windows(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows ``(steps, windows)``, and how many windows each text has."""
    counts = np.array([len(window_starts(len(t))) for t in texts], dtype=np.int64)
    ids = np.full((int(counts.sum()), WINDOW_WORDS), -1, dtype=np.int32)
    k = 0
    for t in texts:
        t = np.asarray(t, dtype=np.int32)
        for s in window_starts(len(t)):
            part = t[s:s + WINDOW_WORDS]
            ids[k, :len(part)] = part
            k += 1
    return np.ascontiguousarray(ids.T), counts


def train(texts: list[bytes], labels: list[int], rounds: int = 8, rate: float = 0.01, seed: int = 7) -> Network | None:
    """Fit the network to labelled texts; ``None`` if there is only one label to learn from."""
    label = np.array(labels, dtype=np.float32)
    read = [tokens(t) for t in texts]
    read, label = [t for t in read if t], label[[bool(t) for t in read]] if len(read) else label
    if len(set(label.tolist())) < 2:
        return None
    held = [Counter(), Counter()]
    for words, y in zip(read, label):
        held[int(y)].update(set(words))
    frequent = sorted((w for w in held[0] | held[1] if held[0][w] + held[1][w] >= MIN_DOCUMENTS),
                      key=lambda w: (-held[0][w] - held[1][w], w))[:VOCABULARY]
    size = [float((label == y).sum()) for y in (0, 1)]
    odds = np.array([0, *(np.log((held[1][w] + 0.5) / (size[1] + 1)) - np.log((held[0][w] + 0.5) / (size[0] + 1))
                          for w in frequent)], dtype=np.float32)
    network = Network.fresh({w: k + 1 for k, w in enumerate(frequent)}, odds, seed)
    known = {w: k for k, w in enumerate(sorted({w for t in read for w in t}))}
    parts = network.inputs(list(known))
    ids, counts = windows([[known[w] for w in t] for t in read])
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(read)), counts)
    rng, mean, square, step = np.random.default_rng(seed), {}, {}, 0
    batch = min(256, max(8, len(read) // 16))
    for _ in range(rounds):
        x = network.embed(*parts)
        logits = network.scores(ids, *(x @ network.p[f"w{w}"] + network.p[f"b{w}"] for w in "fb"))
        highest = np.lexsort((-logits, owner))[first]
        # Any window of a clean text is clean; of a toxic text only the highest surely is toxic.
        others = rng.choice(len(owner), size=min(len(owner), len(read)), replace=False)
        chosen = rng.permutation(np.concatenate([highest, others[label[owner[others]] == 0]]))
        for a in range(0, len(chosen), batch):
            at = chosen[a:a + batch]
            used, local = np.unique(ids[:, at], return_inverse=True)
            shift = int(used[0] < 0)
            used = used[shift:]
            counted = parts[2][used]
            begins = (np.cumsum(parts[2]) - parts[2])[used]
            slots = np.repeat(begins - (np.cumsum(counted) - counted), counted) + np.arange(counted.sum())
            _, g = network.gradients(local.reshape(WINDOW_WORDS, -1) - shift,
                                     (parts[0][used], parts[1][slots], counted), label[owner[at]])
            step += 1
            for k, v in g.items():
                mean[k] = 0.9 * mean.get(k, 0) + 0.1 * v
                square[k] = 0.99 * square.get(k, 0) + 0.01 * v * v
                network.p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    return network


class Scorer:
    """Scores batches of texts; remembers the projected inputs of up to ``limit`` distinct words."""

    def __init__(self, network: Network, limit: int = 150_000):
        self.network, self.limit = network, limit
        self.known: dict[bytes, int] = {}
        self.tables = [np.zeros((0, 3 * HIDDEN), np.float32)] * 2

    def _learn(self, words: list[bytes]) -> None:
        x, p = self.network.embed(*self.network.inputs(words)), self.network.p
        self.tables = [np.concatenate([t, x @ p[f"w{w}"] + p[f"b{w}"]]) for t, w in zip(self.tables, "fb")]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))

    def __call__(self, texts: list[bytes | None]) -> np.ndarray:
        """One score from 0 to 1 for each text; a text without words is read as one empty window."""
        out, group, held = [], [], 0
        for text in texts:
            group.append(tokens(text))
            held += len(group[-1])
            if held > 200_000:
                out.append(self._group(group))
                group, held = [], 0
        return np.concatenate([*out, self._group(group)]) if group else np.concatenate([*out, np.zeros(0)])

    def _group(self, texts: list[list[bytes]]) -> np.ndarray:
        if len(self.known) > self.limit:
            self.known, self.tables = {}, [t[:0] for t in self.tables]
        new = list({w: 0 for t in texts for w in t if w not in self.known})
        if new:
            self._learn(new)
        get = self.known.__getitem__
        ids, counts = windows([np.fromiter(map(get, t), np.int32, len(t)) for t in texts])
        if not len(self.known):  # no words at all
            return np.zeros(len(texts))
        logits = self.network.scores(ids, *self.tables)
        best = np.maximum.reduceat(logits, np.cumsum(counts) - counts).astype(np.float64)
        return np.where([len(t) > 0 for t in texts], _sigmoid(best), 0.0)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of their id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, chars: int = SAMPLE_CHARS) -> Network | None:
    """Train on up to ``per_label`` documents and about ``chars`` characters of either label, none of them held out.

    The label of a long text says little about any one window, so texts of up to
    ``SHORT_CHARS`` characters come first and longer ones take the room that is left.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).join(
        docs.select("doc_id", F.length("text").alias("n")).where(F.col("n") > 0), "doc_id")
    order = [F.col("n") > SHORT_CHARS, F.xxhash64("doc_id"), F.col("doc_id")]
    before = F.sum("n").over(Window.partitionBy("toxic").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    chosen = [usable.where(F.col("toxic") == y).orderBy(*order).limit(per_label).withColumn("before", before)
              for y in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).where(F.coalesce("before", F.lit(0)) < chars).select("doc_id", "toxic").distinct()
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") > 0).orderBy(
        "doc_id", "text").limit(2 * per_label).toPandas()
    return train([t.encode("utf-8") for t in sample["text"]], sample["toxic"].tolist())


def score(docs: DataFrame, network: Network | None) -> DataFrame:
    """Rows ``(doc_id, score)`` with a score from 0 to 1 for every document.

    NULL and blank texts score 0.  Without a network, which is the case if no
    labels could be learned from, every document scores 0.
    """
    if network is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    scorers: list[Scorer] = []

    def run(texts: list) -> dict:
        if not scorers:
            scorers.append(Scorer(shared.value))
        return {"score": scorers[0](texts)}

    return map_texts(docs, run, "score double", as_bytes=True)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, tables_dir)
    network = fit(docs, read_table(spark, tables_dir, "labels"))
    return score(docs, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
