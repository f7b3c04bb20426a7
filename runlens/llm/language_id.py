"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of bytes in both directions, gives every byte position
a distribution over the languages, and a document gets the mean over all its
positions.  It is written and trained in numpy, by backpropagation through time.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 64
HIDDEN = 8
WINDOWS_AT_ONCE = 1024
GATE_SCALE = np.repeat(np.float32([0.5, 0.5, 1]), HIDDEN)
UNDETERMINED = "und"


class ByteNetwork:
    """Two gated recurrent layers, one per direction, under one softmax per position."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        n, h = len(languages), HIDDEN
        self.languages = languages
        # First axis: reading direction. Last axis of the gates: update, reset, candidate.
        self.weights = {
            "bytes": rng.normal(0, 0.3, (2, 256, 3 * h)),
            "state": rng.normal(0, 1 / np.sqrt(h), (2, h, 3 * h)),
            "bias": np.zeros((2, 1, 3 * h)),
            "out": rng.normal(0, 0.3, (2, h, n)),
            "out_bias": np.zeros(n),
        }
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _states(self, text: np.ndarray, valid: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (direction, position, window, unit); ``keep`` collects what training needs.

        Padding resets the state, so it has no effect on real positions.
        """
        w, h = self.weights, HIDDEN
        steps, windows = text.shape
        table = (w["bytes"] * GATE_SCALE).reshape(512, 3 * h)
        weights, bias = w["state"] * GATE_SCALE, w["bias"] * GATE_SCALE
        rows = np.stack([text, text[::-1].astype(np.int64) + 256], axis=1)
        real = np.stack([valid, valid[::-1]], axis=1)[..., None]
        padded = valid.min(axis=1) == 0
        padded |= padded[::-1]
        states = np.empty((2, steps, windows, h), np.float32)
        state = np.zeros((2, windows, h), np.float32)
        for step in range(steps):
            read = table.take(rows[step], axis=0)
            past = state @ weights
            past += bias
            # The logistic function, as a tangent of half the input: GATE_SCALE has halved it.
            gates = np.tanh(read[..., : 2 * h] + past[..., : 2 * h])
            gates *= 0.5
            gates += 0.5
            update, reset = gates[..., :h], gates[..., h:]
            candidate = reset * past[..., 2 * h :]
            candidate += read[..., 2 * h :]
            np.tanh(candidate, out=candidate)
            if keep is not None:
                keep.append((state, update, reset, candidate, past[..., 2 * h :], real[step]))
            state = state - candidate
            state *= update
            state += candidate
            if padded[step]:
                state *= real[step]
            states[0, step], states[1, steps - 1 - step] = state
        return states

    def _positions(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities (language, position, window)."""
        ahead, back = states.reshape(2, -1, HIDDEN)
        logits = self.weights["out"][0].T @ ahead.T + self.weights["out"][1].T @ back.T
        # States lie between -1 and 1, so the exponentials cannot overflow.
        odds = np.exp(logits + self.weights["out_bias"][:, None])
        odds /= odds.sum(axis=0)
        return odds.reshape(-1, *states.shape[1:3])

    def label_positions(self, text: np.ndarray, valid: np.ndarray) -> np.ndarray:
        """Probabilities (language, position, window) of each position of (position, window) bytes."""
        return self._positions(self._states(text, valid))

    def gradients(self, text: np.ndarray, valid: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over real positions, and its gradients."""
        w, h, steps = self.weights, HIDDEN, text.shape[0]
        kept: list = []
        states = self._states(text, valid, kept)
        chances = self._positions(states)
        windows = np.arange(text.shape[1])
        total = valid.sum()
        loss = -float((np.log(chances[label, :, windows].T + 1e-9) * valid).sum() / total)
        error = chances
        error[label, :, windows] -= 1
        error *= valid / total
        grads = {name: np.zeros_like(value) for name, value in w.items()}
        grads["out"] = np.einsum("dtbh,ltb->dhl", states, error, optimize=True)
        grads["out_bias"] = error.sum(axis=(1, 2))
        from_out = np.einsum("ltb,dhl->dtbh", error, w["out"], optimize=True)
        read = np.empty((2, steps, text.shape[1], 3 * h), np.float32)
        back = np.zeros((2, text.shape[1], h), np.float32)
        for step in reversed(range(steps)):
            at = step, steps - 1 - step
            state, update, reset, candidate, past, real = kept[step]
            back = (back + np.stack([from_out[0, at[0]], from_out[1, at[1]]])) * real
            to_candidate = back * (1 - update) * (1 - candidate**2)
            to_update = back * (state - candidate) * update * (1 - update)
            to_reset = to_candidate * past * reset * (1 - reset)
            gates = np.concatenate([to_update, to_reset, to_candidate * reset], axis=-1)
            grads["state"] += state.transpose(0, 2, 1) @ gates
            grads["bias"] += gates.sum(axis=1, keepdims=True)
            back = back * update + gates @ w["state"].transpose(0, 2, 1)
            gates[..., 2 * h :] = to_candidate
            read[0, at[0]], read[1, at[1]] = gates
        order = np.argsort(text, axis=None, kind="stable")
        values, starts = np.unique(text.ravel()[order], return_index=True)
        for side in (0, 1):
            grads["bytes"][side, values] = np.add.reduceat(read[side].reshape(-1, 3 * h)[order], starts)
        return loss, grads

    def fit(self, text: np.ndarray, valid: np.ndarray, label: np.ndarray, epochs: int = 8, batch: int = 256) -> None:
        """Adam over shuffled batches with a falling step size."""
        rng = np.random.default_rng(11)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        rounds = epochs * -(-len(label) // batch)
        done = 0
        for _ in range(epochs):
            order = rng.permutation(len(label))
            for start in range(0, len(order), batch):
                chosen = order[start : start + batch]
                _, grads = self.gradients(text[:, chosen], valid[:, chosen], label[chosen])
                done += 1
                rate = 0.02 * (1 - done / (rounds + 1)) + 0.0005
                for name, grad in grads.items():
                    mean[name] += 0.1 * (grad - mean[name])
                    square[name] += 0.01 * (grad**2 - square[name])
                    move = mean[name] / (1 - 0.9**done) / (np.sqrt(square[name] / (1 - 0.99**done)) + 1e-8)
                    self.weights[name] -= (rate * move).astype(np.float32)


def _windows(contents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and validity (position, window) of contents of at most WINDOW bytes each."""
    lengths = np.array([len(c) for c in contents])
    text = np.frombuffer(b"".join(c.ljust(WINDOW, b"\0") for c in contents), np.uint8).reshape(-1, WINDOW)
    return np.ascontiguousarray(text.T), (np.arange(WINDOW)[:, None] < lengths).astype(np.float32)


def train(
    docs: DataFrame, label: str = "lang", docs_per_language: int = 1200, windows_per_doc: int = 4
) -> ByteNetwork | None:
    """Learn from the text and ``label`` of ``docs``; None if no row has both.

    The sample is bounded: about ``docs_per_language`` documents of each
    language, drawn by a hash of doc_id, and ``windows_per_doc`` windows of each,
    which are all that reaches the driver.
    """
    labelled = docs.select(
        F.col("doc_id"), F.encode(F.col("text"), "UTF-8").alias("content"), F.col(label).alias("label")
    ).where("label is not null and length(content) > 0")
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, docs_per_language / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < share[F.col("label")] * 2**20)
    last = F.greatest(F.length("content") - WINDOW, F.lit(0)) + 1
    windows = drawn.select("label", "content", "doc_id", F.explode(F.sequence(F.lit(1), F.lit(windows_per_doc))).alias("k"))
    start = (F.pmod(F.xxhash64("doc_id", "k"), last) + 1).cast("int")
    rows = windows.select("label", F.substring("content", start, F.lit(WINDOW)).alias("window")).collect()
    if not rows:
        return None
    rows.sort()
    languages = sorted({row["label"] for row in rows})
    network = ByteNetwork(languages)
    text, valid = _windows([bytes(row["window"]) for row in rows])
    network.fit(text, valid, np.array([languages.index(row["label"]) for row in rows]))
    return network


def pooled_languages(network: ByteNetwork, texts: list[str]) -> np.ndarray:
    """Mean probabilities (text, language) over all positions of each whole text."""
    pieces = ((i, c[s : s + WINDOW]) for i, t in enumerate(texts) if (c := t.encode()) for s in range(0, len(c), WINDOW))
    sums = np.zeros((len(texts), len(network.languages)))
    sizes = np.zeros(len(texts))
    while block := list(islice(pieces, WINDOWS_AT_ONCE)):
        owners = np.array([i for i, _ in block])
        text, valid = _windows([piece for _, piece in block])
        chances = np.einsum("ltb,tb->bl", network.label_positions(text, valid), valid)
        np.add.at(sums, owners, chances)
        np.add.at(sizes, owners, valid.sum(axis=0))
    return sums / np.maximum(sizes, 1)[:, None]


def language_column(network: ByteNetwork | None, text: Column) -> Column:
    """Struct of lang_pred and score for a column of whole texts.

    ``score`` is the pooled probability of the predicted language.  A text that
    is null or has no letter is ``und`` with score 0, as is every text when
    there was nothing to learn from.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = np.array([network is not None and bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if known.any():
            pooled = pooled_languages(network, texts[known].tolist())
            languages[known] = np.array(network.languages, object)[pooled.argmax(axis=1)]
            scores[known] = pooled.max(axis=1)
        return pd.DataFrame({"lang_pred": languages, "score": scores.clip(0, 1)})

    return predict(text.cast("string"))


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text); see ``language_column``.

    Repeated rows and rows with a null doc_id each get a row; further columns are ignored.
    """
    return docs.select("doc_id", language_column(network, F.col("text")).alias("found")).select("doc_id", "found.*")
