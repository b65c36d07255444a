"""Text quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its own features, those of the lines beside it and
the state of the line before decide which; forward and backward passes give the
probability of every line, and their mean, weighted by length, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts that the model is fitted on: at most this many, drawn by a hash of their id.
TRAINING_TEXTS = 3000
#: Longer texts are fitted in sequences of so many lines.
SEQUENCE = 16
#: Sequences of one text that are fitted; a longer text gives so many, evenly spaced.
TEXT_SEQUENCES = 16
_UPPER = bytes(range(65, 91))
_SIGNS = b"#*$%&|<>!{}[]=_~^\\/@+"
_DIGITS = b"0123456789"
N_OWN = 9


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of all lines with a word, those of both neighbours beside them, and the lines' lengths."""
    rows, lengths, seen = [], [], set()
    for line in (text or "").encode().split(b"\n"):
        words = line.split()
        if not words:
            continue
        n = len(line)
        rows.append((
            1.0,
            1 - len(line.translate(None, _UPPER)) / n,
            min(1.0, 8 * (1 - len(line.translate(None, _SIGNS)) / n)),
            1 - len(line.translate(None, _DIGITS)) / n,
            min(n / len(words), 20) / 20,
            min(np.log1p(len(words)), 6) / 6,
            len(set(words)) / len(words),
            float(line in seen),
            float(line[-1:] in b".?!"),
        ))
        seen.add(line)
        lengths.append(n)
    own = np.array(rows or np.zeros((0, N_OWN)), np.float64)
    none = np.zeros((min(1, len(own)), N_OWN))
    return np.hstack((own, np.vstack((none, own[:-1])), np.vstack((own[1:], none)))), np.array(lengths, np.float64)


def chain_marginals(scores: np.ndarray, moves: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities that lines are good, and expected transitions, for sequences side by side.

    ``scores[s, t]`` is the log weight of good over bad, ``moves`` the log weights of
    transitions and ``mask`` tells lines from padding, which stands at the end.
    """
    n, length = scores.shape
    local = np.ones((n, length, 2))
    local[..., 1] = np.exp(np.clip(scores, -30, 30))
    local /= local.sum(axis=2, keepdims=True)
    move = np.exp(moves)
    ahead, back = np.zeros((n, length, 2)), np.ones((n, length, 2))
    for t in range(length):
        ahead[:, t] = local[:, t] * (ahead[:, t - 1] @ move if t else 1)
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        message = (local[:, t + 1] * back[:, t + 1]) @ move.T
        back[:, t] = np.where(mask[:, t + 1, None], message / message.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    pairs = ahead[:, :-1, :, None] * move * (local * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return both[..., 1] / both.sum(axis=2), (pairs * mask[:, 1:, None, None]).sum(axis=(0, 1))


def fit(texts: list[np.ndarray], labels: np.ndarray, steps: int = 250) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of the transitions, by gradient ascent on the likelihood."""
    parts = [(x[a : a + SEQUENCE], y) for x, y in zip(texts, labels) for a in range(0, len(x), SEQUENCE)]
    weights, moves = np.zeros(3 * N_OWN), np.zeros((2, 2))
    if not parts:
        return weights, moves
    longest = max(len(x) for x, _ in parts)
    data, mask = np.zeros((len(parts), longest, 3 * N_OWN)), np.zeros((len(parts), longest), bool)
    for i, (x, _) in enumerate(parts):
        data[i, : len(x)], mask[i, : len(x)] = x, True
    good = np.array([y for _, y in parts], np.float64)
    steady = mask[:, 1:].sum(axis=1)
    seen = np.diag([float(steady[good == 0].sum()), float(steady[good == 1].sum())])
    first = [np.zeros_like(weights), np.zeros_like(moves)]
    second = [np.zeros_like(weights), np.zeros_like(moves)]
    for step in range(1, steps + 1):
        likely, expected = chain_marginals(data @ weights, moves, mask)
        slopes = [
            np.einsum("st,stf->f", (good[:, None] - likely) * mask, data) / mask.sum() - 1e-4 * weights,
            (seen - expected) / mask.sum() - 1e-2 * moves,
        ]
        for k, (value, slope) in enumerate(zip((weights, moves), slopes)):  # Adam
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            value += 0.1 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return weights, moves


def text_score(text: str, weights: np.ndarray, moves: np.ndarray) -> float:
    features, lengths = line_features(text)
    if not len(features):
        return 0.0
    likely, _ = chain_marginals((features @ weights)[None], moves, np.ones((1, len(features)), bool))
    return float(np.clip(np.average(likely[0], weights=lengths), 0, 1))


def spaced_sequences(features: np.ndarray, most: int) -> np.ndarray:
    """The lines of at most ``most`` of the sequences that a text is cut into, evenly spaced and in order."""
    n = -(-len(features) // SEQUENCE)
    if n <= most:
        return features
    chosen = np.linspace(0, n - 1, most).astype(np.int64)
    return np.concatenate([features[i * SEQUENCE : (i + 1) * SEQUENCE] for i in chosen])


def _training_features(sample: DataFrame, text_sequences: int) -> DataFrame:
    """``doc_id, quality, features`` of labelled texts; the features are 32-bit floats and bounded in size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                spaced_sequences(line_features(t.as_py())[0], text_sequences).astype("<f4").tobytes()
                for t in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.binary())],
                ["doc_id", "quality", "features"],
            )

    types = ", ".join(f"{c} {sample.schema[c].dataType.simpleString()}" for c in ("doc_id", "quality"))
    return sample.mapInArrow(run, f"{types}, features binary")


def score_quality(
    docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS, text_sequences: int = TEXT_SEQUENCES
) -> DataFrame:
    """``doc_id, score`` for every whole text of ``docs``; higher means likelier good.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad); up to ``training_texts``
    of its texts are fitted, each on up to ``text_sequences`` sequences of lines.
    Only their features reach Spark's driver, so long texts need no more memory
    there.  Texts without a word score 0; without labels all others score 0.5.
    Repeated rows get the same score; an empty table gives no scores.
    """
    chosen = (
        labels.select("doc_id", "quality").where("doc_id is not null and quality is not null").dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = _training_features(sample, text_sequences).orderBy("doc_id", "features").limit(training_texts).collect()
    features = [np.frombuffer(r.features, "<f4").reshape(-1, 3 * N_OWN).astype(np.float64) for r in rows]
    weights, moves = fit(features, np.array([r.quality for r in rows]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [text_score(t.as_py(), weights, moves) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
