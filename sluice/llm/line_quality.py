"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  The model weighs features of the line and
of its two neighbours, and how labels follow each other.  Forward and backward
passes give each line's probability of being good; their mean, weighted by line
length, is the document's quality.

With two labels a pass needs one number for each line: the log-odds of good that
the lines before (or after) it imply.  Documents of a batch are stepped through
together, so a pass costs one vector operation for each line number.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.workspace import stage_table

#: Labelled documents that a model is fitted on at most.
TRAINING_DOCUMENTS = 6_000
#: Lines of these documents that it is fitted on at most.
TRAINING_LINES = 200_000

#: Kinds of bytes whose share of a line is a feature; bytes in none of them are the last kind.
_KINDS = [bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b" \t\r\x0b\x0c", b".,;:", b"!?", b"|", b"#*$%&<>{}[]=+~^_\\/@"]
_KIND_OF = np.full(256, len(_KINDS), np.uint8)
for _k, _bytes in enumerate(_KINDS):
    _KIND_OF[list(_bytes)] = _k
_KIND_OF[10] = 255  # line ends belong to no line
_OWN = len(_KINDS) + 7  # features of a line itself
_LENGTH = len(_KINDS) + 5  # the one that tells its length
FEATURES = 3 * _OWN + 1
#: Bytes of text whose features are held at once, beside a single longer text.
_AT_ONCE = 1 << 22


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, lengths, sizes)``: of every line of the texts, its features
    (neighbours' included) and length, and of every text its number of lines.

    Lines end at ``\\n``.  An empty text has one empty line.
    """
    raw = "\n".join(texts).encode()
    lines, sizes = raw.split(b"\n"), np.array([text.count("\n") + 1 for text in texts])
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    kinds = _KIND_OF[np.frombuffer(raw + b"\n", np.uint8)]
    starts = np.cumsum(length + 1) - length - 1
    own = np.zeros((len(lines), _OWN), np.float32)
    for k in range(len(_KINDS) + 1):
        own[:, k] = np.add.reduceat((kinds == k).view(np.uint8), starts, dtype=np.int32) / np.maximum(length, 1)
    first = np.cumsum(sizes) - sizes
    rest, at = [], 0
    for size in sizes.tolist():
        seen: set[bytes] = set()
        for line in lines[at : at + size]:
            words = line.split()
            n = len(words) or 1
            rest.append((len(set(words)) / n, sum(map(eq, words, words[1:])) / n, min(len(line) / n, 40) / 10, line in seen))
            seen.add(line)
        at += size
    k = len(_KINDS) + 1
    own[:, k : k + 4] = rest
    own[:, k + 4] = np.log1p(length) / 5
    own[:, k + 5] = length > 0
    features = np.zeros((len(lines), FEATURES), np.float32)
    features[:, :_OWN] = own
    features[1:, _OWN : 2 * _OWN] = own[:-1]
    features[first, _OWN : 2 * _OWN] = 0
    features[:-1, 2 * _OWN : 3 * _OWN] = own[1:]
    features[first + sizes - 1, 2 * _OWN : 3 * _OWN] = 0
    features[:, -1] = 1
    return features, length + 1, sizes


def _steps(sizes: np.ndarray) -> list[np.ndarray]:
    """For each line number, the rows of the lines that have it; longest documents first."""
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    counts = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(1, sizes.max() + 1), side="left") if len(sizes) else []
    return [first[:n] + t for t, n in enumerate(counts)]


def _implied(odds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The log-odds of good that a neighbour's log-odds imply; ``table[i, j]`` weighs label i beside label j."""
    return np.logaddexp(table[0, 1], odds + table[1, 1]) - np.logaddexp(table[0, 0], odds + table[1, 0])


@dataclass
class LineModel:
    """Weights of the line features, and of label pairs (earlier, later)."""

    weights: np.ndarray
    pairs: np.ndarray

    def messages(self, features: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each line's own log-odds, those with all lines before it, and those that the lines after it add."""
        own = features @ self.weights.astype(features.dtype)
        forward, backward = own.copy(), np.zeros_like(own)
        steps = _steps(sizes)
        for now in steps[1:]:
            forward[now] += _implied(forward[now - 1], self.pairs)
        for now in reversed(steps[1:]):
            backward[now - 1] = _implied(own[now] + backward[now], self.pairs.T)
        return own, forward, backward

    def good(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The probability that each line is good; ``sizes`` are the documents' line counts."""
        _, forward, backward = self.messages(features, sizes)
        return 1 / (1 + np.exp(-np.clip(forward + backward, -60, 60)))

    def score(self, texts: pd.Series) -> np.ndarray:
        """The quality of each text, 0 to 1."""
        scores, part, held = [np.zeros(0)], [], 0
        for k, text in enumerate(texts, 1):
            part.append(text)
            held += len(text)
            if held >= _AT_ONCE or k == len(texts):
                features, lengths, sizes = line_features(part)
                starts = np.cumsum(sizes) - sizes
                good = self.good(features, sizes)
                scores.append(np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts))
                part, held = [], 0
        return np.clip(np.concatenate(scores), 0, 1)


def fit_lines(features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int = 300, ridge: float = 1e-5) -> LineModel:
    """The model under which these labels of the lines are likeliest.

    Gradient ascent with momentum and per-weight step sizes, from zero: the result
    depends on the data alone.
    """
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    if not len(sizes):
        return model
    y = labels.astype(float)
    later = np.ones(len(y), bool)
    later[np.cumsum(sizes) - sizes] = False
    later = np.flatnonzero(later)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[later - 1], labels[later]), 1)
    mean, spread = np.zeros(len(model.weights) + 4), np.zeros(len(model.weights) + 4)
    for step in range(1, steps + 1):
        own, forward, backward = model.messages(features, sizes)
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -60, 60)))
        left, right = forward[later - 1], own[later] + backward[later]
        joint = np.stack([np.zeros_like(left), right, left, left + right], 1) + model.pairs.ravel()
        joint = np.exp(joint - joint.max(1, keepdims=True))
        expected = (joint / joint.sum(1, keepdims=True)).sum(0)
        slope = np.concatenate([(y - good) @ features, seen.ravel() - expected]) / len(y)
        slope -= ridge * np.concatenate([model.weights, model.pairs.ravel()])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        model = LineModel(model.weights + move[:-4], model.pairs + move[-4:].reshape(2, 2))
    return model


def labels_of_lines(features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, rounds: int = 2) -> np.ndarray:
    """A label for every line, from the labels of whole documents.

    All lines of a good document are good.  A bad one can hold good lines too, so which
    of its lines are bad is worked out from what lines look like by themselves, apart
    from their neighbours: first every line counts as its document does, then lines
    that look good become good, and the look of good and bad lines is learned anew.
    More than half of a bad document's text stays bad, its worst lines first.
    """
    document = np.repeat(np.arange(len(sizes)), sizes)
    given = np.repeat(labels, sizes).astype(int)
    if not len(sizes):
        return given
    alone, each = features.copy(), np.ones(len(features), int)
    alone[:, _OWN : 3 * _OWN] = 0
    length = np.exp(5.0 * features[:, _LENGTH])
    first, found = np.cumsum(sizes) - sizes, given
    for _ in range(rounds):
        good = fit_lines(alone, each, found).good(alone, each)
        worst = np.lexsort((good, document))
        size = length[worst]
        before = np.cumsum(size) - size
        share = (before - before[first][document]) / np.add.reduceat(length, first)[document]
        found = given.copy()
        found[worst] |= (good[worst] >= 0.5) & (share > 0.5)
    return found


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    limit: int = TRAINING_DOCUMENTS, line_limit: int = TRAINING_LINES,
) -> LineModel:
    """A model from the texts in ``docs`` that ``labels`` marks 1 (good) or 0 (bad).

    At most ``limit`` labelled documents are used, chosen by a hash of their id, and of
    these only as many as have ``line_limit`` lines together.  Their features are
    computed where the texts are; only those reach the driver, 200 bytes for each line.
    Without any labelled text the model gives every document 0.5.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("place"))
        .orderBy("place", "id").limit(limit)
    )

    @F.pandas_udf("binary")
    def features_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: line_features([text])[0].tobytes())

    rows = stage_table(
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "id").select("id", "place", "label", features_of("text").alias("features")), "line-features"
    )
    kept, lines = [], 0
    sizes = rows.groupBy("place").agg(F.sum(F.octet_length("features") / (4 * FEATURES)))
    for place, n in sizes.orderBy("place").collect():
        if lines + n <= line_limit:
            kept.append(place)
            lines += n
    used = rows.where(F.col("place").isin(kept)).toPandas().sort_values(["place", "id"], kind="stable")
    found = [np.frombuffer(raw, np.float32).reshape(-1, FEATURES) for raw in used["features"]]
    features, counts = np.concatenate(found or [np.zeros((0, FEATURES), np.float32)]), np.array([len(f) for f in found], int)
    return fit_lines(features, counts, labels_of_lines(features, counts, used["label"].to_numpy()))


def line_quality_column(model: LineModel, text: Column) -> Column:
    """The probability that each line of a text is good, as an array; a null text is empty."""

    @F.pandas_udf("array<double>")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([model.good(*line_features([text])[::2]).astype(float) for text in texts], dtype=object)

    return judge(F.coalesce(text, F.lit("")))


def quality_column(model: LineModel, text: Column) -> Column:
    """The quality of each whole text from 0 (bad) to 1 (good); a null text is empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(F.coalesce(text, F.lit("")))
