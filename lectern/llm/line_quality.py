"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, and what its neighbours look
like, speaks for one or the other; the chain says how often the state changes from
line to line. The forward-backward algorithm gives each line's probability of being
good, and a document's score is their mean, weighted by length. The model is trained
on documents labelled as a whole: all lines of a good document count as good."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.words import among, repeats, small_batches, split_lines, split_words

TRAINING_DOCS = 8192            # labelled documents that the model is fitted on, at most
CHAIN = 64                      # lines in a training chain; longer documents give several
TRAINING_CHAINS = 16384         # chains that the model is fitted on, at most
HELD_OUT = 5                    # one document in so many is never trained on
THRESHOLD = 0.3                 # score from which a document counts as good

# bytes whose share of a line is a feature
KINDS = (b"#*$%&|<>", b"!?", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"{}[]=_/\\@+~^")


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of the lines before and behind it, the index of
    the line's text, and the line's length in bytes."""
    w = split_words(texts)
    lines = split_lines(w.data, w.offsets)
    size = (lines.end - lines.begin).astype(np.float64)
    share = np.maximum(size, 1)
    columns = [np.log1p(size)]
    for kind in KINDS:
        total = np.concatenate(([0], np.cumsum(among(w.data, kind))))
        columns.append((total[lines.end] - total[lines.begin]) / share)
    line = np.searchsorted(lines.begin, w.begin, side="right") - 1
    count = np.bincount(line, minlength=len(size))
    _, again = repeats(line, w.hashes)
    _, copy = repeats(lines.text, lines.hashes)
    columns += [np.log1p(count), size / np.maximum(count, 1) / 10,
                np.bincount(line, again, len(size)) / np.maximum(count, 1), copy & (size > 0), size == 0]
    own = np.stack(columns, axis=1).astype(np.float64)
    pad = np.zeros((1, own.shape[1]))
    follows = np.concatenate(([False], lines.text[1:] == lines.text[:-1]))[:len(size), None]
    before = np.concatenate((pad, own[:-1]))[:len(size)] * follows
    behind = np.concatenate((own[1:], pad))[-len(size):] * np.concatenate((follows[1:], [[False]]))[:len(size)]
    return np.concatenate((own, before, behind), axis=1), lines.text, size


def forward_backward(odds: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and of each pair of states (bad or good) of a
    line and the next. ``odds``: log-odds of good per line by its features alone; ``first``:
    index of each chain's first line, one more at the end; ``change``: 2 x 2 weights."""
    emit = np.stack((1 / (1 + np.exp(np.clip(odds, -30, 30))), 1 / (1 + np.exp(-np.clip(odds, -30, 30)))), 1)
    size = np.diff(first)
    longest_first = np.argsort(-size, kind="stable")
    begin, end, size = first[:-1][longest_first], first[1:][longest_first] - 1, size[longest_first]
    live = np.searchsorted(-size, -np.arange(size.max(initial=0)), side="left")
    ahead, back = np.ones_like(emit), np.ones_like(emit)
    for t, n in enumerate(live):        # the n chains that have a line at place t
        a = emit[begin[:n] + t] * (ahead[begin[:n] + t - 1] @ change if t else 1.0)
        ahead[begin[:n] + t] = a / a.sum(axis=1, keepdims=True)
        if t:
            at = end[:n] - t
            b = (back[at + 1] * emit[at + 1]) @ change.T
            back[at] = b / b.sum(axis=1, keepdims=True)
    state = ahead * back
    state /= state.sum(axis=1, keepdims=True)
    inner = np.ones(len(odds), bool)
    inner[first[1:] - 1] = False
    at = np.flatnonzero(inner)
    pair = ahead[at][:, :, None] * change * (emit[at + 1] * back[at + 1])[:, None, :]
    return state[:, 1], pair / pair.sum(axis=(1, 2), keepdims=True)


def fit(x: np.ndarray, first: np.ndarray, good: np.ndarray, rounds: int = 250) -> dict:
    """The field's weights by gradient ascent on the labels' log-likelihood. ``good``: 0 or
    1 per chain."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = np.concatenate(((x - mean) / spread, np.ones((len(x), 1))), axis=1)
    y = np.repeat(good, np.diff(first)).astype(np.float64)
    stay = np.diff(first) - 1
    seen = np.diag([stay[good == 0].sum(), stay[good == 1].sum()]).astype(np.float64)
    w, trans = np.zeros(z.shape[1]), np.zeros((2, 2))
    theta = np.concatenate((w, trans.ravel()))
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, rounds + 1):
        p, pair = forward_backward(z @ theta[:-4], first, np.exp(theta[-4:].reshape(2, 2)))
        grad = np.concatenate((z.T @ (y - p), (seen - pair.sum(axis=0)).ravel())) / len(x) - 1e-4 * theta
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        theta = theta + 0.1 * m / (1 - 0.9 ** i) / (np.sqrt(v / (1 - 0.999 ** i)) + 1e-8)
    return {"mean": mean, "spread": spread, "w": theta[:-4], "change": np.exp(theta[-4:].reshape(2, 2))}


def document_scores(texts: pa.Array, model: dict | None) -> np.ndarray:
    """Length-weighted mean probability that a text's lines are good."""
    if model is None:
        return np.full(len(texts), 0.5)
    x, text, size = line_features(texts)
    z = (x - model["mean"]) / model["spread"]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    p, _ = forward_backward(z @ model["w"][:-1] + model["w"][-1], first, model["change"])
    return np.bincount(text, p * (size + 1), len(texts)) / np.bincount(text, size + 1, len(texts))


def train(docs: DataFrame, labels: DataFrame) -> dict | None:
    """The model of labelled documents that are not held out; None without any."""
    sample = (labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("long").alias("good"))
              .where(F.col("good").isin(0, 1) & ~held_out(F.col("doc_id"))).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(TRAINING_DOCS))

    def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            if not batch.num_rows:
                continue
            x, text, _ = line_features(batch.column(1))
            cuts = np.flatnonzero(np.diff(text, prepend=-1))
            cuts = [c for a, b in zip(cuts, [*cuts[1:], len(text)]) for c in range(a, b, CHAIN)]
            good = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(good[text[cuts]]),
                 pa.array([x[a:b].astype(np.float32).tobytes() for a, b in zip(cuts, [*cuts[1:], len(x)])])],
                ["good", "x"])

    # at most TRAINING_DOCS rows, so the join's small side is bounded
    rows = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
            .select("good", "text").mapInArrow(chains, "good long, x binary")
            .orderBy(F.xxhash64("x"), "good").limit(TRAINING_CHAINS).collect())
    if not rows:
        return None
    width = line_features(pa.array([""]))[0].shape[1]
    parts = [np.frombuffer(r.x, np.float32).reshape(-1, width) for r in rows]
    return fit(np.concatenate(parts).astype(np.float64), np.cumsum([0, *map(len, parts)]),
               np.array([r.good for r in rows]))


def held_out(doc_id):
    """Whether a document is kept from training, by the checksum of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1), predicted (1 from
    ``THRESHOLD``).

    Reads doc_id and text of ``docs``, doc_id and quality of ``labels``; the score depends
    on the text alone. A null or empty text is one empty line. Rows that repeat are scored
    each; an empty table gives no rows. Labels other than 0 and 1 are ignored; a document
    with both labels teaches both. Without labels every score is 0.5."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            score = document_scores(batch.column(2), model.value)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(score, pa.float64())],
                                             ["doc_id", "held_out", "score"])

    return (docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
            .mapInArrow(add, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
