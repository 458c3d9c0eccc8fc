"""Toxicity scores from a small bidirectional recurrent network.

Each word enters as the embedding of the word itself, if it is common enough,
beside the mean embedding of its character trigrams. Gated recurrent units read
a window of words in both directions, and attention pools their states into
one score. A document is as toxic as its most toxic window. Windows overlap by
a quarter and cover the whole text.

Labels hold for documents, not for windows. So training alternates: it scores
all windows, then learns from the highest of each document. It starts with the
windows whose words occur in toxic documents much oftener than elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.labelled import labelled_sample
from churnscope.llm.text import filled

WINDOW = 32
STEP = 24
UNITS = 8
WORD_SIZE = 12
TRIGRAM_SIZE = 12
TRIGRAMS = 4096
VOCABULARY = 20_000
# Labelled documents of each class that the network learns from.
PER_CLASS = 1500
# Longer texts, in characters, are scored but not learned from.
LONGEST_LEARNED = 20_000
EPOCHS = 7
BATCH = 128
# Share that the weights lose in each step of training.
DECAY = 0.001
# Documents' worth of doubt about a word's first guess.
GUESS_PRIOR = 10
THRESHOLD = 0.5
# Distinct words whose inputs a task remembers, and words scored at a time.
REMEMBERED = 300_000
BLOCK_WORDS = 16_000 * STEP
# Windows scored at a time.
ROWS = 2048

# Thai, Lao, Burmese, Khmer, Japanese kana and Chinese characters: written without spaces between words.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF"
# Each of those characters counts as a word.
WORDS = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")


def trigram_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte trigram of the words, each between two blanks, and where each word's trigrams start."""
    data = np.frombuffer((" " + "  ".join(words) + "  ").encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
    buckets = (data[:-2] * 7919 + data[1:-1] * 104_729 + data[2:] * 1_299_709) % 15_485_863 % TRIGRAMS
    # A word is parted from the next by two blanks, and only its own trigrams lie between.
    breaks = np.flatnonzero((data[:-1] == 32) & (data[1:] == 32))
    starts = np.concatenate([[0], breaks[:-1] + 1])
    return buckets, starts


def trigram_means(table: np.ndarray, words: list[str]) -> np.ndarray:
    """Mean of the trigrams' embeddings for each word."""
    buckets, starts = trigram_rows(words)
    ends = np.concatenate([starts[1:], [len(buckets)]])
    return np.add.reduceat(table[buckets], starts) / (ends - starts)[:, None].astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def recur(inputs: np.ndarray, present: np.ndarray, weights: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of gated recurrent units over ``inputs`` (steps, 3 * units, rows); absent words leave them as they are."""
    steps, wide, rows = inputs.shape
    units = wide // 3
    state, states = np.zeros((units, rows), np.float32), np.empty((steps, units, rows), np.float32)
    whole = present.all(axis=1)
    for t in range(steps):
        fed = weights @ state
        gates = sigmoid(inputs[t, : 2 * units] + fed[: 2 * units])
        stay, reset = gates[:units], gates[units:]
        new = np.tanh(inputs[t, 2 * units :] + reset * fed[2 * units :])
        after = new + stay * (state - new)
        if trace is not None:
            trace.append((state, stay, reset, new, fed[2 * units :]))
        states[t] = state = after if whole[t] else np.where(present[t], after, state)
    return states


def recur_back(
    slopes: np.ndarray, present: np.ndarray, weights: np.ndarray, trace: list
) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the loss by the inputs and the weights of :func:`recur`, given those by its states."""
    units, rows = slopes.shape[1:]
    by_input = np.zeros((len(slopes), 3 * units, rows), np.float32)
    by_weights, down = np.zeros_like(weights), np.zeros_like(slopes[0])
    for t in reversed(range(len(slopes))):
        down = down + slopes[t]
        before, stay, reset, new, fed = trace[t]
        by_after = down * present[t]
        by_new = by_after * (1 - stay) * (1 - new * new)
        by_stay = by_after * (before - new) * stay * (1 - stay)
        by_reset = by_new * fed * reset * (1 - reset)
        by_input[t] = np.concatenate([by_stay, by_reset, by_new])
        by_fed = np.concatenate([by_stay, by_reset, by_new * reset])
        by_weights += by_fed @ before.T
        down = down - by_after + by_after * stay + weights.T @ by_fed
    return by_input, by_weights


class Network:
    """The network's weights, and scores and training on windows of word numbers."""

    def __init__(self, vocabulary: dict[str, float], seed: int = 0):
        """``vocabulary`` gives each word a first guess of its weight, where its embedding starts."""
        rng = np.random.default_rng(seed)
        size = WORD_SIZE + TRIGRAM_SIZE

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        # Row 0 stands for words outside the vocabulary.
        self.rows = {w: i for i, w in enumerate(vocabulary, 1)}
        self.weights = {
            "words": normal(len(vocabulary) + 1, WORD_SIZE, scale=0.1),
            "trigrams": normal(TRIGRAMS, TRIGRAM_SIZE, scale=0.1),
            "attention": normal(2 * UNITS, scale=0.1),
            "output": normal(2 * UNITS, scale=0.3),
            "bias": np.zeros(1, np.float32),
        }
        self.weights["words"][1:, 0] = list(vocabulary.values())
        for way in ("forward", "backward"):
            self.weights[f"{way}_in"] = normal(size, 3 * UNITS, scale=size**-0.5)
            self.weights[f"{way}_bias"] = np.zeros(3 * UNITS, np.float32)
            self.weights[f"{way}_state"] = normal(3 * UNITS, UNITS, scale=UNITS**-0.5)

    def inputs(self, words: list[str]) -> np.ndarray:
        """Input vector of each word."""
        known = self.weights["words"][[self.rows.get(w, 0) for w in words]]
        return np.concatenate([known, trigram_means(self.weights["trigrams"], words)], axis=1)

    def gates(self, inputs: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of both directions."""
        return np.concatenate(
            [inputs @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"] for way in ("forward", "backward")],
            axis=1,
        ).astype(np.float32)

    def score(self, gates: np.ndarray, windows: np.ndarray, traces: list | None = None) -> np.ndarray:
        """Probability for each window (rows of word numbers, -1 for none) that it is toxic."""
        steps = windows.T
        present = steps >= 0
        fed = gates[steps].transpose(0, 2, 1)
        half = 3 * UNITS
        kept = [[], []] if traces is not None else [None, None]
        forward = recur(np.ascontiguousarray(fed[:, :half]), present, self.weights["forward_state"], kept[0])
        backward = recur(
            np.ascontiguousarray(fed[::-1, half:]), present[::-1], self.weights["backward_state"], kept[1]
        )[::-1]
        states = np.concatenate([forward, backward], axis=1)
        focus = np.where(present, self.weights["attention"] @ states, np.float32(-1e9))
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = (focus[:, None] * states).sum(axis=0)
        if traces is not None:
            traces.append((present, kept, states, focus, pooled))
        return sigmoid(self.weights["output"] @ pooled + self.weights["bias"])

    def slopes(self, words: list[str], windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss by all weights; ``windows`` number the distinct ``words``."""
        w, traces = self.weights, []
        inputs = self.inputs(words)
        scores = self.score(self.gates(inputs), windows, traces)
        present, kept, states, focus, pooled = traces[0]
        error = ((scores - labels) / len(labels)).astype(np.float32)
        out = {"output": pooled @ error, "bias": error.sum(keepdims=True)}
        by_pooled = w["output"][:, None] * error
        pull = (states * by_pooled).sum(axis=1)
        by_focus = focus * (pull - (focus * pull).sum(axis=0))
        out["attention"] = np.einsum("tn,tun->u", by_focus, states)
        by_states = focus[:, None] * by_pooled + by_focus[:, None] * w["attention"][:, None]
        by_inputs = np.zeros_like(inputs)
        steps = windows.T
        for way, part, trace, turn in (
            ("forward", slice(None, UNITS), kept[0], 1),
            ("backward", slice(UNITS, None), kept[1], -1),
        ):
            by_gates, out[f"{way}_state"] = recur_back(
                by_states[::turn, part], present[::turn], w[f"{way}_state"], trace
            )
            by_word = np.zeros((len(words), 3 * UNITS), np.float32)
            there = present[::turn]
            np.add.at(by_word, steps[::turn][there], by_gates.transpose(0, 2, 1)[there])
            out[f"{way}_in"], out[f"{way}_bias"] = inputs.T @ by_word, by_word.sum(axis=0)
            by_inputs += by_word @ w[f"{way}_in"].T
        out["words"], out["trigrams"] = np.zeros_like(w["words"]), np.zeros_like(w["trigrams"])
        np.add.at(out["words"], [self.rows.get(x, 0) for x in words], by_inputs[:, :WORD_SIZE])
        out["words"][0] = 0
        buckets, starts = trigram_rows(words)
        counts = np.diff(np.append(starts, len(buckets)))
        np.add.at(out["trigrams"], buckets, np.repeat(by_inputs[:, WORD_SIZE:] / counts[:, None], counts, axis=0))
        return out


def windows_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over documents whose words lie one after another.

    Returns each window's word positions, -1 past the document's end, and its
    document. Documents without words have no window.
    """
    counts = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STEP)), 0)
    document = np.repeat(np.arange(len(lengths)), counts)
    inside = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    position = inside[:, None] * STEP + np.arange(WINDOW)
    first = np.cumsum(lengths) - lengths
    return np.where(position < lengths[document][:, None], position + first[document][:, None], -1), document


class Scorer:
    """Scores texts with a trained network, remembering the inputs of words."""

    def __init__(self, network: Network):
        self.network, self.numbers = network, {}
        self.table = np.zeros((0, 6 * UNITS), np.float32)

    def _windows(self, words: list[str], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.numbers) > REMEMBERED:
            self.numbers, self.table = {}, self.table[:0]
        if new := sorted(set(words) - self.numbers.keys()):
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.table = np.concatenate([self.table, self.network.gates(self.network.inputs(new))])
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        positions, document = windows_of(lengths)
        return np.where(positions >= 0, numbers[positions], -1), document

    def score(self, texts: list[str]) -> np.ndarray:
        """Score of each text: that of its highest window, 0 without words."""
        scores = np.zeros(len(texts))
        rows, lengths, words = [], [], []

        def close() -> None:
            windows, document = self._windows(words, np.array(lengths, np.int64))
            for start in range(0, len(windows), ROWS):
                part = slice(start, start + ROWS)
                np.maximum.at(scores, np.array(rows)[document[part]], self.network.score(self.table, windows[part]))
            rows.clear(), lengths.clear(), words.clear()

        for row, text in enumerate(texts):
            found = WORDS.findall(text.lower())
            # Blocks overlap as windows do, so a long text has the same windows in several blocks.
            for start in range(0, max(1, len(found) - WINDOW + STEP), BLOCK_WORDS):
                part = found[start : start + BLOCK_WORDS + WINDOW - STEP]
                rows.append(row), lengths.append(len(part)), words.extend(part)
                if len(words) >= BLOCK_WORDS:
                    close()
        close()
        return scores


def train(texts: list[str], labels: list[int], epochs: int = EPOCHS, seed: int = 0) -> Network | None:
    """A network that tells the texts labelled 1 from those labelled 0; None unless there are both."""
    if len(set(labels)) < 2:
        return None
    rng = np.random.default_rng(seed)
    documents = [WORDS.findall(t.lower()) for t in texts]
    truth = np.array(labels, np.float32)
    share = float(truth.mean())
    seen = Counter(w for d in documents for w in set(d))
    toxic = Counter(w for d, label in zip(documents, labels) if label for w in set(d))
    # How much oftener than usual a word's documents are toxic, drawn towards 0 for rare words.
    guess = {
        w: float(np.log((toxic[w] / share + GUESS_PRIOR) / (n + GUESS_PRIOR)))
        for w, n in sorted(seen.most_common(VOCABULARY)) if n > 2
    }
    network = Network(guess, seed)
    words = sorted(seen)
    numbers = {w: i for i, w in enumerate(words)}
    flat = np.array([numbers[w] for d in documents for w in d], np.int64)
    positions, document = windows_of(np.array([len(d) for d in documents], np.int64))
    windows = np.where(positions >= 0, flat[positions], -1)
    first_guess = np.append([guess.get(w, 0.0) for w in words], -np.inf)
    means = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    step = 0
    for epoch in range(epochs):
        if epoch:
            gates = network.gates(network.inputs(words))
            rank = np.concatenate([network.score(gates, part) for part in np.array_split(windows, len(windows) // ROWS + 1)])
        else:
            rank = first_guess[windows].max(axis=1)
        highest = np.full(len(texts), -np.inf)
        np.maximum.at(highest, document, rank)
        # Every window of a clean document is clean. Of a toxic one, only the highest are known to be toxic.
        top = rank >= 0.9 * highest[document]
        of_toxic = truth[document] == 1
        pools = [np.flatnonzero(top & of_toxic), np.flatnonzero(top & ~of_toxic), np.flatnonzero(~of_toxic)]
        size = min(max(2048, 2 * len(texts)), 8192)
        drawn = np.concatenate([rng.choice(p, int(size * part)) for p, part in zip(pools, (0.4, 0.2, 0.4)) if len(p)])
        rng.shuffle(drawn)
        for batch in np.array_split(drawn, size // BATCH):
            used, local = np.unique(windows[batch], return_inverse=True)
            local = local.reshape(len(batch), WINDOW) - (used[0] < 0)
            names = [words[i] for i in used if i >= 0]
            step += 1
            for name, slope in network.slopes(names, local, truth[document[batch]]).items():
                mean, square = means[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                network.weights[name] *= 1 - DECAY
                network.weights[name] -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return network


def score_documents(
    documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, longest_learned: int = LONGEST_LEARNED
) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more toxic) and ``predicted`` (0 or 1) to all documents.

    ``documents`` needs ``doc_id`` and ``text``; all columns but the text are
    returned, and columns named ``score`` or ``predicted`` are replaced.
    ``labels`` has ``doc_id`` and ``toxic``. The network learns from at most
    ``per_class`` labelled documents of each class, none of them longer than
    ``longest_learned`` characters, so what it needs has a bound; where a class has none,
    all scores are 0. Null and empty texts score 0. Repeated rows are scored
    each, and an empty table gives an empty result.
    """
    network = train(*labelled_sample(documents, labels, "toxic", per_class, longest_learned))
    others = [c for c in documents.columns if c not in ("text", "score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(network) if network else None
        for batch in batches:
            texts = batch.column(0).to_pylist()
            scores = scorer.score(texts) if scorer else np.zeros(len(texts))
            columns = batch.columns[1:] + [pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [*others, "score", "predicted"])

    rows = documents.select(filled("text").alias("text"), *others)
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[1:])
    return rows.mapInArrow(run, f"{kinds}score double, predicted int")


def drop_toxic(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """The documents that :func:`score_documents` does not predict as toxic, all columns kept."""
    whole = F.struct(*documents.columns).alias("document")
    rows = documents.select("doc_id", "text", whole)
    return score_documents(rows, labels, per_class).filter("predicted = 0").select("document.*")
