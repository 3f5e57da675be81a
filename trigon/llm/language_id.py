"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent layers read the running text from the left and from the
right; together they label every byte, blanks, digits and signs included, with
a probability per language. The label of a document is the mean over all its
bytes. Texts are cut into stretches that are read side by side; each begins
and ends within its neighbours, so that a layer knows what comes before the
first byte that it labels. The network is trained with numpy, by
backpropagation through time, on stretches of a bounded sample.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.llm.texts import map_texts

UNKNOWN = "und"
UNITS = 16
LENGTH = 256  # bytes that a stretch labels
CONTEXT = 16  # bytes that it reads before and after them
AT_ONCE = 1024  # stretches
TRAINED_LENGTH = 48
SAMPLE_DOCS = 150  # per language
SAMPLE_CHARS = 4000  # of each, from any place in the text
STEPS = 500
BATCH = 96
LETTER = re.compile(r"[^\W\d_]")
BLANK = 32


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign: bounded like the hyperbolic tangent, at a fraction of its cost."""
    return x / (1 + np.abs(x))


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 * _squash(x) + 0.5


def _gate_slope(gate: np.ndarray) -> np.ndarray:
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2


class Stretches:
    """Texts cut into overlapping stretches of bytes; ``owner`` is the number of each one's text."""

    def __init__(self, texts: list[str | None], length: int = LENGTH, context: int = CONTEXT):
        coded = [(t or "").lower().encode() for t in texts]
        self.bytes = np.frombuffer(b"".join(coded), np.uint8)
        self.context = context
        sizes = np.array([len(c) for c in coded], np.int64)
        pieces = -(-sizes // length)
        self.owner = np.repeat(np.arange(len(texts)), pieces)
        self.text_end = np.cumsum(sizes)[self.owner]
        self.text_start = self.text_end - sizes[self.owner]
        number = np.arange(len(self.owner)) - (np.cumsum(pieces) - pieces)[self.owner]
        self.start = self.text_start + number * length
        self.end = np.minimum(self.start + length, self.text_end)

    def side_by_side(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes per step and stretch, blanks beyond the text, and which of them the stretch labels."""
        start, end = self.start[chosen], self.end[chosen]
        steps = (end - start).max() + 2 * self.context
        at = start - self.context + np.arange(steps)[:, None]
        inside = (at >= self.text_start[chosen]) & (at < self.text_end[chosen])
        return np.where(inside, self.bytes.take(at, mode="clip"), BLANK), (at >= start) & (at < end)


class ByteTagger:
    """Labels each byte of running text with one of ``languages``."""

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 7):
        self.languages = languages
        random = np.random.default_rng(seed)
        scale = 1 / np.sqrt(units)

        def weights(*shape: int) -> np.ndarray:
            return random.uniform(-scale, scale, shape).astype(np.float32)

        # For the update gate, the reset gate and the candidate; the input weights hold a row per byte value.
        self.weights = {f"{side}{name}": weights(3, rows, units) for side in "fb" for name, rows in {"x": 256, "h": units}.items()}
        self.weights |= {"out": weights(2 * units, len(languages)), "bias": np.zeros(len(languages), np.float32)}
        self.units = units

    def _read(self, side: str, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states of one layer; ``keep`` collects what training needs."""
        x_update, x_reset, x_new = self.weights[f"{side}x"]
        h_update, h_reset, h_new = self.weights[f"{side}h"]
        state = np.zeros((data.shape[1], self.units), x_new.dtype)
        states = np.empty((*data.shape, self.units), x_new.dtype)
        for t in range(len(data)) if side == "f" else range(len(data) - 1, -1, -1):
            update = _gate(x_update.take(data[t], axis=0) + state @ h_update)
            reset = _gate(x_reset.take(data[t], axis=0) + state @ h_reset)
            hidden = state @ h_new
            candidate = _squash(x_new.take(data[t], axis=0) + reset * hidden)
            if keep is not None:
                keep.append((t, state, update, reset, candidate, hidden))
            states[t] = state = candidate + update * (state - candidate)
        return states

    def label(self, data: np.ndarray, keep: dict[str, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The states of both layers, a row per step and stretch, and for each language its probability there."""
        states = np.concatenate([self._read(side, data, keep and keep[side]) for side in "fb"], axis=2).reshape(-1, 2 * self.units)
        scores = self.weights["out"].T @ states.T + self.weights["bias"][:, None]
        scores = np.exp(scores - scores.max(0))
        return states, (scores / scores.sum(0)).reshape(-1, *data.shape)

    def text_sums(self, texts: list[str | None]) -> np.ndarray:
        """Per text the summed probabilities of all its bytes, a column per language."""
        sums = np.zeros((len(texts), len(self.languages)))
        cut = Stretches(texts)
        by_length = np.argsort(cut.end - cut.start, kind="stable")
        for at in range(0, len(by_length), AT_ONCE):
            chosen = by_length[at : at + AT_ONCE]
            data, own = cut.side_by_side(chosen)
            np.add.at(sums, cut.owner[chosen], (self.label(data)[1] * own).sum(1).T)
        return sums

    def gradients(self, data: np.ndarray, own: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over the bytes ``own``, by backpropagation through time."""
        kept: dict[str, list] = {"f": [], "b": []}
        states, error = self.label(data, kept)
        error[labels, :, np.arange(len(labels))] -= 1
        error *= (own / own.sum()).astype(error.dtype)
        n = self.units
        flat = error.reshape(len(error), -1).T
        found = {"out": states.T @ flat, "bias": flat.sum(0)}
        to_states = (flat @ self.weights["out"].T).reshape(*data.shape, 2 * n)
        for k, side in enumerate("fb"):
            recurrent = self.weights[f"{side}h"]
            inputs, to_recurrent = np.zeros_like(self.weights[f"{side}x"]), np.zeros_like(recurrent)
            back = np.zeros((len(labels), n), recurrent.dtype)
            for t, state, update, reset, candidate, hidden in reversed(kept[side]):
                total = back + to_states[t][:, k * n : (k + 1) * n]
                to_candidate = total * (1 - update) * (1 - np.abs(candidate)) ** 2
                to_update = total * (state - candidate) * _gate_slope(update)
                to_reset = to_candidate * hidden * _gate_slope(reset)
                inputs += (data[t] == np.arange(256)[:, None]).astype(inputs.dtype) @ np.stack([to_update, to_reset, to_candidate])
                at_hidden = np.stack([to_update, to_reset, to_candidate * reset])
                to_recurrent += state.T @ at_hidden
                back = total * update + (at_hidden @ recurrent.transpose(0, 2, 1)).sum(0)
            found |= {f"{side}x": inputs, f"{side}h": to_recurrent}
        return found

    def train(self, texts: list[str], labels: list[int], steps: int = STEPS, rate: float = 0.01, seed: int = 7) -> None:
        """Adam over random stretches, with a falling rate; languages weigh the same, however much text each has."""
        random = np.random.default_rng(seed)
        cut = Stretches(texts, TRAINED_LENGTH)
        language = np.array(labels)[cut.owner]
        own = [np.flatnonzero(language == i) for i in np.unique(language)]
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = np.array([random.choice(own[i % len(own)]) for i in range(BATCH)])
            found = self.gradients(*cut.side_by_side(chosen), language[chosen])
            for k, g in found.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)


def train_tagger(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", order_col: str = "doc_id",
                 sample_docs: int = SAMPLE_DOCS, steps: int = STEPS) -> ByteTagger | None:
    """A tagger for the languages of the labelled rows of ``docs``; None without any.

    About ``sample_docs`` documents per language are used, chosen by a hash of
    ``order_col``, and of a longer one ``SAMPLE_CHARS`` characters from a place
    that the hash chooses too. Null and empty texts teach nothing.
    """
    labelled = docs.filter(F.col(lang_col).isNotNull())
    shares = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}  # one row per language
    if not shares:
        return None
    drawn = F.xxhash64(order_col)
    order = F.pmod(drawn, F.lit(1_000_000))
    wanted = F.lit(False)
    for lang, n in shares.items():
        wanted |= (F.col(lang_col) == lang) & (order < min(1_000_000, -(-1_000_000 * sample_docs // n)))
    languages = sorted(shares)
    places = F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(0)) + 1
    part = F.substring(F.col(text_col), (F.pmod(F.shiftright(drawn, 20), places) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    rows = labelled.filter(wanted).select(lang_col, part, order).limit(2 * sample_docs * len(languages)).collect()
    rows = sorted((r for r in rows if r[1]), key=lambda r: (r[2], r[1]))
    tagger = ByteTagger(languages)
    if rows and len(languages) > 1:
        tagger.train([r[1] for r in rows], [languages.index(r[0]) for r in rows], steps)
    return tagger


def identify_languages(docs: DataFrame, tagger: ByteTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (the mean probability of that language over the text's bytes).

    Texts that are null or have no letter get ``und`` with score 0, as do all
    texts without a tagger. Each row is labelled whole and on its own.
    """

    def predict(texts: list) -> tuple[list, list]:
        langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if tagger and t and LETTER.search(t)]
        for i, sums in zip(known, tagger.text_sums([texts[i] for i in known]) if known else []):
            best = int(sums.argmax())
            langs[i], scores[i] = tagger.languages[best], min(float(sums[best] / sums.sum()), 1.0)
        return langs, scores

    return map_texts(docs, [id_col], text_col, "lang_pred string, score double", predict)
