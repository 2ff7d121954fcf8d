"""A small gated recurrent network over word units, for training and scoring many documents side by side."""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 16
LANES = 256
WINDOW = 16
STEP = 0.01  # of the optimiser
MOST_GRADIENT = 1.0  # of one update, as a norm


def lanes_of(offsets: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all tokens, one column per lane, and the lanes' lengths in descending order; -1 behind a lane's end.

    Whole documents follow each other in a lane, the longest first, always in the shortest lane.
    """
    lengths = np.diff(offsets)
    load = [(0, lane) for lane in range(min(lanes, len(lengths)))]
    own: list[list[np.ndarray]] = [[] for _ in load]
    for i in np.argsort(-lengths, kind="stable"):
        taken, lane = heapq.heappop(load)
        own[lane].append(np.arange(offsets[i], offsets[i + 1], dtype=np.int32))
        heapq.heappush(load, (taken + int(lengths[i]), lane))
    columns = sorted((np.concatenate(parts) for parts in own), key=len, reverse=True)
    sizes = np.array([len(c) for c in columns])
    places = np.full((sizes[0] if len(sizes) else 0, len(columns)), -1, np.int32)
    for lane, column in enumerate(columns):
        places[: len(column), lane] = column
    return places, sizes


def even_lanes(tokens: int, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`lanes_of`, with all tokens in a row cut into lanes of equal length, wherever documents begin."""
    lanes = max(1, min(lanes, tokens // WINDOW))
    places = np.arange(lanes * -(-tokens // lanes), dtype=np.int32).reshape(lanes, -1).T.copy()
    places[places >= tokens] = -1
    return places, np.full(lanes, len(places))


def sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def logits(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    out = states @ weights
    out += bias
    return out


def shares(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Softmax by row, as numerators and their sum."""
    np.minimum(logits, np.float32(60), out=logits)  # no sum can overflow
    np.exp(logits, out=logits)
    return logits, logits @ np.ones(logits.shape[1], logits.dtype)


def chosen(logits: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Logarithm of the softmax of one column in each row."""
    own = logits[np.arange(len(logits)), column]
    return own - np.log(shares(logits)[1])


def errors(logits: np.ndarray, column: np.ndarray, scale: np.float32) -> np.ndarray:
    """Gradient of the surprise at the true column of each row, times ``scale``."""
    parts, total = shares(logits)
    parts *= (scale / total)[:, None]
    parts[np.arange(len(parts)), column] -= scale
    return parts


class GatedNetwork:
    """Predicts each unit of a document from those before it.

    Units below ``len(words)`` are words of the network.  They are numbered so that
    each class holds neighbours: ``classes`` has the first unit of each, and the number
    of words at the end.  Every later unit is a class of its own.  A unit's probability is
    that of its class times that within the class, so that only the words of one class
    have to be looked at.  ``mass`` is how often each unit occurs; a new network
    predicts just that.  A document starts in state 0, after the unit ``end``.
    """

    def __init__(self, mass: np.ndarray, classes: np.ndarray, end: int, hidden: int = HIDDEN, seed: int = 3):
        random = np.random.default_rng(seed)
        self.classes, self.end = classes, end
        words, others = int(classes[-1]), len(mass) - int(classes[-1])
        self.class_of = np.concatenate([
            np.repeat(np.arange(len(classes) - 1), np.diff(classes)), len(classes) - 1 + np.arange(others),
        ])
        in_class = np.bincount(self.class_of, mass, len(classes) - 1 + others)

        def small(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) * 0.1).astype(np.float32)

        self.weights = {
            "input": small(len(mass), 3 * hidden),
            "state": small(hidden, 3 * hidden),
            "class": np.zeros((hidden, len(in_class)), np.float32),
            "class_bias": np.log(in_class / in_class.sum()).astype(np.float32),
            "word": np.zeros((words, hidden), np.float32),
            "word_bias": np.log(mass[:words] / in_class[self.class_of[:words]]).astype(np.float32),
        }
        self.moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        self.updates = 0

    def windows(self, units: np.ndarray, offsets: np.ndarray, places: np.ndarray, sizes: np.ndarray):
        """(positions, units before, whether a document starts) of consecutive windows of all lanes that still run."""
        before = np.concatenate([[self.end], units[:-1]])
        before[offsets[:-1]] = self.end
        begins = np.zeros(len(units), bool)
        begins[offsets[:-1]] = True
        for at in range(0, len(places), WINDOW):
            part = places[at : at + WINDOW, : np.count_nonzero(sizes > at)]
            yield part, before[part], begins[part]

    def run(self, before: np.ndarray, begins: np.ndarray, state: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states in which the units of a window are predicted; ``keep`` gets what learning needs of each step."""
        w, h = self.weights, state.shape[1]
        inputs = w["input"][before]
        states = np.empty((*before.shape, h), np.float32)
        for t in range(len(before)):
            if begins[t].any():
                state = np.where(begins[t][:, None], np.float32(0), state)
            own = state @ w["state"]
            gates = sigmoid(inputs[t, :, : 2 * h] + own[:, : 2 * h])
            hold, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(inputs[t, :, 2 * h :] + reset * own[:, 2 * h :])
            if keep is not None:
                keep.append((state, own[:, 2 * h :], hold, reset, new))
            state = states[t] = new + hold * (state - new)
        return states

    def by_class(self, units: np.ndarray):
        """For each class of words that ``units`` hold: where, and the first and last unit + 1 of the class."""
        words = np.flatnonzero(units < self.classes[-1])
        kind = self.class_of[units[words]]
        order = np.argsort(kind, kind="stable")
        found, first = np.unique(kind[order], return_index=True)
        for k, start, stop in zip(found, first, [*first[1:], len(order)]):
            if self.classes[k + 1] - self.classes[k] > 1:
                yield words[order[start:stop]], self.classes[k], self.classes[k + 1]

    def score(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each document's units; the state runs through whole documents."""
        w = self.weights
        logs = np.zeros(len(units))
        state = np.zeros((min(LANES, len(offsets) - 1), len(w["state"])), np.float32)
        for places, before, begins in self.windows(units, offsets, *lanes_of(offsets, LANES)):
            states = self.run(before, begins, state[: places.shape[1]])
            state = states[-1]
            states, places = states.reshape(-1, states.shape[2]), places.ravel()
            if places[-1] < 0 or places.min() < 0:
                states, places = states[places >= 0], places[places >= 0]
            target = units[places]
            log = chosen(logits(states, w["class"], w["class_bias"]), self.class_of[target])
            for at, low, high in self.by_class(target):
                log[at] += chosen(logits(states[at], w["word"][low:high].T, w["word_bias"][low:high]), target[at] - low)
            logs[places] = log
        return np.add.reduceat(logs, offsets[:-1]) if len(offsets) > 1 else np.zeros(0)

    def learn(self, units: np.ndarray, offsets: np.ndarray) -> None:
        """One pass over whole documents, with an update after each window; errors travel back to its start."""
        places, sizes = even_lanes(len(units), LANES)
        state = np.zeros((len(sizes), len(self.weights["state"])), np.float32)
        for places, before, begins in self.windows(units, offsets, places, sizes):
            kept: list = []
            states = self.run(before, begins, state, kept)
            state = states[-1]
            self.update(self.gradients(units, places, before, begins, states, kept))

    def gradients(self, units, places, before, begins, states, kept) -> dict[str, np.ndarray]:
        w, h = self.weights, states.shape[2]
        real = places >= 0
        target, seen = units[places[real]], states[real]
        scale = np.float32(1 / len(target))
        wrong = errors(logits(seen, w["class"], w["class_bias"]), self.class_of[target], scale)
        grown = {"class": seen.T @ wrong, "class_bias": wrong.sum(0), "word": np.zeros_like(w["word"]), "word_bias": np.zeros_like(w["word_bias"])}
        back = wrong @ w["class"].T
        for at, low, high in self.by_class(target):
            inside = errors(logits(seen[at], w["word"][low:high].T, w["word_bias"][low:high]), target[at] - low, scale)
            grown["word"][low:high] = inside.T @ seen[at]
            grown["word_bias"][low:high] = inside.sum(0)
            back[at] += inside @ w["word"][low:high]
        towards = np.zeros_like(states)
        towards[real] = back
        into_gates = np.empty((*before.shape, 3 * h), np.float32)
        into_state = np.zeros_like(w["state"])
        later = np.zeros_like(states[0])
        for t in range(len(before) - 1, -1, -1):
            state, own, hold, reset, new = kept[t]
            d = towards[t] + later
            into_new = d * (1 - hold) * (1 - new * new)
            step = into_gates[t]
            step[:, :h] = d * (state - new) * hold * (1 - hold)
            step[:, h : 2 * h] = into_new * own * reset * (1 - reset)
            step[:, 2 * h :] = into_new
            through = np.concatenate([step[:, : 2 * h], into_new * reset], axis=1)
            into_state += state.T @ through
            later = d * hold + through @ w["state"].T
            later[begins[t]] = 0
        grown["state"] = into_state
        order = np.argsort(before, axis=None, kind="stable")
        found, first = np.unique(before.ravel()[order], return_index=True)
        grown["input"] = np.zeros_like(w["input"])
        grown["input"][found] = np.add.reduceat(into_gates.reshape(-1, 3 * h)[order], first)
        return grown

    def update(self, grown: dict[str, np.ndarray]) -> None:
        """Move the weights against the gradient, by steps that adapt to each weight's usual gradient."""
        self.updates += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in grown.values()))
        size = STEP * np.sqrt(1 - 0.99**self.updates) / (1 - 0.9**self.updates)
        for name, g in grown.items():
            if norm > MOST_GRADIENT:
                g *= MOST_GRADIENT / norm
            mean, square = self.moments[name]
            mean += np.float32(0.1) * (g - mean)
            square += np.float32(0.01) * (g * g - square)
            self.weights[name] -= np.float32(size) * mean / (np.sqrt(square) + np.float32(1e-6))
