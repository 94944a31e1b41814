"""A small gated recurrent language model in numpy, with a class-factored output.

The next word's chance is that of its class, given all words before it, times
the word's chance within its class. Classes of frequent words have a softmax of
their own; within the other classes words keep fixed shares, which the caller
supplies. Training goes back a fixed number of steps and carries the state from
window to window; scoring carries it from the first word of a text to the last.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

STATE = 16
CLASS_WORDS = 32
WINDOW = 24
STREAMS, MOST_STREAMS = 64, 512
"""How many streams are read side by side: more in a larger block, but so that it still gives ``STEPS`` steps.

The rate grows with the square root of their number.
"""
STEPS = 300
COLUMNS = 1024
"""States whose outputs are worked out together; their arrays fit a processor's cache."""
LARGE = 60
"""Logits up to this size need no shift before ``exp`` in single precision."""
ONE = np.float32(1)


def _bounded(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logits whose exponentials are finite: less each column's maximum if ``weights`` (for states from -1 to 1) permit large ones."""
    if np.abs(weights).sum(axis=1).max() > LARGE:
        x -= x.max(axis=0)
    return x


def _log_softmax(x: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Of each column's log-softmax, the element in row ``own``."""
    found = x[own, np.arange(len(own))]
    return found - np.log(np.exp(x, out=x).sum(axis=0))


def _softmax_slope(x: np.ndarray, own: np.ndarray, share: np.float32) -> np.ndarray:
    """The softmax of every column, less 1 in row ``own``, times ``share``."""
    np.exp(x, out=x)
    x *= share / x.sum(axis=0)
    x[own, np.arange(len(own))] -= share
    return x


class RecurrentModel:
    """Symbols below ``frequent`` are words, ``CLASS_WORDS`` to a class; each symbol from there on is a class of rare words.

    Symbol 0 ends every text and is also the input before its first word.
    """

    def __init__(self, frequent: int, rare_classes: int, seed: int = 0):
        random = np.random.default_rng(seed)
        self.frequent = frequent
        self.word_classes = frequent // CLASS_WORDS
        classes = self.word_classes + rare_classes

        def start(*shape: int) -> np.ndarray:
            return random.normal(0, 0.1, shape).astype(np.float32)

        self.weights = {
            "input": start(frequent + rare_classes, 3 * STATE),
            "state": start(STATE, 3 * STATE),
            "class": start(STATE, classes),
            "class_bias": np.zeros(classes, np.float32),
            "word": start(self.word_classes, CLASS_WORDS, STATE),
            "word_bias": np.zeros((self.word_classes, CLASS_WORDS), np.float32),
        }

    def _class(self, symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < self.frequent, symbols // CLASS_WORDS, symbols - self.frequent + self.word_classes)

    def _gates(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """What inputs (one row each) and states add to each gate, less than nothing where a sigmoid follows."""
        parts = [np.split(self.weights[name], 3, axis=1) for name in ("input", "state")]
        return tuple([-reset, -keep, np.ascontiguousarray(new)] for reset, keep, new in parts)

    @staticmethod
    def _step(symbols: np.ndarray, state: np.ndarray, from_input: list[np.ndarray], from_state: list[np.ndarray]):
        reset, keep, new = (rows.take(symbols, axis=0) for rows in from_input)
        for gate, weight in ((reset, from_state[0]), (keep, from_state[1])):
            gate += state @ weight
            np.exp(gate, out=gate)
            gate += ONE
            np.reciprocal(gate, out=gate)
        own = state @ from_state[2]
        new += reset * own
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, (reset, keep, new, own)

    def _ranges(self, kind: np.ndarray) -> list[tuple[int, slice]]:
        """Each class of words that occurs in the ordered classes ``kind``, and where."""
        bounds = np.searchsorted(kind, np.arange(self.word_classes + 1)).tolist()
        return [(c, slice(a, b)) for c, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]

    def _outputs(self) -> tuple[np.ndarray, np.ndarray]:
        """Weights of the classes and of the words in each, with the bias as the last one."""
        w = self.weights
        return np.vstack([w["class"], w["class_bias"]]).T.copy(), np.concatenate([w["word"], w["word_bias"][:, :, None]], axis=2)

    def _output(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target after its state; each state ends with a one."""
        order = np.argsort(targets, kind="stable")
        targets, states = targets[order], states.take(order, axis=0)
        kind = self._class(targets)
        to_class, to_word = self._outputs()
        found = np.empty(len(targets), np.float32)
        for start in range(0, len(targets), COLUMNS):
            at = slice(start, start + COLUMNS)
            found[at] = _log_softmax(_bounded(to_class @ states[at].T, to_class), kind[at])
        for c, at in self._ranges(kind):
            found[at] += _log_softmax(_bounded(to_word[c] @ states[at].T, to_word[c]), targets[at] % CLASS_WORDS)
        out = np.empty(len(targets))
        out[order] = found
        return out

    def train(self, blocks: Iterable[np.ndarray], rate: float = 0.01) -> int:
        """Go once over blocks of texts that follow each other, each ended by 0. Returns how many symbols there were."""
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        count = total = 0
        for symbols in blocks:
            total += len(symbols)
            # Each stream takes the symbols one after the other; a text's first word starts from nothing.
            # The last stream is filled up from the start of the block, so that no symbol is left out.
            streams = int(np.clip(len(symbols) // (WINDOW * STEPS), STREAMS, MOST_STREAMS))
            length = -(-len(symbols) // streams)
            target = np.resize(symbols.astype(np.int16), length * streams).reshape(streams, length).T
            given = np.concatenate([np.zeros((1, streams), target.dtype), target[:-1]])
            state = np.zeros((streams, STATE), np.float32)
            for start in range(0, length, WINDOW):
                slopes, state = self._slopes(given[start : start + WINDOW], target[start : start + WINDOW], state)
                count += 1
                scale = rate * np.sqrt(streams / STREAMS) * np.sqrt(1 - 0.999**count) / (1 - 0.9**count)
                for name, slope in slopes.items():
                    first, second = moments[name]
                    first += np.float32(0.1) * (slope - first)
                    second += np.float32(0.001) * (slope * slope - second)
                    self.weights[name] -= np.float32(scale) * first / (np.sqrt(second) + np.float32(1e-8))
        return total

    def _slopes(self, given: np.ndarray, target: np.ndarray, state: np.ndarray):
        """Slopes of the mean loss over a window, and the state after it."""
        w = self.weights
        steps, streams = given.shape
        n = given.size
        inputs = self._gates()
        goes_on = (given != 0).astype(np.float32)[:, :, None]
        before, kept = np.empty((steps, streams, STATE), np.float32), []
        states = np.ones((steps, streams, STATE + 1), np.float32)
        for t in range(steps):
            np.multiply(state, goes_on[t], out=before[t])
            state, parts = self._step(given[t], before[t], *inputs)
            states[t, :, :STATE] = state
            kept.append(parts)
        # In the order of their classes, the targets of each class of words are one range.
        targets = target.ravel()
        order = np.argsort(targets, kind="stable")
        targets, states = targets[order], states.reshape(n, -1).take(order, axis=0)
        kind = self._class(targets)
        slopes = {name: np.zeros_like(w[name]) for name in w}
        share = np.float32(1 / n)
        sorted_back = np.empty((n, STATE), np.float32)
        to_class, to_word = self._outputs()
        total = np.zeros_like(to_class)
        for start in range(0, n, COLUMNS):
            at = slice(start, start + COLUMNS)
            chance = _softmax_slope(_bounded(to_class @ states[at].T, to_class), kind[at], share)
            total += chance @ states[at]
            sorted_back[at] = chance.T @ to_class[:, :STATE]
        slopes["class"], slopes["class_bias"] = total[:, :STATE].T, total[:, STATE]
        for c, at in self._ranges(kind):
            inside = _softmax_slope(_bounded(to_word[c] @ states[at].T, to_word[c]), targets[at] % CLASS_WORDS, share)
            total = inside @ states[at]
            sorted_back[at] += inside.T @ w["word"][c]
            slopes["word"][c], slopes["word_bias"][c] = total[:, :STATE], total[:, STATE]
        back = np.empty_like(sorted_back)
        back[order] = sorted_back
        back = back.reshape(steps, streams, STATE)
        later = np.zeros_like(state)
        # Slopes of what goes into the three gates: reset, keep and new.
        to_gates = np.empty((3, steps, streams, STATE), np.float32)
        of_state = np.zeros((3, STATE, STATE), np.float32)
        from_gates = [np.ascontiguousarray(x.T) for x in np.split(w["state"], 3, axis=1)]
        for t in range(steps - 1, -1, -1):
            reset, keep, new, own = kept[t]
            to_reset, to_keep, to_new = to_gates[:, t]
            later += back[t]
            rest = ONE - keep
            np.multiply(later, rest, out=to_new)
            later *= keep
            rest *= later
            np.multiply(rest, before[t] - new, out=to_keep)
            new *= new
            to_new *= ONE - new
            through = to_new * reset
            own *= through
            np.multiply(own, ONE - reset, out=to_reset)
            for i, slope in enumerate((to_reset, to_keep, through)):
                of_state[i] += before[t].T @ slope
                later += slope @ from_gates[i]
            later *= goes_on[t]
        slopes["state"] = np.concatenate(of_state, axis=1)
        order = np.argsort(given, axis=None, kind="stable")
        symbols, to_gates = given.ravel()[order], to_gates.reshape(3, n, STATE).take(order, axis=1)
        # A product with ones where a symbol stands sums its rows.
        stands = (symbols % CLASS_WORDS == np.arange(CLASS_WORDS, dtype=symbols.dtype)[:, None]).astype(np.float32)
        bounds = np.searchsorted(symbols, np.arange(0, len(w["input"]) + CLASS_WORDS, CLASS_WORDS, dtype=symbols.dtype)).tolist()
        sums = [stands[:, start:end] @ to_gates[:, start:end] for start, end in zip(bounds[:-1], bounds[1:])]
        slopes["input"] = np.concatenate(np.concatenate(sums, axis=1), axis=1)[: len(w["input"])]
        return slopes, state

    def score(self, symbols: np.ndarray, bounds: np.ndarray, window: int = 1 << 15) -> np.ndarray:
        """Natural log-probability of each text; text ``i`` is ``symbols[bounds[i]:bounds[i + 1]]`` and ends with 0.

        All texts advance together, the longest first in the rows, so that the
        ones that have ended drop off the end.
        """
        size = np.diff(bounds)
        order = np.argsort(-size, kind="stable")
        begin, size = bounds[:-1][order], size[order]
        out = np.zeros(len(size))
        state = np.zeros((len(size), STATE), np.float32)
        given = np.zeros(len(size), symbols.dtype)
        inputs = self._gates()
        held: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = 0

        def release() -> None:
            targets = np.concatenate([t for _, t in held])
            states = np.ones((len(targets), STATE + 1), np.float32)
            np.concatenate([s for s, _ in held], out=states[:, :STATE])
            rows = np.concatenate([np.arange(len(t)) for _, t in held])
            out[:] += np.bincount(rows, self._output(states, targets), len(out))
            held.clear()

        active = len(size)
        for t in range(int(size[0]) if len(size) else 0):
            while size[active - 1] <= t:
                active -= 1
            state, _ = self._step(given[:active], state[:active], *inputs)
            given = symbols[begin[:active] + t]
            held.append((state, given))
            waiting += active
            if waiting >= window:
                release()
                waiting = 0
        if held:
            release()
        back = np.empty_like(out)
        back[order] = out
        return back
