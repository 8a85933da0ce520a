"""A small bidirectional LSTM with CRF transitions, in numpy.

It tags each character of fixed-length windows with the kind of span that it
begins or continues, or with 0 outside spans.
"""

from __future__ import annotations

import numpy as np

WINDOW = 96
HIDDEN = 16
#: Characters as classes: 0 past the end of a text, 1 other, then letters, digits, white space and each mark of MARKS.
MARKS = "@.+-()_%/:,#=&'\""
_CLASSES = 5 + len(MARKS)
_BARRED = -1e4


def classes(text: str) -> np.ndarray:
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128)
    return _TABLE[codes]


def _table() -> np.ndarray:
    table = np.ones(129, np.uint8)
    table[[ord(c) for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 2
    table[[ord(c) for c in "0123456789"]] = 3
    table[[ord(c) for c in " \t\n\x0b\x0c\r"]] = 4
    table[[ord(c) for c in MARKS]] = np.arange(5, _CLASSES)
    return table


_TABLE = _table()


class Tagger:
    """Tags 2k + 1 and 2k + 2 begin and continue a span of kind k."""

    def __init__(self, kinds: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.tags = 2 * kinds + 1
        shapes = {"output": (2 * HIDDEN, self.tags), "offset": (self.tags,), "moves": (self.tags, self.tags)}
        for side in ("forward", "backward"):
            shapes |= {f"{side}_in": (_CLASSES, 4 * HIDDEN), f"{side}_state": (HIDDEN, 4 * HIDDEN)}
        self.weights = {name: random.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()}
        for side in ("forward", "backward"):  # cells remember at first
            self.weights[f"{side}_in"][:, HIDDEN:2 * HIDDEN] += 1
        # A span continues only after a tag of its own kind.
        self.barred = np.zeros((self.tags, self.tags), np.float32)
        self.barred[:, 2::2] = _BARRED
        for tag in range(2, self.tags, 2):
            self.barred[[tag - 1, tag], tag] = 0

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.01) -> None:
        """Maximise the likelihood of ``tags`` by Adam over random batches."""
        random = np.random.default_rng(11)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(windows), batch)
            for name, slope in self._slopes(windows[chosen].T, tags[chosen].T).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.001 * (slope ** 2 - square[name])
                self.weights[name] -= rate * (mean[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)

    def decode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest tags of each window, and the probability of each tag where it stands."""
        scores, _ = self._scores(windows.T)
        chances, _, _ = self._chances(scores)
        moves = self.weights["moves"] + self.barred
        best, back = scores[0] + self.barred[0], []
        for score in scores[1:]:
            reached = best[:, :, None] + moves
            back.append(reached.argmax(axis=1))
            best = reached.max(axis=1) + score
        at = best.argmax(axis=1)
        path = [at]
        for step in reversed(back):
            at = step[np.arange(len(at)), at]
            path.append(at)
        tags = np.stack(path[::-1])
        return tags.T, np.take_along_axis(chances, tags[:, :, None], axis=2)[:, :, 0].T

    def _scores(self, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of each tag by position and window, and what the slopes need."""
        ahead = self._run("forward", windows)
        behind = self._run("backward", windows[::-1])
        states = np.concatenate([ahead[0], behind[0][::-1]], axis=2)
        return states @ self.weights["output"] + self.weights["offset"], (states, ahead, behind)

    def _run(self, side: str, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        length, count = windows.shape
        state = np.zeros((count, HIDDEN), np.float32)
        cell = state
        states, cells, gates = [], [], []
        for symbols in windows:
            gate = self.weights[f"{side}_in"][symbols] + state @ self.weights[f"{side}_state"]
            gate[:, :3 * HIDDEN] = 1 / (1 + np.exp(-gate[:, :3 * HIDDEN]))
            gate[:, 3 * HIDDEN:] = np.tanh(gate[:, 3 * HIDDEN:])
            enter, keep, show, new = np.split(gate, 4, axis=1)
            cell = keep * cell + enter * new
            state = show * np.tanh(cell)
            states.append(state)
            cells.append(cell)
            gates.append(gate)
        return np.stack(states), np.stack(cells), np.stack(gates)

    def _chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of each tag at each position, by the sums of all paths before and after it."""
        moves = self.weights["moves"] + self.barred
        before = np.empty_like(scores)
        before[0] = scores[0] + self.barred[0]
        for at in range(1, len(scores)):
            before[at] = _log_sum(before[at - 1][:, :, None] + moves, 1) + scores[at]
        after = np.zeros_like(scores)
        for at in range(len(scores) - 2, -1, -1):
            after[at] = _log_sum(moves + (scores[at + 1] + after[at + 1])[:, None, :], 2)
        total = _log_sum(before[-1], 1)
        return np.exp(before + after - total[:, None]), before, after

    def _slopes(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        scores, (states, ahead, behind) = self._scores(windows)
        chances, before, after = self._chances(scores)
        total = _log_sum(before[-1], 1)
        moves = self.weights["moves"] + self.barred
        expected = np.exp(before[:-1, :, :, None] + moves + (scores[1:] + after[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(expected, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        off = chances.copy()
        np.subtract.at(off, (*np.indices(tags.shape), tags), 1)
        size = windows.shape[1]
        slope_states = off @ self.weights["output"].T
        slopes = {"output": np.einsum("tbh,tbk->hk", states, off), "offset": off.sum(axis=(0, 1)), "moves": expected}
        slopes |= self._run_slopes("forward", windows, ahead, slope_states[:, :, :HIDDEN])
        slopes |= self._run_slopes("backward", windows[::-1], behind, slope_states[::-1, :, HIDDEN:])
        return {name: slope / size for name, slope in slopes.items()}

    def _run_slopes(self, side: str, windows: np.ndarray, run: tuple, wanted: np.ndarray) -> dict[str, np.ndarray]:
        states, cells, gates = run
        slopes = np.empty_like(gates)
        later_state = later_cell = np.zeros_like(states[0])
        for at in range(len(windows) - 1, -1, -1):
            enter, keep, show, new = np.split(gates[at], 4, axis=1)
            shown = np.tanh(cells[at])
            state = wanted[at] + later_state
            cell = later_cell + state * show * (1 - shown ** 2)
            earlier = cells[at - 1] if at else np.zeros_like(cell)
            slopes[at] = np.concatenate([cell * new * enter * (1 - enter), cell * earlier * keep * (1 - keep),
                                         state * shown * show * (1 - show), cell * enter * (1 - new ** 2)], axis=1)
            later_state, later_cell = slopes[at] @ self.weights[f"{side}_state"].T, cell * keep
        symbols = np.eye(_CLASSES, dtype=np.float32)[windows.ravel()]
        return {f"{side}_in": symbols.T @ slopes.reshape(len(symbols), -1),
                f"{side}_state": states[:-1].reshape(-1, HIDDEN).T @ slopes[1:].reshape(-1, 4 * HIDDEN)}


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + np.squeeze(top, axis)
