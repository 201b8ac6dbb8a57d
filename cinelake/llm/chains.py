"""Exact sums over all tag sequences of linear chains, for many rows at once.

A row of n tokens has K possible tags for each.  `emit` holds the weight of every tag at
every token, and `step` that of one tag after another.  Rows are cut into pieces of PIECE
tokens.  Each piece is first reduced to one K x K matrix; these are chained along the
row, which gives the sums that enter and leave each piece.  Then all pieces run side by
side.  The results are those of one long recursion, scaled so that nothing underflows.

Tokens are given and returned in the order `Chains.order`: the first ones of all pieces,
then the second ones, and so on, so that each turn of a loop reads and writes one block.
"""

import numpy as np

PIECE = 256


class Chains:
    """Rows of `counts` tokens each, laid out one after the other."""

    def __init__(self, counts: np.ndarray):
        pieces = -(-counts // PIECE)
        first_piece = np.cumsum(pieces) - pieces
        row = np.repeat(np.arange(len(counts)), pieces)
        ordinal = np.arange(len(row)) - first_piece[row]
        size = np.minimum(counts[row] - ordinal * PIECE, PIECE)
        order = np.argsort(-size, kind="stable")
        first = ((np.cumsum(counts) - counts)[row] + ordinal * PIECE)[order]
        # How many pieces have a token at each place; longer ones come first.
        active = [int(np.searchsorted(-size[order], -j)) for j in range(size.max(initial=0))]
        ends = np.cumsum([0, *active]).tolist()
        self._blocks = [(n, slice(a, a + n)) for n, a in zip(active, ends)]
        self._pieces = len(row)
        self.order = np.concatenate([np.zeros(0, np.int64), *(first[:n] + j for j, n in enumerate(active))])
        place = np.argsort(order)
        longest = np.argsort(-pieces, kind="stable")
        # For every level: the rows with a piece there, and that piece.
        self._levels = []
        for level in range(pieces.max(initial=0)):
            rows = longest[: np.searchsorted(-pieces[longest], -level)]
            self._levels.append((rows, place[first_piece[rows] + level]))
        self._counts = counts

    def _reduce(self, emit: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k = len(step)
        total, log = np.tile(np.eye(k), (self._pieces, 1, 1)), np.zeros(self._pieces)
        for j, (n, at) in enumerate(self._blocks):
            after = (total[:n].reshape(-1, k) @ step).reshape(n, k, k)
            np.multiply(after, emit[at, None, :], out=total[:n])
            if j % 8 == 7 or j == len(self._blocks) - 1:
                scale = total.max(axis=(1, 2))
                total /= scale[:, None, None]
                log += np.log(scale)
        return total, log

    def _enter(self, total, log, start) -> tuple[np.ndarray, np.ndarray]:
        state, sums = np.tile(start, (len(self._counts), 1)), np.zeros(len(self._counts))
        enter = np.empty((len(total), len(start)))
        for rows, at in self._levels:
            enter[at] = state[rows]
            after = np.einsum("rk,rkl->rl", state[rows], total[at])
            scale = after.sum(1)
            state[rows] = after / scale[:, None]
            sums[rows] += np.log(scale) + log[at]
        return enter, sums

    def log_sums(self, emit: np.ndarray, step: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The natural logarithm of every row's sum; `start` weighs the tags before its first token."""
        return self._enter(*self._reduce(emit, step), start)[1]

    def posterior(self, emit: np.ndarray, step: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
        """(share of each tag at every token, expected steps, expected starts, log_sums)."""
        total, log = self._reduce(emit, step)
        enter, sums = self._enter(total, log, start)
        leave, state = np.empty_like(enter), np.ones((len(self._counts), len(start)))
        for rows, at in reversed(self._levels):
            leave[at] = state[rows]
            before = np.einsum("rkl,rl->rk", total[at], state[rows])
            state[rows] = before / before.sum(1, keepdims=True)
        starts = state * start
        ones = np.ones(len(step))
        before, after = np.empty_like(emit), np.empty_like(emit)
        for n, at in self._blocks:
            before[at] = enter[:n]
            run = (enter[:n] @ step) * emit[at]
            np.divide(run, (run @ ones)[:, None], out=enter[:n])
        for n, at in reversed(self._blocks):
            run = np.multiply(leave[:n], emit[at], out=after[at]) @ step.T
            np.divide(run, (run @ ones)[:, None], out=leave[:n])
        share = (before @ step) * after
        whole = (share @ ones)[:, None]
        steps = step * ((before / whole).T @ after)
        return share / whole, steps, (starts / starts.sum(1, keepdims=True)).sum(0), sums
