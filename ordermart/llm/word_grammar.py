"""Common extensions of two places in a word sequence, answered by a grammar.

The sequence is compressed again and again: first each block of equal symbols
becomes one symbol, then neighbouring pairs do, where a random half of
the alphabet opens a pair and the other half closes it.  Equal stretches are
compressed alike except at their edges, so two places can be compared in big
steps: up the levels while symbols agree, and down again to the first difference.

All of it is numpy over whole arrays: one call answers many questions at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ordermart.llm.words import mixed


@dataclass
class Level:
    """``symbols`` of a level; ``first[i]`` is where symbol ``i`` of the next level begins here.

    ``above[i]`` is the symbol of the next level that begins at ``i``, or -1.  Where
    ``blocks`` were compressed next, ``left[i]`` counts the equal symbols from ``i`` on.
    """

    symbols: np.ndarray
    blocks: bool = False
    first: np.ndarray | None = None
    above: np.ndarray | None = None
    left: np.ndarray | None = None


def _compressed(level: Level, opens: np.ndarray, joined: np.ndarray, content: np.ndarray) -> Level:
    """The next level, in which a symbol begins wherever ``opens`` is true.

    Those at the places ``joined`` stand for several symbols and are new, equal ``content`` by
    equal numbers; all others keep theirs.
    """
    level.first, place = np.flatnonzero(opens), np.cumsum(opens) - 1
    level.above = np.where(opens, place, -1)
    symbols = level.symbols[level.first]
    symbols[place[joined]] = level.symbols.max() + 1 + np.unique(content, return_inverse=True)[1]
    return Level(symbols)


def _block_step(level: Level) -> Level:
    symbols = level.symbols
    opens = np.append(True, symbols[1:] != symbols[:-1])
    begins = np.flatnonzero(opens)
    sizes = np.diff(begins, append=len(symbols))
    level.blocks, level.left = True, np.repeat(begins + sizes, sizes) - np.arange(len(symbols))
    joined = begins[sizes > 1]
    return _compressed(level, opens, joined, symbols[joined] * (len(symbols) + 1) + level.left[joined])


def _pair_step(level: Level, number: int, apart: int) -> Level:
    symbols, alphabet = level.symbols, int(level.symbols.max()) + 1
    side = (mixed(symbols.astype(np.uint64) + np.uint64(number << 40)) & np.uint64(1)).astype(np.int8)
    side[symbols < apart] = 2
    joined = np.flatnonzero((side[:-1] == 1) & (side[1:] == 0))
    opens = np.ones(len(symbols), bool)
    opens[joined + 1] = False
    return _compressed(level, opens, joined, symbols[joined] * alphabet + symbols[joined + 1])


class Grammar:
    """A grammar of ``symbols``, the last of which separates sequences.

    Separators are the numbers below ``apart``; each occurs once and is never
    compressed, so it stays among the smallest symbols of every level.
    """

    def __init__(self, symbols: np.ndarray, apart: int):
        self.levels = [Level(symbols.astype(np.int64))]
        idle = 0
        while len(self.levels[-1].symbols) >= 2 * apart and idle < 8:  # until each sequence is one symbol
            size = len(self.levels[-1].symbols)
            self.levels.append(_block_step(self.levels[-1]))
            self.levels.append(_pair_step(self.levels[-1], len(self.levels), apart))
            idle = idle + 1 if len(self.levels[-1].symbols) == size else 0

    def extensions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols are the same from ``a[i]`` and from ``b[i]`` on; the two places differ."""
        begin, a, b = a, a.astype(np.int64), b.astype(np.int64)
        differ = np.zeros(len(a), np.int64)  # the level at which a difference was met
        going = np.arange(len(a))
        for number, level in enumerate(self.levels):
            here = going
            while len(here):
                if level.above is not None:  # places where symbols of the next level begin are compared there
                    here = here[(level.above[a[here]] < 0) | (level.above[b[here]] < 0)]
                same = level.symbols[a[here]] == level.symbols[b[here]]
                differ[here[~same]] = number + 1
                here = here[same]
                self._step(level, a, b, here)
            going = going[differ[going] == 0]
            if level.above is not None:
                a[going], b[going] = level.above[a[going]], level.above[b[going]]
        for number in range(len(self.levels) - 1, 0, -1):
            level, here = self.levels[number - 1], np.flatnonzero(differ > number)
            a[here], b[here] = level.first[a[here]], level.first[b[here]]
            # What two different symbols stand for has at most one block or symbol in common at its start.
            self._step(level, a, b, here[level.symbols[a[here]] == level.symbols[b[here]]])
        return a - begin

    @staticmethod
    def _step(level: Level, a: np.ndarray, b: np.ndarray, here: np.ndarray) -> None:
        """Move past what is the same: one symbol, or as much of a block as both places have left."""
        size = np.minimum(level.left[a[here]], level.left[b[here]]) if level.blocks else 1
        a[here] += size
        b[here] += size
