"""Where the pieces of a text start that byte-level BPE encodes one by one.

The pieces are contractions ('s 't 're 've 'm 'll 'd), runs of letters, of
numbers or of other characters, each with one leading space, and white space.
They are found without a regular expression: every code point stands for a
function on the states of a small automaton, and because composing functions
is associative, a long text is cut into segments that are scanned side by side.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex

LETTER, NUMBER, OTHER, LEAD, LAST_SPACE, SPACE, SHORT, LONG = range(8)  # what a code point is, with its successors
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_LEAD, IN_SPACE, TWO_LEFT, ONE_LEFT = range(8)  # states
_JOINS = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}


@lru_cache(maxsize=1)
def point_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point, from the Unicode properties."""
    classes = np.full(0x110000, OTHER, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for what, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
        for found in regex.finditer(what, points):
            classes[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    return classes


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether the code point starts a piece."""
    if state in (TWO_LEFT, ONE_LEFT):
        return (ONE_LEFT if state == TWO_LEFT else START), False
    if kind in (SHORT, LONG):
        if state not in (IN_OTHERS, AFTER_LEAD):
            return (ONE_LEFT if kind == SHORT else TWO_LEFT), True
        kind = OTHER
    if kind in _JOINS:
        return _JOINS[kind], state not in (_JOINS[kind], AFTER_LEAD)
    if kind == SPACE:
        return IN_SPACE, state != IN_SPACE
    return (AFTER_LEAD if kind == LEAD else START), True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per symbol its function; the composition table; functions as arrays; whether (state, symbol) starts a piece.

    Symbols 8 to 15 are the kinds 0 to 7 at the start of a document, where any earlier state is forgotten.
    """
    steps = [[_step(s if k < 8 else START, k % 8) for s in range(8)] for k in range(16)]
    functions = [tuple(range(8))]
    number = {functions[0]: 0}

    def known(function: tuple[int, ...]) -> int:
        if function not in number:
            number[function] = len(functions)
            functions.append(function)
        return number[function]

    symbols = [known(tuple(s for s, _ in row)) for row in steps]
    size = -1
    while size != len(functions):
        size = len(functions)
        table = [[known(tuple(g[s] for s in f)) for g in functions[:size]] for f in functions[:size]]
    begins = np.array([[steps[k][s][1] for k in range(16)] for s in range(8)])
    return np.array(symbols, np.uint16), np.array(table, np.uint16), np.array(functions, np.uint8), begins


def _states_before(functions: np.ndarray) -> np.ndarray:
    """The state before each position, from the functions of all positions."""
    _, table, act, _ = _automaton()
    n, size = len(functions), len(table)
    width = max(1, int(n**0.5))
    rows = -(-n // width)
    scan = np.zeros(rows * width, np.uint16)  # function 0 changes nothing
    scan[:n] = functions
    scan = np.ascontiguousarray(scan.reshape(rows, width).T)
    flat = table.ravel()
    for j in range(1, width):
        scan[j] = flat[scan[j - 1].astype(np.int32) * size + scan[j]]
    entry = np.zeros(rows, np.uint8)
    state = START
    for i, total in enumerate(scan[-1].tolist()):
        entry[i] = state
        state = act[total, state]
    after = act.ravel()[scan.astype(np.int32) * 8 + entry].T.ravel()
    before = np.empty(n, np.uint8)
    before[:1] = START
    before[1:] = after[: n - 1]
    return before


def piece_starts(points: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Positions in ``points`` at which pieces start; ``documents`` holds where documents start, and the end."""
    n = len(points)
    if n == 0:
        return np.zeros(0, np.int64)
    kinds = point_classes()[points]
    follows = np.full(n + 2, 0xFFFFFFFF, np.uint32)  # the next code point of the same document, else none
    follows[: n - 1] = points[1:]
    edges = documents[(documents > 0) & (documents <= n)]
    follows[edges - 1] = 0xFFFFFFFF
    space = kinds == SPACE
    last = space.copy()
    last[:-1] &= ~space[1:]
    last &= follows[:n] != 0xFFFFFFFF
    last[edges[edges < n] - 1] = False
    kinds[last] = np.where(points[last] == 0x20, LEAD, LAST_SPACE)
    quotes = np.flatnonzero(points == 0x27)
    one, two = follows[quotes], follows[quotes + 1]
    kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    kinds[quotes[np.any([(one == a) & (two == b) for a, b in pairs], axis=0)]] = LONG
    first = documents[documents < n]
    kinds[first] |= 8
    symbols, _, _, begins = _automaton()
    return np.flatnonzero(begins.ravel()[_states_before(symbols[kinds]).astype(np.int32) * 16 + kinds])
