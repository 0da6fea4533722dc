"""Equal windows of a local text, by blockwise suffix sorting with a difference cover.

The suffixes that matter are sorted one bucket at a time.  A bucket is sorted by
its first bytes; suffixes that still tie are told apart by ranks computed
beforehand for a sample of positions, the difference cover: for any two suffixes
there is a short distance after which both are at sample positions.
"""

from __future__ import annotations

import numpy as np

#: Perfect difference cover: every number modulo 31 is a difference of two of these.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)

#: Bytes by which a bucket is sorted before ranks are needed; at least PERIOD.
HEAD = 32

_ON = np.isin(np.arange(PERIOD), COVER)
#: _STEP[r, s]: how far positions with remainders r and s are from both being in the cover.
_STEP = np.array([[next(d for d in range(PERIOD) if _ON[(r + d) % PERIOD] and _ON[(s + d) % PERIOD])
                   for s in range(PERIOD)] for r in range(PERIOD)], np.int8)


def _words(text: np.ndarray) -> np.ndarray:
    """From each position on, 8 bytes as a number that sorts as they do."""
    return np.ndarray((len(text) - 7,), ">u8", text, 0, (1,))


def _in_order(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts numbers of at most ``bits`` bits, and the sorted numbers.

    A number and its position are sorted as one where both fit into 64 bits: that takes
    a fraction of the time of sorting positions by their numbers.
    """
    room = len(keys).bit_length()
    if bits + room > 64:
        order = np.argsort(keys)
        return order, keys[order]
    both = keys << np.uint64(room)
    both |= np.arange(len(keys), dtype=np.uint64)
    both.sort()
    return (both & np.uint64((1 << room) - 1)).view(np.int64), both >> np.uint64(room)


def _dense(keys: np.ndarray, bits: int) -> np.ndarray:
    """Ranks of numbers of at most ``bits`` bits from 0 on; equal ones share one."""
    order, keys = _in_order(keys, bits)
    ranks = np.zeros(len(order), np.uint64)
    ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
    return ranks


def _by_head(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first HEAD bytes, and where each one's group of equal heads begins.

    After the first 8 bytes only suffixes that still tie are sorted on, a few bytes at
    a time, so that their keys stay short.
    """
    words, room = _words(text), len(at).bit_length()
    more = 3 if room <= 20 else 4
    order, first = _in_order(words[at].astype(np.uint64), 64)
    at, group, tied = at[order], np.zeros(len(at), np.int64), np.arange(len(at))
    for known in range(8, HEAD + more, more):
        new = np.ones(len(tied), bool)
        new[1:] = first[1:] != first[:-1]
        group[tied] = np.maximum.accumulate(np.where(new, tied, 0))
        alone = new.copy()
        alone[:-1] &= new[1:]
        tied = tied[~alone]
        if known >= HEAD or not len(tied):
            break
        own = at[tied]
        key = group[tied].view(np.uint64) << np.uint64(8 * more) | words[own + known].astype(np.uint64) >> np.uint64(64 - 8 * more)
        order, first = _in_order(key, room + 8 * more)
        at[tied] = own[order]
    return at, group


def _sample_ranks(text: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Ranks of the cover's positions by the ``depth`` bytes or more that follow them; -1 elsewhere."""
    at = np.flatnonzero(np.tile(_ON, size // PERIOD + 1)[:size])
    ranks = np.full(size, -1, np.int32)
    heads, ranks_by_head = _by_head(text, at)
    ranks[heads] = ranks_by_head
    step, known, room = PERIOD, HEAD, len(at).bit_length()
    while known < depth:
        after = np.minimum(at + step, size - 1)
        second = np.where(at + step < size, ranks[after] + 1, 0)
        ranks[at] = _dense(ranks[at].astype(np.uint64) << np.uint64(room) | second.astype(np.uint64), 2 * room)
        known, step = known + step, 2 * step
    return ranks


def equal_windows(text: bytes, starts: np.ndarray, window: int, bucket: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in suffix order, and for each the number of its class.

    Two starts share a class exactly if the ``window`` bytes from them on are
    equal.  Every start needs ``window`` bytes after it; ``window`` is a multiple
    of 8 and at least 32.  About ``bucket`` suffixes are sorted at once.
    """
    size = len(text)
    padded = np.frombuffer(text + bytes(HEAD + 8), np.uint8)
    if not len(starts):
        return starts, starts
    ranks = _sample_ranks(padded, size, window)
    lead = padded[starts].astype(np.int32) << 8 | padded[starts + 1]
    ends = np.cumsum(np.bincount(lead, minlength=1 << 16))
    block = (ends // bucket)[lead]
    orders, classes, base = [], [], 0
    for b in np.unique(block):
        order, cls = _sorted_bucket(padded, ranks, starts[block == b], window)
        orders.append(order)
        classes.append(cls + base)
        base += int(cls[-1]) + 1
    return np.concatenate(orders), np.concatenate(classes)


def _sorted_bucket(text: np.ndarray, ranks: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    at, group = _by_head(text, at)

    # Long ties: each group of suffixes with equal heads is split around a pivot by sample ranks.
    new = np.ones(len(at), bool)
    new[1:] = group[1:] != group[:-1]
    tied = np.flatnonzero(np.bincount(group)[group] > 1)
    same = np.zeros(len(at), bool)  # equal to the one before in order, as far as ranks reach
    part = group[tied]
    while len(tied):
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        count = np.diff(np.append(first, len(part)))
        own = at[tied]
        pivot = np.repeat(own[first + count // 2], count)
        step = _STEP[own % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[own + step] - ranks[pivot + step])
        key = 3 * np.repeat(np.arange(len(first)), count) + side + 1
        order, part = _in_order(key.view(np.uint64), len(at).bit_length() + 2)
        at[tied], part = own[order], part.view(np.int64)
        start = np.concatenate([[True], part[1:] != part[:-1]])
        middle = part % 3 == 1
        same[tied[middle & ~start]] = True
        sizes = np.diff(np.append(np.flatnonzero(start), len(part)))
        left = ~middle & (np.repeat(sizes, sizes) > 1)
        tied, part = tied[left], part[left]

    # Neighbours whose ranks differ may still have equal windows: compare the bytes.
    equal = same
    ask = np.flatnonzero(~same & ~new)
    ask = ask[ask > 0]
    rows = np.ndarray((len(text) - window + 1, window // 8), "<u8", text, 0, (1, 8))
    for i in range(0, len(ask), 1 << 14):
        k = ask[i:i + (1 << 14)]
        equal[k] = (rows[at[k]] == rows[at[k - 1]]).all(axis=1)
    return at, np.cumsum(~equal) - 1
