"""Cover trees over integer points, and their assignment to nearest centres.

A tree's root covers all its points. Each level halves the distance within which a
node's centre covers its points; centres of one parent lie further apart than that.
Points are kept in tree order, so that every node is a range of them and its sum is
the difference of two running sums.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

from bucketmerge.llm.text_arrays import ranges

#: Nodes with no more points than this are not split; their points are compared one by one.
_LEAF = 8
#: Differences worked out at once, to bound memory.
_BLOCK = 1 << 19


def _smallest_type(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    low, high = int(values.min(initial=0)), int(values.max(initial=0))
    fits = [t for t in (np.int8, np.int16, np.int32) if np.iinfo(t).min <= low and high <= np.iinfo(t).max]
    return values.astype(fits[0]) if fits else values


def _nearest(points: np.ndarray, books: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest centre (the first of equals) in its part, and the squared distances of that and the next."""
    entry, first, second = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    step = max(1, _BLOCK // books[0].size)
    for i in range(0, len(points), step):
        block = slice(i, i + step)
        squares = ((points[block, None, :] - books[part[block]]) ** 2).sum(2)
        row = np.arange(len(squares))
        entry[block] = squares.argmin(1)
        first[block] = squares[row, entry[block]]
        squares[row, entry[block]] = np.iinfo(np.int64).max
        second[block] = squares.min(1)
    return entry, first, second


@dataclass
class CoverTrees:
    """One cover tree per part over the same rows. ``order`` has, for each place in tree order, part * rows + row."""

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    size: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, parts: np.ndarray) -> CoverTrees:
        """Trees over ``parts``: an array of (part, row, component)."""
        count, rows, width = parts.shape
        flat = parts.reshape(-1, width)
        order = np.arange(len(flat))
        start, size = np.arange(count) * rows, np.full(count, rows)
        centre = flat[start]
        radius = np.sqrt(((flat - np.repeat(centre, rows, 0)) ** 2).sum(1).reshape(count, rows).max(1))
        child, children = np.zeros(count, np.int64), np.zeros(count, np.int64)
        waiting = np.arange(count)
        cover = 2.0 ** np.ceil(np.log2(max(1.0, radius.max())))
        while len(waiting := waiting[(radius[waiting] > 0) & (size[waiting] > _LEAF)]):
            cover = cover / 2 if cover >= 1 else 0.0
            split = waiting[radius[waiting] > cover]
            if not len(split):
                continue
            place = ranges(start[split], size[split])
            new_start, new_size, new_centre, new_radius, parent = _split(flat, order, place, np.repeat(np.arange(len(split)), size[split]), centre[split], cover)
            per = np.bincount(parent, minlength=len(split))
            child[split], children[split] = len(start) + np.cumsum(per) - per, per
            added = np.arange(len(start), len(start) + len(parent))
            waiting = np.concatenate([waiting[radius[waiting] <= cover], added])
            start, size = np.concatenate([start, new_start]), np.concatenate([size, new_size])
            centre, radius = np.concatenate([centre, new_centre]), np.concatenate([radius, new_radius])
            child, children = np.concatenate([child, np.zeros(len(added), np.int64)]), np.concatenate([children, np.zeros(len(added), np.int64)])
        return cls(flat[order], order, start, size, centre, radius, child, children)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: x if x.dtype == float else _smallest_type(x) for name, x in vars(self).items()})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTrees:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**{name: x if x.dtype == float else x.astype(np.int64) for name, x in arrays.items()})

    def assign(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of places (start, size) that share a nearest centre, and its number.

        ``books`` has each part's centres. A node goes to one centre as a whole if,
        by the triangle inequality, that is the nearest one for each of its points:
        the next one is further from the node's centre by more than twice its radius.
        """
        rows = len(self.order) // len(books)
        found, nodes = [], np.arange(len(books))
        while len(nodes):
            entry, first, second = _nearest(self.centre[nodes], books, self.start[nodes] // rows)
            near, next_one = np.sqrt(first), np.sqrt(second)
            # Spare room for rounding; a node of equal points is decided exactly.
            whole = (self.radius[nodes] == 0) | (next_one - near > 2 * self.radius[nodes] + 1e-9 * (next_one + 1))
            found.append((self.start[nodes[whole]], self.size[nodes[whole]], entry[whole]))
            unclear = nodes[~whole]
            leaves = unclear[self.children[unclear] == 0]
            places = ranges(self.start[leaves], self.size[leaves])
            found.append((places, np.ones(len(places), np.int64), _nearest(self.points[places], books, places // rows)[0]))
            nodes = ranges(self.child[unclear], self.children[unclear])
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def sums(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part and centre, the sum and the number of the points nearest to it."""
        start, size, entry = self.assign(books)
        running = np.concatenate([np.zeros((1, self.points.shape[1]), np.int64), np.cumsum(self.points, axis=0)])
        part = start // (len(self.order) // len(books))
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        np.add.at(total, (part, entry), running[start + size] - running[start])
        np.add.at(count, (part, entry), size)
        return total, count

    def codes(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest centre per part, and its squared distances added up."""
        start, size, entry = self.assign(books)
        parts, rows = len(books), len(self.order) // len(books)
        codes = np.zeros(parts * rows, np.int64)
        places = ranges(start, size)
        codes[self.order[places]] = np.repeat(entry, size)
        part = np.arange(parts * rows) // rows
        error = np.zeros(parts * rows, np.int64)
        error[self.order] = ((self.points - books[part, codes[self.order]]) ** 2).sum(1)
        return codes.reshape(parts, rows).T, error.reshape(parts, rows).sum(0)


def _split(flat: np.ndarray, order: np.ndarray, place: np.ndarray, node: np.ndarray, centre: np.ndarray, cover: float) -> tuple[np.ndarray, ...]:
    """Split nodes (the places ``place`` of ``order``, put in order of the new nodes) so that each new centre covers
    its points within ``cover``. Returns start, size, centre, radius and old node of the new ones."""
    points = flat[order[place]]
    which, far = np.zeros(len(place), np.int64), np.zeros(len(place))
    left, centres, picks = np.arange(len(place)), [centre], 0
    while len(left):
        if picks:  # the first point that none covers yet is the next centre
            nodes, at = np.unique(node[left], return_index=True)
            centre = np.zeros_like(centre)
            centre[nodes] = points[left[at]]
            centres.append(centre)
        squares = ((points[left] - centre[node[left]]) ** 2).sum(1)
        near = squares <= cover * cover
        which[left[near]], far[left[near]] = picks, squares[near]
        left, picks = left[~near], picks + 1
    number = node * picks + which
    by_number = np.argsort(number, kind="stable")
    order[place] = order[place][by_number]
    number = number[by_number]
    first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
    parent, pick = number[first] // picks, number[first] % picks
    return place[first], np.diff(np.append(first, len(number))), np.stack(centres)[pick, parent], np.sqrt(np.maximum.reduceat(far[by_number], first)), parent
