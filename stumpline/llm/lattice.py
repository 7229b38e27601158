"""All segmentations of words into pieces of a fixed vocabulary, for many words at once.

A word's lattice has an edge for every substring that is a piece.  The forward
pass goes through the words byte by byte, all words together, and adds up the
probability of every path; it also gives, for each position, how likely each
piece is to end there.  With these shares one can walk backwards to draw a
segmentation, or spread expected counts over the pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import sentencepiece

_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0xD1342543DE82EF95)
_SLOT = np.uint64(0x9E3779B97F4A7C15)
_BITS = 18
#: Words per forward pass, so that its arrays stay in the processor's cache.
BLOCK_WORDS = 8192


def _slots(h: np.ndarray, turn: int) -> np.ndarray:
    return ((h * (_SLOT + np.uint64(2 * turn))) >> np.uint64(64 - _BITS)).astype(np.int64)


@dataclass
class Vocabulary:
    """Pieces as bytes, with a plain space for the space mark; an empty piece is never matched."""

    pieces: list[bytes]
    rank: np.ndarray

    def __post_init__(self):
        self.longest = max(map(len, self.pieces))
        self.size = np.array([len(p) for p in self.pieces])
        self.start = np.concatenate([[0], np.cumsum(self.size)])
        self.bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        # Two bytes that stand side by side in no piece always have a boundary between them.
        self.joined = np.zeros((256, 256), bool)
        h = np.zeros(len(self.pieces), np.uint64)
        for i, p in enumerate(self.pieces):
            b = np.frombuffer(p, np.uint8)
            self.joined[b[:-1], b[1:]] = True
            value = 0
            for x in p:
                value = (value * int(_STEP) + int(_BYTES[x])) % 2**64
            h[i] = value
        # A hash table in few layers: a piece whose slot is taken goes to the next layer.
        self.hash = np.append(h, np.uint64(0))
        self.layers, left = [], np.flatnonzero(self.size > 0)
        while len(left):
            slot = _slots(h[left], len(self.layers))
            _, first = np.unique(slot, return_index=True)
            ids = np.full(1 << _BITS, -1, np.int32)
            ids[slot[first]] = left[first]
            self.layers.append(ids)
            left = np.delete(left, first)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """From a SentencePiece model with byte fallback; control pieces are left out.

        A byte's own piece takes part where no other piece is that single byte.
        """
        with open(path, "rb") as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        n = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)]
        pieces = [b"" if special[i] or model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in range(n)]
        known = set(pieces)
        for i in range(n):
            if model.is_byte(i) and (b := bytes([int(model.id_to_piece(i)[3:5], 16)])) not in known:
                pieces[i] = b
        # Merged pieces are numbered by how early they were merged, which follows their frequency.
        scores = np.array([model.get_score(i) if not model.is_byte(i) else -np.inf for i in range(n)])
        return cls(pieces, np.argsort(np.argsort(-scores, kind="stable"), kind="stable"))

    def find(self, h: np.ndarray) -> np.ndarray:
        """The piece of each hash, -1 for none."""
        flat = h.ravel()
        out = self.layers[0][_slots(flat, 0)]
        lost = np.flatnonzero(self.hash[out] != flat)
        out[lost] = -1
        for turn, ids in enumerate(self.layers[1:], 1):
            id_ = ids[_slots(flat[lost], turn)]
            hit = np.flatnonzero(id_ >= 0)
            hit = hit[self.hash[id_[hit]] == flat[lost[hit]]]
            out[lost[hit]] = id_[hit]
        return out.reshape(h.shape)

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Starts of the parts that no piece reaches across, and the end of the data."""
        cut = np.ones(len(data) + 1, bool)
        if len(data):
            cut[1:-1] = ~self.joined[data[:-1], data[1:]]
        cut[offsets] = True
        return np.flatnonzero(cut) if len(data) else np.zeros(1, np.int64)


@dataclass
class Lattice:
    """Words by falling length; ``steps[p - 1]`` has, for words of p bytes or more, shares and pieces ending at p."""

    order: np.ndarray
    log_prob: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]


def forward(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, prob: np.ndarray,
            keep: bool = False) -> Lattice:
    """Sums over all segmentations of the words ``data[starts:ends]``.

    ``prob`` is pieces x models.  With ``keep``, for a single model, the shares
    of the pieces at each position are kept.
    """
    size = ends - starts
    order = np.argsort(-size, kind="stable")
    starts, size = starts[order], size[order]
    prob = np.vstack([prob, np.zeros(prob.shape[1])])  # piece -1
    n, most = len(size), vocabulary.longest
    hashes = np.zeros((1, n), np.uint64)
    past = np.zeros((1, n, prob.shape[1]))  # log sums at the last positions, latest first
    total, steps = np.zeros((n, prob.shape[1])), []
    for p in range(1, int(size[0]) + 1 if n else 1):
        alive = int(np.searchsorted(-size, -p, side="right"))
        value = _BYTES[data[starts[:alive] + p - 1]]
        hashes = hashes[:most, :alive] * _STEP + value
        past = past[:most, :alive]
        pieces = vocabulary.find(hashes)
        share = np.exp(past - past[0]) * prob[pieces]
        sums = share.sum(axis=0)
        now = np.log(sums) + past[0]
        total[:alive] = now
        if keep:
            steps.append(((share[:, :, 0] / sums[:, 0]).T.astype(np.float32), pieces.T))
        hashes = np.concatenate([np.zeros((1, alive), np.uint64), hashes])
        past = np.concatenate([now[None], past])
    return Lattice(order, total, steps)


def expected_counts(lattice: Lattice, size: np.ndarray, weight: np.ndarray, n_pieces: int) -> np.ndarray:
    """How often each piece is expected in the words, each taken ``weight`` times."""
    size, weight = size[lattice.order], weight[lattice.order]
    reach = np.zeros((len(size), len(lattice.steps) + 1))
    reach[np.arange(len(size)), size] = weight
    out = np.zeros(n_pieces + 1)
    for p in range(len(lattice.steps), 0, -1):
        share, pieces = lattice.steps[p - 1]
        flow = share * reach[: len(share), p, None]
        for m in range(share.shape[1]):
            reach[: len(share), p - 1 - m] += flow[:, m]
        out += np.bincount(pieces.ravel(), flow.ravel(), n_pieces + 1) if pieces.min() >= 0 else np.bincount(
            np.where(pieces < 0, n_pieces, pieces).ravel(), flow.ravel(), n_pieces + 1)
    return out[:-1]
