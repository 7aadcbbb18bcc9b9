"""The pieces of a SentencePiece vocabulary file and the segmentations they allow."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

from strata.llm.workers import LETTERS, PUNCTUATION

#: Stands for a space in pieces.
MARK = "▁"
_NORMAL, _USER, _BYTE = 1, 4, 6
_CODE_BITS = 21  # of a character
_MIXED = re.compile(f"[{LETTERS}][{PUNCTUATION}]|[{PUNCTUATION}][{LETTERS}]")


class PieceVocabulary:
    """Pieces, ids and scores of a SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if not proto.trainer_spec.byte_fallback or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the vocabulary must keep white space and spell unknown characters as bytes")
        self.pieces = [p.piece for p in proto.pieces]
        self.scores = {p.piece: p.score for p in proto.pieces if p.type in (_NORMAL, _USER)}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (_NORMAL, _USER)}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.longest = max(map(len, self.scores))
        if any(_MIXED.search(p) for p in self.scores):
            raise ValueError("no piece may hold both letters and punctuation")
        # What begins a piece has a number, the empty text 0.  Its next characters are looked up in a sorted table.
        numbers = {"": 0}
        for p in self.ids:
            for i in range(1, len(p) + 1):
                numbers.setdefault(p[:i], len(numbers))
        steps = np.array([numbers[b[:-1]] << _CODE_BITS | ord(b[-1]) for b in numbers if b], dtype=np.int64)
        order = np.argsort(steps)
        self._steps, self._next = steps[order], order + 1
        #: The id of the piece that each beginning is, or -1.
        self.piece_of = np.array([self.ids.get(b, -1) for b in numbers], dtype=np.int64)

    def go_on(self, beginnings: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The beginnings followed by one character each; -1 where no piece begins so."""
        wanted = beginnings << _CODE_BITS | codes
        at = np.minimum(np.searchsorted(self._steps, wanted), len(self._steps) - 1)
        return np.where(self._steps[at] == wanted, self._next[at], -1)


class Lattice:
    """All ways to cut words into pieces, as one graph over their prefixes.

    A node is a distinct prefix, an edge a piece that leads from a shorter prefix
    to it.  Sorted words share the nodes of their common beginnings.  Nodes are numbered
    by length, from 0 for the empty prefix, and those of one length are worked out together.
    ``unknown`` is the edge of a character that no piece covers.
    """

    def __init__(self, words: list[str], vocabulary: PieceVocabulary, unknown: int):
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        stops = np.cumsum(lengths)
        at = np.arange(len(codes))
        depth = at - np.repeat(stops - lengths, lengths)
        # A prefix is new from the first character on that differs from the word before.
        before = np.repeat(np.append(0, lengths)[:-1], lengths)
        differing = np.append(0, np.cumsum((depth >= before) | (codes != codes[at - before])))
        new = differing[1:] > np.repeat(differing[stops - lengths], lengths)
        order = np.argsort(depth, kind="stable")
        node = np.zeros(len(codes) + 1, dtype=np.int64)  # of the prefix that ends before each place
        node[order + 1] = np.cumsum(new[order])
        firsts = order[new[order]]
        self.ends = node[np.where(lengths > 0, stops, 0)]
        self.size = len(firsts) + 1
        #: The last character of each prefix.
        self.codes = np.append(0, codes[firsts])
        parents = np.append(0, node[np.where(depth[firsts] > 0, firsts, 0)])

        # Pieces of one character that end at each node, then of two, and so on.
        begun, sources = np.zeros(self.size, dtype=np.int64), np.arange(self.size)
        found = []
        for length in range(1, vocabulary.longest + 1):
            begun, sources = begun[parents], sources[parents]
            begun[0] = -1
            going = np.flatnonzero(begun >= 0)
            begun[going] = vocabulary.go_on(begun[going], self.codes[going])
            pieces = np.where(begun >= 0, vocabulary.piece_of[begun], -1)
            ending = np.flatnonzero(pieces >= 0)
            if length == 1:
                pieces[pieces < 0] = unknown
                ending = np.arange(1, self.size)
            found.append((ending, sources[ending], pieces[ending]))
        nodes, sources, pieces = (np.concatenate(x) for x in zip(*reversed(found), strict=True))
        order = np.argsort(nodes, kind="stable")
        #: The edges by the node they lead to, the longest piece first and that of one character last.
        self.nodes, self.sources, self.pieces = nodes[order], sources[order], pieces[order]
        #: Where the edges of each node but the first begin, and where the last ones end.
        self.edges = np.searchsorted(self.nodes, np.arange(1, self.size + 1))
        self._levels = np.append(0, np.cumsum(np.bincount(depth[firsts]))).tolist()

    def _steps(self, log_p: np.ndarray, first: np.ndarray | None) -> Iterator[tuple]:
        for low, high in zip(self._levels, self._levels[1:]):
            start, stop = self.edges[low], self.edges[high]
            sources, pieces = self.sources[start:stop], self.pieces[start:stop]
            step = log_p[pieces]
            if first is not None:
                step = np.where((sources == 0)[:, None], first[pieces], step)
            yield np.arange(low + 1, high + 1), self.edges[low:high] - start, sources, pieces, step

    def _totals(self, steps: Iterable[tuple], models: int) -> np.ndarray:
        total = np.zeros((self.size, models))
        for nodes, starts, sources, _, step in steps:
            total[nodes] = np.logaddexp.reduceat(total[sources] + step, starts, axis=0)
        return total

    def forward(self, log_p: np.ndarray, first: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word, summed over its segmentations.

        ``log_p`` has a row for each piece and a column for each model; ``first``
        holds the values of pieces that begin a word, if they differ.
        """
        return self._totals(self._steps(log_p, first), log_p.shape[1])[self.ends]

    def expected_uses(self, log_p: np.ndarray, first: np.ndarray | None = None) -> np.ndarray:
        """How often all words together use each piece, averaged over their segmentations.

        Every word sends a share of one back along each edge, as likely as the edge is.
        ``log_p`` and ``first`` are those of one model.
        """
        steps = list(self._steps(log_p, first))
        total = self._totals(steps, 1)[:, 0]
        reached = np.bincount(self.ends, minlength=self.size).astype(float)
        uses = np.zeros(len(log_p))
        for nodes, starts, sources, pieces, step in reversed(steps):
            ends = np.repeat(nodes, np.diff(starts, append=len(sources)))
            share = reached[ends] * np.exp(total[sources] + step[:, 0] - total[ends])
            np.add.at(reached, sources, share)
            np.add.at(uses, pieces, share)
        return uses
