"""SentencePiece segmentation as the best path through a lattice, in the max-plus semiring.

A state is the ``(start, end)`` span of a piece in the normalized text. For a unigram model, a transition is weighted
by its piece's score. A BPE model has no such scores, but a sequence of pieces is a valid encoding if and only if each
adjacent pair is the encoding of its own concatenation (Berglund and van der Merwe, 2023). Allowing transitions only
between such pairs leaves a single path, the same one SentencePiece produces by applying merges.
"""

import math
from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter
from sys import intern

import numpy as np
from ahocorasick import Automaton
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyhouse.llm.workers import MemoCache

State = tuple[int, int]

# The penalty SentencePiece subtracts from the minimum score for an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0


class PieceLattice:
    """Segmentation lattice for one model. Out-of-vocabulary characters use byte fallback or a single unknown id."""

    def __init__(self, model_file: bytes):
        model = ModelProto.FromString(model_file)
        self.normalize = SentencePieceProcessor(model_proto=model_file).normalize
        piece_types = (
            ModelProto.SentencePiece.NORMAL,
            ModelProto.SentencePiece.USER_DEFINED,
        )
        self._ids = {
            entry.piece: [piece_id]
            for piece_id, entry in enumerate(model.pieces)
            if entry.type in piece_types
        }
        self._is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        scores = {
            piece: -1.0 if self._is_bpe else model.pieces[ids[0]].score
            for piece, ids in self._ids.items()
        }
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._finder = Automaton()
        for piece, score in scores.items():
            self._finder.add_word(piece, (piece, len(piece), score))
        self._finder.make_automaton()
        self.longest = max(map(len, scores))

        # A byte pair that never occurs inside a piece or a character is a safe split point, shared by every path.
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in scores for pair in pairwise(piece.encode())
        }:
            self._is_cut[first, second] = False

        model.normalizer_spec.Clear()
        model.normalizer_spec.add_dummy_prefix = (
            model.normalizer_spec.remove_extra_whitespaces
        ) = False
        self._plain = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._may_follow = lru_cache(1 << 18)(self._are_neighbours)
        self._words = MemoCache(self._whole)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Encode normalized texts as packed 32-bit ids. Safe split points divide the lattice, mostly into words."""
        return self._words.join_cut([text.encode() for text in texts], self._sure_cuts)

    def states_at(self, text: str, boundary: int) -> list[State]:
        """Return the sorted spans of the pieces that cover the character before ``boundary``."""
        offset = max(boundary - self.longest, 0)
        matches = self._pieces(text[offset : boundary + self.longest])
        spans = (
            (offset + last_pos + 1 - size, offset + last_pos + 1)
            for last_pos, (_, size, _) in matches
        )
        return sorted(
            (start, end) for start, end in spans if start < boundary <= end
        ) or [(0, 0)]

    def transfer_matrix(self, text: str, begin: int, stop: int) -> list[list[float]]:
        """Return the best score, up to a constant, from each state at ``begin`` to each state at ``stop``."""
        exit_states = self.states_at(text, stop)
        matrix = []
        first_split, last_split = self._outer_cuts(text, begin, stop)
        # All paths share the segment between the first and last safe split points, so it need not be scored.
        suffix_paths = (
            self._sweep(text, (last_split, last_split), stop)
            if first_split < stop
            else None
        )
        for entry_state in self.states_at(text, begin):
            paths, prefix_score = self._sweep(text, entry_state, first_split), 0.0
            if suffix_paths:
                paths, prefix_score = suffix_paths, max(
                    (path[0] for path in paths.get(first_split, ())), default=-math.inf
                )
            matrix.append(
                [
                    prefix_score + _get_path_to_state(paths, state)[0]
                    for state in exit_states
                ]
            )
        return matrix

    def backtrace(
        self, text: str, begin: int, stop: int, entry_index: int, exit_index: int
    ) -> bytes:
        """Return the ids of the pieces that start between the boundaries, given the entry and exit state indices."""
        entry_state = self.states_at(text, begin)[entry_index]
        exit_state = self.states_at(text, stop)[exit_index]
        first_split, last_split = self._outer_cuts(text, begin, stop)
        paths = self._sweep(text, entry_state, first_split)
        if first_split == stop:
            return self._spell(_get_path_to_state(paths, exit_state))
        suffix_path = _get_path_to_state(
            self._sweep(text, (last_split, last_split), stop), exit_state
        )
        return (
            self._spell(_get_best_path(paths[first_split]))
            + self.encode([text[first_split:last_split]])[0]
            + self._spell(suffix_path)
        )

    def _whole(self, word: bytes) -> bytes:
        text = word.decode()
        path = (
            self._only_path(text)
            if self._is_bpe
            else _get_best_path(self._sweep(text, (0, 0), len(text))[len(text)])
        )
        return self._spell(path)

    def _only_path(self, text: str) -> tuple:
        """Find the unique BPE path by depth-first search. Trying the longest piece first skips most states."""
        vocab = self._ids
        longest_prefix = self._finder.longest_prefix
        may_follow = self._may_follow
        path = (0.0, "", None)
        start = 0
        limit = self.longest
        while start < len(text):
            for end in range(
                min(start + (longest_prefix(text[start:limit]) or 1), limit), start, -1
            ):
                piece = text[start:end]
                # Intern the piece so that all cached pairs containing it share one string.
                if (piece in vocab or end == start + 1) and may_follow(
                    path[1], piece := intern(piece)
                ):
                    path = (0.0, piece, path)
                    start = end
                    limit = end + self.longest
                    break
            else:
                path, start, limit = path[2], start - len(path[1]), start - 1
        return path

    def _sweep(
        self, text: str, entry_state: State, stop: int
    ) -> dict[int, list[tuple]]:
        """Return the best path to each piece starting before ``stop``, by end offset: ``(score, piece, prev_path)``."""
        paths = {entry_state[1]: [(0.0, text[entry_state[0] : entry_state[1]], None)]}
        first_end = entry_state[1] + 1
        is_bpe = self._is_bpe
        may_follow = self._may_follow
        for last_pos, (piece, size, score) in self._pieces(
            text[entry_state[1] : stop + self.longest]
        ):
            end = first_end + last_pos
            # A text has exactly one BPE encoding, so at most one path can end at each offset.
            if is_bpe and end in paths or end - size >= stop or end - size not in paths:
                continue
            prev_path = (
                paths[end - size][0] if is_bpe else _get_best_path(paths[end - size])
            )
            if not is_bpe or may_follow(prev_path[1], piece):
                paths.setdefault(end, []).append(
                    (prev_path[0] + score, piece, prev_path)
                )
        return paths

    def _pieces(self, text: str) -> Iterable[tuple[int, tuple[str, int, float]]]:
        """Return all piece matches as ``(last_pos, (piece, size, score))``, ordered by last character position."""
        if self._alphabet.issuperset(text):
            return self._finder.iter(text)
        unknown = [
            (pos, (char, 1, self._unknown_score))
            for pos, char in enumerate(text)
            if char not in self._alphabet
        ]
        return sorted([*self._finder.iter(text), *unknown], key=itemgetter(0))

    def _are_neighbours(self, prev_piece: str, piece: str) -> bool:
        if piece not in self._ids:
            return True
        prev_piece = prev_piece if prev_piece in self._ids else ""
        return (
            self._plain.encode(prev_piece + piece)
            == self._ids.get(prev_piece, []) + self._ids[piece]
        )

    def _spell(self, path: tuple) -> bytes:
        reversed_ids = []
        while path[2]:
            reversed_ids += self._ids.get(path[1]) or self._plain.encode(path[1])[::-1]
            path = path[2]
        return array("i", reversed_ids[::-1]).tobytes()

    def _sure_cuts(self, data: bytes) -> np.ndarray:
        codes = np.frombuffer(data, np.uint8)
        return (
            np.flatnonzero(
                self._is_cut.take(codes[:-1].astype(np.intp) << 8 | codes[1:])
            )
            + 1
        )

    def _outer_cuts(self, text: str, begin: int, stop: int) -> tuple[int, int]:
        """Return the first and last safe split points strictly between the boundaries, or ``(stop, stop)`` if none."""
        data = text[begin:stop].encode()
        splits = self._sure_cuts(data)
        if not len(splits):
            return stop, stop
        return begin + len(data[: splits[0]].decode()), stop - len(
            data[splits[-1] :].decode()
        )


def _get_best_path(paths: list[tuple]) -> tuple:
    return max(paths, key=itemgetter(0))


def _get_path_to_state(paths: dict[int, list[tuple]], state: State) -> tuple:
    start, end = state
    return next(
        (path for path in paths.get(end, ()) if len(path[1]) == end - start),
        (-math.inf, "", None),
    )
