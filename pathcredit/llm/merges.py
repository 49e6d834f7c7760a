"""A byte-level BPE vocabulary that encodes words by speculative matching and verification.

A token sequence is the BPE encoding of a word if and only if every adjacent pair is compatible,
meaning BPE encodes the pair's bytes as the same two tokens (Berglund and van der Merwe, 2023).
Greedy longest matching proposes tokens, all pairs are verified in one batch, and only words with
an incompatible pair fall back to the slower standard BPE merging.
"""

import heapq
import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pathcredit.llm.batches import (
    flatten_bytes,
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Vectorized merging takes one pass per merge, so longer words use a heap instead.
_LONG_WORD_BYTES = 64


class MergeTable:
    """The vocabulary and merge ranks of a byte-level BPE ``tokenizers`` file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        self.specials = {t["content"].encode(): t["id"] for t in config["added_tokens"]}
        id_to_bytes = {
            i: token.translate(char_to_byte).encode("latin-1")
            for token, i in vocab.items()
        }
        id_to_bytes |= {
            token_id: content for content, token_id in self.specials.items()
        }
        self.size = max(id_to_bytes) + 1
        token_bytes = [id_to_bytes.get(token_id, b"") for token_id in range(self.size)]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self._byte_tokens = np.array(
            [vocab[chr(c)] for c in sorted(char_to_byte, key=char_to_byte.get)]
        )

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        left, right, self._made = merges.T
        self._pair_keys = left * self.size + right
        # Each token's merge rank and its left and right children; -1 for single-byte tokens.
        self._born, self._left, self._right = np.full((3, self.size), -1)
        ranks = np.arange(len(merges))
        self._born[self._made], self._left[self._made], self._right[self._made] = (
            ranks,
            left,
            right,
        )
        max_child_rank = np.maximum(self._born[left], self._born[right])
        if ((self._born[self._made] != ranks) | (max_child_rank >= ranks)).any():
            raise ValueError(
                "every token needs one merge, listed after those of its parts"
            )
        self._build_trie(self._self_encoding(merges), id_to_bytes)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, offsets = flatten_bytes(words)
        tokens = self.speculate(data, offsets)
        needs_fallback = self.failing_words(tokens, offsets)
        is_long = np.diff(offsets) > _LONG_WORD_BYTES
        self._merge_in_step(data, offsets, needs_fallback & ~is_long, tokens)
        for word_idx in np.flatnonzero(needs_fallback & is_long):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            tokens[span] = self._merge_by_heap(self._byte_tokens[data[span]].tolist())
        for content, token_id in self.specials.items():
            for word_idx in np.flatnonzero(
                pc.equal(words, pa.scalar(content, words.type))
            ):
                tokens[offsets[word_idx] : offsets[word_idx + 1]] = [token_id] + [
                    -1
                ] * (len(content) - 1)
        return to_list_array(
            counts_to_offsets(tokens >= 0)[offsets],
            tokens[tokens >= 0].astype(np.int32),
        )

    def speculate(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match, returning the token starting at each byte, or -1.

        All words traverse the trie in lockstep. On a mismatch, a word restarts from the root
        just after its last match.
        """
        tokens = np.full(len(data), -1)
        start, end = offsets[:-1], offsets[1:]
        cursor = start
        match_end = start
        node = np.zeros(len(start), np.int64)
        while len(start):
            edge = self._trie.get_indexer(node << 8 | data[np.minimum(cursor, end - 1)])
            node = np.where(cursor < end, edge + 1, 0)
            cursor = cursor + 1
            token = self._token_at[node]
            tokens[start[token >= 0]] = token[token >= 0]
            match_end = np.where(token >= 0, cursor, match_end)
            start = np.where(node, start, match_end)
            cursor = np.where(node, cursor, match_end)
            active = np.flatnonzero(start < end)
            start = start[active]
            end = end[active]
            node = node[active]
            cursor = cursor[active]
            match_end = match_end[active]
        return tokens

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose proposed tokens contain an incompatible pair."""
        starts = np.flatnonzero(tokens >= 0)
        word_idx = offsets_to_parent_indices(np.searchsorted(starts, offsets))
        pair_idx = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        left = tokens[starts[pair_idx]]
        right = tokens[starts[pair_idx + 1]]
        incompatible = (self._rank(left, right) < _NO_MERGE_RANK) | self._crossed(
            left, right
        )
        return (
            np.bincount(word_idx[pair_idx[incompatible]], minlength=len(offsets) - 1)
            > 0
        )

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(self._pair_keys)

    @cached_property
    def _rank_of_key(self) -> dict[int, int]:
        return {key: rank for rank, key in enumerate(self._pair_keys.tolist())}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left * self.size + right) & _NO_MERGE_RANK

    def _crossed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE merges across each pair's boundary before forming both tokens.

        Merges are undone in reverse rank order. After each step, the two subtokens at the
        boundary must not have a merge that precedes the undone one. Ties go to the leftmost merge.
        """
        crosses_boundary = np.zeros(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            left_rank = self._born[left]
            right_rank = self._born[right]
            active = np.flatnonzero(
                (np.maximum(left_rank, right_rank) >= 0) & ~crosses_boundary[pair_idx]
            )
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, self._right[left], left)[active]
            right = np.where(undo_left, right, self._left[right])[active]
            pair_idx = pair_idx[active]
            crosses_boundary[pair_idx] = self._rank(left, right) < rank_limit
        return crosses_boundary

    def _self_encoding(self, merges: np.ndarray) -> set[int]:
        """Return the tokens whose bytes encode back to the same token. No others are reachable."""
        reachable = set(self._byte_tokens.tolist())
        for left, right, merged in merges[
            ~self._crossed(merges[:, 0], merges[:, 1])
        ].tolist():
            if left in reachable and right in reachable:
                reachable.add(merged)
        return reachable

    def _build_trie(self, tokens: set[int], id_to_bytes: dict[int, bytes]) -> None:
        """Build a trie where edge ``n`` has key ``parent << 8 | byte`` and child node ``n + 1``."""
        edges: dict[int, int] = {}
        node_to_token = {}
        for token in tokens:
            node = 0
            for byte in id_to_bytes[token]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            node_to_token[node] = token
        self._trie = pd.Index(list(edges), np.int64)
        self._token_at = np.full(len(edges) + 1, -1, np.int32)
        self._token_at[list(node_to_token)] = list(node_to_token.values())

    def _merge_in_step(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        word_mask: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Re-encode the selected words in place, merging each one's lowest-rank pair per pass."""
        lengths = np.diff(offsets)[word_mask]
        positions = concat_ranges(offsets[:-1][word_mask], lengths)
        tokens[positions] = self._byte_tokens[data[positions]]
        ranks = np.append(
            self._rank(tokens[positions[:-1]], tokens[positions[1:]]), _NO_MERGE_RANK
        )
        while len(positions):
            word_offsets = counts_to_offsets(lengths)
            ranks[word_offsets[1:] - 1] = _NO_MERGE_RANK
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), word_offsets[:-1]
            )
            active = best >> 32 < _NO_MERGE_RANK
            merge_idx = best[active] & 0xFFFFFFFF
            tokens[positions[merge_idx]], tokens[positions[merge_idx + 1]] = (
                self._made[ranks[merge_idx]],
                -1,
            )
            ranks[merge_idx] = ranks[merge_idx - 1] = -1

            keep_mask = np.repeat(active, lengths)
            keep_mask[merge_idx + 1] = False
            positions = positions.compress(keep_mask)
            ranks = ranks.compress(keep_mask)
            lengths = lengths[active] - 1
            stale = np.flatnonzero(ranks[:-1] < 0)
            ranks[stale] = self._rank(
                tokens[positions[stale]], tokens[positions[stale + 1]]
            )

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Merge one word's byte tokens in rank order, marking consumed positions with -1."""
        size = len(tokens)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def rank_at(pos: int) -> int | None:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == size:
                return None
            return self._rank_of_key.get(
                tokens[pos] * self.size + tokens[next_pos[pos]]
            )

        heap = sorted(
            (rank, i) for i in range(size) if (rank := rank_at(i)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._made[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    if (rank := rank_at(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return tokens


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable non-space bytes map to themselves."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(remapped, 256))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without normalisation is supported")
