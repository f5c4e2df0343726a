"""Length-limited canonical Huffman codes, with vectorised encoding and decoding for batches of sequences."""

from __future__ import annotations

import numpy as np

from quoteflow.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

# A code plus its offset within its first byte (up to 7 bits) must fit in 32 bits.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` from id frequencies. Unused ids get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"Cannot code {len(used_ids)} ids in {max_bits} bits; the most allowed is {MAX_CODE_BITS}."
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[ids_by_frequency]

    leaf_masks, packages = [], weights[:0]
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        leaf_masks.append(order < len(weights))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_frequency[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths, ordered by length and then by id.

    Each sequence is byte-aligned and split into blocks of ``block_ids`` ids. A block can be decoded independently
    from its checkpoint, which is its bit offset within the sequence.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int) -> None:
        self.lengths = lengths
        self.block_ids = block_ids
        self.longest = int(lengths.max(initial=1))
        self._ids = np.flatnonzero(lengths)[
            np.argsort(lengths[lengths > 0], kind="stable")
        ]
        # Each code fills every decoding table entry whose index has that code as a prefix.
        self._entries = 1 << self.longest - lengths[self._ids]
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._ids] = (
            lengths_to_offsets(self._entries)[:-1].astype(np.uint64)
            << 64 - self.longest
        )

    def blocks(self, counts: np.ndarray) -> np.ndarray:
        """Return the number of blocks for each sequence length in ``counts``."""
        return -(-counts // self.block_ids)

    def encode(
        self, ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode sequences of lengths ``counts``, returning the bytes, sequence byte offsets and block checkpoints."""
        id_offsets = lengths_to_offsets(counts)
        ids = ids.astype(np.intp)
        bit_offsets = lengths_to_offsets(self.lengths[ids])
        n_blocks = self.blocks(counts)
        seq_starts = np.repeat(id_offsets[:-1], n_blocks)
        checkpoints = (
            bit_offsets[
                seq_starts
                + concat_ranges(np.zeros_like(n_blocks), n_blocks) * self.block_ids
            ]
            - bit_offsets[seq_starts]
        )

        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[id_offsets]) + 7) // 8)
        bit_offsets = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[id_offsets[:-1]], counts
        )
        # A code starts in one 32-bit word and may overflow into the next.
        word_indices = bit_offsets >> 5
        run_starts = find_run_starts(word_indices)
        word_pairs = np.add.reduceat(
            self._left_aligned[ids] >> (bit_offsets & 31).view(np.uint64), run_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[run_starts]] = word_pairs >> 32
        words[word_indices[run_starts] + 1] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of :meth:`encode` into ids, vectorised across blocks with one table lookup per id."""
        n_blocks = self.blocks(counts)
        bit_offsets = np.repeat(8 * byte_offsets[:-1], n_blocks) + checkpoints
        n_remaining = (
            np.repeat(counts, n_blocks)
            - concat_ranges(np.zeros_like(n_blocks), n_blocks) * self.block_ids
        )
        table = np.repeat(
            (self._ids << 5 | self.lengths[self._ids]).astype(np.uint32), self._entries
        )
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        lookahead = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )

        n_steps = min(self.block_ids, counts.max(initial=0))
        entries = np.empty((n_steps, len(bit_offsets)), np.uint32)
        for step in range(n_steps):
            # Short blocks read past their end; the extra ids are masked out below.
            peeked = (
                lookahead.take(bit_offsets >> 3, mode="clip")
                << (bit_offsets & 7).astype(np.uint32)
                >> 32 - self.longest
            )
            entries[step] = table.take(peeked, mode="clip")
            bit_offsets += entries[step] & 31
        return entries.T[np.arange(n_steps) < n_remaining[:, None]] >> 5
