"""Byte-level BPE: vocabulary loading, pre-tokenization and encoding."""

import heapq
import json
import re
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickledger.llm.arrays import to_binary_array, bounds_from_sizes, concat_ranges
from clickledger.llm.texts import SPACE, Texts, classify_code_points

# Contraction suffixes that, together with their leading apostrophe, form separate words.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_IS_WHITESPACE = partial(pc.match_substring_regex, pattern=r"[\t-\r\x{85}\pZ]")
_LETTER, _NUMBER, _BLANK, _OTHER = range(4)
# Vectorized merging is quadratic in word length, so longer words are encoded individually.
_SHORT_WORD_BYTES = 48


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, each merge's rank and result, and special tokens."""

    pieces: dict[int, bytes]
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    specials: dict[bytes, int]
    # `merges` as three rows (sorted pairs, ranks, merged ids), ending in a "no merge" sentinel.
    _merge_table: np.ndarray = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        merges = sorted((a << 32 | b, *merge) for (a, b), merge in self.merges.items())
        table = np.array([*merges, [np.iinfo(np.int64).max] * 3], np.int64)
        object.__setattr__(self, "_merge_table", table.T.copy())

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file. Raises `ValueError` unless it is plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(
                f"{path} is not a byte-level BPE without further processing"
            )
        ids = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        char_to_byte = _byte_alphabet()
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        special_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        pieces = {token_id: text for text, token_id in special_tokens.items()}
        for piece, token_id in ids.items():
            if token_id not in pieces:
                pieces[token_id] = bytes(char_to_byte[character] for character in piece)
        return cls(
            pieces,
            [
                ids[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ],
            {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)},
            special_tokens,
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest integer dtype that fits every token id."""
        return np.min_scalar_type(max(self.pieces))

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by repeatedly merging the pair with the lowest rank, leftmost first.

        A heap of pairs over a linked list keeps this fast for a word of any length.
        """
        if word in self.specials:
            return [self.specials[word]]
        get_merge = self.merges.get
        ids = [None, *map(self.byte_ids.__getitem__, word), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (merge, pos)
            for pos, pair in enumerate(pairwise(ids))
            if (merge := get_merge(pair))
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_merge((ids[pos], ids[right])) is not merge:
                continue
            ids[pos], ids[right] = merge[1], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if merge := get_merge((ids[left], ids[next_pos[left]])):
                    heapq.heappush(heap, (merge, left))
        return [token_id for token_id in ids if token_id is not None]

    def encode_words(self, words: Texts) -> pa.Array:
        """Encode a batch of words as `encode_word` would, with the ids packed as `id_type`."""
        column = to_binary_array(words.data, words.bounds)
        starts = words.bounds[:-1]
        sizes = np.diff(words.bounds)
        ids = np.array(self.byte_ids, np.int64).take(words.data)
        is_special = pc.is_in(column, pa.array(list(self.specials), column.type))
        needs_fallback = is_special.to_numpy(zero_copy_only=False) | (
            sizes > _SHORT_WORD_BYTES
        )
        for i in np.flatnonzero(needs_fallback):
            encoded = self.encode_word(column[i].as_py())
            ids[starts[i] : starts[i] + len(encoded)], sizes[i] = encoded, len(encoded)
        # A merge shortens a word by one, so the next pass picks it up. Unmerged words are done.
        for size in range(sizes.max(initial=0, where=~needs_fallback), 1, -1):
            word_indices = np.flatnonzero((sizes == size) & ~needs_fallback)
            sizes[word_indices] -= self._merge_once(ids, starts[word_indices], size)
        packed = ids[concat_ranges(starts, sizes)].astype(self.id_type)
        return to_binary_array(packed, bounds_from_sizes(sizes)).cast(pa.binary())

    def _merge_once(self, ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """Merge the best pair of each `size`-token word in place; return a mask of merged words."""
        pairs, ranks, merged_ids = self._merge_table
        rows = ids[starts[:, None] + np.arange(size)]
        pair_keys = rows[:, :-1] << 32 | rows[:, 1:]
        merge_indices = np.searchsorted(pairs, pair_keys)
        merge_indices[pairs[merge_indices] != pair_keys] = -1
        best_pos = ranks[merge_indices].argmin(axis=1)
        best_merge = merge_indices[np.arange(len(best_pos)), best_pos]
        has_merge = best_merge >= 0
        left = (starts + best_pos)[has_merge]
        tail = concat_ranges(left + 1, size - 2 - best_pos[has_merge])
        ids[left], ids[tail] = merged_ids[best_merge[has_merge]], ids[tail + 1]
        return has_merge


def split_words(
    texts: Texts, special_tokens: tuple[bytes, ...]
) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize texts, returning the words to encode separately and each text's word bounds.

    A word is a special token, a contraction, a run of letters, digits or other symbols with at most
    one leading space, or a run of whitespace (excluding its last character if a word follows).
    """
    code_points, offsets = texts.characters()
    classes = classify_code_points(
        code_points, pc.utf8_is_alpha, pc.utf8_is_numeric, _IS_WHITESPACE
    )
    special_starts, special_ends = np.searchsorted(
        offsets, _special_spans(texts, special_tokens)
    )
    is_hard_boundary = np.zeros(len(offsets), bool)
    is_hard_boundary[
        np.concatenate(
            [np.searchsorted(offsets, texts.bounds), special_starts, special_ends]
        )
    ] = True

    is_last_whitespace = (
        (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_hard_boundary[1:-1]
    )
    is_start = is_hard_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & ~(
        is_last_whitespace & (code_points[:-1] == SPACE)
    )
    is_start[:-2] |= is_last_whitespace

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter))
                & ~is_hard_boundary[matches + i]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    is_start[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )

    word_offsets = offsets[is_start]
    return to_binary_array(texts.data, word_offsets), np.searchsorted(
        word_offsets, texts.bounds
    )


def _special_spans(texts: Texts, special_tokens: tuple[bytes, ...]) -> np.ndarray:
    """Return the byte offsets of special tokens as two rows: starts and ends."""
    longest_first = sorted(special_tokens, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)))
    raw = texts.data.tobytes()
    text_ranges = pairwise(texts.bounds.tolist()) if special_tokens else ()
    spans = [
        match.span()
        for start, end in text_ranges
        for match in pattern.finditer(raw, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes: printable non-space bytes are themselves, others start at U+0100."""
    printable = {
        chr(byte): byte
        for byte in range(256)
        if chr(byte).isprintable() and byte != SPACE
    }
    remapped = (byte for byte in range(256) if chr(byte) not in printable)
    return printable | {chr(256 + i): byte for i, byte in enumerate(remapped)}


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, model_options))
        )
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
