"""Token ids of texts, by a byte-level BPE vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from statweave.llm.shingles import text_bytes

VOCABULARY = "byte_bpe_50k.json"
#: Words whose ids a process remembers. Beyond that it starts anew, so memory stays bounded.
REMEMBERED = 1_000_000
#: Texts are encoded in slices of about this many bytes: each distinct piece in a slice is looked up once.
SLICE_BYTES = 8_000_000

# A token never spans the place between a visible character and the white space after it, so a text can be
# encoded piece by piece. Pieces begin with ASCII white space that follows a visible character.
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: The last three bytes of other white space characters; the first is 0 for those of two bytes.
_WIDE_SPACE = np.array([int.from_bytes(chr(c).encode()) for c in range(0x80, 0x3001) if chr(c).isspace()])
_FOLLOWS = re.compile(r"[\t-\r ].*[\S\x1c-\x1f]", re.DOTALL)  # pieces that can stand behind one another


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts ``data[offsets[i]:offsets[i + 1]]`` begin."""
    space = _SPACE[data]
    starts = np.zeros(len(data), dtype=bool)
    starts[1:] = space[1:] & ~space[:-1]
    wide = np.flatnonzero(starts[1:] & (data[:-1] >= 0x80)) + 1
    last = data[wide - 1].astype(np.int64) | data[wide - 2].astype(np.int64) << 8
    three = last | data[np.maximum(wide - 3, 0)].astype(np.int64) << 16
    starts[wide[np.isin(last, _WIDE_SPACE) | np.isin(three, _WIDE_SPACE)]] = False
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(starts)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Encodes texts to ids without special tokens; the ids of frequent words are looked up, not computed again."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.size = self.tokenizer.get_vocab_size()
        # Byte-level tokens are written with one character for each byte.
        self.n_bytes = np.zeros(self.size, dtype=np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.n_bytes[i] = len(token)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        for data, offsets in text_bytes(texts, SLICE_BYTES):
            starts = _piece_starts(data, offsets)
            buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(np.ascontiguousarray(data))]
            pieces = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
            ids, n_ids = self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
            which = pieces.indices.to_numpy()
            n = n_ids[which]
            ends = np.cumsum(n)
            shift = (np.cumsum(n_ids) - n_ids)[which] - (ends - n)
            ids = ids[np.repeat(shift, n) + np.arange(n.sum())]
            bounds = np.append(0, ends)[np.searchsorted(starts, offsets)]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                yield ids[a:b]

    def _ids_of(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces behind one another, and how many each has."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        self._learn([p for p in pieces if p not in self.known])
        found = [self.known[p] for p in pieces]
        return np.frombuffer(b"".join(found), dtype=np.uint32), np.array([len(x) // 4 for x in found], dtype=np.int64)

    def _learn(self, new: list[str]) -> None:
        """Encode pieces, a thousand at a time as one text; their byte lengths tell whose the ids are."""
        follow, alone = [], []
        for p in new:
            (follow if _FOLLOWS.fullmatch(p) else alone).append(p)
        lots = [[p] for p in alone] + [follow[i : i + 1000] for i in range(0, len(follow), 1000)]
        texts = ["".join(lot) for lot in lots]
        for lot, encoding in zip(lots, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, dtype=np.uint32)
            ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum([len(p.encode()) for p in lot])) + 1
            start = 0
            for piece, end in zip(lot, ends.tolist(), strict=True):
                self.known[piece] = ids[start:end].tobytes()
                start = end


@cache
def encoder(path: str) -> Encoder:
    """This process's encoder for a vocabulary file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the cores belong to other tasks
    return Encoder(path)
