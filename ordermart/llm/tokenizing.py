"""Byte-pair encoding of whole batches, each distinct word encoded once.

A pre-tokenizing pattern of the GPT family never lets a token reach across a
single space that follows a word, except that the space begins the next word.
So a text can be cut there, and a piece that a batch holds many times is encoded once.
The ids are those of encoding each text as a whole.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from ordermart.llm.words import IN_WORD, Words, bytes_of

#: The split pattern of the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII; next to it, the spaces of a text may group in other ways.
_OTHER_SPACE = re.compile("[%s]" % "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))))


class Tokenizer:
    """The vocabulary of a ``.tiktoken`` rank file; the first free id marks the end of a document."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.lengths = np.zeros(self.end + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.dtype = np.dtype(np.uint16 if self.end < 1 << 16 else np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids begin."""
        data, offsets = bytes_of(texts)
        if not len(data):
            return np.zeros(0, self.dtype), np.zeros(len(offsets), np.int64)
        inside = IN_WORD[data]
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 32) & inside[:-2] & inside[2:]
        begins = offsets[:-1][np.diff(offsets) > 0]
        # A space at the edge of a text has no neighbour there to tell how it groups.
        cut[begins] = False
        cut[offsets[1:][np.diff(offsets) > 0] - 1] = False
        for start, end in zip(offsets[:-1], offsets[1:]):
            part = data[start:end]
            if (part >= 0xC2).any() and _OTHER_SPACE.search(part.tobytes().decode()):
                cut[start:end] = False
        cut[begins] = True
        starts = np.flatnonzero(cut)
        pieces = Words(data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))
        _, one, which = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
        # Pieces that begin with a cut space can be encoded in one go; a text's first piece would join the one before it.
        opening = np.isin(starts[one], begins)
        order = np.argsort(opening, kind="stable")
        joined = int((~opening).sum())
        raw, low, high = data.tobytes(), pieces.starts[one], pieces.ends[one]
        ids = self._ids(b"".join(raw[low[i] : high[i]] for i in order[:joined]))
        sizes = (high - low)[order]
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(sizes[:joined])) + 1
        alone = [self._ids(raw[low[i] : high[i]]) for i in order[joined:]]
        ends = np.concatenate([ends, len(ids) + np.cumsum([len(x) for x in alone], dtype=np.int64)]).astype(np.int64)
        ids = np.concatenate([ids, *alone])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        which = place[which]
        first, count = np.append(0, ends[:-1])[which], np.diff(ends, prepend=0)[which]
        upto = np.append(0, np.cumsum(count))
        at = np.arange(upto[-1]) + np.repeat(first - upto[:-1], count)
        return ids[at], upto[pieces.first]

    def _ids(self, text: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(text.decode(), disallowed_special=()).astype(self.dtype)

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids[ids != self.end].tolist())


@cache
def load(path: str) -> Tokenizer:
    """A tokenizer that a Python process reads once."""
    return Tokenizer(path)


def default_tokenizer() -> str:
    """A byte-level vocabulary of 50,256 tokens in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
