"""Texts cut into words without copying, and a table that encodes each distinct word once.

A piece is a word with the white space before it, or the punctuation that ends a word.  No
tokenizer rule used here joins characters across such a cut, so encoding the pieces gives the
same ids as the whole text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
# Punctuation that special tokens don't hold, and that begins no contraction.
_STOP = np.zeros(256, bool)
_STOP[list(b'!"#$%&()*,.:;?')] = True
# Texts with white space outside ASCII stay in one piece: a run of blanks must not be cut.
_OTHER_BLANK = "[\u0085   -     　]"

# The tokenizer's answer takes several hundred bytes a word, so it is asked for so many words at a time.
WORDS_AT_ONCE = 4_096


def small_batches(batches: Iterable[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in batches of about ``size`` bytes, so that work on them fits in memory."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All pieces of an Arrow string array, and where each text's pieces begin and end.

    Null counts as empty; an empty text has no pieces.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    cuts = offsets - offsets[0]
    begins = _BLANK[data]
    begins[1:] &= ~begins[:-1].copy()
    begins[1:] |= _LETTER[data[:-1]] & _STOP[data[1:]]
    for i in np.flatnonzero(pc.match_substring_regex(texts, _OTHER_BLANK).to_numpy(zero_copy_only=False)):
        begins[cuts[i]:cuts[i + 1]] = False
    begins[cuts[:-1][np.diff(cuts) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data))
    return pieces, np.searchsorted(starts, cuts)


class WordTable:
    """Ids of every distinct piece met so far; ``limit`` pieces are kept before it starts anew."""

    def __init__(self, tokenizer_path: str, limit: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        pieces, bounds = cut_pieces(texts)
        coded = pieces.dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.numbers) > self.limit:
            self._clear()
        new = [w for w in words if w not in self.numbers]
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at:at + WORDS_AT_ONCE]
            for word, code in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.numbers[word] = len(self.numbers)
                self.ids.extend(code.ids)
                self.ends.append(len(self.ids))
        table, ends = np.array(self.ids, np.uint32), np.array(self.ends, np.int64)
        number = np.fromiter((self.numbers[w] for w in words), np.int64, len(words))
        at = number[coded.indices.to_numpy()] if len(words) else np.empty(0, np.int64)
        lengths = ends[at + 1] - ends[at]
        total = np.concatenate(([0], np.cumsum(lengths)))
        ids = table[np.repeat(ends[at] - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[bounds]
