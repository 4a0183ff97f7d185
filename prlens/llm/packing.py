"""Pack tokenised documents into training sequences of a fixed length.

Each partition packs its documents online in bounded space: a fixed number of
windows stays open, a document's tokens go to the window they fit best, and
when none has room the fullest is topped up and emitted. At the end the
leftover windows are merged; the last tokens fill sequences whose lengths are
powers of two, so no padding is needed.
"""

from __future__ import annotations

import base64
import json
import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from prlens.llm.units import UnitEncoder
from prlens.llm.wordspans import IS_SPACE, byte_slices

SEQUENCE = 2048
OPEN_WINDOWS = 8
END_ID = 1
RANKS = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[str, UnitEncoder] = {}


def byte_bpe(rank_file: str, tokenizer_file: str) -> UnitEncoder:
    """Byte-level BPE ids of whole texts.

    The split pattern never joins a word to the white space after it, so texts
    are cut before each run of white space. The added tokens of the tokenizer
    file have no white space; where a text contains one, it gets its own id.
    """
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(tokenizer_file, encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def encode_units(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [encoding.encode(unit, allowed_special="all") for unit in units]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum())), sizes

    def cuts(data: np.ndarray) -> np.ndarray:
        space = IS_SPACE[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = space[1:] & ~space[:-1]
        return cut & ~_after_wide_space(data)

    return UnitEncoder(encode_units, cuts)


def _after_wide_space(data: np.ndarray) -> np.ndarray:
    """Positions that may follow a white-space character outside ASCII (in UTF-8)."""
    after = np.zeros(len(data), bool)
    after[2:] = (data[:-2] == 0xC2) & np.isin(data[1:-1], (0x85, 0xA0))
    after[3:] |= np.isin(data[:-3], (0xE1, 0xE2, 0xE3)) & np.isin(data[1:-2], (0x80, 0x81, 0x9A))
    return after


def encoder_in(tokenizer_dir: str) -> UnitEncoder:
    """The worker's encoder for the tokenizer files in a folder that every executor has."""
    if tokenizer_dir not in _encoders:
        _encoders[tokenizer_dir] = byte_bpe(*(os.path.join(tokenizer_dir, name) for name in (RANKS, TOKENIZER)))
    return _encoders[tokenizer_dir]


class OpenWindows:
    """Bounded-space best-fit packing of one partition.

    A piece is [document, start, ids, document length]. ``add`` and ``finish``
    yield finished sequences as lists of pieces.
    """

    def __init__(self, size: int = SEQUENCE, windows: int = OPEN_WINDOWS):
        self.size, self.limit = size, windows
        self.open: list[tuple[int, list]] = []  # free room and pieces

    def add(self, doc, ids: np.ndarray):
        total, start = len(ids), 0
        while total - start >= self.size:
            yield [(doc, start, ids[start:start + self.size], total)]
            start += self.size
        if start < total:
            yield from self._place(doc, start, ids[start:], total)

    def _place(self, doc, start: int, ids: np.ndarray, total: int):
        fits = [(free, i) for i, (free, _) in enumerate(self.open) if free >= len(ids)]
        if fits:
            free, i = min(fits)
            pieces = self.open[i][1]
            pieces.append((doc, start, ids, total))
            self.open[i] = free - len(ids), pieces
            if free == len(ids):
                yield self.open.pop(i)[1]
            return
        if len(self.open) == self.limit:
            free, pieces = self.open.pop(min(range(self.limit), key=lambda i: self.open[i][0]))
            pieces.append((doc, start, ids[:free], total))
            yield pieces
            start, ids = start + free, ids[free:]
        self.open.append((self.size - len(ids), [(doc, start, ids, total)]))

    def finish(self):
        pieces = [piece for _, window in sorted(self.open, key=lambda x: x[0]) for piece in window]
        self.open = []
        left = sum(len(ids) for _, _, ids, _ in pieces)
        room, current = 0, []
        for doc, start, ids, total in pieces:
            while len(ids):
                if not room:
                    room = min(self.size, 1 << (left.bit_length() - 1))
                    left -= room
                taken = ids[:room]
                current.append((doc, start, taken, total))
                start, ids, room = start + len(taken), ids[len(taken):], room - len(taken)
                if not room:
                    yield current
                    current = []


def pack_documents(docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token sequences of at most ``SEQUENCE`` ids, one row per piece of a document.

    Columns: the key, ``start`` (ids of the document before the piece),
    ``length``, ``tokens`` (the ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every document
    ends with ``END_ID``; a null or empty text is that id alone. Documents are
    packed with others of their input partition, a repeated row is packed again,
    and an empty table gives no rows.
    """

    def pack(batches):
        encode = encoder_in(tokenizer_dir)
        windows = OpenWindows()
        sequence = TaskContext.get().partitionId() << 40

        def rows(sequences):
            nonlocal sequence
            columns = [[] for _ in range(7)]
            for pieces in sequences:
                offset = 0
                for doc, start, ids, total in pieces:
                    for column, value in zip(columns, (doc, start, len(ids), ids.tobytes(), total, sequence, offset)):
                        column.append(value)
                    offset += len(ids)
                sequence += 1
            kinds = (key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        names = [key, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
        key_type = pa.int64()
        for batch in batches:
            key_type = batch.schema.field(key).type
            for part in byte_slices(batch, text):
                ids, offsets = encode(part.column(text))
                done = []
                for doc, a, b in zip(part.column(key).to_pylist(), offsets[:-1], offsets[1:]):
                    done.extend(windows.add(doc, np.append(ids[a:b], END_ID).astype("<u4")))
                yield rows(done)
        yield rows(windows.finish())

    return docs.select(key, text).mapInArrow(
        pack, f"`{key}` {docs.schema[key].dataType.simpleString()}, start long, length long, tokens binary, "
              "doc_tokens long, sequence_id long, offset long")
