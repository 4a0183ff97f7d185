"""SentencePiece encoding and decoding by a max-plus scan.

The best segmentation of a text into pieces maximises the sum of piece scores.
Texts are cut before each run of spaces, which no piece crosses; a longer
stretch without spaces is cut into chunks of fixed size. What one chunk tells
the next is only how far a piece reaches over the boundary, so a chunk is
summed up by a small matrix of best scores from each entry to each exit state.
Matrices combine associatively under (max, +). Once the boundary states are
known, every chunk is traced back by itself. All chunks of a slice of documents
advance together in numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from prlens.llm.units import UnitEncoder
from prlens.llm.wordspans import byte_slices, mix, ragged_positions

CHUNK = 64
UNKNOWN = -1e7             # score of a character that no piece has; it is written as its bytes
SPACE = "▁"
_NONE = -1e18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_scanners: dict[str, "PieceScanner"] = {}


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix products in which sums are maxima and products are sums."""
    out = np.full(np.broadcast_shapes(a.shape[:-2], b.shape[:-2]) + (a.shape[-2], b.shape[-1]), _NONE)
    for k in range(a.shape[-1]):
        np.maximum(out, a[..., :, k, None] + b[..., None, k, :], out=out)
    return np.maximum(out, _NONE)


def prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Product of each matrix with all before it, in a logarithmic number of steps."""
    total, step = matrices.copy(), 1
    while step < len(total):
        total[step:] = max_plus(total[:-step], total[step:])
        step *= 2
    return total


class PieceScanner:
    """Pieces and scores of a SentencePiece model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.longest = max(len(pieces[i]) for i in plain)
        crossing = [pieces[i] for i in plain if SPACE in pieces[i].lstrip(SPACE)]
        if crossing:
            raise ValueError(f"pieces with a space inside are not supported: {crossing[:3]}")
        prefixes: dict[str, tuple[int, float]] = {}
        for i in plain:
            for n in range(1, len(pieces[i])):
                prefixes.setdefault(pieces[i][:n], (-1, _NONE))
        prefixes.update({pieces[i]: (i, model.get_score(i)) for i in plain})
        hashes = np.array([self._hash(p) for p in prefixes], np.uint64)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._ids = np.array([i for i, _ in prefixes.values()], np.int32)[order]
        self._scores = np.array([s for _, s in prefixes.values()])[order]
        texts = [b"" if model.is_control(i) or model.is_unknown(i) else pieces[i].replace(SPACE, " ").encode()
                 for i in range(size)]
        for byte, i in enumerate(self.byte_ids):
            texts[i] = bytes([byte])
        self._bytes = np.frombuffer(b"".join(texts), np.uint8)
        self._lengths = np.array([len(x) for x in texts])
        self._at = np.cumsum(self._lengths) - self._lengths

    @staticmethod
    def _hash(piece: str) -> int:
        value = np.zeros(1, np.uint64)
        for c in piece:
            value = mix(value * _FACTOR + np.uint64(ord(c) + 1))
        return int(value[0])

    def _matches(self, chars: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the piece of each length from each character; ``room`` ends a stretch."""
        scores = np.full((self.longest, len(chars)), _NONE)
        ids = np.full((self.longest, len(chars)), -1, np.int32)
        at = np.arange(len(chars))
        value = np.zeros(len(chars), np.uint64)
        for n in range(self.longest):
            inside = room[at] > n
            at, value = at[inside], value[inside]
            if not len(at):
                break
            value = mix(value * _FACTOR + (chars[at + n] + np.uint64(1)))
            found = np.minimum(np.searchsorted(self._hashes, value), len(self._hashes) - 1)
            known = self._hashes[found] == value
            at, value, found = at[known], value[known], found[known]
            scores[n, at], ids[n, at] = self._scores[found], self._ids[found]
        unknown = ids[0] < 0
        scores[0, unknown] = UNKNOWN
        return scores, ids

    def segment(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best pieces of each stretch, and their number. A space is written as ``SPACE``."""
        chars = np.frombuffer("".join(stretches).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
        begins = np.cumsum(sizes) - sizes
        scores, ids = self._matches(chars, np.repeat(begins + sizes, sizes) - np.arange(len(chars)))

        # one lane per chunk and entry state; the first chunk of a stretch can only be entered at its beginning
        chunks = np.maximum(-(-sizes // CHUNK), 1)
        owner = np.repeat(np.arange(len(sizes)), chunks)
        number = ragged_positions(np.zeros(len(sizes), np.int64), chunks)
        base = begins[owner] + number * CHUNK
        length = np.minimum(begins[owner] + sizes[owner] - base, CHUNK)
        states = np.where(number > 0, self.longest, 1)
        chunk = np.repeat(np.arange(len(base)), states)
        entry = ragged_positions(np.zeros(len(base), np.int64), states)
        lane_of = np.cumsum(states) - states
        best, back = self._advance(base[chunk], length[chunk], entry, scores)

        # boundary states of stretches of several chunks, from the combined matrices
        enter, leave = np.zeros(len(base), np.int64), np.zeros(len(base), np.int64)
        last = length.copy()  # where the last piece that begins in the chunk begins, or the end of the chunk
        for stretch in np.flatnonzero(chunks > 1):
            own = np.flatnonzero(owner == stretch) if len(sizes) < 2 else np.arange(
                np.searchsorted(owner, stretch), np.searchsorted(owner, stretch, "right"))
            exits = [self._exits(best[lane_of[c]:lane_of[c] + states[c]], int(base[c]), int(length[c]), scores) for c in own]
            matrices = np.full((len(own), self.longest, self.longest), _NONE)
            for matrix, (value, _) in zip(matrices, exits):
                matrix[:len(value)] = value
            ahead = prefix_products(matrices)[:, 0]
            state = 0
            for i in range(len(own) - 1, -1, -1):
                before = ahead[i - 1] if i else np.where(np.arange(self.longest) == 0, 0.0, _NONE)
                leave[own[i]] = state
                enter[own[i]] = int(np.argmax(before + matrices[i][:, state]))
                last[own[i]] = exits[i][1][enter[own[i]], state]
                state = int(enter[own[i]])
        return self._trace(lane_of + enter, base, length, enter, leave, last, back, ids, chars, owner, len(sizes))

    def _advance(self, base, length, entry, scores):
        """Best score of reaching each position of each lane's chunk, and the length of the last piece."""
        best = np.full((len(base), CHUNK + 1), _NONE)
        back = np.zeros((len(base), CHUNK + 1), np.int8)
        lanes = np.argsort(-length, kind="stable")
        best[np.arange(len(base)), np.minimum(entry, CHUNK)] = 0
        ordered = -length[lanes]
        for t in range(1, int(length.max(initial=0)) + 1):
            on = lanes[:np.searchsorted(ordered, -t, "right")]
            top, size = best[on, t], np.zeros(len(on), np.int8)
            for n in range(1, min(self.longest, t) + 1):
                value = best[on, t - n] + scores[n - 1, base[on] + t - n]
                better = value > top
                top = np.where(better, value, top)
                size[better] = n
            best[on, t], back[on, t] = np.maximum(top, _NONE), size
        return best, back

    def _exits(self, best, base, length, scores):
        """Matrix of a chunk from entry to exit states, and where the piece that leaves the chunk begins."""
        out = np.full((len(best), self.longest), _NONE)
        begin = np.full((len(best), self.longest), length)
        out[:, 0] = best[:, length]
        for over in range(1, self.longest):
            for p in range(max(0, length + over - self.longest), length):
                value = best[:, p] + scores[length + over - p - 1, base + p]
                better = value > out[:, over]
                out[better, over], begin[better, over] = value[better], p
        return out, begin

    def _trace(self, lanes, base, length, enter, leave, last, back, ids, chars, owner, n):
        """Follow each chunk's best path from its exit to its entry."""
        places, found = [], []
        over = np.flatnonzero(leave > 0)
        places.append(base[over] + last[over])
        found.append(ids[length[over] + leave[over] - last[over] - 1, places[-1]])
        at, on = last.copy(), np.arange(len(base))
        while True:
            going = at[on] > enter[on]
            on = on[going]
            if not len(on):
                break
            size = back[lanes[on], at[on]].astype(np.int64)
            at[on] -= size
            places.append(base[on] + at[on])
            found.append(ids[size - 1, places[-1]])
        places, found = np.concatenate(places), np.concatenate(found)
        order = np.argsort(places)
        places, found = places[order], found[order]
        stretch = owner[np.searchsorted(base, places, "right") - 1]
        unknown = np.flatnonzero(found < 0)
        if len(unknown):
            spelled = [self.byte_ids[list(chr(int(c)).encode("utf-8", "replace"))] for c in chars[places[unknown]]]
            sizes = np.ones(len(found), np.int64)
            sizes[unknown] = [len(x) for x in spelled]
            begin = np.cumsum(sizes) - sizes
            found, stretch = np.repeat(found, sizes), np.repeat(stretch, sizes)
            for i, x in zip(begin[unknown], spelled):
                found[i:i + len(x)] = x
        return found, np.bincount(stretch, minlength=n)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of lists of ids; the space put before each text is taken off again."""
        sizes = self._lengths[ids]
        blob = self._bytes[ragged_positions(self._at[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        return [blob[a + 1 if blob[a:a + 1] == b" " else a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


def scanner(model_file: str) -> tuple[PieceScanner, UnitEncoder]:
    """The worker's scanner for a model file that every executor has."""
    if model_file not in _scanners:
        pieces = PieceScanner(model_file)

        def cuts(data: np.ndarray) -> np.ndarray:
            cut = np.zeros(len(data), bool)
            cut[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
            return cut

        _scanners[model_file] = pieces, UnitEncoder(
            lambda units: pieces.segment([unit.replace(" ", SPACE) for unit in units]), cuts)
    return _scanners[model_file]


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ``ids``, ``exact``): piece ids of each whole text, and whether they decode to the same text.

    A null or empty text has no ids. ``SPACE`` in a text is read as a space, as
    SentencePiece does, so such a text is not exact.
    """

    def encode(batches):
        pieces, encoder = scanner(model_file)
        for batch in batches:
            for part in byte_slices(batch, text):
                texts = pc.fill_null(part.column(text), "")
                spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(
                    " ", pc.replace_substring(texts, SPACE, " "), ""))
                ids, offsets = encoder(spaced)
                exact = pc.equal(pa.array(pieces.decode(ids, offsets), pa.string()), texts.cast(pa.string()))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(key), lists, exact], [key, "ids", "exact"])

    return docs.select(key, text).mapInArrow(
        encode, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>, exact boolean")
