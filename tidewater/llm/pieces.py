"""SentencePiece BPE encoding and decoding with a max-plus scan over long texts.

A sequence of pieces is the BPE encoding of its text exactly if every two
neighbours are: encoding the text of both gives the same two pieces.  This turns
encoding into a best-path search over the text, in which a step costs nothing if
the neighbours fit and minus infinity if not, and exactly one path stays finite.

A giant text is cut into chunks at any character.  A boundary state is a piece
that reaches or crosses the cut.  Each chunk yields the matrix of best weights
from its first boundary's states to its last boundary's.  The matrices combine
associatively under (max, +), which fixes the state at every cut, and each chunk
is then traced back on its own.

Pieces never continue past a space, so ordinary texts are encoded word by word: all
different words of a slice of texts are merged together, one merge of each at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import SentencePieceProcessor

from tidewater.llm.words import mixed, range_hashes, slices

SPACE = "▁"
GIANT = 65_536
CHUNK = 8_192
LONG_WORD = 200
KNOWN_FITS = 400_000
# Words are merged in tables of these widths, so that short words don't carry the length of long ones.
WIDTHS = [6, 10, 16, 32, 64]


class State(NamedTuple):
    """A piece and the position where it ends."""

    end: int
    piece: str


class PieceModel:
    """Encoder and decoder for a BPE model file with byte fallback."""

    def __init__(self, model: bytes):
        lib = SentencePieceProcessor(model_proto=model)
        ids = range(lib.get_piece_size())
        self.ids = {lib.id_to_piece(i): i for i in ids if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        self.scores = {p: lib.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [lib.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for i in ids:
            if lib.is_control(i):
                self.bytes[i] = b""
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        self.fitting: dict[tuple[str, str], bool] = {}

        # A symbol is a piece id or, for a character that is no piece, its code point behind all ids.
        self.size = len(ids)
        self.symbols = np.arange(self.size, self.size + sys.maxunicode + 2, dtype=np.int32)
        for p, i in self.ids.items():
            if len(p) == 1:
                self.symbols[ord(p)] = i
        symbol = lambda p: int(self.symbols[ord(p)]) if len(p) == 1 else self.ids.get(p)
        pairs = {}
        for p, i in self.ids.items():
            for cut in range(1, len(p)):
                a, b = symbol(p[:cut]), symbol(p[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = i
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[k] for k in sorted(pairs)], np.int32)
        self.merit = np.full(self.size + 1, -np.inf, np.float32)  # the last entry stands for no piece
        self.merit[list(self.ids.values())] = list(self.scores.values())

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best-scored neighbours first."""
        parts, score = list(text), self.scores.get
        best = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while best and (top := max(best)) > -np.inf:
            at = best.index(top)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del best[at]
            if at:
                best[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(best):
                best[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before``; with an empty ``before``, whether it can begin a text."""
        known = self.fitting.get((before, piece))
        if known is None:
            if len(self.fitting) > KNOWN_FITS:
                self.fitting.clear()
            known = self.fitting[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return known

    def to_ids(self, pieces: list[str]) -> np.ndarray:
        out: list[int] = []
        for p in pieces:
            i = self.ids.get(p)
            out += [i] if i is not None else [self.byte_ids[b] for b in p.encode()]
        return np.array(out, np.int32)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that two neighbouring symbols merge into, or ``size`` if there is none."""
        keys = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.joined[at], self.size)

    def merged_words(self, table: np.ndarray) -> np.ndarray:
        """Merge the best-scored neighbours of every row until none is left; rows are symbols padded with the padding symbol."""
        out = np.full_like(table, self.symbols[-1])
        rows, pairs = np.arange(len(table)), self.pair(table[:, :-1], table[:, 1:])
        while len(rows):
            merit = self.merit[pairs] if pairs.shape[1] else np.full((len(rows), 1), -np.inf)
            top = merit.argmax(axis=1)
            going = merit[np.arange(len(rows)), top] > -np.inf
            if not going.all():
                out[rows[~going], : table.shape[1]] = table[~going]
                rows, table, pairs, top = rows[going], table[going], pairs[going], top[going]
            if not len(rows):
                break
            each, width = np.arange(len(rows)), table.shape[1] - 1
            table[each, top] = pairs[each, top]
            stays = np.ones(table.shape, bool)
            stays[each, top + 1] = False
            table = table[stays].reshape(len(each), width)
            pairs = pairs[stays[:, 1:]].reshape(len(each), width - 1)
            left, right = np.flatnonzero(top > 0), np.flatnonzero(top < width - 1)
            pairs[left, top[left] - 1] = self.pair(table[left, top[left] - 1], table[left, top[left]])
            pairs[right, top[right]] = self.pair(table[right, top[right]], table[right, top[right] + 1])
        return out

    def flat_ids(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols, and how many each has: a character that is no piece has one for every byte."""
        others, which = np.unique(symbols[symbols >= self.size], return_inverse=True)
        spelled = [[self.byte_ids[b] for b in chr(c - self.size).encode()] for c in others.tolist()]
        lengths = np.array([len(x) for x in spelled], np.int64)
        begin, count = symbols.astype(np.int64), np.ones(len(symbols), np.int64)
        begin[symbols >= self.size] = (self.size + np.cumsum(lengths) - lengths)[which]
        count[symbols >= self.size] = lengths[which]
        source = np.concatenate([np.arange(self.size), *spelled]).astype(np.int32)
        return source[ranges(begin, count)], count

    def encode(self, texts: list[str], giant: int = GIANT, chunk: int = CHUNK) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts one after another, and how many each text has."""
        spaced = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        code = np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(t) for t in spaced], np.int64)
        stop = np.cumsum(lengths)
        space = code == ord(SPACE)
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        for i in np.flatnonzero(lengths > giant):
            begins[stop[i] - lengths[i] : stop[i]] = False
        begins[(stop - lengths)[lengths > 0]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(code))[: len(start)]
        _, first, word = np.unique(range_hashes(mixed(code + np.uint64(1)), start, end), return_index=True, return_inverse=True)
        start, size = start[first], (end - start)[first]

        found, owner, lower = [], [], 0
        for width in WIDTHS:
            some = np.flatnonzero((size > lower) & (size <= width))
            lower = width
            at = start[some, None] + np.arange(width)
            inside = np.arange(width) < size[some, None]
            table = np.where(inside, self.symbols[code[np.minimum(at, len(code) - 1)]], self.symbols[-1]) if len(some) else np.zeros((0, width), np.int32)
            table = self.merged_words(table)
            filled = table != self.symbols[-1]
            ids, count = self.flat_ids(table[filled])
            found.append(ids)
            owner.append(np.repeat(np.repeat(some, filled.sum(axis=1)), count))
        for i in np.flatnonzero(size > lower):
            text = code[start[i] : start[i] + size[i]].tobytes().decode("utf-32-le")
            found.append(self.to_ids(self.scanned(text, chunk) if len(text) > LONG_WORD else self.merged(text)))
            owner.append(np.full(len(found[-1]), i))
        ids, owner = np.concatenate(found), np.concatenate(owner)
        ids = ids[np.argsort(owner, kind="stable")]
        count = np.bincount(owner, minlength=len(size))
        begin = np.cumsum(count) - count
        total = np.concatenate([[0], np.cumsum(count[word])])
        bounds = total[np.searchsorted(np.flatnonzero(begins), np.concatenate([[0], stop]))]
        return ids[ranges(begin[word], count[word])], np.diff(bounds)

    def decode(self, ids: np.ndarray) -> str:
        table = self.bytes
        return b"".join([table[i] for i in ids.tolist()]).decode(errors="replace").removeprefix(" ")

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """Texts of many id lists at once, copied from one buffer that holds all pieces."""
        sizes = np.array([len(b) for b in self.bytes])
        ids, counts = lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        begin = (np.cumsum(sizes) - sizes)[ids]
        length = sizes[ids]
        ends = np.cumsum(counts)
        first = (ends - counts)[counts > 0]
        source = np.frombuffer(b"".join(self.bytes) + b" ", np.uint8)
        first = first[(source[begin[first]] == 32) & (length[first] > 0)]
        begin[first] += 1  # the space that encoding puts before every text
        length[first] -= 1
        stop = np.concatenate([[0], np.cumsum(length)])
        data = source[ranges(begin, length)]
        offsets = stop[np.concatenate([[0], ends])]
        try:
            data.tobytes().decode()
            whole = not ((data[offsets[offsets < len(data)]] & 0xC0) == 0x80).any()
        except UnicodeDecodeError:
            whole = False
        if not whole:
            return pa.array([None if x.values is None else self.decode(x.values.to_numpy()) for x in lists], pa.string())
        texts = pa.Array.from_buffers(pa.string(), len(lists), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
        return pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.string()))

    def states(self, text: str, cut: int) -> list[State]:
        """Every piece that ends at the cut or crosses it."""
        if not cut:
            return [State(0, "")]
        ends = range(cut, min(len(text), cut + self.longest - 1) + 1) if cut < len(text) else [cut]
        return [State(e, text[s:e]) for e in ends for s in range(max(0, e - self.longest), cut) if e - s == 1 or text[s:e] in self.ids]

    def lattice(self, text: str, first: list[State], last: list[State]) -> dict[int, dict[str, int]]:
        """For each position up to the last states, the pieces that end there and a bit for each first state that leads to them."""
        begin, stop = min(s.end for s in first), max(s.end for s in last)
        at: dict[int, dict[str, int]] = {i: {} for i in range(begin, stop + 1)}
        for i, s in enumerate(first):
            if s.end <= stop:
                at[s.end][s.piece] = at[s.end].get(s.piece, 0) | 1 << i
        cut = begin  # pieces of this chunk begin at or behind its first cut
        for end in range(begin + 1, stop + 1):
            for start in range(max(cut, end - self.longest), end):
                piece = text[start:end]
                if at[start] and (end - start == 1 or piece in self.ids):
                    bits = 0
                    for before, own in at[start].items():
                        if own | bits != bits and self.fits(before, piece):
                            bits |= own
                    if bits:
                        at[end][piece] = at[end].get(piece, 0) | bits
        return at

    def scanned(self, text: str, chunk: int) -> list[str]:
        """Pieces of a giant text by the max-plus scan."""
        cuts = [0, *range(chunk, len(text) - chunk // 2, chunk), len(text)]
        states = [self.states(text, c) for c in cuts]
        matrices = []
        for first, last in zip(states, states[1:]):
            at = self.lattice(text, first, last)
            matrices.append(np.array([[0.0 if at[s.end].get(s.piece, 0) >> i & 1 else -np.inf for s in last] for i in range(len(first))]))
        forward = [np.zeros(1)]
        for m in matrices:
            forward.append(combined(forward[-1][None], m)[0])
        chosen = [int(np.argmax(forward[-1]))]
        for before, m in zip(forward[-2::-1], matrices[::-1]):
            chosen.append(int(np.argmax(before + m[:, chosen[-1]])))
        out: list[str] = []
        for first, last, a, b in zip(states, states[1:], chosen[::-1], chosen[-2::-1]):
            out += self.traced(text, first[a], last[b])
        return out

    def traced(self, text: str, first: State, last: State) -> list[str]:
        """The pieces behind one state up to and with another."""
        at = self.lattice(text, [first], [last])
        pieces, state = [], last
        while state.end > first.end:
            pieces.append(state.piece)
            start = state.end - len(state.piece)
            state = State(start, next(p for p in at[start] if self.fits(p, state.piece)))
        return pieces[::-1]


def ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` consecutive positions from each ``begin``, one after another."""
    stop = np.cumsum(count)
    return np.repeat(begin - (stop - count), count) + np.arange(stop[-1] if len(stop) else 0)


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product: the best weight from each state of ``a`` over the shared boundary to each state of ``b``."""
    return (a[:, :, None] + b[None]).max(axis=1)


@lru_cache(maxsize=4)
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode(text: Column, model_file: str, giant: int = GIANT, chunk: int = CHUNK) -> Column:
    """Piece ids of a whole text, as the model file's own library gives them.  NULL and empty texts give an empty array."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _loaded(model)
        for batch in batches:
            found, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for part in slices(batch):
                whole, ends = part.data.tobytes(), part.offsets.tolist()
                own, count = pieces.encode([whole[a:b].decode() for a, b in zip(ends, ends[1:])], giant, chunk)
                found.append(own)
                counts.append(count)
            offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))

    return ids(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text of piece ids; NULL stays NULL."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf(StringType())
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _loaded(model)
        for batch in batches:
            yield pa.concat_arrays([pieces.decode_all(batch.slice(at, 500)) for at in range(0, max(1, len(batch)), 500)])

    return texts(ids)
