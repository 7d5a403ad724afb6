"""SentencePiece encoding and decoding of whole text columns.

Encoding finds the best path through each word's pieces (Viterbi) for many words at once: words of
equal length form a matrix of characters, hashes of their substrings are looked up among the sorted
piece keys, and the best piece that ends at each position is kept as a backpointer. With a unigram
model the best path has the largest sum of scores. With a BPE model, a piece may follow another only
if merging by rank would have left the two apart; one path meets this, and it is the one that
merging gives. Each distinct word is worked out once and then copied to where it occurs.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tablecraft.llm.words import RUN_BYTES, bytes_of, mix, unused_name

SPACE = "▁"
KNOWN_WORDS = 800_000
_FAR = np.iinfo(np.int64).max
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def _prefix_sums(chars: np.ndarray) -> np.ndarray:
    """Running polynomial sums along the rows, from which the hash of any substring follows."""
    total = np.zeros((len(chars), chars.shape[1] + 1), dtype=np.uint64)
    np.cumsum(mix(chars + 1) * _powers(_BASE, chars.shape[1])[:-1], axis=1, out=total[:, 1:])
    return total


class _KeyTable:
    """Values by sorted 64-bit keys. A table of the keys' upper bits turns most absent keys away first."""

    BITS = np.uint64(44)

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.upper = np.zeros(1 << 20, dtype=bool)
        self.upper[keys >> self.BITS] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flat positions of the keys that are present, and their values."""
        where = np.flatnonzero(self.upper[keys >> self.BITS])
        some = keys.ravel()[where]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        hit = self.keys[at] == some
        return where[hit], self.values[at[hit]]


class PieceModel:
    """A SentencePiece model (unigram or BPE) as arrays that NumPy can search."""

    def __init__(self, proto: bytes):
        model = SentencePieceProcessor(model_proto=proto)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.scores = np.array([model.get_score(i) for i in range(size)], dtype=np.float32)
        self.unknown = model.unk_id()
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        usable = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any(SPACE in self.pieces[i].lstrip(SPACE) for i in usable):
            raise ValueError("the model has pieces that span words")
        # BPE models score a piece by its rank, a whole number; unigram models by a log probability
        self.merging = bool(np.all(self.scores[usable] == np.round(self.scores[usable])))
        self.unknown_score = np.float32(self.scores[usable].min() - 10)
        self.spelled = [self._bytes(i, model) for i in range(size)]
        self.longest = max(len(self.pieces[i]) for i in usable)
        if self.merging:
            usable = self._merges(usable)
        keys = np.array([self._key(self.pieces[i]) for i in usable], dtype=np.uint64)
        self.ids = _KeyTable(keys, np.array(usable))
        self.known: dict[int, bytes] = {}
        self.met, self.answers = np.zeros(1 << 20, dtype=np.uint64), np.zeros(1 << 20, dtype=bool)

    def _bytes(self, i: int, model: SentencePieceProcessor) -> bytes:
        if model.is_byte(i):
            return bytes([int(self.pieces[i][3:5], 16)])
        return b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else self.pieces[i].replace(SPACE, " ").encode()

    @staticmethod
    def _key(piece: str) -> int:
        return int(_prefix_sums(np.array([[ord(c) for c in piece]], dtype=np.uint64))[0, -1])

    def _merges(self, usable: list[int]) -> list[int]:
        """Ranks, the two parts each piece is last merged from, and the piece every pair of pieces gives.

        Returns the pieces that merging can produce.
        """
        ids = {self.pieces[i]: i for i in usable}
        size = len(self.pieces) + 1  # the last stands for characters without a piece
        self.rank = np.full(size, -1, dtype=np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        made = []
        for text, i in ids.items():
            parts = list(text)
            while len(parts) > 2:
                ranked = [(-self.scores[ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
                if not ranked:
                    break
                k = min(ranked)[1]
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 2 and all(p in ids for p in parts):
                self.rank[i], self.left[i], self.right[i] = -self.scores[i], ids[parts[0]], ids[parts[1]]
            if len(parts) == 1 or self.rank[i] >= 0:
                made.append(i)
        pairs = {
            ids[t[:k]] * size + ids[t[k:]]: -int(self.scores[i])
            for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids
        }
        self.pairs = _KeyTable(self._pair_keys(np.array(list(pairs))), np.array(list(pairs.values())))
        return made

    @staticmethod
    def _pair_keys(pairs: np.ndarray) -> np.ndarray:
        return pairs.astype(np.uint64) * np.uint64(_BASE)

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging by rank leaves the border between neighbours a and b in place.

        Goes back through the merges that made the two: the border falls if, at any time, the pieces
        next to it could merge before either was taken up by its own merge.
        """
        apart = np.ones(len(a), dtype=bool)
        limit = np.full(len(a), _FAR)
        rows = np.arange(len(a))
        a, b = a.copy(), b.copy()
        while len(rows):
            where, ranks = self.pairs.find(self._pair_keys(a * len(self.rank) + b))
            falls = np.zeros(len(rows), dtype=bool)
            falls[where[ranks < limit[where]]] = True
            apart[rows[falls]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~falls & (np.maximum(ra, rb) >= 0)
            rows, a, b, ra, rb = rows[go], a[go], b[go], ra[go], rb[go]
            first = ra > rb
            # of equal merges the leftmost comes first
            limit = np.where(first, ra, rb + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return apart

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """`_apart`, with the answers for pairs met before taken from a table of fixed size."""
        key = self._pair_keys(a * len(self.rank) + b)
        slot = key >> _KeyTable.BITS
        new = np.flatnonzero(self.met[slot] != key)
        answer = self.answers[slot]
        if len(new):
            answer[new] = self._apart(a[new], b[new])
            self.met[slot[new]] = key[new]
            self.answers[slot[new]] = answer[new]
            same = self.met[slot[new]] == key[new]  # two new pairs may want one slot: the one stored keeps it
            self.answers[slot[new[same]]] = answer[new[same]]
        return answer

    def best_paths(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all rows of characters end to end, and how many each row has. Characters without a piece get -1 - code point."""
        n, length = chars.shape
        sums, back = _prefix_sums(chars), _powers(_BACK, length)
        score = np.full((n, length + 1), -np.inf, dtype=np.float32)
        score[:, 0] = 0
        piece = np.full((n, length + 1), -1, dtype=np.int64)
        step = np.zeros((n, length + 1), dtype=np.int64)
        none = len(self.pieces)
        gains = np.zeros(none + 1, np.float32) if self.merging else np.append(self.scores, self.unknown_score)
        for end in range(1, length + 1):
            start = np.arange(max(0, end - self.longest), end)
            where, found = self.ids.find((sums[:, end : end + 1] - sums[:, start]) * back[start])
            row, begin = where // len(start), start[where % len(start)]
            lone = np.ones(n, dtype=bool)
            lone[row[begin == end - 1]] = False
            lone = np.flatnonzero(lone)
            row, begin = np.append(row, lone), np.append(begin, np.full(len(lone), end - 1))
            found = np.append(found, np.full(len(lone), none))
            reached = score[row, begin] > -np.inf
            row, begin, found = row[reached], begin[reached], found[reached]
            if self.merging:
                apart = (begin == 0) | self._stay_apart(piece[row, begin], found)
                row, begin, found = row[apart], begin[apart], found[apart]
            total = score[row, begin] + gains[found]
            if not self.merging:  # the largest sum is stored last; of equal sums, that of the longest piece
                order = np.argsort(total[::-1], kind="stable")
                row, begin, found, total = (x[::-1][order] for x in (row, begin, found, total))
            score[row, end], piece[row, end], step[row, end] = total, found, begin
        ends = np.zeros((n, length + 1), dtype=bool)
        live, end = np.arange(n), np.full(n, length)
        while live.size:
            ends[live, end] = True
            end = step[live, end]
            live, end = live[end > 0], end[end > 0]
        row, end = np.nonzero(ends)
        path = piece[row, end]
        return np.where(path == none, -1 - chars[row, end - 1].astype(np.int64), path), np.bincount(row, minlength=n)

    def _spell(self, path: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The ids of each row as bytes of 32-bit integers; characters without a piece become the ids of their bytes."""
        ends = np.cumsum(counts)
        flat, begins = path.astype(np.int32).tobytes(), ends - counts
        rows = [flat[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist())]
        for i in np.unique(np.searchsorted(ends, np.flatnonzero(path < 0), "right")).tolist():
            ids: list[int] = []
            for p in path[begins[i] : ends[i]].tolist():
                ids += [p] if p >= 0 else [self.byte_ids.get(b, self.unknown) for b in chr(-1 - p).encode()]
            rows[i] = array("i", ids).tobytes()
        return rows

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        filled = [(SPACE + t.replace(" ", SPACE)) if t else "" for t in texts]
        chars = np.frombuffer("".join(filled).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in filled])]).astype(np.int64)
        space = chars == ord(SPACE)
        begins = np.ones(len(chars), dtype=bool)
        begins[1:] = space[1:] & ~space[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins)
        length = np.diff(np.append(start, len(chars)))
        sums = _prefix_sums(chars[None, :])[0]
        keys = mix((sums[start + length] - sums[start]) * _powers(_BACK, len(chars))[start] + length.astype(np.uint64))
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = np.array([k for k, key in enumerate(keys.tolist()) if key not in self.known], dtype=np.int64)
        sizes = length[first[new]]
        for size in np.unique(sizes):
            group = new[sizes == size]
            for some in np.array_split(group, max(1, len(group) * int(size) // 50_000)):
                path, counts = self.best_paths(chars[start[first[some]][:, None] + np.arange(size)])
                self.known.update(zip(keys[some].tolist(), self._spell(path, counts)))
        found = [self.known[k] for k in keys.tolist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), dtype=np.int32)
        per_word = sizes[which]
        ends = np.cumsum(per_word)
        at = np.repeat((np.cumsum(sizes) - sizes)[which] - (ends - per_word), per_word) + np.arange(per_word.sum())
        counts = np.diff(np.concatenate([[0], ends])[np.searchsorted(start, offsets)])
        return flat[at], counts

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


_MODELS: dict[bytes, PieceModel] = {}


def _model(proto: bytes) -> PieceModel:
    """The model, built once in each Python process."""
    if proto not in _MODELS:
        _MODELS.clear()
        _MODELS[proto] = PieceModel(proto)
    return _MODELS[proto]


def _runs(column: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts, about RUN_BYTES in each run."""
    sizes = np.cumsum([len(x) for x in column.to_pylist()])
    cuts = np.unique(np.searchsorted(sizes, np.arange(RUN_BYTES, (sizes[-1] if len(sizes) else 0) + RUN_BYTES, RUN_BYTES), "right"))
    low = 0
    for high in [*cuts.tolist(), len(column)]:
        if high > low:
            yield column.slice(low, high - low)
            low = high


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Adds each text's piece ids as array<int> in `out`. Null and empty texts get an empty array.

    The model file is read by the driver and travels with the tasks; a vocabulary is a few hundred
    kilobytes. All other columns are kept; one named `out` is replaced.
    """
    with open(model_file, "rb") as f:
        proto = f.read()
    docs = docs.drop(out)
    schema = T.StructType([*docs.schema, T.StructField(out, T.ArrayType(T.IntegerType()))])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(proto)
        for batch in batches:
            done = 0
            for texts in _runs(batch.column(batch.num_columns - 1)):
                ids, counts = model.encode([t.decode("utf-8", "replace") for t in texts.to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids))
                rows = batch.slice(done, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists], names=names)
                done += len(texts)

    return docs.select("*", bytes_of(F.col(text)).alias(unused_name(docs))).mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Adds the text that the ids in `ids` stand for. A null or empty array gives an empty text."""
    with open(model_file, "rb") as f:
        proto = f.read()
    encoded = encoded.drop(out)
    schema = T.StructType([*encoded.schema, T.StructField(out, T.StringType())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(proto)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                texts = [model.decode(x or []) for x in rows.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=names)

    return encoded.mapInArrow(run, schema)
