"""SentencePiece encoding with sampled segmentations, and lossless decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.arrow_text import SpanHashes, blocks, mix
from transitlake.session import ship_package

SHARPNESS = 0.8
"""Exponent of the piece probabilities: 0 draws all segmentations alike, large
values draw the likeliest only."""

CACHED_WORDS = 90_000
"""Lattices kept by a Python worker; beyond it they are built anew."""

NEW_WORDS = 8_000
"""Lattices are built for so many words at once, which bounds the memory for it."""

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD1B54A32D192ED03


class Pieces:
    """The vocabulary of a SentencePiece model, over bytes.

    The marker for a space is a real space here, so the marker's own character in
    a text isn't taken for one: like every character without a piece it becomes
    byte pieces.  A piece weighs by its rank in the model's scores (Zipf).
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(n)]
        is_byte = np.array([sp.is_byte(i) for i in range(n)])
        self.raw = [b"" if special[i] else bytes([int(sp.id_to_piece(i)[3:5], 16)]) if is_byte[i]
                    else sp.id_to_piece(i).replace("▁", " ").encode() for i in range(n)]
        if is_byte.sum() != 256:
            raise ValueError("the model needs byte fallback: one piece for each byte")
        self.as_arrow = pa.array(self.raw, pa.large_binary())
        self.byte_ids = np.zeros(256, np.int32)
        for i in np.flatnonzero(is_byte):
            self.byte_ids[self.raw[i][0]] = i
        rank = np.argsort(np.argsort([-sp.get_score(i) for i in range(n)], kind="stable"))
        self.weight = -SHARPNESS * np.log(rank + 2.0)
        self.weight[is_byte] = -SHARPNESS * np.log(n + 2.0)
        self.by_length = {}
        words = [i for i in range(n) if self.raw[i] and not is_byte[i]]
        size = np.array([len(self.raw[i]) for i in words])
        for length in np.unique(size):
            ids = np.array(words)[size == length]
            data = np.frombuffer(b"".join(self.raw[i] for i in ids), np.uint8)
            at = np.arange(len(ids)) * length
            hashes = SpanHashes(data).of(at, at + length)
            order = np.argsort(hashes)
            some = np.zeros(1 << 16, bool)  # by the hash's last bits: rules most spans out at once
            some[hashes & np.uint64(0xFFFF)] = True
            self.by_length[int(length)] = hashes[order], ids[order], some


class Lattices:
    """Piece lattices of words, filtered forward, ready to be sampled backward.

    Nodes are byte positions; node numbers run on over all words.  The edges into
    a node lie together, and ``reach`` holds the node number plus the cumulative
    probability, so that any number of words draw their edges at once.
    """

    def __init__(self, pieces: Pieces):
        self.pieces, self.number = pieces, {}
        self.last = np.zeros(0, np.int64)  # by word
        self.is_first = np.zeros(0, bool)  # by node
        self.into = np.zeros(0, np.int64)  # by node, its first edge
        self.reach, self.source, self.piece = np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def add(self, words: list[bytes]) -> None:
        data = np.frombuffer(b" " + b" ".join(words), np.uint8)
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(size)
        begin = np.repeat(ends - size, size)  # of the word, by byte
        end = np.repeat(ends, size)
        gap = np.repeat(np.arange(len(words)), size)  # a word has one node more than bytes
        hashes, at = SpanHashes(data), np.arange(len(data))
        lead = np.where(data < 0xC0, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
        bare = (data & 0xC0) != 0x80  # characters that no single piece covers
        starts, stops, ids = [], [], []
        for length, (known, known_ids, some) in self.pieces.by_length.items():
            s = at[at + length <= end]
            h = hashes.of(s, s + length)
            maybe = some[h & np.uint64(0xFFFF)]
            s, h = s[maybe], h[maybe]
            k = np.minimum(np.searchsorted(known, h), len(known) - 1)
            hit = known[k] == h
            s, k = s[hit], k[hit]
            bare[s[lead[s] == length]] = False
            starts.append(s), stops.append(s + length), ids.append(known_ids[k])
        for i in range(4):
            s = at[bare & (lead > i)] + i
            s = s[s < len(data)]
            starts.append(s), stops.append(s + 1), ids.append(self.pieces.byte_ids[data[s]])
        start, stop, piece = map(np.concatenate, (starts, stops, ids))
        word = gap[start]
        source, target = start + word, stop + word
        order = np.lexsort((target, stop - begin[start]))
        source, target, piece = source[order], target[order], piece[order]
        step = (stop - begin[start])[order]

        total = np.full(len(data) + len(words), -np.inf)  # log of the summed weights of all ways to a node
        total[ends - size + np.arange(len(words))] = 0
        weight = self.pieces.weight[piece]
        way = np.empty(len(piece))
        bounds = np.append(np.flatnonzero(np.diff(step, prepend=-1)), len(step))
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            way[lo:hi] = total[source[lo:hi]] + weight[lo:hi]
            first = np.flatnonzero(np.diff(target[lo:hi], prepend=-1))
            total[target[lo:hi][first]] = np.logaddexp.reduceat(way[lo:hi], first)

        order = np.argsort(target, kind="stable")
        source, target, piece = source[order], target[order], piece[order]
        share = np.exp(way[order] - total[target])
        first = np.flatnonzero(np.diff(target, prepend=-1))
        summed = np.cumsum(share)
        before = np.repeat(summed[first] - share[first], np.diff(np.append(first, len(target))))
        share = np.clip(summed - before, 0, 1)
        share[np.append(first[1:], len(target)) - 1] = 1

        shift = len(self.is_first)
        is_first = np.zeros(len(total), bool)
        is_first[ends - size + np.arange(len(words))] = True
        self.number.update(zip(words, range(len(self.last), len(self.last) + len(words))))
        self.last = np.append(self.last, ends + np.arange(len(words)) + shift)
        self.is_first = np.append(self.is_first, is_first)
        self.into = np.append(self.into, np.searchsorted(target, np.arange(len(total))) + len(self.piece))
        self.reach = np.append(self.reach, target + shift + share)
        self.source = np.append(self.source, source + shift)
        self.piece = np.append(self.piece, piece.astype(np.int32))

    def sample(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of each word in order, and their number by word, drawn by its seed."""
        at, active, found = self.last[words], np.arange(len(words)), []
        count = np.zeros(len(words), np.int64)
        while len(active):
            draw = mix(seeds[active] + np.uint64((len(found) + 1) * _STEP % (1 << 64))) >> np.uint64(11)
            drawn = at + draw * 2.0**-53
            edge = self.into[at]
            on = np.flatnonzero(self.reach[edge] <= drawn)
            while len(on):  # few edges lead into a node
                edge[on] += 1
                on = on[self.reach[edge[on]] <= drawn[on]]
            found.append((active, self.piece[edge]))
            count[active] += 1
            at = self.source[edge]
            on = ~self.is_first[at]
            active, at = active[on], at[on]
        ends = np.cumsum(count)
        out = np.empty(int(count.sum()), np.int32)
        for step, (who, piece) in enumerate(found):  # from the last piece to the first
            out[ends[who] - 1 - step] = piece
        return out, count


_MODELS: dict[bytes, Lattices] = {}


def _lattices(model: bytes) -> Lattices:
    """One for each Python worker and model."""
    if model not in _MODELS or len(_MODELS[model].number) > CACHED_WORDS:
        old = _MODELS.pop(model, None)
        _MODELS[model] = Lattices(old.pieces if old else Pieces(model))
    return _MODELS[model]


def add_words(lattices: Lattices, words: list[bytes]) -> None:
    """Adds those that aren't there yet."""
    new = list(dict.fromkeys(w for w in words if w not in lattices.number))
    for at in range(0, len(new), NEW_WORDS):
        lattices.add(new[at : at + NEW_WORDS])


def encode(texts: pa.Array, seeds: np.ndarray, model: bytes) -> pa.ListArray:
    """Piece ids of each text; null stays null.  A row's seed alone decides its draws."""
    words = [t.as_buffer().to_pybytes().split(b" ") if t.is_valid and len(t.as_buffer()) else [] for t in texts.cast(pa.binary())]
    flat = [w for row in words for w in row]
    per_row = np.fromiter(map(len, words), np.int64, len(words))
    lattices = _lattices(model)
    add_words(lattices, flat)
    number = np.fromiter(map(lattices.number.__getitem__, flat), np.int64, len(flat))
    place = np.arange(len(flat)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    ids, count = lattices.sample(number, mix(np.repeat(seeds.view(np.uint64), per_row) + place.astype(np.uint64) * _GOLDEN))
    to = np.append(0, np.cumsum(count))[np.append(0, np.cumsum(per_row))]
    return pa.ListArray.from_arrays(pa.array(to.astype(np.int32)), pa.array(ids), mask=texts.is_null())


def decode(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    """The texts that piece ids stand for; null stays null."""
    flat = pieces.as_arrow.take(ids.flatten())
    ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)))
    at = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset :][ends] if len(flat) else np.zeros(len(ends), np.int64)
    data = flat.buffers()[2].to_pybytes() if len(flat) else b""
    return pa.array([None if null else data[a + 1 : b].decode() for a, b, null in  # without the space before the first word
                     zip(at[:-1].tolist(), at[1:].tolist(), ids.is_null().to_pylist())], pa.string())


def encode_documents(docs: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """``doc_id, pieces, n_pieces, lossless`` for every row of ``docs``.

    A space is put before the text, as SentencePiece does, and words are cut at
    spaces, which no piece crosses; the text isn't normalised.  For each word the
    weights of all segmentations are summed forward over its lattice, then one is
    drawn backward, so every segmentation comes as often as its weight says.  The
    draws depend on ``seed``, doc_id and the word's place only: a rerun, another
    partitioning or a lost executor give the same pieces.

    ``lossless`` tells whether the decoded pieces equal the text.  A null text has
    null pieces, an empty one none; repeated rows get equal pieces; other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text", 1 << 20):
            ids = encode(b["text"], b["seed"].to_numpy(zero_copy_only=False).astype(np.int64), model.value)
            same = pc.equal(decode(ids, _lattices(model.value).pieces), b["text"].cast(pa.string()))
            yield pa.RecordBatch.from_arrays([b["doc_id"], ids, pc.list_value_length(ids), same],
                                             ["doc_id", "pieces", "n_pieces", "lossless"])

    return docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("seed")).mapInArrow(
        run, "doc_id bigint, pieces array<int>, n_pieces int, lossless boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, pieces``."""
    ship_package(encoded.sparkSession)
    with open(model_file, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["doc_id"], decode(b["pieces"], pieces)], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id bigint, text string")
