"""N-best encoding with the pieces of a SentencePiece model, and decoding.

A segmentation's score is the sum of its pieces' log probabilities. A forward
Viterbi pass over the lattice of pieces gives the best score up to each
position; these scores are the exact heuristic of a backward A-star search,
which meets complete segmentations in order of their scores.

No piece runs over the start of a word, so the lattice of a text falls apart
into those of its words. Each distinct word is searched once per task, and the
n best of a text are joined from those of its words. The new words of many texts
take the forward pass together, in arrays. Characters that no piece covers are
written as bytes, so decoding restores every text exactly.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loadstar.runtime import ship_package

# Scores are kept as whole millionths, so that ties are exact.
_UNIT = 1_000_000
# Words that a task remembers, at most: half of them since the last half was full.
_REMEMBERED = 100_000
# Texts whose encodings are held at once, and texts whose new words are segmented together.
_TEXTS, _TOGETHER = 1000, 100
# Words that go through arrays at once, and the longest of them. Fewer or longer ones are faster alone.
_FEWEST, _MOST, _LONGEST = 100, 4096, 64

ENCODED = (
    "ids array<int>, n_tokens int, score double, "
    "alternatives array<struct<score: double, edits: array<struct<at: int, dropped: int, ids: array<int>>>>>"
)


def default_model() -> str:
    """The piece model in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _word_pattern(pieces) -> str:
    """A pattern for the parts of a text that no piece connects: they begin at
    spaces, and at control characters that no piece holds."""
    joined = "\0".join(pieces)
    if re.search("[^ \0] ", joined):
        return "(?s).+"
    alone = "".join(re.escape(c) for c in "\n\t\r" if c not in joined)
    return f" +[^ {alone}]*|[{alone}]|[^ {alone}]+" if alone else " +[^ ]*|[^ ]+"


def _bytes_of(pieces: SentencePieceProcessor, i: int) -> bytes:
    """What piece ``i`` stands for in a text; control pieces stand for nothing."""
    if pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i):
        return b""
    return bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()


class _Trie:
    """The starts of all pieces as a trie in arrays. The child of a node for a
    character is at the node's ``base`` plus the character's code, if ``parent``
    names the node there."""

    def __init__(self, lattice: dict[str, tuple[int, tuple[int, ...]] | None]):
        nodes = {"": 0} | {text: k for k, text in enumerate(lattice, 1)}
        codes = {c: k for k, c in enumerate(sorted({text[-1] for text in lattice}))}
        self.other = len(codes)
        self.codes = np.full(0x110000, self.other, np.int32)
        self.codes[[ord(c) for c in codes]] = list(codes.values())
        self.scores = np.array([0] + [piece[0] if piece else 0 for piece in lattice.values()], np.int64)
        self.ids = np.array([-1] + [piece[1][0] if piece else -1 for piece in lattice.values()], np.int32)
        children = defaultdict(list)
        for text, node in nodes.items():
            if text:
                children[nodes[text[:-1]]].append((codes[text[-1]], node))
        # The nodes with most children choose their places first, while most are free.
        size, at = 8 * len(nodes), 0
        self.base = np.zeros(len(nodes), np.int32)
        taken: dict[int, tuple[int, int]] = {}
        for node, below in sorted(children.items(), key=lambda x: -len(x[1])):
            while any(at + code in taken for code, _ in below):
                at = (at + 7919) % size
            self.base[node] = at
            taken.update((at + code, (node, child)) for code, child in below)
            at = (at + 7919) % size
        self.parent, self.child = np.full(size + self.other + 1, -1, np.int32), np.zeros(size + self.other + 1, np.int32)
        places = list(taken)
        self.parent[places], self.child[places] = zip(*taken.values())
        # Whether a character is a piece by itself.
        single = np.zeros(self.other + 1, bool)
        for code, node in children[0]:
            single[code] = self.ids[node] >= 0
        self.single = single

    def segment(self, words: list[str]) -> Iterator[tuple[bytes, int, int] | None]:
        """For each of ``words`` what ``PieceEncoder.segment`` gives, or None if
        it has characters that are no pieces."""
        lengths, n = np.array([len(w) for w in words]), len(words)
        longest = int(lengths.max())
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        # A row for each position holds the words' characters there; past its end, a word has none that a piece goes on with.
        chars = np.full((n, longest + 1), self.other, np.int32)
        inside = np.arange(longest + 1) < lengths[:, None]
        chars[inside] = self.codes[points]
        covered = (self.single[chars] | ~inside).all(axis=1)
        chars = chars.T.ravel()

        # The pieces of each length, in the order of where they start.
        found = []
        start, node = np.arange(longest * n), np.zeros(longest * n, np.int32)
        for size in range(1, longest + 1):
            place = self.base[node] + chars[start + (size - 1) * n]
            goes_on = np.flatnonzero(self.parent[place] == node)
            if not len(goes_on):
                break
            start, node = start[goes_on], self.child[place[goes_on]]
            ends = np.flatnonzero(self.ids[node] >= 0)
            at, piece = start[ends], node[ends]
            found.append((size, at, self.scores[piece], self.ids[piece], np.searchsorted(at, np.arange(longest + 1) * n).tolist()))

        # The two best scores up to each position, and the piece that ends the best.
        best, second = np.full((2, (longest + 1) * n), -(10**18))
        best[:n] = 0
        last, came = np.zeros((2, (longest + 1) * n), np.int32)
        for k in range(longest):
            for size, at, scores, ids, bounds in found:
                part = slice(bounds[k], bounds[k + 1])
                if part.start == part.stop:
                    continue
                here, gain = at[part], scores[part]
                end = here + size * n
                score, before = best[here] + gain, best[end]
                better = score > before
                second[end] = np.where(better, np.maximum(before, second[here] + gain), np.maximum(second[end], score))
                best[end] = np.maximum(before, score)
                end = end[better]
                last[end], came[end] = ids[part][better], size

        at = lengths * n + np.arange(n)
        total, gap = best[at], best[at] - second[at]
        columns, counts = [], np.zeros(n, np.int64)
        while (left := (at >= n) & covered).any():
            columns.append(last[at])
            counts += left
            at = at - came[at] * n
        width = 4 * len(columns)
        packed = np.stack(columns[::-1], axis=1).tobytes() if columns else b""
        for k, (known, count, score, loss) in enumerate(zip(covered.tolist(), counts.tolist(), total.tolist(), gap.tolist()), 1):
            yield (packed[k * width - 4 * count : k * width], score, loss) if known else None


class PieceEncoder(dict):
    """Maps each word to its best segmentation: the ids, packed as 32-bit
    integers, the score, and how much the second best loses against it."""

    def __init__(self, model: bytes, n: int = 2):
        super().__init__()
        self.n = n
        self.older: dict[str, tuple[bytes, int, int]] = {}
        self.searched: dict[str, list[tuple[int, tuple[int, ...]]]] = {}
        pieces = SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        special = [pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i) for i in range(size)]
        plain = [i for i in range(size) if not special[i] and not pieces.is_byte(i)]
        scores = {i: pieces.get_score(i) for i in plain}
        if min(scores.values()) < -1000:
            # Merge ranks, not log probabilities: take them as ranks under Zipf's law.
            order = sorted(plain, key=lambda i: -scores[i])
            scores = {i: -math.log(rank + 2) for rank, i in enumerate(order)}
        self.byte_ids = {_bytes_of(pieces, i)[0]: i for i in range(size) if pieces.is_byte(i)}
        self.unknown = round((min(scores.values()) - 10) * _UNIT)
        # Every start of a piece is a key; those that are no piece themselves hold None.
        self.lattice: dict[str, tuple[int, tuple[int, ...]] | None] = {}
        texts = {i: pieces.id_to_piece(i).replace("▁", " ") for i in plain}
        for text in texts.values():
            for end in range(1, len(text)):
                self.lattice.setdefault(text[:end])
        for i, text in texts.items():
            self.lattice[text] = (round(scores[i] * _UNIT), (i,))
        self.words = re.compile(_word_pattern(texts.values()))
        self.trie: _Trie | None = None

    def forward(self, word: str) -> tuple[list[int], list[list[tuple[int, tuple]]]]:
        """The best score up to each position of ``word``, and the pieces that end
        there as (start, (score, ids))."""
        length, lookup = len(word), self.lattice.get
        best: list[int] = [0] + [-(10**18)] * length
        into: list[list[tuple[int, tuple]]] = [[] for _ in range(length + 1)]
        for start in range(length):
            here = best[start]
            if not lookup(word[start]):
                ids = tuple(self.byte_ids[b] for b in word[start].encode())
                into[start + 1].append((start, (self.unknown, ids)))
                if here + self.unknown > best[start + 1]:
                    best[start + 1] = here + self.unknown
            for end in range(start + 1, length + 1):
                piece = lookup(word[start:end], 0)
                if piece:
                    into[end].append((start, piece))
                    score = here + piece[0]
                    if score > best[end]:
                        best[end] = score
                elif piece == 0:
                    break
        return best, into

    def search(self, word: str) -> list[tuple[int, tuple[int, ...]]]:
        """The ``n`` best segmentations of ``word`` as (score, ids), best first,
        by A-star from its end: what a partial segmentation can still reach is
        exactly the forward score of its start."""
        if word in self.searched:
            return self.searched[word]
        best, into = self.forward(word)
        found, made = [], 0
        heap = [(-best[-1], len(word), 0, 0, None)]
        while heap and len(found) < self.n:
            total, end, _, after, rest = heapq.heappop(heap)
            if end == 0:
                ids: list[int] = []
                while rest is not None:
                    ids += rest[0]
                    rest = rest[1]
                found.append((-total, tuple(ids)))
                continue
            for start, (score, piece_ids) in into[end]:
                made += 1
                heapq.heappush(heap, (-(after + score + best[start]), start, made, after + score, (piece_ids, rest)))
        if len(self.searched) >= _REMEMBERED // 20:
            self.searched.clear()
        self.searched[word] = found
        return found

    def __missing__(self, word: str) -> tuple[bytes, int, int]:
        # Words that are met again move on to the newer half.
        entry = self.older.pop(word, None) or self.segment(word)
        if len(self) >= _REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[word] = entry
        return entry

    def segment(self, word: str) -> tuple[bytes, int, int]:
        """The best segmentation of ``word``: its packed ids, its score, and how
        much the second best loses against it."""
        # The forward pass without its lattice: the two best scores up to each
        # position, and the piece that ends the best.
        length, lookup = len(word), self.lattice.get
        best = [0] + [-(10**18)] * length
        second = [-(10**18)] * (length + 1)
        came = [0] * (length + 1)
        last: list[tuple[int, ...]] = [()] * (length + 1)
        for start in range(length):
            here, other = best[start], second[start]
            if not lookup(word[start]):
                score, end = here + self.unknown, start + 1
                if score > best[end]:
                    second[end] = max(best[end], other + self.unknown)
                    best[end], came[end], last[end] = score, start, tuple(self.byte_ids[b] for b in word[start].encode())
                elif score > second[end]:
                    second[end] = score
            for end in range(start + 1, length + 1):
                piece = lookup(word[start:end], 0)
                if piece:
                    score = here + piece[0]
                    if score > best[end]:
                        before, after = best[end], other + piece[0]
                        second[end] = before if before > after else after
                        best[end] = score
                        came[end] = start
                        last[end] = piece[1]
                    elif score > second[end]:
                        second[end] = score
                elif piece == 0:
                    break
        end, parts = length, []
        while end:
            parts.append(last[end])
            end = came[end]
        ids = array("i")
        for part in reversed(parts):
            ids.extend(part)
        return ids.tobytes(), best[-1], best[-1] - second[-1]

    def learn(self, words: set[str]) -> None:
        """Segment those of ``words`` that are new, together."""
        unmet = [w for w in words if w not in self]
        again = {w: self.older[w] for w in unmet if w in self.older}
        new = sorted((w for w in unmet if len(w) <= _LONGEST and w not in again), key=len)
        if len(new) < _FEWEST:
            return
        self.trie = self.trie or _Trie(self.lattice)
        if len(self) + len(again) + len(new) > _REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self.update(again)
        for start in range(0, len(new), _MOST):
            part = new[start : start + _MOST]
            self.update((word, entry) for word, entry in zip(part, self.trie.segment(part)) if entry)

    def encode_all(self, texts: list[str | None]) -> Iterator[tuple[bytes, float, list[tuple]]]:
        """``encode`` for each of ``texts``."""
        for start in range(0, len(texts), _TOGETHER):
            split = [self.words.findall(" " + text) if text else [] for text in texts[start : start + _TOGETHER]]
            self.learn(set(chain.from_iterable(split)))
            yield from map(self.join, split)

    def encode(self, text: str | None) -> tuple[bytes, float, list[tuple]]:
        """Packed ids of the best segmentation, its score, and the next ones, each
        with its score and its edits ``(at, dropped, ids)`` to the best: from token
        ``at`` on, ``dropped`` tokens give way to ``ids``."""
        return self.join(self.words.findall(" " + text) if text else [])

    def join(self, words: list[str]) -> tuple[bytes, float, list[tuple]]:
        """The encodings of the text that consists of ``words``."""
        if not words:
            return b"", 0.0, []
        found = list(map(self.__getitem__, words))
        packed, scores, gaps = zip(*found)
        score = sum(scores)
        ranked: list[tuple[int, tuple]] = [(0, ())]
        if self.n > 1:
            # The next best texts change the words that lose least.
            for at in sorted(range(len(words)), key=gaps.__getitem__)[: self.n - 1]:
                most = ranked[-1][0] if len(ranked) == self.n else math.inf
                if gaps[at] > most:
                    break
                first, *rest = self.search(words[at])
                more = [(loss, (*edits, (at, ids))) for d, edits in ranked for s, ids in rest if (loss := d + first[0] - s) <= most]
                ranked = sorted(ranked + more)[: self.n]
        others = []
        before = [0, *accumulate(map(len, packed))] if len(ranked) > 1 else []
        for loss, edits in ranked[1:]:
            others.append(((score - loss) / _UNIT, [(before[at] // 4, len(packed[at]) // 4, ids) for at, ids in sorted(edits)]))
        return b"".join(packed), score / _UNIT, others


_ENCODERS: dict[tuple[int, int], PieceEncoder] = {}


def _encoder(model, n: int) -> PieceEncoder:
    """The worker's encoder, which keeps the words it knows from task to task."""
    key = (hash(model.value), n)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(model.value, n)
    return _ENCODERS[key]


def _list_of(lists: list, values: pa.Array) -> pa.ListArray:
    """``values`` dealt to lists as long as ``lists``."""
    ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values)


def _as_column(alternatives: list[list[tuple]]) -> pa.ListArray:
    """The alternatives of some texts, built column by column."""
    each = [x for row in alternatives for x in row]
    edits = [x for _, changed in each for x in changed]
    ids = _list_of([x[2] for x in edits], pa.array([i for x in edits for i in x[2]], pa.int32()))
    changes = pa.StructArray.from_arrays([pa.array([x[0] for x in edits], pa.int32()), pa.array([x[1] for x in edits], pa.int32()), ids], ["at", "dropped", "ids"])
    scored = pa.StructArray.from_arrays([pa.array([x[0] for x in each], pa.float64()), _list_of([x[1] for x in each], changes)], ["score", "edits"])
    return _list_of(alternatives, scored)


_DECODERS: dict[int, pa.Array] = {}


def _decoder(model) -> pa.Array:
    """The bytes of each piece, kept by the worker from task to task."""
    key = hash(model.value)
    if key not in _DECODERS:
        pieces = SentencePieceProcessor(model_proto=model.value)
        _DECODERS[key] = pa.array([_bytes_of(pieces, i) for i in range(pieces.get_piece_size())], pa.binary())
    return _DECODERS[key]


def _texts_of(ids: pa.ListArray, bytes_of: pa.Array) -> pa.Array:
    """The texts of lists of ids, without the space that encoding puts before each."""
    parts = pa.ListArray.from_arrays(ids.offsets, bytes_of.take(ids.values))
    joined = pc.if_else(ids.is_valid(), pc.binary_join(parts, b""), pa.scalar(None, pa.binary()))
    try:
        whole = joined.cast(pa.string())
    except pa.ArrowInvalid:  # ids that no text was encoded to
        whole = pa.array([x if x is None else x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.string())
    return pc.utf8_slice_codeunits(whole, 1)


def _shared_model(spark, path: str | None):
    with open(path or default_model(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_pieces(documents: DataFrame, n: int = 2, text: str = "text", keep: tuple[str, ...] = ("doc_id",), model_path: str | None = None) -> DataFrame:
    """The columns ``keep`` of ``documents`` and the ``n`` best encodings of its
    texts: ``ids``, ``n_tokens`` and ``score`` of the best, and ``alternatives``,
    the next ones as edits to the best. Null and empty texts have no tokens, a
    score of 0 and no alternatives."""
    spark = documents.sparkSession
    ship_package(spark)
    model = _shared_model(spark, model_path)
    chosen = documents.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model, n)
        for whole in batches:
            for start in range(0, len(whole), _TEXTS):
                batch = whole.slice(start, _TEXTS)
                packed, scores, others = [], [], []
                for ids, score, rest in encoder.encode_all(batch.column(len(keep)).to_pylist()):
                    packed.append(ids)
                    scores.append(score)
                    others.append(rest)
                counts = np.array([len(x) // 4 for x in packed], np.int32)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                columns = [*batch.columns[:-1], ids, pa.array(counts), pa.array(scores, pa.float64()), _as_column(others)]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "ids", "n_tokens", "score", "alternatives"])

    return chosen.mapInArrow(run, f"{schema}, {ENCODED}" if schema else ENCODED)


def decode_pieces(encoded: DataFrame, ids: str = "ids", to: str = "text", model_path: str | None = None) -> DataFrame:
    """``encoded`` with the texts of its ``ids`` in column ``to``; null ids give null."""
    spark = encoded.sparkSession
    ship_package(spark)
    model = _shared_model(spark, model_path)

    @F.arrow_udf("string")
    def decoded(values: pa.Array) -> pa.Array:
        bytes_of = _decoder(model)
        parts = [_texts_of(pa.concat_arrays([values.slice(start, _TEXTS)]), bytes_of) for start in range(0, len(values), _TEXTS)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return encoded.withColumn(to, decoded(ids))
