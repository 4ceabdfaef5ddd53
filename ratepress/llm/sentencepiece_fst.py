"""SentencePiece encoding and decoding as shortest paths of a weighted transducer.

The model file compiles into three parts: the normaliser (a space becomes ▁,
with a dummy one in front), an arc for each piece, and byte fallback for
characters that no piece has.  Composed with a text they form a lattice whose
tropical-semiring shortest path is the encoding.

* Unigram models weigh an arc with its piece's negative log probability.
* BPE models have no such weights: an arc costs nothing where the merges of its
  piece and the piece before it never reach across their border, and infinity
  elsewhere.  Exactly one path is then finite: the one that merging yields.

No piece reaches across certain borders, such as those between words, so the
lattice falls apart there.  Each part's path is found once and kept.
"""

import hashlib
import math
import os
import re
from collections import Counter
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from ratepress.llm.common import read_table

SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6  # piece types of the model format
UNIGRAM, BPE = 1, 2  # model types
KEPT_PATHS, KEPT_PAIRS = 250_000, 200_000  # entries of a task's two caches, about 50 and 20 MB


def part_rule(pieces) -> re.Pattern:
    """A pattern whose matches cut any text into parts that no piece reaches across.

    Parts begin at spaces and where letters and signs meet, but not beside the few
    characters, such as the underscore, whose pieces mix letters and signs.
    """
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        return re.compile(r"(?s:.+)")
    mixed = {(a, b) for p in pieces for a, b in zip(p, p[1:]) if a != SPACE and a.isalnum() != b.isalnum()}
    sticky = {"_"}
    while mixed := {m for m in mixed if not sticky & set(m)}:
        often = Counter(c for m in mixed for c in m)
        sticky.add(max(often, key=lambda c: (often[c], c)))
    no = re.escape("".join(sorted(sticky)))
    return re.compile(rf"{SPACE}*+[^\W{no}]++(?![{no}])|{SPACE}*+[^\w{SPACE}{no}]++(?![{no}])"
                      rf"|{SPACE}*[^{SPACE}]+|{SPACE}+")


class Transducer:
    """A compiled model: `encode` gives piece ids as little-endian int32 bytes, `decode` the text."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trainer = proto.normalizer_spec, proto.trainer_spec
        if trainer.model_type not in (UNIGRAM, BPE) or rules.precompiled_charsmap or trainer.treat_whitespace_as_suffix:
            raise ValueError("only unigram and BPE models with the identity normaliser are supported")
        if any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.dummy_prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.bpe, self.fallback = trainer.model_type == BPE, trainer.byte_fallback
        self.pieces = [p.piece for p in proto.pieces]
        self.score = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.surface = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                        else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL
                        else trainer.unk_surface.encode() if p.type == UNKNOWN else b"" for p in proto.pieces]
        # Arcs by text; None marks the beginnings of longer pieces.
        self.arcs: dict = {}
        for i, p in enumerate(proto.pieces):
            if p.type == NORMAL:
                self.arcs[p.piece] = i
                for n in range(1, len(p.piece)):
                    self.arcs.setdefault(p.piece[:n])
        self.unknown_cost = 10 - min(self.score.values(), default=0)
        self.part = part_rule(self.score)
        self.paths: dict = {}
        self.pairs: dict = {}
        if self.bpe:
            self._compile_merges()

    # ---------------------------------------------------------------- BPE borders

    def merge(self, text: str) -> tuple[list[str], dict]:
        """Merge characters by score, leftmost first: the pieces left, and the halves of each piece made."""
        parts, made = list(text), {}
        while True:
            found = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not found:
                return parts, made
            _, i = min(found)
            made[parts[i] + parts[i + 1]] = parts[i:i + 2]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _compile_merges(self) -> None:
        """For each piece, the parts that stand at its left and right end and the costs at which they merge on."""
        self.left, self.right = {}, {}
        for piece in sorted(self.score, key=len):
            parts, made = self.merge(piece)
            if len(parts) > 1:
                self.arcs[piece] = None  # merging never yields it
                continue
            plain = all(-self.score[h] < -self.score[p] for p, halves in made.items() for h in halves if len(h) > 1)
            if not plain:
                continue
            for ends, side in ((self.left, 0), (self.right, 1)):
                chain, at, cost = [], piece, math.inf
                while True:
                    chain.append((at, cost))
                    if at not in made:
                        break
                    at, cost = made[at][side], -self.score[at]
                ends[piece] = chain[::-1]

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether merging the text a + b yields just these two pieces."""
        if a not in self.right or b not in self.left:
            return self.merge(a + b)[0] == [a, b]
        right, left, i, j = self.right[a], self.left[b], 0, 0
        while True:
            (x, x_cost), (y, y_cost) = right[i], left[j]
            score = self.score.get(x + y)
            if score is not None and -score < x_cost and -score <= y_cost:
                return False
            if x_cost == y_cost == math.inf:
                return True
            if x_cost <= y_cost:
                i += 1
            else:
                j += 1

    def _bpe_path(self, text: str) -> list:
        """The one finite path, searched depth first with long pieces before short ones.

        All paths to a place that are finite so far are the same one, so a place
        that leads nowhere once never leads anywhere.
        """
        n, arcs, pairs = len(text), self.arcs, self.pairs
        path: list = []
        open_: list = []
        dead = set()
        at, near = 0, self._arcs_from(text, 0)
        while at < n:
            while near:
                end, arc = near.pop()
                if end in dead:
                    continue
                if path and type(arc) is int and type(path[-1]) is int:
                    pair = path[-1] << 32 | arc
                    known = pairs.get(pair)
                    if known is None:
                        if len(pairs) >= KEPT_PAIRS:
                            pairs.clear()
                        known = pairs[pair] = self.stay_apart(self.pieces[path[-1]], self.pieces[arc])
                    if not known:
                        continue
                open_.append((at, near))
                path.append(arc)
                at = end
                near = self._arcs_from(text, at) if at < n else None
                break
            else:
                dead.add(at)
                at, near = open_.pop()
                path.pop()
        return path

    def _arcs_from(self, text: str, start: int) -> list:
        """(end, piece id) of the pieces that start here; an unknown character stands for itself."""
        found, get = [], self.arcs.get
        for end in range(start + 1, len(text) + 1):
            arc = get(text[start:end], self)
            if arc is self:
                break
            if arc is not None:
                found.append((end, arc))
        return found or [(start + 1, text[start])]

    # ---------------------------------------------------------------- unigram weights

    def _unigram_path(self, text: str) -> list:
        """The cheapest path; of paths that cost the same (pieces in another order) the first found."""
        n = len(text)
        cost, last = [0.0] + [math.inf] * n, [None] * (n + 1)
        for i in range(n):
            if cost[i] + self.unknown_cost < cost[i + 1] and text[i] not in self.score:
                cost[i + 1], last[i + 1] = cost[i] + self.unknown_cost, text[i]
            for end in range(i + 1, n + 1):
                arc = self.arcs.get(text[i:end], self)
                if arc is self:
                    break
                if arc is not None and cost[i] - self.score[text[i:end]] < cost[end]:
                    cost[end], last[end] = cost[i] - self.score[text[i:end]], arc
        path, at = [], n
        while at:
            path.append(last[at])
            at -= len(self.pieces[last[at]]) if type(last[at]) is int else 1
        return path[::-1]

    # ---------------------------------------------------------------- texts

    def normalise(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        return (SPACE if self.dummy_prefix else "") + text.replace(" ", SPACE) if text else ""

    def _ids(self, part: str) -> bytes:
        ids = []
        for arc in self._bpe_path(part) if self.bpe else self._unigram_path(part):
            if type(arc) is int:
                ids.append(arc)
            elif self.fallback:
                ids += [self.byte_ids[b] for b in arc.encode("utf-8", "surrogatepass")]
            elif not ids or ids[-1] != self.unknown:  # unknown characters in a row are one piece
                ids.append(self.unknown)
        return np.array(ids, "<i4").tobytes()

    def _part_ids(self, part: str) -> bytes:
        ids = self._ids(part)
        if len(part) <= 64:
            if len(self.paths) >= KEPT_PATHS:
                self.paths.clear()
            self.paths[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        parts = self.part.findall(self.normalise(text))
        found = list(map(self.paths.get, parts))
        if None in found:
            found = [ids or self.paths.get(part) or self._part_ids(part) for part, ids in zip(parts, found)]
        if self.fallback:
            return b"".join(found)
        out, unknown = bytearray(), self.unknown.to_bytes(4, "little")
        for ids in found:
            out += ids[4:] if out[-4:] == unknown == ids[:4] else ids
        return bytes(out)

    def decode(self, ids) -> str:
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


_compiled: dict = {}


@contextmanager
def transducer(model: bytes):
    """The compiled model, kept in each Python worker; what it has cached goes when the task ends."""
    key = hashlib.sha256(model).digest()
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = Transducer(model)
    fst = _compiled[key]
    try:
        yield fst
    finally:
        fst.paths.clear()
        fst.pairs.clear()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode documents (doc_id, text): doc_id, ids, n_tokens, decodes.

    `decodes` tells whether decoding the ids gives the text back.  It does unless
    the text holds a ▁ of its own or the model lacks byte fallback.  A null text
    gives no ids, as an empty one does, and repeated rows are encoded each.
    """
    def run(batches):
        with transducer(model) as fst:
            for batch in batches:
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for lo in range(0, max(len(texts), 1), 64):
                    yield coded(fst, batch.column(0).slice(lo, 64), texts[lo:lo + 64])

    def coded(fst, doc_ids, texts):
        found = [np.frombuffer(fst.encode(t), "<i4") for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
        same = [fst.decode(c.tolist()) == t for c, t in zip(found, texts)]
        return pa.RecordBatch.from_arrays([doc_ids, ids, pa.array(np.diff(ends).astype(np.int64)),
                                           pa.array(same, pa.bool_())], ["doc_id", "ids", "n_tokens", "decodes"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, n_tokens long, decodes boolean")


def decode_ids(coded: DataFrame, model: bytes) -> DataFrame:
    """Texts of encoded documents (doc_id, ids); null ids give an empty text."""
    def run(batches):
        with transducer(model) as fst:
            for batch in batches:
                texts = [fst.decode(x or []) for x in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return coded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def load_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(spark, data_dir):
    """Piece ids of every document."""
    return encode_texts(read_table(spark, data_dir, "documents"), load_model())
