"""SentencePiece encoding that knows which bytes of the original text each piece covers.

The text is first normalised by the model's compiled character map: at each position the
longest prefix that the map knows is replaced, and the source position of every byte
written is recorded. Pieces never span a space that follows other text, so the
normalised text is cut there, each distinct word is segmented once by the sentencepiece
library, and the words' pieces are projected back onto the recorded source bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import byte_chunks
from starmart.sources.tables import read_table

SPACE = "▁"
#: Distinct words whose pieces a task remembers.
REMEMBERED = 600_000


class CharacterMap:
    """A model's compiled normalisation rules: a trie of source prefixes and their replacements."""

    def __init__(self, blob: bytes) -> None:
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.texts = blob[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest known prefix of ``data`` from ``at``, and its replacement; length 0 if none."""
        if not self.units:
            return 0, b""
        found, node = (0, b""), 0
        unit = self.units[0]
        node ^= (unit >> 10) << ((unit & 512) >> 6)
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != data[i]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit & 256:
                value = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.texts[value: self.texts.index(0, value)]
        return found


@dataclass
class PieceEncoder:
    """Encodes with one model file; see the module's description."""

    model: bytes
    known: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(self.model)
        rules = proto.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.leading_space, self.single_spaces = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.starts = np.array([p.piece.startswith(SPACE) for p in proto.pieces])
        #: Bytes of normalised text that each piece stands for; -1 for the unknown piece, which stands for any run.
        self.sizes = np.array([1 if self.library.is_byte(i) else -1 if self.library.is_unknown(i) else len(p.piece.replace(SPACE, " ").encode())
                               for i, p in enumerate(proto.pieces)], np.int64)
        #: Words are segmented on their own only if no piece holds a space behind other text.
        self.by_word = (rules.escape_whitespaces and not proto.trainer_spec.treat_whitespace_as_suffix
                        and not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces))
        # The normalised text must not be normalised again.
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, with spaces as the model writes them, and the source byte of each of its bytes and its end."""
        data = text.encode()
        if self.map.units:
            out, source, at = [], [], 0
            while at < len(data):
                size, new = self.map.longest(data, at)
                if not size:
                    size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                    new = data[at: at + size]
                out.append(new)
                source += [at] * len(new)
                at += size
            data, source = b"".join(out), np.array([*source, len(data)], np.int64)
        else:
            source = np.arange(len(data) + 1)
        if self.single_spaces:
            raw = np.frombuffer(data, np.uint8)
            keep = (raw != 32) | np.r_[False, raw[:-1] != 32]
            used = np.flatnonzero(raw != 32)
            keep[used[-1] + 1 if len(used) else 0:] = False
            data, source = raw[keep].tobytes(), np.r_[source[:-1][keep], source[used[-1] + 1] if len(used) else 0]
        if self.leading_space and data:
            data, source = b" " + data, np.r_[source[0], source]
        if SPACE.encode() in data:  # the model writes a space with this character
            raw = np.frombuffer(data.replace(SPACE.encode(), b" \xff\xff"), np.uint8)
            data, source = raw[raw != 255].tobytes(), source[np.r_[raw != 255, True]]
        return data.decode(), source

    def words(self, normal: str) -> list[str]:
        """The parts of a normalised text that are segmented on their own; each starts with its spaces."""
        if not self.by_word:
            return [normal]
        parts, held, out = normal.split(" "), 0, []
        if "" not in parts[1:]:
            return [p for p in parts[:1] if p] + [" " + p for p in parts[1:]]
        for i, part in enumerate(parts):
            held += i > 0
            if part or i == len(parts) - 1:
                if part or held:
                    out.append(" " * held + part)
                held = 0
        return out

    def segment(self, words: list[str]) -> None:
        """Remember the ids of all ``words``, segmenting each new one once.

        New words are given to the library in long rows; each piece that starts with a space starts a word.
        """
        new = set(words).difference(self.known)
        if len(self.known) > REMEMBERED:
            self.known.clear()
            new = set(words)
        single = [w for w in new if w[:1] == " " and w.count(" ") == 1 and len(w) > 1] if self.by_word else []
        for i in range(0, len(single), 2000):
            row = single[i: i + 2000]
            ids = np.array(self.plain.encode("".join(row)))
            first = np.flatnonzero(self.starts[ids])
            if len(first) == len(row):
                ids = ids.tolist()
                ends = [*first[1:].tolist(), len(ids)]
                self.known.update((w, tuple(ids[a:b])) for w, a, b in zip(row, first.tolist(), ends))
        left = [w for w in new if w not in self.known]
        self.known.update(zip(left, map(tuple, self.plain.encode(left, num_threads=1))))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids that the library gives for each text."""
        return [ids for ids, _ in self.encode_with_places(texts)]

    def encode_with_places(self, texts: list[str]) -> Iterator[tuple[list[int], np.ndarray]]:
        """The ids that the library gives for each text, and (first byte, end) of each piece in the original text."""
        normal = [self.normalise(t) for t in texts]
        split = [self.words(text) for text, _ in normal]
        self.segment([w for words in split for w in words])
        for words, (text, source) in zip(split, normal):
            ids = list(chain.from_iterable(map(self.known.__getitem__, words)))
            yield ids, self.places(ids, text, source)

    def places(self, ids: list[int], normal: str, source: np.ndarray) -> np.ndarray:
        """Project pieces of the normalised text onto the ``source`` bytes; inserted characters have no bytes."""
        sizes = self.sizes[np.array(ids, np.int64)]
        unknown = np.flatnonzero(sizes < 0)
        if len(unknown):
            data, at, last = normal.encode(), 0, 0
            for i in unknown:
                at += int(sizes[last:i].sum())
                sizes[i], last = self._unknown(data, at), i
        ends = np.cumsum(sizes)
        return np.stack([source[ends - sizes], source[ends]], axis=1)

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(id, first byte, end) of each piece in the original text."""
        ids, places = next(self.encode_with_places([text]))
        return [(i, a, b) for i, (a, b) in zip(ids, places.tolist())]

    def _unknown(self, data: bytes, at: int) -> int:
        """Bytes of the run of characters from ``at`` that the model does not know."""
        end = at
        while end < len(data):
            size = 1 + (data[end] >= 0xC0) + (data[end] >= 0xE0) + (data[end] >= 0xF0)
            if end > at and self.library.piece_to_id(data[end: end + size].decode().replace(" ", SPACE)) != self.library.unk_id():
                break
            end += size
        return end - at


def encoder(path: str, made: dict = {}) -> PieceEncoder:
    """The encoder of a model file, made once per Python process."""
    if path not in made:
        with open(path, "rb") as f:
            made[path] = PieceEncoder(f.read())
    return made[path]


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Number and hash of each text's piece ids, the hash of the text that they decode to, and that of the pieces' places.

    ``spans_sha256`` is taken over the first byte and end of each piece in the text's UTF-8 bytes, as little-endian 64-bit numbers.
    ``model_path`` is a sentencepiece model that Spark's driver can read; Spark ships it to the
    executors. Null texts count as empty and have no ids.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(SparkFiles.get(name))
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in byte_chunks(batches, "text", 1_000_000):
            ids, places = zip(*pieces.encode_with_places([t or "" for t in batch.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([sha(",".join(map(str, x))) for x in ids]),
                 pa.array([sha(pieces.library.decode(x) if x else "") for x in ids]),
                 pa.array([hashlib.sha256(x.astype("<i8").tobytes()).hexdigest() for x in places])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string")


def piece_spans(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, piece, id, start, end): every piece of every text with its place in the text's UTF-8 bytes."""
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(SparkFiles.get(name))
        for batch in byte_chunks(batches, "text", 200_000):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = pieces.spans(text or "")
                if found:
                    ids, start, end = (list(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc] * len(ids), pa.int64()), pa.array(range(len(ids)), pa.int64()), pa.array(ids, pa.int64()),
                         pa.array(start, pa.int64()), pa.array(end, pa.int64())], names=["doc_id", "piece", "id", "start", "end"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, piece long, id long, start long, end long")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents through the 32,000-piece model in ``tokenizer_dir`` (default: the variable TOKENIZER_DIR) and back."""
    import os

    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return encode_and_decode(read_table(spark, folder, "documents"), path)
