"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

Byte-level models hold tokens as strings in which every byte has a printable
character of its own.  Encoding maps bytes to those characters and merges them;
decoding looks tokens up in the reversed table.  A token may end inside a
character, so decoding gives bytes, and text only as a second step.

Words repeat, so each worker merges a word once and keeps its ids.  Texts are cut
where white space follows other characters: the split pattern always ends a match
there, so the ids are those of the whole text, whatever its length.

Null and empty texts have no ids, and no ids decode to no bytes.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Unicode white space.
SPACE = "\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: The split pattern of the vocabulary's model.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same with white space as Unicode has it; ``\s`` of this library also takes four separators.
PIECE = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
#: Words a worker keeps the ids of.
KEPT_WORDS = 200_000


def byte_characters() -> list[str]:
    """The printable character of each byte: itself, or else the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Codec:
    """Encoder and decoder of one byte-level vocabulary, given as the library's JSON."""

    def __init__(self, model: str):
        self.model = Tokenizer.from_str(model).model
        characters = byte_characters()
        self.table = {b: c for b, c in enumerate(characters)}
        byte = {c: b for b, c in enumerate(characters)}
        vocabulary = Tokenizer.from_str(model).get_vocab(with_added_tokens=False)
        tokens = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _merge(self, piece: str) -> bytes:
        found = self.model.tokenize(piece.encode().decode("latin-1").translate(self.table))
        return np.array([t.id for t in found], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        words, pieces = self.words, self.pieces
        if len(words) > KEPT_WORDS:
            words.clear()
        if len(pieces) > KEPT_WORDS:
            pieces.clear()
        chunks = CHUNK.findall(text)
        for word in {w for w in chunks if w not in words}:
            ids = []
            for piece in PIECE.findall(word):
                if piece not in pieces:
                    pieces[piece] = self._merge(piece)
                ids.append(pieces[piece])
            words[word] = b"".join(ids)
        return b"".join(map(words.__getitem__, chunks))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        length = self.length[ids]
        ends = np.cumsum(length)
        return self.flat[np.repeat(self.begin[ids] - ends + length, length) + np.arange(ends[-1] if len(ids) else 0)]

    def ends(self, ids: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per token, the characters begun by its end, and whether it ends inside one."""
        ends = np.cumsum(self.length[ids])
        begins = np.append((data & 0xC0) != 0x80, True)
        return np.cumsum(begins)[ends - 1] if len(ids) else ends, ~begins[ends]


@lru_cache(maxsize=2)
def codec(model: str) -> Codec:
    return Codec(model)


def load_model(folder: str, name: str = "byte_bpe_50k.json") -> str:
    """The model file's text; it is sent with the tasks, so workers need no copy of the folder."""
    return Path(folder, name).read_text(encoding="utf-8")


def _ids(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4").astype(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)]).astype(np.int32)))


def encode(text: Column, model: str) -> Column:
    """``ids`` of the text and, per token, ``ends``: how many characters it and those before it begin."""

    @F.arrow_udf("struct<ids array<int>, ends array<int>>")
    def encoded(texts: pa.Array) -> pa.Array:
        own, ids, ends = codec(model), [], []
        for t in texts:
            found = _ids(own.encode(t.as_py() or ""))
            ids.append(found.astype(np.int32))
            ends.append(own.ends(found, own.decode(found))[0].astype(np.int32))
        return pa.StructArray.from_arrays([_lists(ids), _lists(ends)], ["ids", "ends"])

    return encoded(text)


def decode(ids: Column, model: str) -> Column:
    """``bytes`` of the ids, and ``text`` with U+FFFD for characters that the ids cut."""

    @F.arrow_udf("struct<bytes binary, text string>")
    def decoded(lists: pa.Array) -> pa.Array:
        own = codec(model)
        rows = [own.decode(np.array(x.as_py() or [], np.int64)).tobytes() for x in lists]
        return pa.StructArray.from_arrays([pa.array(rows, pa.binary()), pa.array([r.decode(errors="replace") for r in rows], pa.string())], ["bytes", "text"])

    return decoded(ids)


def round_trip(text: Column, model: str) -> Column:
    """Digests of the ids and of what they decode to, without moving the ids out of the worker."""

    @F.arrow_udf("struct<n_tokens bigint, ids_sha256 string, decoded_sha256 string, n_cut bigint>")
    def digests(texts: pa.Array) -> pa.Array:
        own, rows = codec(model), []
        for t in texts:
            data = own.encode(t.as_py() or "")
            ids = _ids(data)
            back = own.decode(ids)
            rows.append((len(ids), hashlib.sha256(data).hexdigest(), hashlib.sha256(back.tobytes()).hexdigest(), int(own.ends(ids, back)[1].sum())))
        columns = list(zip(*rows)) or [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int64()))], ["n_tokens", "ids_sha256", "decoded_sha256", "n_cut"])

    return digests(text)
