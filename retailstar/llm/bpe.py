"""Byte-level BPE encoding and decoding with reuse of text chunks.

A rolling hash over the bytes cuts each text where its content says so, so
shared passages fall into the same chunks in every document that holds them.
A task encodes each distinct chunk once. A cut may fall inside a word; the
tokens at both sides of it would then be wrong. So a chunk keeps only the
tokens between its first and last word edges, where chunk and whole text are
known to split alike, and the text around each cut is encoded again from edge
to edge, over further chunks where one has no edge.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from retailstar.llm.words import slices

#: The characters that a byte-level tokenizer takes as white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and the word after it; no token reaches over the end of a piece.
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: A blank after white space: such texts can't simply be split at blanks.
_RUNS = re.compile(f"[{_SPACE}] ")
#: A word of Latin letters and the ASCII marks after it, which are always tokens of their own.
_WORD = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]*)([!-/:-@\\[-`{-~]*)")
#: A word edge within UTF-8 bytes: a visible ASCII character or the end of a letter before an ASCII blank.
_FIRST_EDGE = re.compile(rb"[!-~](?=[ \n])")
_LAST_EDGE = re.compile(rb".*[!-~](?=[ \n])", re.DOTALL)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Codec:
    """Exact encoding by pieces: each distinct piece is encoded once while it
    is remembered. Token ids are little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, remember: int = 400_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remember = remember
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}  # by what follows a single blank
        self.chunks: dict[bytes, tuple[int, bytes, int]] = {}
        self.bytes_of = _token_bytes(self.tokenizer)
        self.merge = self.tokenizer.model.tokenize
        self.shown = {byte: letter for letter, byte in _byte_letters().items()}
        self.blank = self.shown[0x20]
        # Words go straight to the merges unless a special token may lie within one.
        self.direct = not any(_WORD.fullmatch(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())

    def forget(self) -> None:
        """Free the memory of all pieces and chunks."""
        for seen in (self.known, self.words, self.chunks):
            seen.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text."""
        if len(self.known) + len(self.words) > self.remember:
            self.known.clear()
            self.words.clear()
        heads: list[list[str]] = []
        tails: list[list[str]] = []
        for text in texts:
            if _RUNS.search(text):
                heads.append(_PIECES.findall(text))
                tails.append([])
            else:
                first, *rest = text.split(" ")
                heads.append([first])
                tails.append(rest)
        self._learn(self.known, "", set().union(*heads))
        self._learn(self.words, " ", set().union(*tails))
        known, words = self.known.__getitem__, self.words.__getitem__
        return [b"".join([*map(known, head), *map(words, tail)]) for head, tail in zip(heads, tails, strict=True)]

    def _learn(self, known: dict[str, bytes], before: str, pieces: set[str]) -> None:
        others = []
        for piece in pieces.difference(known):
            parts = _WORD.fullmatch(piece) if self.direct else None
            if not parts or not parts[1]:
                others.append(piece)
                continue
            word, marks = parts.groups()
            if word not in known:
                known[word] = self._merged(before + word)
            if marks:
                if marks not in self.known:
                    self.known[marks] = self._merged(marks)
                known[piece] = known[word] + self.known[marks]
        found = self.tokenizer.encode_batch_fast([before + piece for piece in others], add_special_tokens=False)
        known.update((piece, np.array(x.ids, "<u4").tobytes()) for piece, x in zip(others, found, strict=True))

    def _merged(self, part: str) -> bytes:
        """Token ids of a text that is not split before its merges."""
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(self.shown)
        return array("I", [token.id for token in self.merge(part.replace(" ", self.blank))]).tobytes()

    def encode_by_chunks(self, texts: list[str], mask: int = 0xFF) -> list[bytes]:
        """As encode(), with reuse of content-defined chunks."""
        if len(self.chunks) > self.remember // 4:
            self.chunks.clear()
        raws = [text.encode() for text in texts]
        cut = [_cut(raw, mask) for raw in raws]
        inner: list[tuple[bytes, int, int]] = []
        for chunk in set().union(*cut).difference(self.chunks):
            edge = _FIRST_EDGE.search(chunk)
            if edge:
                inner.append((chunk, edge.end(), _LAST_EDGE.match(chunk).end()))
            else:
                self.chunks[chunk] = (-1, b"", 0)
        encoded = self.encode([chunk[head:tail].decode() for chunk, head, tail in inner])
        for (chunk, head, tail), ids in zip(inner, encoded, strict=True):
            self.chunks[chunk] = (head, ids, tail)
        joins: list[str] = []
        plans: list[list[bytes | None]] = []
        for chunks in cut:
            plan: list[bytes | None] = []
            pending = b""
            for chunk in chunks:
                head, ids, tail = self.chunks[chunk]
                if head < 0:
                    pending += chunk
                    continue
                joins.append((pending + chunk[:head]).decode())
                plan += (None, ids)
                pending = chunk[tail:]
            joins.append(pending.decode())
            plans.append([*plan, None])
        repaired = iter(self.encode(joins))
        return [b"".join(next(repaired) if ids is None else ids for ids in plan) for plan in plans]

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def codec(path: str, remember: int = 400_000) -> Codec:
    """The codec of this Python worker, which remembers so many words, of about 200 bytes each."""
    return Codec(path, remember)


def _byte_letters() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable Latin-1 characters as
    themselves, the others as characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain}
    return letters | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of every token."""
    letters = _byte_letters()
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode() for t in tokens]


def _cut(raw: bytes, mask: int, span: int = 16) -> list[bytes]:
    """Cut bytes after each place where the hash of the last `span` bytes has
    no bit of `mask`."""
    if len(raw) <= span:
        return [raw]
    rolling, width = np.frombuffer(raw, np.uint8).astype(np.uint32), 1
    while width < span:
        rolling[width:] = rolling[width:] + rolling[:-width] * np.uint32(pow(0x01000193, width, 1 << 32))
        width *= 2
    at = np.flatnonzero(((rolling >> np.uint32(11)) & np.uint32(mask)) == 0) + 1
    places = [0, *at[(at >= span) & (at < len(raw))].tolist(), len(raw)]
    return [raw[a:b] for a, b in zip(places, places[1:], strict=False)]


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: the id column, `ids`
    (array of int) and `decoded`.

    One row per input row, repeated rows included. A null or empty text has no
    ids and decodes to the empty text. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in slices(batches, text_col, 1 << 20):
            coded = own.encode_by_chunks([text or "" for text in batch.column(1).to_pylist()])
            ends = np.cumsum([0, *(len(ids) // 4 for ids in coded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(map(own.decode, coded), pa.string())], names)
        own.forget()  # the worker lives on and may serve other jobs

    names = [id_col, "ids", "decoded"]
    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, decoded string")
