"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

For every prefix of a byte string the encoder stores one number: the last token of that prefix's
encoding. Only one token can be valid there: it must follow the last token of the prefix before it
without the two merging differently. The whole encoding is read off backwards, appending bytes only
extends the table, and after an edit the old table is valid again as soon as it agrees with the new
one over the length of the longest token. The time is linear in the text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.frames import values_of

#: How the published rank files expect a text to be cut before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encodings of words kept by each Python worker. All workers of an executor share its memory with Spark.
CACHED_WORDS = 75_000
#: Bytes of the longest piece whose prefixes are kept.
LONGEST_CACHED = 64


class ByteBpe:
    """Encoder and decoder for one vocabulary, given as ranks of byte strings."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pieces = regex.compile(split)
        self.halves_of: dict[int, tuple[int, int] | None] = {}
        self.followers: dict[tuple[int, int], bool] = {}
        self.packed = {token: token.to_bytes(4, "little") for token in self.bytes_of}
        self.prefixes: dict[bytes, tuple[int, int, bytes]] = {}
        self.words = WordCache(self)
        #: Tokens that merging their own bytes ends in; others occur as whole pieces only.
        self.merged = {data: t for data, t in ranks.items() if len(data) == 1 or self.halves(t) is not None}
        self.flat = np.frombuffer(b"".join(self.bytes_of[t] for t in sorted(self.bytes_of)), dtype=np.uint8)
        self.sizes = np.array([len(self.bytes_of.get(t, b"")) for t in range(max(self.bytes_of) + 1)])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None if merging its bytes never gets there."""
        if token not in self.halves_of:
            data = self.bytes_of[token]
            parts = [data[i : i + 1] for i in range(len(data))]
            while len(parts) > 2:
                best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], token))
                if self.ranks.get(parts[best] + parts[best + 1], token) >= token:
                    break
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            self.halves_of[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves_of[token]

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can stand after ``left``: no merge across the border comes before theirs.

        Undoes the merges next to the border from the latest to the earliest. At each point the two
        neighbours must not merge sooner than the one just undone; on a tie the merge further left wins.
        """
        known = self.followers.get((left, right))
        if known is not None:
            return known
        a, b, before = left, right, len(self.ranks) + 1
        while True:
            if self.ranks.get(self.bytes_of[a] + self.bytes_of[b], before) < before:
                answer = False
                break
            a_single, b_single = len(self.bytes_of[a]) == 1, len(self.bytes_of[b]) == 1
            if a_single and b_single:
                answer = True
                break
            if b_single or not a_single and a > b:
                before, a = a, self.halves(a)[1]
            else:
                before, b = b + 1, self.halves(b)[0]
        if len(self.followers) > 4 * CACHED_WORDS:
            self.followers.clear()
        self.followers[left, right] = answer
        return answer

    def extend(self, table: list[int], data: bytes, until: int | None = None) -> list[int]:
        """Continue a prefix table, which covers the first ``len(table)`` bytes of ``data``, in place."""
        for end in range(len(table) + 1, (until or len(data)) + 1):
            for start in range(max(0, end - self.longest), end):
                token = self.merged.get(data[start:end])
                if token is not None and (start == 0 or self.follows(table[start - 1], token)):
                    table.append(token)
                    break
        return table

    def encode_word(self, piece: bytes) -> bytes:
        """Packed ids of a short piece, by a prefix table that all words share.

        Words have most of their prefixes in common with words seen before, so only the last few bytes
        of a new word take a step of the dynamic programme.
        """
        known, merged, followers, end = self.prefixes, self.merged, self.followers, len(piece)
        while end and piece[:end] not in known:
            end -= 1
        border, _, ids = known[piece[:end]] if end else (0, 0, b"")
        for end in range(end + 1, len(piece) + 1):
            # Only one token is valid, so the order of trial is free: most often the last one grows.
            for start in (border, *range(end - 1, -1, -1)):
                token = merged.get(piece[start:end])
                if token is None:
                    continue
                if start == 0:
                    ids = b""
                else:
                    _, last, ids = known[piece[:start]]
                    fits = followers.get((last, token))
                    if not (self.follows(last, token) if fits is None else fits):
                        continue
                ids += self.packed[token]
                known[piece[:end]] = start, token, ids
                border = start
                break
        if len(known) > 2 * CACHED_WORDS:
            known.clear()
        return ids

    def edited(self, table: list[int], data: bytes, at: int, removed: int, inserted: bytes) -> tuple[list[int], bytes]:
        """Table and bytes after replacing ``removed`` bytes at ``at``; computes only what the edit reaches."""
        new = data[:at] + inserted + data[at + removed :]
        out, shift, same = table[:at], removed - len(inserted), 0
        for end in range(at + 1, len(new) + 1):
            self.extend(out, new, end)
            past = end > at + len(inserted)
            same = same + 1 if past and out[-1] == table[end - 1 + shift] else 0
            if same >= self.longest:
                return out + table[end + shift :], new
        return out, new

    def read(self, table: list[int]) -> list[int]:
        """The encoding that a prefix table stands for."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self.bytes_of[ids[-1]])
        return ids[::-1]

    def encode_piece(self, piece: bytes) -> bytes:
        """Packed ids of one piece of a split text; a piece in the vocabulary is one token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return self.packed[whole]
        if len(piece) <= LONGEST_CACHED:
            return self.encode_word(piece)
        return np.array(self.read(self.extend([], piece)), dtype="<u4").tobytes()

    def encode_words(self, text: str) -> bytes:
        """Packed ids of a text, cut by the split pattern."""
        return b"".join([self.encode_piece(piece.encode("utf-8", "replace")) for piece in self.pieces.findall(text)])

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers.

        No piece crosses a space that follows a visible character, so the text between such spaces can
        be looked up among the words encoded before.
        """
        if re.search(r"\s ", text):
            cut = re.split(r"(?<!\s)(?= )", text)
            return b"".join([self.words[w[1:]] if w[:1] == " " else self.encode_words(w) for w in cut])
        first, *rest = text.split(" ")
        return self.encode_words(first) + b"".join(map(self.words.__getitem__, rest))

    def rest(self) -> None:
        """Give back memory at the end of a task; encoded words stay.

        A Python worker outlives its task and shares the executor's memory with whatever Spark runs next.
        """
        self.prefixes.clear()
        self.followers.clear()
        pa.default_memory_pool().release_unused()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        tokens = np.frombuffer(ids, dtype="<u4")
        sizes = self.sizes[tokens]
        places = np.cumsum(sizes) - sizes
        return self.flat[np.repeat(self.starts[tokens] - places, sizes) + np.arange(sizes.sum())].tobytes()


class WordCache(dict):
    """Packed ids of words after a space, encoded on first use."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():  # one piece, as most words are
            ids = self.bpe.encode_piece((" " + word).encode())
        elif word[-1:] in (".", ",") and word[:-1].isalpha():
            ids = self[word[:-1]] + self.bpe.encode_piece(word[-1:].encode())
        else:
            ids = self.bpe.encode_words(" " + word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


_loaded: dict[str, ByteBpe] = {}


def parsed(ranks: bytes) -> ByteBpe:
    """The vocabulary in a rank file's content; one copy for each Python process."""
    name = hashlib.sha256(ranks).hexdigest()
    if name not in _loaded:
        _loaded[name] = ByteBpe({base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)})
    return _loaded[name]


class Tokenizer:
    """Column functions over one rank file, which the driver reads and sends to the executors once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Ids of a text as binary, four little-endian bytes each; a null text has none."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = parsed(ranks.value)
            for texts in batches:
                yield pa.array((bpe.encode(t or "") for t in values_of(texts)), pa.binary())
                texts = None
            bpe.rest()

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes of the text that :meth:`encode` was given."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def data(packed: pa.Array) -> pa.Array:
            bpe = parsed(ranks.value)
            return pa.array((bpe.decode(i or b"") for i in values_of(packed)), pa.binary())

        return data(ids)

    def round_trip(self, text: Column) -> Column:
        """(ids, decoded) of a text in one pass; a plan with both functions above would encode twice."""
        ranks = self.ranks

        @F.arrow_udf("ids binary, decoded binary")
        def both(texts: pa.Array) -> pa.Array:
            bpe = parsed(ranks.value)
            ids = pa.array((bpe.encode(t or "") for t in values_of(texts)), pa.binary())
            return pa.StructArray.from_arrays([ids, pa.array(map(bpe.decode, values_of(ids)), pa.binary())], ["ids", "decoded"])

        return both(text)


def token_count(ids: Column) -> Column:
    """How many tokens packed ids hold."""
    return F.floor(F.octet_length(ids) / 4)


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(docs: DataFrame, path: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ids, n_tokens, decoded) for every row of ``docs``.

    Null and empty texts have no tokens, repeated rows give repeated results, ids may be null, and other
    columns are not read. Texts of any length are encoded whole.
    """
    tokenizer = Tokenizer(docs.sparkSession, path)
    out = docs.select(docs[f"`{key}`"].alias("id"), tokenizer.round_trip(docs[f"`{text}`"]).alias("both"))
    return out.select("id", "both.ids", token_count(F.col("both.ids")).alias("n_tokens"), "both.decoded")
