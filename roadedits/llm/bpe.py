"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a piece of text, one token can stand last in the encoding
of that prefix.  A table of these last tokens holds the encodings of all
prefixes at once: appending bytes only adds entries, and after an edit the
entries ahead of it stay as they are.  The result equals merging pairs by rank.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Splits text into the pieces that are encoded one by one; published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces that a Python worker remembers, in each of two stores; a full one replaces the older one.
REMEMBERED = 600_000
# Texts handed back to Spark at once.
ROWS = 256


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Ranks of a .tiktoken file: a line for each token has its bytes in base64 and its rank."""
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).collect()]
    else:
        with open(path) as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


class Encoder:
    """Encodes pieces and whole texts with one table of ranks, which are also the token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pieces = regex.compile(pattern).findall
        # the two tokens whose merge makes each token; entries that merging can't reach are left out
        made = {token: self._merged(token) for token in ranks}
        self._parts = {token: parts for token, parts in made.items() if len(parts) == min(2, len(token))}
        # finds all entries that end at a byte, the longest first; it takes text, so each byte is a character
        self._ending = ahocorasick.Automaton()
        for token in self._parts:
            self._ending.add_word(token.decode("latin-1"), token)
        self._ending.make_automaton()
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        self._known: dict[str, bytes] = {}
        self._known_before: dict[str, bytes] = {}

    def _merged(self, token: bytes) -> list[bytes]:
        """Merge the bytes of a vocabulary entry by rank until two parts, or no allowed merge, are left."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether merging by rank leaves these two tokens side by side."""
        if len(self._fits) > REMEMBERED:
            self._fits.clear()
        self._fits[left, right] = apart = self._apart(left, right)
        return apart

    def _apart(self, left: bytes, right: bytes) -> bool:
        """They stay apart unless a pair along their common border merges before the border tokens are made.

        The tokens are taken apart from the border, the later merge first.
        """
        rank, never = self.ranks, 1 << 60
        # the merges that end the life of the present border tokens, as seen from the pair on top
        left_ends = right_ends = never
        while True:
            joint = rank.get(left + right, never)
            # at equal rank the pair further left merges first
            if joint < left_ends and joint <= right_ends and joint != never:
                return False
            left_made = rank[left] if len(left) > 1 else -1
            right_made = rank[right] if len(right) > 1 else -1
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                left_ends, left = left_made, self._parts[left][1]
            else:
                right_ends, right = right_made, self._parts[right][0]

    def extend(self, data: bytes, last: list[bytes]) -> list[bytes]:
        """Complete the table of last tokens for ``data``; ``last`` has those of its first prefixes."""
        known, done = self._fits, len(last)
        for end, token in self._ending.iter(data.decode("latin-1"), max(0, done + 1 - self.longest)):
            if end >= done:
                if len(token) <= end:
                    left = last[end - len(token)]
                    apart = known.get((left, token))
                    if not (self.fits(left, token) if apart is None else apart):
                        continue
                last.append(token)
                done += 1
        return last

    def edit(self, data: bytes, last: list[bytes], start: int, end: int, new: bytes) -> tuple[bytes, list[bytes]]:
        """Replace data[start:end] and mend the table, reusing entries before the edit and, where they agree, after it."""
        changed = data[:start] + new + data[end:]
        table, shift = last[:start], len(new) - (end - start)
        agreed = 0
        while len(table) < len(changed):
            self.extend(changed[:len(table) + 1], table)
            old = len(table) - shift
            agreed = agreed + 1 if old > end and table[-1] == last[old - 1] else 0
            if agreed >= self.longest:  # later entries look back no further than this
                table += last[old:]
        return changed, table

    @staticmethod
    def trace(last: list[bytes]) -> list[bytes]:
        """The tokens of the whole piece, from its table."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(out[-1])
        return out[::-1]

    def piece(self, data: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself an entry is that token."""
        if data in self.ranks:
            return [self.ranks[data]]
        return [self.ranks[token] for token in self.trace(self.extend(data, []))]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        known, out = self._known, []
        for piece in self.pieces(text):
            ids = known.get(piece)
            if ids is None:
                ids = self._known_before.get(piece) or np.array(self.piece(piece.encode()), "<u4").tobytes()
                if len(known) > REMEMBERED:
                    self._known_before = known
                    known = self._known = {}
                if len(piece) < 64:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[str, Encoder] = {}


def _shared(spark: SparkSession, ranks_path: str):
    """A function that gives tasks the encoder for a rank file; each Python worker builds it once."""
    ranks = read_ranks(spark, ranks_path)
    sent = spark.sparkContext.broadcast(ranks)
    name = f"{ranks_path} {hash(frozenset(ranks.items()))}"

    def encoder() -> Encoder:
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = Encoder(sent.value)
        return _encoders[name]

    return encoder


def encode(docs: DataFrame, ranks_path: str, decoded: bool = False) -> DataFrame:
    """Encode text; returns doc_id and ids, the tokens as packed little-endian unsigned 32-bit integers.

    ``ranks_path`` names a .tiktoken file.  ``decoded`` adds the column data,
    the bytes that these ids decode to.  NULL and empty texts have no tokens.
    There is a row for each row of ``docs``, repeated ones too; its other
    columns are left out.
    """
    encoder = _shared(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder()
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)):
                ids = [coder.encode(text.as_py() or "") for text in part["text"]]
                columns = {"doc_id": part["doc_id"], "ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["data"] = pa.array([coder.decode(x) for x in ids], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, ids binary" + ", data binary" * decoded)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Turn the column ids of :func:`encode` back into data, the bytes of the text; NULL has none."""
    encoder = _shared(encoded.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder()
        for batch in batches:
            data = pa.array([coder.decode(ids.as_py() or b"") for ids in batch["ids"]], pa.binary())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "data": data})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, data binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Count and digest each document's tokens, and digest the text decoded from them."""
    return encode(docs, ranks_path, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
