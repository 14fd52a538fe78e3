"""Byte-pair encoding and decoding with forced-boundary splitting.

A merge can only ever build a token of the vocabulary. So two neighbouring symbols
that stand next to each other inside no token are never merged across, and the word
can be cut between them: each fragment is encoded on its own and the results are
concatenated. Fragments are short and recur, so each task keeps the ids of those it
has met, up to a fixed number.

The vocabulary file has words that end in an end-of-word mark, byte symbols, a
normalizer (NFC, white space to one space, lower case) and a word pattern; the
special tokens' strings are recognised in a text before anything else.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from creditlake.llm.texts import slices

KNOWN_MOST = 300_000
NEVER = 1 << 60
#: Split off by str.split() although the word pattern does not take them as white space.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_PATTERN_SPACE = re.compile("[\t\n\v\f\r \x85\xa0  -     　]+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairTokenizer:
    """Encodes and decodes texts with the vocabulary, merges and special tokens of a definition file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.word = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.symbols = byte_symbols()
        self.inside = {pair for token in self.ids for pair in pairwise(self._split_end(token))}
        self.fragments = _Known(self._encode_fragment)
        self.chunks = _Known(self._encode_chunk)

    def _split_end(self, token: str) -> list[str]:
        """A token as symbols; the end-of-word mark belongs to the last one."""
        if self.end and token.endswith(self.end) and len(token) > len(self.end):
            token = token[: -len(self.end)]
            return [*token[:-1], token[-1] + self.end]
        return [*token]

    def _encode_fragment(self, fragment: tuple[str, ...]) -> bytes:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        parts, rank = [*fragment], self.ranks.get
        ranks = [rank(pair, NEVER) for pair in pairwise(parts)]
        while ranks and (least := min(ranks)) < NEVER:
            k = ranks.index(least)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank((parts[k - 1], parts[k]), NEVER)
            if k < len(ranks):
                ranks[k] = rank((parts[k], parts[k + 1]), NEVER)
        return array("I", [self.ids[p] for p in parts if p in self.ids]).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a run of text without white space."""
        out = []
        for word in self.word.findall(chunk):
            symbols = [self.symbols[b] for b in word.encode()]
            symbols[-1] += self.end
            start = 0
            for k, pair in enumerate(pairwise(symbols), 1):
                if pair not in self.inside:
                    out.append(self.fragments[tuple(symbols[start:k])])
                    start = k
            out.append(self.fragments[tuple(symbols[start:])])
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.at_special and any(name in text for name in self.special):
            pieces = self.at_special.split(text)
        else:
            pieces = [text]
        out = []
        for k, piece in enumerate(pieces):
            if k % 2:
                out.append(array("I", [self.special[piece]]).tobytes())
                continue
            # Lower case letter by letter: a final sigma is no exception here.
            plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            chunks = _PATTERN_SPACE.split(plain) if _SEPARATORS.search(plain) else plain.split()
            out.extend(map(self.chunks.__getitem__, chunks))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of the ids: their tokens, special ones too, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


class _Known(dict):
    """Results by argument; it starts anew when full, so memory stays bounded."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= KNOWN_MOST:
            self.clear()
        made = self[key] = self.make(key)
        return made


def read_definition(spark: SparkSession, path: str) -> str:
    """The tokenizer definition file's content, from any store that Spark reads or a local path of the driver."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode_and_decode(docs: DataFrame, definition: str, carried: Sequence[str] = ()) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode the ids again.

    Returns doc_id, ``ids`` (little-endian unsigned 32-bit integers, one after the other)
    and ``decoded``, the text made from them, then the columns named in ``carried``; others are ignored. A null text counts as empty and has no ids.
    Repeated rows each get their own result; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BytePairTokenizer(shared.value)
        for batch in slices(batches):
            ids = [tokenizer.encode(text or "") for text in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(tokenizer.decode, ids), pa.string())]
            columns += [batch.column(name) for name in carried]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded", *carried])

    kinds = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in carried)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carried).mapInArrow(
        run, f"doc_id long, ids binary, decoded string{kinds}"
    )
