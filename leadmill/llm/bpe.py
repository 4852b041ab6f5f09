"""Byte-pair encoding and decoding of whole texts with forced-boundary splitting.

A byte pair that occurs inside no vocabulary token can never be merged across, so the
text is cut there for certain; white space is in no token either. The fragments between
cuts are merged independently, each distinct one once, and their ids are concatenated. The end of a word is
a symbol like any byte (the space), so word ends are found by the same rule.

Reads tokenizer files of the ``tokenizers`` library with a byte-level BPE model, an
end-of-word suffix, lower-casing and a split pattern.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Regex, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import Split

from leadmill.llm.words import forget_powers

WORD_END = b" "
# Never part of UTF-8 text, so it can mark the cuts.
CUT = 0xFF
# Memory for the fragments that a worker remembers; beyond it they are forgotten.
REMEMBERED_BYTES = 32 << 20
# What an entry takes besides the bytes of the fragment and its ids.
ENTRY_BYTES = 180
# Outside these blocks, Unicode versions differ in what is a letter or a number.
UNSETTLED = regex.compile(r"[^\x00-\u052F\u2000-\u205F\u3000-\u9FFF\uAC00-\uD7A3]")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary of a byte-level model."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Fragments(dict):
    """Fragments with their ids; one that is missing is encoded and remembered."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self.encode = encode
        self.held = 0

    def __missing__(self, fragment: bytes) -> bytes:
        ids = self.encode(fragment)
        self.held += ENTRY_BYTES + len(fragment) + len(ids)
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        self[fragment] = ids
        return ids


class Codec:
    """Encoder and decoder for one tokenizer file's content."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        to_byte = byte_characters()

        vocabulary: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        joined = np.zeros(1 << 16, dtype=bool)
        for token in vocabulary:
            ended = token.endswith(suffix)
            body = bytes(to_byte[c] for c in (token[:-len(suffix)] if ended else token))
            pairs = np.frombuffer(body + WORD_END * ended, dtype=np.uint8).astype(np.int64)
            joined[pairs[:-1] * 256 + pairs[1:]] = True
        self.cuts_between = ~joined
        # A word of a single byte is a token too, so no word is cut from its end.
        self.cuts_between[np.arange(256) * 256 + WORD_END[0]] = False
        merges = [tuple(m) for m in model["merges"]]
        self.ending = BPE(vocab=vocabulary, merges=merges, end_of_word_suffix=suffix)
        self.inner = BPE(vocab=vocabulary, merges=merges)
        self.characters = {b: c for c, b in to_byte.items()}
        # Texts of ids; ids without a token decode to nothing.
        self.tokens = np.full(max([*vocabulary.values(), *self.added.values()]) + 1, None, dtype=object)
        for token, number in [*vocabulary.items(), *self.added.items()]:
            self.tokens[number] = token
        self.token_strings = pa.array(self.tokens, type=pa.string())
        pattern = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.words = Split(Regex(pattern), "removed", invert=True)
        self.settled_words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.normalizer = Tokenizer.from_str(definition).normalizer
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.fragments = Fragments(self.encode_fragment)

    def encode_fragment(self, fragment: bytes) -> bytes:
        """Ids of what stands between two cuts, as 32-bit integers."""
        ended = fragment.endswith(WORD_END)
        body = "".join(map(self.characters.__getitem__, fragment[:-1] if ended else fragment))
        merged = (self.ending if ended else self.inner).tokenize(body) if body else []
        return array("i", [t.id for t in merged]).tobytes()

    def split(self, text: str) -> list[str]:
        """The words of a text, in lower case."""
        if UNSETTLED.search(text):  # the tokenizer's own Unicode tables decide what is a letter
            return [w for w, _ in self.words.pre_tokenize_str(self.normalizer.normalize_str(text))]
        # Letters are lowered one by one, without the rule for a final sigma.
        return self.settled_words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        words = self.split(text)
        if not words:
            return b""
        data = np.frombuffer((" ".join(words) + " ").encode(), dtype=np.uint8)
        places = np.flatnonzero(self.cuts_between[data[:-1].astype(np.int64) * 256 + data[1:]]) + 1
        return b"".join(map(self.fragments.__getitem__, np.insert(data, places, CUT).tobytes().split(b"\xff")))

    def encode(self, text: str) -> bytes:
        """Ids of one text as consecutive 32-bit integers."""
        if self.special is None or not self.special.search(text):
            return self.encode_plain(text)
        return b"".join(array("i", [self.added[part]]).tobytes() if part in self.added else self.encode_plain(part)
                        for part in self.special.split(text))

    def encode_column(self, texts: pa.Array) -> pa.Array:
        parts = [self.encode(text) if text else b"" for text in texts.to_pylist()]
        offsets = np.zeros(len(parts) + 1, dtype=np.int32)
        np.cumsum([len(p) // 4 for p in parts], out=offsets[1:])
        return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(parts), dtype=np.int32)))

    def decode_column(self, ids: pa.Array) -> pa.Array:
        """Texts of id lists: their tokens joined by one space, null as empty."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        tokens = self.token_strings.take(ids.flatten())
        offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
        np.cumsum(lengths, out=offsets[1:])
        return pc.binary_join(pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), " ")


_CODECS: dict[int, Codec] = {}


def codec(definition: str) -> Codec:
    """The worker's codec for a tokenizer definition, built once."""
    key = hash(definition)
    if key not in _CODECS:
        _CODECS[key] = Codec(definition)
    return _CODECS[key]


def read_definition(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as f:
        return f.read()


def _with_column(df: DataFrame, name: str, kind, convert, definition: str) -> DataFrame:
    """``df`` with a column computed batch by batch; one of that name is replaced.

    The tokenizer file (a few MB, whatever the corpus) reaches the workers as a broadcast.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    schema = StructType([f for f in df.schema.fields if f.name != name] + [StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_powers()  # a worker that hashed words before still holds large tables
        own = codec(shared.value)
        for batch in batches:
            # Few texts at a time: a batch of very long texts then needs little more memory than itself.
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                kept = [(c, a) for c, a in zip(part.schema.names, part.columns) if c != name]
                yield pa.RecordBatch.from_arrays([a for _, a in kept] + [convert(own, part)], [c for c, _ in kept] + [name])
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text. Null and empty texts get an empty list.

    Rows are handled one by one, so repeated rows stay repeated and an empty table stays
    empty. Added tokens written out in a text are recognised as such.
    """
    return _with_column(df, ids, ArrayType(IntegerType(), False),
                        lambda own, part: own.encode_column(part.column(text)), read_definition(tokenizer_path))


def decode(df: DataFrame, tokenizer_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of every list of token ids: its tokens joined by a space. Null lists give ''."""
    return _with_column(df, text, StringType(),
                        lambda own, part: own.decode_column(part.column(ids)).cast(pa.string()), read_definition(tokenizer_path))
