"""Byte-pair encoding and decoding of texts as a stream.

A merge can only be influenced from the right through a chain of earlier merges.
The longest such chain follows from the merge list and gives the lookahead after
which a token is final. Words are encoded in windows a little longer than that:
tokens are emitted as soon as they are final, and the next window starts behind
them, so memory and time per symbol stay constant however long a word is.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from fleetcast.llm.tables import in_small_batches

#: Words whose encoding a Python worker remembers.
REMEMBERED = 100_000
#: The usual rule for words. Under it, texts of ASCII and Latin-1 letters need no normalisation but lower case, and
#: their words are found by the same alternatives as everywhere, in their order.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN = re.compile("[\t-\r -~\xa0À-ÖØ-öø-ÿ]*")
LATIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\\[-`{-~]+")
#: Tokens that are decoded at a time.
DECODED_TOKENS = 1 << 16


def merge_table(spec: dict) -> dict[tuple[int, int], tuple[int, int]]:
    """(left id, right id) -> (rank, merged id)."""
    vocab = spec["model"]["vocab"]
    return {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])}


def sufficient_lookahead(merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Symbols to the right of a token after which nothing can change it.

    Say two texts agree up to some place. A merge (u, v) moves the place from
    which their tokens differ to the left, by the length of u, if v starts there.
    A later merge (u', v') can move it on only if v' starts with the token u. The
    result is the greatest total length along such chains of merges.
    """
    left_part: dict[int, int] = {}
    length: dict[int, int] = {}
    reach: dict[int, int] = {}
    for (u, v), (_, merged) in sorted(merges.items(), key=lambda m: m[1][0]):
        start, before = v, 0
        while start is not None:
            before = max(before, reach.get(start, 0))
            start = left_part.get(start)
        reach[u] = max(reach.get(u, 0), length.get(u, 1) + before)
        left_part.setdefault(merged, u)
        length.setdefault(merged, length.get(u, 1) + length.get(v, 1))
    return max(reach.values(), default=0)


def merged(ids: list[int], ranks: dict[tuple[int, int], int], made: list[int]) -> list[int]:
    """Apply the merges to a short sequence: lowest rank first, then leftmost."""
    none, get = len(made), ranks.get
    steps = [get(pair, none) for pair in zip(ids, ids[1:])]
    while steps and (best := min(steps)) < none:
        i = steps.index(best)
        ids[i] = new = made[best]
        del ids[i + 1], steps[i]
        if i < len(steps):
            steps[i] = get((new, ids[i + 1]), none)
        if i:
            steps[i - 1] = get((ids[i - 1], new), none)
    return ids


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable ones for themselves, the others in order from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class Codec(dict):
    """Encodes and decodes with the vocabulary of one tokenizer file.

    As a dictionary it remembers the packed ids of words.
    """

    def __init__(self, spec_json: str):
        super().__init__()
        spec = json.loads(spec_json)
        # normalisation and word boundaries follow the file's own rules
        rules = Tokenizer.from_str(json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}))
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.usual = any(step.get("pattern") == {"Regex": SPLIT} for step in steps)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = merge_table(spec)
        self.ranks, self.made = {pair: rank for pair, (rank, _) in merges.items()}, [made for _, made in merges.values()]
        self.lookahead = sufficient_lookahead(merges)
        symbols = byte_symbols()
        self.inner, self.last = [vocab[c] for c in symbols], [vocab[c + suffix] for c in symbols]
        self.to_bytes = {ord(c): b for b, c in enumerate(symbols)}
        self.length = {i: len(t) for t, i in vocab.items()}
        self.token_bytes = {i: t.encode() for t, i in (vocab | self.special).items()}

    def word(self, data: bytes) -> Iterator[int]:
        """Token ids of one word, each as soon as it is final."""
        start, n, window = 0, len(data), 2 * self.lookahead + 64
        while n - start > window:
            end = start + window
            for token in merged([self.inner[b] for b in data[start:end]], self.ranks, self.made):
                if start + self.length[token] > end - self.lookahead:
                    break
                start += self.length[token]
                yield token
        ids = [self.inner[b] for b in data[start:]]
        ids[-1] = self.last[data[-1]]
        yield from merged(ids, self.ranks, self.made)

    def __missing__(self, word: str) -> bytes:
        packed = array("I", self.word(word.encode())).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 100:
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; none for NULL."""
        text = text or ""
        if self.usual and LATIN.fullmatch(text) and not any(t in text for t in self.special):
            return b"".join(map(self.__getitem__, LATIN_WORDS.findall(text.lower())))
        return b"".join(map(self._chunk, chunks(text)))

    def _chunk(self, chunk: str) -> bytes:
        """The ids of a text without white space. Special tokens are matched before anything else."""
        found = min(((at, t) for t in self.special if (at := chunk.find(t)) >= 0), default=None)
        if found:
            at, token = found
            return self._chunk(chunk[:at]) + array("I", [self.special[token]]).tobytes() + self._chunk(chunk[at + len(token):])
        words = self.split(self.normalize(chunk)) if chunk else []
        return b"".join(self[w.translate(self.to_bytes).encode("latin-1").decode()] for w, _ in words)

    def decode(self, packed: bytes) -> Iterator[str]:
        """The text of packed ids, piece by piece: tokens joined by spaces.

        Bytes pass through an incremental UTF-8 decoder, which holds back the
        first bytes of a character until the rest has come.
        """
        def pieces():
            for i in range(0, len(packed), 4 * DECODED_TOKENS):
                ids = memoryview(packed[i:i + 4 * DECODED_TOKENS]).cast("I")
                yield b" " * (i > 0) + b" ".join(map(self.token_bytes.__getitem__, ids))

        return _as_text(pieces())


def _as_text(pieces: Iterable[bytes]) -> Iterator[str]:
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for piece in pieces:
        yield decoder.decode(piece)
    yield decoder.decode(b"", True)


def chunks(text: str) -> list[str]:
    """The text cut at Unicode white space. Python also splits at the four ASCII
    separators 1C to 1F, which are not white space here, so they are set aside."""
    if not any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return text.split()
    aside = {0x1C + i: 0xF0000 + i for i in range(4)}
    back = {v: k for k, v in aside.items()}
    return [c.translate(back) for c in text.translate(aside).split()]


def with_codec(docs: DataFrame, tokenizer_file: str, schema: str, result) -> DataFrame:
    """``docs`` plus the struct ``_tokens`` of ``schema`` that ``result(codec, text)`` returns.

    The tokenizer file is read once, here, and sent along with the plan.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf(schema)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec(shared.value)  # goes when the task ends; idle Python workers hold none
        for texts in batches:
            yield pd.DataFrame([result(codec, t) for t in texts], columns=names)

    names = StructType.fromDDL(schema).names
    return in_small_batches(docs).withColumn("_tokens", of("text"))


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` and the text decoded from them, ``decoded``, in
    place of ``text``. NULL and empty texts have no tokens and decode to ''."""
    def result(codec, text):
        packed = codec.encode(text)
        return np.frombuffer(packed, np.int32), "".join(codec.decode(packed))

    coded = with_codec(docs, tokenizer_file, "token_ids array<int>, decoded string", result)
    return coded.select(*[c for c in docs.columns if c not in ("text", "token_ids", "decoded")], "_tokens.*")


def digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` plus n_tokens and the SHA-256 of the packed ids and of the decoded text."""
    def result(codec, text):
        packed, decoded = codec.encode(text), sha256()
        for piece in codec.decode(packed):
            decoded.update(piece.encode())
        return len(packed) // 4, sha256(packed).hexdigest(), decoded.hexdigest()

    coded = with_codec(docs, tokenizer_file, "n_tokens long, ids_sha256 string, decoded_sha256 string", result)
    return coded.select(*docs.columns, "_tokens.*")
