"""Byte-pair encoding of texts as a streaming transducer, and decoding back to text."""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.texts import chunks
from feedwright.plans.common import table

WORD_END = "</w>"

#: Words, and parts between spaces, whose tokens are remembered at once.
REMEMBERED = 1 << 18

#: Symbols that a long word is read by; more than the lookahead.
BLOCK = 1 << 12

#: Characters, or ids, that a long text is read by.
PIECE = 1 << 16


def _byte_letters() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


_SUFFIXES = "'s|'t|'re|'ve|'m|'ll|'d"
_WORDS = regex.compile(_SUFFIXES + r"|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: The same for lower-case ASCII, where this search is faster.
_PLAIN_WORDS = re.compile(_SUFFIXES + r"|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
_SPACE, _LAST_SPACE = regex.compile(r"\s"), regex.compile(r"(?r)\s")
#: How a word of letters, and one of signs, may go on.
_MORE_LETTERS, _MORE_SIGNS = regex.compile(r"\p{L}*"), regex.compile(r"[^\s\p{L}\p{N}]*")
#: Characters that may be composed with the one before them.
_JOINED = regex.compile(r"[\p{M}\u1160-\u11FF]*")


def _plain(text: str) -> str:
    """``text`` composed and in lower case, letter by letter: no final form of sigma."""
    if not unicodedata.is_normalized("NFC", text):
        text = unicodedata.normalize("NFC", text)
    return text.replace("Σ", "σ").lower()


def lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols after which a token can no longer change, whatever follows.

    Text that isn't known yet can change a token only by a chain of merges that
    goes left: each one takes in the token before the place up to which all is
    certain, and the next, of a later rank, needs what begins there as its right
    part.  The longest such chain, in symbols, is the lookahead.
    """
    reach: dict[str, int] = {}  # by the beginning of a right part: the longest chain from there on
    longest = 0
    for left, right in reversed(merges):
        length = len(left) + reach.get(left, 0)
        longest = max(longest, length)
        plain = right.removesuffix(WORD_END)
        for n in range(1, len(plain) + 1):
            if reach.get(plain[:n], 0) < length:
                reach[plain[:n]] = length
    return longest


class Encoder(dict):
    """Words and the ids of their tokens, as packed 32-bit numbers.

    Built from a tokenizer file whose words end in a marked symbol.  Texts are
    composed (NFC) and lower-cased, and white space is dropped.  A word is looked
    up or encoded on its own.  Letters that only the newest Unicode versions have may
    be split from words differently than in the library that the file is made for.
    Memory beyond the text is bounded by ``REMEMBERED`` words, ``PIECE`` characters
    of a text of any length, and ``BLOCK`` symbols of a word of any length.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        made: dict[str, int] = {}
        for rank, (left, right) in enumerate(merges):
            if made.get(left, -1) >= rank or made.get(right, -1) >= rank or left + right in made:
                raise ValueError(f"merge {rank} of {path} is out of order")
            made[left + right] = rank
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [self.ids[a + b] for a, b in merges]
        self.lookahead = lookahead(merges)
        letters = _byte_letters()
        self.inner = [self.ids[c] for c in letters]
        self.last = [self.ids[c + WORD_END] for c in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def _merge_short(self, ids: list[int]) -> list[int]:
        """One merge after the other, the first of the best rank; quick for a few symbols."""
        rank, none = self.ranks.get, len(self.merged)
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i:i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids

    def _merge(self, ids: list[int]) -> list[int]:
        """All merges of the best rank in one pass; the same tokens, and quicker for many symbols."""
        rank, none = self.ranks.get, len(self.merged)
        while len(ids) > 1:
            ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
            best = min(ranks)
            if best == none:
                break
            out, i = [], 0
            while i < len(ids):
                if i < len(ranks) and ranks[i] == best:
                    out.append(self.merged[best])
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
        return ids

    def stream(self, symbols: Iterable[int], block: int = BLOCK) -> Iterator[int]:
        """Tokens of one word's symbols, each as soon as no later symbol can change it."""
        held: list[int] = []
        block = max(block, 2 * self.lookahead)
        for symbol in symbols:
            held.append(symbol)
            if len(held) == block:
                done = 0
                for token in self._merge(held):
                    size = len(self.tokens[token].removesuffix(WORD_END))
                    if done + size > block - self.lookahead:
                        break
                    done += size
                    yield token
                held = held[done:]
        yield from self._merge(held)

    def __missing__(self, part: str) -> bytes:
        words = (_PLAIN_WORDS if part.isascii() else _WORDS).findall(part)
        if words != [part]:
            ids = b"".join(map(self.__getitem__, words))
        else:
            raw = part.encode()
            symbols = [self.inner[b] for b in raw]
            symbols[-1] = self.last[raw[-1]]
            ids = array("I", self._merge_short(symbols) if len(raw) <= 64 else self.stream(symbols)).tobytes()
        if len(part) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = ids
        return ids

    def _words(self, text: str) -> bytes:
        # No word has white space in it, so the parts between spaces can be looked up first.
        return b"".join(map(self.__getitem__, _plain(text).replace("\n", " ").split(" ")))

    def _rest_of_word(self, word: str, pieces: Iterator[str], after: list[str]) -> Iterator[int]:
        """Symbols of a word that begins with ``word`` and may go on in ``pieces``.

        What the last piece read holds after the word is added to ``after``.
        """
        goes_on = _MORE_LETTERS if _MORE_LETTERS.fullmatch(word) else _MORE_SIGNS
        piece = more = word
        while piece and len(more) == len(piece):
            raw = more.encode()
            piece = next(pieces, "")
            more = goes_on.match(piece)[0]
            yield from map(self.inner.__getitem__, raw if more else raw[:-1])
        if more:
            raw = more.encode()
            yield from map(self.inner.__getitem__, raw[:-1])
        yield self.last[raw[-1]]
        after.append(piece[len(more):])

    def _unbroken(self, text: str, start: int, end: int) -> Iterator[bytes]:
        """Ids of ``text[start:end]``, which has no white space."""
        def plain_pieces() -> Iterator[str]:
            at = start
            while at < end:
                cut = _JOINED.match(text, min(at + PIECE, end), end).end()
                yield _plain(text[at:cut])
                at = cut

        pieces, held = plain_pieces(), ""
        for piece in pieces:
            words = _WORDS.findall(held + piece)
            # What follows may lengthen the last word, or make one of the last two: ' and r become 're.
            sure = -1 if len(words[-1]) > BLOCK else -2
            yield b"".join(map(self.__getitem__, words[:sure]))
            held = "".join(words[sure:])
            if sure == -1:
                after: list[str] = []
                for token in self.stream(self._rest_of_word(held, pieces, after)):
                    yield token.to_bytes(4, "little")
                held = after[0]
        yield b"".join(map(self.__getitem__, _WORDS.findall(held)))

    def _between(self, text: str, start: int, end: int) -> Iterator[bytes]:
        """Ids of ``text[start:end]``, which has no special token, cut before white space."""
        while end - start > PIECE:
            if last := _LAST_SPACE.search(text, start + 1, start + PIECE):
                cut = last.start()
                yield self._words(text[start:cut])
            else:
                start += bool(_SPACE.match(text, start))
                space = _SPACE.search(text, start, end)
                cut = space.start() if space else end
                yield from self._unbroken(text, start, cut)
            start = cut
        yield self._words(text[start:end])

    def pieces(self, text: str) -> Iterator[bytes]:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers, piece by piece."""
        at = 0
        if "<|" in text:
            for found in self.special_pattern.finditer(text):
                yield from self._between(text, at, found.start())
                yield self.special[found[0]].to_bytes(4, "little")
                at = found.end()
        yield from self._between(text, at, len(text))

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` at once; see :meth:`pieces`."""
        return b"".join(self.pieces(text))


class Decoder:
    """Turns ids into text piece by piece; a character may be spread over tokens.

    ``spaced`` gives the tokens' own names with spaces between them, as the file's
    library does without a decoder; otherwise the words that they stand for.
    """

    def __init__(self, encoder: Encoder, spaced: bool = False):
        byte = {c: b for b, c in enumerate(_byte_letters())}

        def plain(token: str) -> bytes:
            if token in encoder.special:
                return token.encode() + b" "
            return bytes(byte[c] for c in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END)

        self.bytes = {i: t.encode() + b" " if spaced else plain(t) for i, t in encoder.tokens.items()}
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """The text that is certain after ``ids``; ``last`` ends it and starts anew."""
        text = self.state.decode(b"".join(map(self.bytes.__getitem__, ids)), last)
        if last:
            self.state.reset()
        return text

    def stream(self, pieces: Iterable[bytes]) -> Iterator[str]:
        """The text of all ids in ``pieces``, piece by piece, without the space after its last word."""
        space = ""
        for ids in pieces:
            text = space + self.feed(np.frombuffer(ids, "<u4").tolist())
            space = " " * text.endswith(" ")
            yield text.removesuffix(" ")
        yield (space + self.feed([], last=True)).removesuffix(" ")

    def text(self, ids: bytes | np.ndarray) -> str:
        """The whole text of packed 32-bit ``ids``."""
        ids = memoryview(ids).cast("B")
        return "".join(self.stream(ids[at:at + 4 * PIECE] for at in range(0, len(ids), 4 * PIECE)))


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, read once by each process."""
    return Encoder(path)


def vocabulary(folder: str | None = None) -> str:
    """Path of the word-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(docs: DataFrame, path: str, text: str = "text", name: str = "tokens", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole ``text`` as the integer array ``name``.

    ``path`` is a tokenizer file that every executor can open.  Null and empty
    texts have no tokens.  ``decoded`` names a column for the text that the ids
    stand for, as :func:`decode_tokens` gives it, made in the same pass.  Columns
    of these names that exist are replaced.
    """
    added = [name, decoded] if decoded else [name]
    others = [c for c in docs.columns if c not in (text, *added)]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(path)
        decoder = Decoder(codec) if decoded else None
        for part in chunks(batches, "text"):
            ids = [codec.encode(t or "") for t in part.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            made = [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)]
            if decoder:
                made.append(pa.array(map(decoder.text, ids), pa.string()))
            yield pa.RecordBatch.from_arrays([*part.columns, *made], ["row", "text", "tokens", "decoded"][:2 + len(made)])

    rest = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others))
    rows = docs.select(rest.alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    made = rows.mapInArrow(add, f"row {kind}, text string, tokens array<int>" + ", decoded string" * bool(decoded))
    return made.select(
        *(F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c not in added),
        F.col("tokens").alias(name), *([F.col("decoded").alias(decoded)] if decoded else []))


def decode_tokens(docs: DataFrame, path: str, tokens: str = "tokens", name: str = "decoded", spaced: bool = False) -> DataFrame:
    """``docs`` with the text of the ids in ``tokens`` as ``name``; see :class:`Decoder`.  Null ids give an empty text."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(encoder(path), spaced)
        for part in batches:
            ids = part.column("tokens").flatten().to_numpy()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(part.column("tokens")), 0).to_numpy()).tolist()
            texts = [decoder.text(ids[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rows = docs.select(F.struct(*(f"`{c}`" for c in docs.columns if c != name)).alias("row"), F.col(tokens).alias("tokens"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(add, f"row {kind}, text string").select("row.*", F.col("text").alias(name))


def token_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the decoded text."""
    path = path or vocabulary()

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(path)
        decoder = Decoder(codec, spaced=True)

        def row(text: str) -> tuple[int, str, str]:
            size, of_ids, of_text = 0, hashlib.sha256(), hashlib.sha256()

            def ids() -> Iterator[bytes]:
                nonlocal size
                for piece in codec.pieces(text):
                    size += len(piece) // 4
                    of_ids.update(piece)
                    yield piece

            for decoded in decoder.stream(ids()):
                of_text.update(decoded.encode())
            return size, of_ids.hexdigest(), of_text.hexdigest()

        for part in chunks(batches, "text"):
            rows = [row(text.as_py() or "") for text in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return table(spark, folder, "documents").select("doc_id", "text").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
