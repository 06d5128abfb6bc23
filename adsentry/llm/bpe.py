"""Byte-pair encoding of texts, and back.

Takes the JSON file of a byte-level BPE tokenizer whose words end in a suffix
(such as ``</w>``) and encodes as that tokenizer does. A word is not merged
step by step. An Aho-Corasick automaton lists the vocabulary's tokens at every
position; the encoder takes the longest, checks that it can stand next to the
token before it, and otherwise tries a shorter one or steps back. Two tokens
are compatible if merging would leave their border alone, and a sequence of
compatible neighbours is exactly what merging gives. Decoding copies byte
ranges out of one table of all tokens by their offsets.

The tokenizer file is read where the job starts, and its text goes to all
tasks; words are remembered in a cache of bounded size, until the task ends.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.tables import PIECE_ROWS, unused_name
from adsentry.sources.tables import read_table

CACHED_WORDS = 250_000
CACHED_PAIRS = 300_000
# Stands for the end of a word inside token strings; a private-use character
# that the byte alphabet never gives.
_END = ""


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class _Words(dict):
    """Token ids by word, worked out when first asked for.

    At most ``CACHED_WORDS`` are held, and as many from before the last turn:
    common words move over from there, so only rare ones are encoded again.
    """

    def __init__(self, encode):
        self.encode = encode
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        self[word] = ids
        return ids

    def forget(self) -> None:
        self.clear()
        self.older = {}


class Tokenizer:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or spec["decoder"] is not None or not model["end_of_word_suffix"]:
            raise ValueError("only lower-casing BPE tokenizers with a word-end suffix and no decoder are supported")
        suffix = model["end_of_word_suffix"]
        own = lambda token: token[: -len(suffix)] + _END if token.endswith(suffix) else token
        self.ids = {own(token): i for token, i in model["vocab"].items()}
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.merges = {(own(a), own(b)): rank for rank, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(self.merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(names) + ")") if names else None
        self.word_pattern = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.letters = byte_alphabet()
        self.edges: dict[str, tuple[list, list]] = {}
        self.compatible: dict[tuple[str, str], bool] = {}
        self.words = _Words(self.encode_word)
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            if token in self.parts or len(token.removesuffix(_END)) == 1:
                self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        by_id = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        pieces = [(by_id.get(i, "") + " ").encode() for i in range(max(by_id) + 1)]
        self.table = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.cumsum([0, *map(len, pieces)])

    def _edge(self, token: str) -> tuple[list, list]:
        """The symbols at the token's right and left edge while it is merged.

        Each comes with the rank of the merge that uses it up.
        """
        if token not in self.edges:
            out = []
            for side in (1, 0):
                chain, symbol, until = [], token, len(self.merges)
                while True:
                    chain.append((symbol, until))
                    if symbol not in self.parts:
                        break
                    until = self.merges[self.parts[symbol]]
                    symbol = self.parts[symbol][side]
                out.append(chain)
            self.edges[token] = tuple(out)
        return self.edges[token]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between the two tokens alone.

        A merge across it happens if it ranks before those that use up the
        symbols at the border; of equal merges the left one comes first.
        """
        known = self.compatible.get((left, right))
        if known is None:
            known = True
            for a, a_until in self._edge(left)[0]:
                for b, b_until in self._edge(right)[1]:
                    rank = self.merges.get((a, b))
                    if rank is not None and rank < a_until and rank <= b_until:
                        known = False
            if len(self.compatible) >= CACHED_PAIRS:
                self.compatible.clear()
            self.compatible[left, right] = known
        return known

    def encode_word(self, word: str) -> tuple[int, ...]:
        symbols = "".join([self.letters[b] for b in word.encode()]) + _END
        if symbols in self.automaton:  # the longest match is the whole word
            return (self.ids[symbols],)
        at: list[list[str]] = [[] for _ in symbols]
        for end, token in self.automaton.iter(symbols):
            at[end - len(token) + 1].append(token)  # ever longer
        tokens: list[str] = []
        tries = [len(at[0])]
        place = 0
        dead = set()  # places from which no sequence reaches the end
        while place < len(symbols):
            tries[-1] -= 1
            if tries[-1] < 0:
                tries.pop()
                dead.add((place, tokens[-1]))
                place -= len(tokens.pop())
                continue
            token = at[place][tries[-1]]
            after = place + len(token)
            # The end mark is no token of its own.
            if after == len(symbols) - 1 or (after, token) in dead or tokens and not self.fits(tokens[-1], token):
                continue
            tokens.append(token)
            place = after
            if place < len(symbols):
                tries.append(len(at[place]))
        return tuple([self.ids[t] for t in tokens])

    def forget(self) -> None:
        """Free what was remembered of the texts so far."""
        self.words.forget()
        self.compatible.clear()
        self.edges.clear()

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        for piece in self.special_pattern.split(text) if self.special_pattern else [text]:
            if piece in self.special:
                out.append(self.special[piece])
                continue
            # Capital sigma becomes the same letter wherever it stands.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            out += chain.from_iterable(map(self.words.__getitem__, self.word_pattern.findall(piece)))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings, joined by spaces."""
        low = self.offsets[ids]
        n = self.offsets[ids + 1] - low
        at = np.repeat(low - np.cumsum(n) + n, n)
        at += np.arange(len(at))
        return self.table[at[:-1]].tobytes().decode()


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> Tokenizer:
    return Tokenizer(spec)


def read_spec(path: str | None = None) -> str:
    """The text of a tokenizer file; by default word_bpe_49k.json in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _task(spec: str, convert: Callable[[Tokenizer, pa.Array], pa.Array], batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Convert the batches of one task.

    Results leave in small pieces, so neither side holds those of a whole
    batch. Workers outlive their tasks and go on to other jobs, so they keep
    the tokenizer only, not the words it has met.
    """
    tokenizer = _tokenizer(spec)
    try:
        for batch in batches:
            for at in range(0, len(batch), PIECE_ROWS):
                yield convert(tokenizer, batch.slice(at, PIECE_ROWS))
    finally:
        tokenizer.forget()


def _ids_array(lists: list[np.ndarray]) -> pa.Array:
    starts = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate([*lists, np.zeros(0, np.int32)])))


def encoded(text: Column | str, spec: str) -> Column:
    """Token ids of a text column (array of int); a null text has none."""

    def ids(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        return _ids_array([np.array(tokenizer.encode(t.as_py() or ""), np.int32) for t in texts])

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _task(spec, ids, batches)

    return F.arrow_udf(encode, "array<int>")(text)


def decoded(ids: Column | str, spec: str) -> Column:
    """The text of a column of token ids; no ids give an empty text."""

    def decode(lists: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(spec)
        starts, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        return pa.array([tokenizer.decode(flat[a:b]) for a, b in zip(starts, starts[1:])], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def encode_and_decode(documents: DataFrame, spec: str) -> DataFrame:
    """``documents`` plus ``token_ids`` and ``decoded``; all rows and columns stay.

    Each text is encoded once and decoded from its ids in the same task.
    Existing columns of these names are replaced. A null or blank text has no
    tokens and decodes to an empty text.
    """

    def both(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        ids = [np.array(tokenizer.encode(t.as_py() or ""), np.int32) for t in texts]
        return pa.StructArray.from_arrays(
            [_ids_array(ids), pa.array([tokenizer.decode(i) for i in ids], pa.string())], ["token_ids", "decoded"]
        )

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _task(spec, both, batches)

    names = [f"`{c}`" for c in documents.columns if c not in ("token_ids", "decoded")]
    coded = F.arrow_udf(code, "token_ids array<int>, decoded string")(F.col("text").cast("string"))
    made = unused_name(documents, "coded")
    return documents.select(*names, coded.alias(made)).select(*names, f"{made}.token_ids", f"{made}.decoded")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(documents, read_spec()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
