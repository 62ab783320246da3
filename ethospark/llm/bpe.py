"""Byte-pair encoding and decoding in batched numpy merge rounds.

Reads a tokenizer file of the word-end kind: normalised, lower-cased text is
split into letter runs, single digits and runs of marks; white space is
dropped; each piece starts as one symbol per UTF-8 byte, the last one marked as
a word end, and adjacent symbols merge in the order of the merge list.

All new pieces of a batch are merged together. Their symbols lie in one flat
array; each round looks up every adjacent pair by binary search over the sorted
pair keys, and each piece merges its lowest-ranked pair. Pieces are recognised
by hash across batches, so a word is merged once per worker and not once per
occurrence.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm.tables import read
from ethospark.llm.words import mix

CODE_POINTS = 0x110000
SPACE, MARK, LETTER, NUMBER, SPECIAL = range(5)
# Second parts of contractions that stay with their apostrophe: 's 't 'm 'd 're 've 'll.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
KNOWN_PIECES = 1_000_000
_NONE = np.iinfo(np.int64).max


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Kind of every code point: white space, letter (L*), number (N*), or mark."""
    kinds = np.full(CODE_POINTS, MARK, np.uint8)
    every = "".join(map(chr, range(CODE_POINTS)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for found in regex.finditer(pattern, every):
            kinds[slice(*found.span())] = kind
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return kinds


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Bpe:
    """Tables of one tokenizer file; small enough to send to every worker."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in [*vocab.items(), *self.specials.items()]}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * len(self.tokens) + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        inner = byte_characters()
        self.inner = np.array([vocab[c] for c in inner], np.int64)
        self.final = np.array([vocab[c + end] for c in inner], np.int64)
        self._forget()

    @classmethod
    def load(cls, path: str) -> Bpe:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _forget(self) -> None:
        """Start the table of known pieces anew, with the special tokens only."""
        codes = np.arange(CODE_POINTS, CODE_POINTS + len(self.specials), dtype=np.uint64)
        self._place = {h: i for i, h in enumerate(_piece_hashes(codes, *_each(len(codes))).tolist())}
        self._ids = np.array(list(self.specials.values()), np.int32)
        self._ends = np.arange(len(self._ids) + 1)

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many words, given as one array of symbols and the words' sizes."""
        word = np.repeat(np.arange(len(sizes)), sizes)
        done = []
        while len(symbols):
            key = symbols[:-1] * len(self.tokens) + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], _NONE), _NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, first), length)
            over = best == _NONE
            done.append((word[over], symbols[over]))
            chosen = np.flatnonzero((rank == best) & ~over)
            # In a run of one repeated symbol, every other pair merges.
            fresh = np.append(True, np.diff(chosen) > 1)[:len(chosen)]
            start = np.maximum.accumulate(np.where(fresh, chosen, 0))
            chosen = chosen[(chosen - start) % 2 == 0]
            symbols = symbols.copy()
            symbols[chosen] = self.merged[rank[chosen]]
            left = ~over
            left[chosen + 1] = False
            symbols, word = symbols[left], word[left]
        words = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
        order = np.argsort(words, kind="stable")
        ids = np.concatenate([s for _, s in done])[order] if done else symbols
        return ids.astype(np.int32), np.bincount(words, minlength=len(sizes))

    def encode(self, texts: list[str | None], size: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of ids of each text."""
        ids, counts, part, held = [], [], [], 0
        for text in [*texts, None]:
            part.append(text or "")
            held += len(part[-1])
            if held >= size:
                found = self._encode(part)
                ids.append(found[0])
                counts.append(found[1])
                part, held = [], 0
        found = self._encode(part)
        return np.concatenate([*ids, found[0]]), np.concatenate([*counts, found[1]])[:len(texts)]

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not texts:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        body, ends, codes = self._normalised(texts)
        hashes, starts, stops = _pieces(codes, ends)
        rows = np.searchsorted(ends, starts, "right")
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._place) > KNOWN_PIECES:
            self._forget()
        place = np.array([self._place.get(h, -1) for h in distinct.tolist()], np.int64)
        new = np.flatnonzero(place < 0)
        if len(new):
            pieces = [body[a:b].encode("utf-8", "surrogatepass")
                      for a, b in zip(starts[first[new]].tolist(), stops[first[new]].tolist())]
            sizes = np.array([len(p) for p in pieces])
            raw = np.frombuffer(b"".join(pieces), np.uint8)
            symbols = self.inner[raw]
            last = np.cumsum(sizes) - 1
            symbols[last] = self.final[raw[last]]
            ids, counts = self.merge(symbols, sizes)
            place[new] = np.arange(len(new)) + len(self._ends) - 1
            self._place.update(zip(distinct[new].tolist(), place[new].tolist()))
            self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(counts))
            self._ids = np.append(self._ids, ids)
        at = place[which]
        counts = self._ends[at + 1] - self._ends[at]
        before = np.cumsum(counts) - counts
        flat = np.arange(counts.sum()) + np.repeat(self._ends[at] - before, counts)
        return self._ids[flat], np.bincount(rows, counts, len(texts)).astype(np.int64)

    def _normalised(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """Composed, lower-cased texts in one string, where each ends, and their code points.

        Special tokens count as code points above all characters.
        """
        special = re.compile("|".join(map(re.escape, self.specials)) or "(?!)")
        codes = {t: CODE_POINTS + i for i, t in enumerate(self.specials)}
        parts, ends, at, marked = [], [], 0, []
        for text in texts:
            place = 0
            for found in special.finditer(text):
                parts += [_fold(text[place:found.start()]), "\n"]
                at += len(parts[-2]) + 1
                marked.append((at - 1, codes[found.group()]))
                place = found.end()
            parts.append(_fold(text[place:]))
            at += len(parts[-1])
            ends.append(at)
        body = "".join(parts)
        points = np.frombuffer(body.encode("utf-32-le", "surrogatepass"), np.uint32)
        if marked:
            points = points.copy()
            points[[p for p, _ in marked]] = [c for _, c in marked]
        return body, np.array(ends), points

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids: the tokens, special ones too, joined by a space."""
        tokens = pa.array(self.tokens).take(ids.flatten())
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(ends, tokens), " ")


def _fold(text: str) -> str:
    """Canonical composition, then each character's own lower case (no final sigma)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _each(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(n), np.arange(1, n + 1)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    ratio = 0x9E3779B97F4A7C15
    both = []
    for r in (ratio, pow(ratio, -1, 2**64)):
        powers = np.full(n, r, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def _piece_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Polynomial hashes of runs of code points, from one prefix sum."""
    powers, inverse = _powers(1 << max(21, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * powers[:len(codes)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverse[starts])


def _pieces(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and stop of every piece of a run of texts that end at ``ends``."""
    kinds = np.full(len(codes), SPECIAL, np.uint8)
    plain = codes < CODE_POINTS
    kinds[plain] = character_kinds()[codes[plain]]
    cut = np.ones(len(codes) + 1, bool)
    cut[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] >= NUMBER)
    cut[ends] = True
    # A lone apostrophe takes the ending of a contraction that follows it.
    lone = np.flatnonzero((codes == ord("'")) & cut[:-1] & cut[1:])
    lone = lone[~np.isin(lone + 1, ends)]
    padded = np.append(codes, [0, 0])
    taken = np.zeros(len(lone), np.int64)
    closed = np.isin(lone + 2, ends)
    for ending in ENDINGS:
        match = padded[lone + 1] == ord(ending[0])
        if len(ending) == 2:
            match &= (padded[lone + 2] == ord(ending[1])) & ~closed
        taken[match] = len(ending)
    lone, taken = lone[taken > 0], taken[taken > 0]
    cut[lone + 1] = False
    cut[lone + 1 + taken] = True
    edges = np.flatnonzero(cut)
    starts, stops = edges[:-1], edges[1:]
    kept = kinds[starts] != SPACE
    starts, stops = starts[kept], stops[kept]
    return _piece_hashes(codes, starts, stops), starts, stops


def encode_texts(docs: DataFrame, bpe: Bpe, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add each text's token ids, ``array<int>``; a null text has none. ``ids`` is replaced if present."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        values, counts = bpe.encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values))

    return docs.withColumn(ids, encode(text))


def decode_ids(docs: DataFrame, bpe: Bpe, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that a column of token ids stands for."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return bpe.decode(lists)

    return docs.withColumn(text, decode(ids))


def tokenize_documents(docs: DataFrame, bpe: Bpe) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), bpe).drop("text"), bpe)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the word tokenizer in ``TOKENIZER_DIR`` and decoded again."""
    bpe = Bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokenize_documents(read(spark, folder, "documents"), bpe)
