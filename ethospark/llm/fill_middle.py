"""Fill-in-the-middle documents: text cut in three, with the middle moved to the end.

A model that should fill gaps is trained on documents whose parts stand in
another order, each behind a mark. Here a text is cut between units (a word with
the white space before it), each part is sent as pieces of consecutive units,
and a piece is keyed by its document and its place in the result. Spark deals
the pieces by document and sorts them within partitions
(``repartition(...).sortWithinPartitions(...)``), so results stream past piece by
piece: no task holds more than a few pieces, however long a document is.

The same stream gives the original back. Marks name the part that follows, each
piece gets its old place, and a second sort within the same partitions restores
the text without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ethospark.llm.tables import read
from ethospark.llm.words import SPACE, batches

# The marks, with the place of their parts in the original text.
PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
ORIGINAL = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

PIECE_BYTES = 1 << 16

FACTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"row long, position long, piece binary, {FACTS}"
ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


@dataclass(frozen=True)
class Shares:
    """How many of 100 documents are rearranged, and how many of those start with the suffix."""
    rearranged: int = 50
    suffix_first: int = 80
    seed: int = 42


def _batch(records: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*records) if records else [[]] * len(fields)
    return pa.record_batch([pa.array(c, ARROW[kind]) for c, (_, kind) in zip(columns, fields)], [n for n, _ in fields])


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _parts(doc_id: int | None, data: np.ndarray, ends: np.ndarray, shares: Shares) -> tuple[tuple, list]:
    """The facts of one text and its result as marks and spans of bytes. ``ends``: where its words end."""
    n = len(ends) + int(len(data) > (ends[-1] if len(ends) else 0))
    digest = hashlib.sha256(f"{shares.seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    raw = data.tobytes()
    if not raw or h3 % 100 >= shares.rearranged or any(mark in raw for mark in ORIGINAL):
        return (doc_id, n, "plain", None, None), [(0, len(data))]
    cuts = sorted((h1 % (n + 1), h2 % (n + 1)))
    a, b = (0 if not k else int(ends[k - 1]) if k <= len(ends) else len(data) for k in cuts)
    prefix, middle, suffix = (0, a), (a, b), (b, len(data))
    facts = _characters(data[:a]), _characters(data[a:b])
    if h4 % 100 < shares.suffix_first:
        return (doc_id, n, "spm", *facts), [SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]
    return (doc_id, n, "psm", *facts), [PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]


def _chunks(start: int, end: int, ends: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut a span after the last unit that fits in ``size`` bytes, or inside a unit that is longer."""
    while end - start > size:
        k = int(np.searchsorted(ends, start + size, "right")) - 1
        cut = int(ends[k]) if k >= 0 and ends[k] > start else start + size
        yield start, cut
        start = cut
    yield start, end


def cut_documents(docs: DataFrame, shares: Shares = Shares(), piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Pieces of the rearranged text of every row of ``docs`` (``doc_id``, ``text``).

    ``position`` is a piece's place in the result and ``row`` tells rows apart,
    also those with null or repeated ids. A document's first piece carries its
    facts: ``n`` units, the ``form``, and the characters of prefix and middle.
    Forms: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and
    ``plain``, which leaves the text as it is. Texts that are null, empty or
    already hold a mark are plain. The cuts follow from the id alone.

    ``docs`` should be a stored table, so that a repeated task numbers its rows
    as before.
    """
    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows, ids = part.column("row").to_pylist(), part.column("doc_id").to_pylist()
            for first, data, offsets in batches(part.column("text")):
                word = ~SPACE[data]
                last = word.copy()
                last[:-1] &= ~word[1:]
                tails = offsets[1:][offsets[1:] > offsets[:-1]] - 1
                last[tails] = word[tails]
                ends = np.flatnonzero(last) + 1
                spans = np.searchsorted(ends, offsets, "right")
                records = []
                for k in range(len(offsets) - 1):
                    text, own = data[offsets[k]:offsets[k + 1]], ends[spans[k]:spans[k + 1]] - offsets[k]
                    facts, result = _parts(ids[first + k], text, own, shares)
                    pieces = []
                    for x in result:
                        pieces += [x] if isinstance(x, bytes) else [text[i:j].tobytes() for i, j in _chunks(*x, own, piece_bytes)]
                    for position, piece in enumerate(pieces):
                        records.append((rows[first + k], position, piece, *(facts if not position else [None] * 5)))
                yield _batch(records, PIECES)

    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return numbered.mapInArrow(cut, PIECES)


def rearranged_texts(pieces: DataFrame) -> DataFrame:
    """The pieces of :func:`cut_documents` put together: one row per document with its facts and ``text``."""
    facts = [name.split()[0] for name in FACTS.split(", ")]
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", F.hex("piece").alias("hex")))),
                                      lambda x: x["hex"]), "")
    return (pieces.groupBy("row").agg(*[F.max(name).alias(name) for name in facts], joined.alias("hex"))
            .select(*facts, F.decode(F.unhex("hex"), "UTF-8").alias("text")))


def digest_results(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each rearranged text and of the original rebuilt from it.

    Returns a document's facts with ``output_sha256`` and ``restored_sha256``.
    Restoring reads only the rearranged pieces and the form.
    """
    places = f"row long, place long, piece binary, {FACTS}, output_sha256 string"

    def old_places(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest each result, and give its pieces their places in the original; the facts come last."""
        row = facts = digest = None
        part = 0
        for batch in parts:
            records = []
            columns = [c.to_pylist() for c in batch.columns]
            for own, position, piece, *given in zip(*columns):
                if own != row:
                    if row is not None:
                        records.append((row, 3 << 40, None, *facts, digest.hexdigest()))
                    row, facts, digest, part = own, given, hashlib.sha256(), 0
                digest.update(piece)
                if facts[2] != "plain" and piece in ORIGINAL:
                    part = ORIGINAL[piece]
                else:
                    records.append((row, (part << 40) + position, piece, *[None] * 6))
            yield _batch(records, places)
        if row is not None:
            yield _batch([(row, 3 << 40, None, *facts, digest.hexdigest())], places)

    def restored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256()
        for batch in parts:
            records = []
            columns = [c.to_pylist() for c in batch.columns[2:]]
            for piece, *facts in zip(*columns):
                if piece is not None:
                    digest.update(piece)
                else:
                    records.append((*facts, digest.hexdigest()))
                    digest = hashlib.sha256()
            yield _batch(records, f"{FACTS}, output_sha256 string, restored_sha256 string")

    return (pieces.repartition("row").sortWithinPartitions("row", "position").mapInArrow(old_places, places)
            .sortWithinPartitions("row", "place")
            .mapInArrow(restored, f"{FACTS}, output_sha256 string, restored_sha256 string"))


def document_fill_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling gaps, with digests of the result and of the text restored from it."""
    return digest_results(cut_documents(read(spark, folder, "documents")))
