"""Fill-in-the-middle texts: a document is cut in three, and its middle moves to the end.

Cuts fall between lines, at places drawn from a hash of the document's id, so a repeated run
cuts alike.  In each batch of documents a learned index answers where a line ends:

* line ends rise with their rank, so a few straight segments predict them; segments are
  halved until every prediction is at most ``MOST_ERROR`` bytes off,
* what a prediction is off by is stored, one byte for each line, and added to it, which makes
  every answer exact.

Null texts count as empty.  Empty texts, and texts that hold one of the markers, stay as they
are (form ``plain``), as nobody could tell their parts from the markers.  Texts of any length are
taken whole.  Repeated rows give repeated results, rows without an id draw as if the id were
empty text.  Equal draws give an empty middle.  An empty table gives an empty result.  Further
columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import to_batch, utf8_texts

MARKERS = ("<P>", "<S>", "<M>")
MOST_ERROR = 127
RESULT = {"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(),
          "middle_chars": pa.int64(), "output": pa.binary()}


class LearnedOffsets:
    """Rising ``offsets`` by rank, kept as line segments and the small errors of their predictions."""

    def __init__(self, offsets: np.ndarray):
        self.errors = np.zeros(len(offsets), dtype=np.int8)
        found = []
        first, size = np.zeros(min(1, len(offsets)), dtype=np.int64), np.full(min(1, len(offsets)), len(offsets))
        while len(first):
            base = offsets[first]
            slope = (offsets[first + size - 1] - base) / np.maximum(size - 1, 1)
            starts = np.cumsum(size) - size
            inside = np.arange(size.sum()) - np.repeat(starts, size)
            ranks = np.repeat(first, size) + inside
            errors = offsets[ranks] - self.predicted(np.repeat(base, size), np.repeat(slope, size), inside)
            fits = np.maximum.reduceat(np.abs(errors), starts) <= MOST_ERROR
            of_fitting = np.repeat(fits, size)
            self.errors[ranks[of_fitting]] = errors[of_fitting]
            found.append(np.stack([first[fits], base[fits], slope[fits]]))
            half = size[~fits] // 2  # one or two offsets always fit
            first = np.concatenate([first[~fits], first[~fits] + half])
            size = np.concatenate([half, size[~fits] - half])
        segments = np.concatenate(found, axis=1) if found else np.zeros((3, 0))
        segments = segments[:, np.argsort(segments[0])]
        self.first, self.base, self.slope = segments[0].astype(np.int64), segments[1].astype(np.int64), segments[2]

    @staticmethod
    def predicted(base: np.ndarray, slope: np.ndarray, inside: np.ndarray) -> np.ndarray:
        return base + np.rint(slope * inside).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.first, ranks, "right") - 1
        return self.predicted(self.base[at], self.slope[at], ranks - self.first[at]) + self.errors[ranks]


def line_ends(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each line of ``texts``, laid end to end, ends; and where each text starts, with the end of all."""
    starts = np.cumsum([0, *map(len, texts)])
    breaks = np.flatnonzero(np.frombuffer(b"".join(texts), dtype=np.uint8) == ord("\n")) + 1
    return np.union1d(breaks, starts[1:][starts[1:] > 0]), starts


def characters(text: bytes) -> int:
    """Code points of a UTF-8 text: its bytes that continue no character."""
    return len(text) if text.isascii() else int(((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80).sum())


def fill_in_middle(docs: DataFrame, seed: int = 7, moved_percent: int = 100, suffix_first_percent: int = 50,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Move the middle of ``moved_percent`` of the documents to their ends.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain) and
    ``output``.  With the markers for prefix, suffix and middle, ``output`` is ``<P>prefix<S>suffix<M>middle``
    in form ``psm``, ``<S>suffix<P>prefix<M>middle`` in form ``spm`` (``suffix_first_percent`` of the moved),
    and the text itself in form ``plain``.
    """
    to_prefix, to_suffix, to_middle = (marker.encode() for marker in markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            ends, starts = line_ends(texts)
            index = LearnedOffsets(ends)
            passed = np.searchsorted(ends, starts, "right")
            lines = np.diff(passed)
            one, other, moved, suffix_first = (batch[f"draw{i}"].to_numpy() for i in range(4))
            drawn = np.sort([one % (lines + 1), other % (lines + 1)], axis=0)
            # A cut after k lines is where line k ends; after none it is where the text starts.
            cuts = [np.zeros(len(texts), dtype=np.int64) for _ in drawn]
            for cut, count in zip(cuts, drawn):
                cut[count > 0] = index[(passed[:-1] + count - 1)[count > 0]] - starts[:-1][count > 0]
            rows = []
            for i, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), texts)):
                if not text or moved[i] % 100 >= moved_percent or any(m in text for m in (to_prefix, to_suffix, to_middle)):
                    rows.append((doc_id, int(lines[i]), "plain", None, None, text))
                    continue
                prefix, middle, suffix = text[:cuts[0][i]], text[cuts[0][i]:cuts[1][i]], text[cuts[1][i]:]
                if suffix_first[i] % 100 < suffix_first_percent:
                    form, parts = "spm", (to_suffix, suffix, to_prefix, prefix, to_middle, middle)
                else:
                    form, parts = "psm", (to_prefix, prefix, to_suffix, suffix, to_middle, middle)
                rows.append((doc_id, int(lines[i]), form, characters(prefix), characters(middle), b"".join(parts)))
            yield to_batch(rows, RESULT)

    return (utf8_texts(docs, *draws)
            .mapInArrow(rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
            .withColumn("output", F.col("output").cast("string")))


def restored_text(output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The document that ``fill_in_middle`` rearranged, rebuilt from its output and form alone."""
    parts = F.split(F.col(output), "|".join(re.escape(marker) for marker in markers), -1)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.col(output)))
