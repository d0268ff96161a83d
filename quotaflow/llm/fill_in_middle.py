"""Fill-in-the-middle training texts, made by turning blocks round in place.

A text is cut twice between words. Each part gets its sentinel in front, then
the parts change places: two neighbouring blocks swap when both are reversed and
then the whole is. The same swap with the other length brings the text back.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.common import documents, schema_of, with_columns

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
SEED = 42
CHANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
ADDED = ("n", "form", "prefix_chars", "middle_chars", "output")


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Swap the blocks ``start:cut`` and ``cut:end`` by three reversals."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        part = buffer[a:b]
        part.reverse()
        buffer[a:b] = part


def unit_ends(text: bytes) -> np.ndarray:
    """Where the units of a text end: each word with the white space before it,
    and white space after the last word."""
    codes = np.frombuffer(text, np.uint8)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return ends if not len(space) or not space[-1] else np.append(ends, len(space))


def characters(text: bytearray) -> int:
    return len(text.decode())


def changed(text: bytes, doc_id: int | None, seed: int, changed_percent: int, suffix_first_percent: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, characters of prefix and middle, and the new text."""
    ends = [0, *unit_ends(text).tolist()]
    n = len(ends) - 1
    one, two, form, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])
    if not text or form % 100 >= changed_percent or any(s in text for s in (PREFIX, MIDDLE, SUFFIX)):
        return n, "plain", None, None, text
    first, second = sorted((ends[one % (n + 1)], ends[two % (n + 1)]))
    buffer = bytearray(text)
    prefix, middle = characters(buffer[:first]), characters(buffer[first:second])
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle_at, suffix_at = first + len(PREFIX), second + len(PREFIX + MIDDLE)
    if order % 100 < suffix_first_percent:
        rotate(buffer, 0, suffix_at, len(buffer))
        return n, "spm", prefix, middle, bytes(buffer)
    rotate(buffer, middle_at, suffix_at, len(buffer))
    return n, "psm", prefix, middle, bytes(buffer)


def restored(output: bytes, form: str) -> bytes:
    """The text that ``changed`` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    start = 0 if form == "spm" else buffer.index(SUFFIX)
    end = len(buffer)
    # The suffix stands before the rest; it goes back behind it.
    suffix = (buffer.index(PREFIX) if form == "spm" else buffer.index(MIDDLE)) - start
    rotate(buffer, start, start + suffix, end)
    for sentinel in (PREFIX, MIDDLE, SUFFIX):
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return bytes(buffer)


def fill_in_middle(docs: DataFrame, seed: int = SEED, changed_percent: int = CHANGED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Add to ``docs(doc_id, text)`` the number of units ``n``, the ``form`` (plain,
    psm or spm), ``prefix_chars`` and ``middle_chars`` (null if plain) and the
    ``output``. The hash of ``seed`` and doc_id decides, so equal ids give equal
    cuts; a missing id counts as ''. Null is the empty text; empty texts and
    those that hold a sentinel stay plain. Columns of these names are replaced."""
    docs = docs.drop(*ADDED)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, len(whole), 1000):
                batch = whole.slice(i, 1000)
                rows = [changed((t or "").encode(), d, seed, changed_percent, suffix_first_percent)
                        for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)]
                n, form, prefix, middle, output = zip(*rows, strict=True)
                yield with_columns(batch, n=pa.array(n, pa.int64()), form=pa.array(form), prefix_chars=pa.array(prefix, pa.int64()),
                                   middle_chars=pa.array(middle, pa.int64()), output=pa.array(output, pa.binary()).cast(pa.string()))

    return docs.mapInArrow(cut, schema_of(docs, "n long", "form string", "prefix_chars long", "middle_chars long", "output string"))


def with_restored(made: DataFrame) -> DataFrame:
    """Add ``restored``, the text rebuilt from ``output`` and ``form`` alone."""
    made = made.drop("restored")

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [restored(o.encode(), f) for o, f in zip(batch.column("output").to_pylist(), batch.column("form").to_pylist(), strict=True)]
            yield with_columns(batch, restored=pa.array(texts, pa.binary()).cast(pa.string()))

    return made.mapInArrow(rebuilt, schema_of(made, "restored string"))


def document_forms(spark: SparkSession, tables: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle text."""
    made = fill_in_middle(documents(spark, tables).select("doc_id", "text")).drop("text")
    return with_restored(made).select(*[c for c in made.columns if c != "output"], F.sha2("output", 256).alias("output_sha256"),
                                      F.sha2("restored", 256).alias("restored_sha256"))
