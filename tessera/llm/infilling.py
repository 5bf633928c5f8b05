"""Fill-in-the-middle examples, made with a piece table.

A text is a list of pieces: places in a buffer that never changes. Cutting a
text splits a piece, rearranging it changes the order of pieces, and the marks
between the parts are pieces of buffers of their own. Characters are copied only
when a text is written out, and digests read the pieces one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import with_fields

MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
#: The order of the parts in each form of example.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
_READ = 1 << 16  # characters read at a time


class Piece(NamedTuple):
    buffer: str
    start: int
    end: int


def whole(text: str) -> list[Piece]:
    return [Piece(text, 0, len(text))]


def split(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after character ``at``."""
    before, after = [], []
    for piece in pieces:
        cut = min(max(piece.start + at, piece.start), piece.end)
        at -= piece.end - piece.start
        before.append(piece._replace(end=cut))
        after.append(piece._replace(start=cut))
    return before, after


def read(pieces: list[Piece]) -> Iterator[str]:
    for buffer, start, end in pieces:
        for at in range(start, end, _READ):
            yield buffer[at : min(at + _READ, end)]


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the text in UTF-8, in lower-case hexadecimal."""
    total = sha256()
    for part in read(pieces):
        total.update(part.encode("utf-8", "surrogatepass"))
    return total.hexdigest()


def arrange(parts: dict[str, list[Piece]], form: str) -> list[Piece]:
    """The parts in the order of ``form``, each behind its mark."""
    return [piece for part in FORMS[form] for piece in whole(MARKS[part]) + parts[part]]


def restore(example: str, form: str) -> list[Piece]:
    """The original text as pieces of an example of the given form."""
    if form not in FORMS:
        return whole(example)
    starts = []
    for part in FORMS[form]:
        starts.append(example.index(MARKS[part], starts[-1] if starts else 0) + len(MARKS[part]))
    ends = [start - len(MARKS[part]) for start, part in zip(starts[1:], FORMS[form][1:])] + [len(example)]
    parts = {part: Piece(example, start, end) for part, start, end in zip(FORMS[form], starts, ends)}
    return [parts["prefix"], parts["middle"], parts["suffix"]]


def _example(text: str, draws: str, plain: int, spm: int) -> dict:
    """The example made of one text; ``draws`` has four random 32-bit numbers in hexadecimal."""
    a, b, c, d = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or c % 100 >= 100 - plain or any(mark in text for mark in MARKS.values()):
        form, first, last, pieces = "plain", None, None, whole(text)
    else:
        form = "spm" if d % 100 < spm else "psm"
        first, last = sorted((a % (len(text) + 1), b % (len(text) + 1)))
        before, suffix = split(whole(text), last)
        prefix, middle = split(before, first)
        pieces = arrange({"prefix": prefix, "middle": middle, "suffix": suffix}, form)
    return {
        "form": form,
        "prefix_chars": first,
        "middle_chars": None if first is None else last - first,
        "example": "".join(read(pieces)),
        "example_sha256": digest(pieces),
    }


def infilling_examples(docs: DataFrame, seed: int = 1, plain: int = 10, spm: int = 20) -> DataFrame:
    """``docs`` with ``form``, ``prefix_chars``, ``middle_chars``, ``example`` and
    ``example_sha256``, each replaced if there is one.

    Two random characters cut each text into a prefix, a middle and a suffix. The
    example has the middle last: prefix and suffix come before it in the form
    ``psm``, suffix and prefix in ``spm``, which ``spm`` percent of them take.
    ``plain`` percent of the texts stay as they are, and so do empty texts and
    those that hold a mark; their form is ``plain`` and both lengths are null.
    Null reads as empty. The draws depend on ``seed`` and doc_id alone, so
    repeated rows give equal examples and rows without an id share their draws.
    """
    kind = "form string, prefix_chars bigint, middle_chars bigint, example string, example_sha256 string"
    arrow = pa.struct([("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                       ("example", pa.string()), ("example_sha256", pa.string())])

    @F.arrow_udf(kind)
    def examples(texts: pa.Array, draws: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), draws.to_pylist())
        return pa.array([_example(text, drawn, plain, spm) for text, drawn in rows], arrow)

    key = F.concat_ws(":", F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    made = examples(F.coalesce("text", F.lit("")), F.sha2(key, 256))
    return with_fields(docs, made, arrow.names)


def restored_texts(examples: DataFrame) -> DataFrame:
    """``examples`` with ``restored``, the text that each example and its form
    stand for, and ``restored_sha256``; each is replaced if there is one."""
    arrow = pa.struct([("restored", pa.string()), ("restored_sha256", pa.string())])

    @F.arrow_udf("restored string, restored_sha256 string")
    def texts(made: pa.Array, forms: pa.Array) -> pa.Array:
        found = [restore(example, form) for example, form in zip(made.to_pylist(), forms.to_pylist())]
        return pa.array([("".join(read(pieces)), digest(pieces)) for pieces in found], arrow)

    return with_fields(examples, texts("example", "form"), arrow.names)


def infilling_digests(examples: DataFrame) -> DataFrame:
    """doc_id, the text's length, form and cuts, and digests of the example and
    of the text restored from it."""
    return restored_texts(examples).select(
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.col("example_sha256").alias("output_sha256"),
        "restored_sha256",
    )
