"""Turn documents into fill-in-the-middle examples, and back.

A text is cut into prefix, middle and suffix between tokens (runs of ASCII letters, or single
other characters), and the middle is moved to the end behind marks. All texts of a slice move at
once: a difference array holds the change of shift at every cut, its running sum tells each byte
where it goes, and one scatter writes the outputs. To restore a text, its marks give the same
shifts, and a gather reads the bytes back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_bytes import TextSlice, byte_table, text_slices
from kestrel.session import ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# The order of the parts in each form: prefix, suffix, middle, or suffix, prefix, middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"
_MARK = len(PREFIX)
_LETTER = byte_table(lambda b: b < 0x80 and chr(b).isalpha())


def _counts(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place (one place more than there are flags)."""
    return np.concatenate(([0], np.cumsum(flags)))


def _marks(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The places of all marks in a slice, and the row of each."""
    data = part.data
    inner = (data[1:-1] == ord("P")) | (data[1:-1] == ord("S")) | (data[1:-1] == ord("M"))
    places = np.flatnonzero((data[:-2] == ord("<")) & inner & (data[2:] == ord(">")))
    rows = np.searchsorted(part.offsets, places, side="right") - 1
    whole = places + _MARK <= part.offsets[rows + 1]
    return places[whole], rows[whole]


def _displacements(texts: np.ndarray, outputs: np.ndarray, lengths: np.ndarray, psm: np.ndarray, spm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each byte of the texts moves, and where the marks of each moved text go.

    ``texts`` and ``outputs`` say where each row begins before and after; ``lengths`` has the
    bytes of prefix, middle and suffix as columns. A plain text is all prefix.
    """
    prefix, middle, suffix = lengths.T
    moved = psm | spm
    targets = np.stack([
        outputs + np.where(spm, 2 * _MARK + suffix, np.where(psm, _MARK, 0)),
        outputs + 3 * _MARK + prefix + suffix,
        outputs + np.where(spm, _MARK, 2 * _MARK + prefix),
    ])
    starts = np.stack([texts, texts + prefix, texts + prefix + middle])
    shifts = np.where(moved, targets - starts, targets[0] - starts[0])
    changes = np.zeros(int(lengths.sum()) + 1, np.int64)
    before = np.concatenate(([0], shifts[2][:-1]))
    for places, change in zip(starts, (shifts[0] - before, shifts[1] - shifts[0], shifts[2] - shifts[1])):
        np.add.at(changes, places, change)
    marks = np.stack([targets[0], targets[2], targets[1]], axis=1)[moved] - _MARK
    return np.cumsum(changes)[:-1], marks


def _strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = _counts(lengths).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(data))


def _rearrange(part: TextSlice, draws: list[np.ndarray], plain_percent: int, spm_percent: int) -> list[pa.Array]:
    data, offsets = part.data, part.offsets
    first = (data & 0xC0) != 0x80
    token = first.copy()
    token[1:] &= ~(_LETTER[data[1:]] & _LETTER[data[:-1]])
    token[offsets[:-1][np.diff(offsets) > 0]] = True
    before = _counts(token)[offsets]
    tokens = np.diff(before)
    starts = np.append(np.flatnonzero(token), len(data))

    rows = part.rows
    marked = np.zeros(rows, bool)
    marked[_marks(part)[1]] = True
    a, b = (draw % (tokens + 1) for draw in draws[:2])
    plain = (tokens == 0) | marked | (draws[2] % 100 >= 100 - plain_percent)
    spm = ~plain & (draws[3] % 100 < spm_percent)
    cuts = [np.where(plain, offsets[1:], starts[before[:-1] + cut]) for cut in (np.minimum(a, b), np.maximum(a, b))]
    lengths = np.stack([cuts[0] - offsets[:-1], cuts[1] - cuts[0], offsets[1:] - cuts[1]], axis=1)

    sizes = np.diff(offsets) + np.where(plain, 0, 3 * _MARK)
    shift, marks = _displacements(offsets[:-1], _counts(sizes)[:-1], lengths, ~plain & ~spm, spm)
    output = np.empty(int(sizes.sum()), np.uint8)
    output[np.arange(len(data)) + shift] = data
    for places, mark in zip(marks.T, (PREFIX, SUFFIX, MIDDLE)):
        output[places[:, None] + np.arange(_MARK)] = np.frombuffer(mark, np.uint8)

    characters = _counts(first)
    form = np.where(plain, PLAIN, np.where(spm, SPM, PSM))
    parts = [characters[cuts[0]] - characters[offsets[:-1]], characters[cuts[1]] - characters[cuts[0]]]
    return [pa.array(tokens), pa.array(form.tolist(), pa.string()), *(pa.array(p, mask=plain) for p in parts), _strings(output, sizes)]


def _restore(part: TextSlice, forms: np.ndarray) -> pa.Array:
    psm, spm = forms == PSM, forms == SPM
    moved = psm | spm
    places, rows = _marks(part)
    places = places[moved[rows]]
    if len(places) != 3 * moved.sum():
        raise ValueError("a rearranged text must hold each mark once")
    one, two, three = places.reshape(-1, 3).T
    lengths = np.zeros((part.rows, 3), np.int64)
    lengths[:, 0] = np.diff(part.offsets)
    lengths[moved, 1] = part.offsets[1:][moved] - three - _MARK
    early, late = two - one - _MARK, three - two - _MARK
    lengths[moved, 0] = np.where(psm[moved], early, late)
    lengths[moved, 2] = np.where(psm[moved], late, early)
    sizes = lengths.sum(axis=1)
    shift, _ = _displacements(_counts(sizes)[:-1], part.offsets[:-1], lengths, psm, spm)
    return _strings(part.data[np.arange(len(shift)) + shift], sizes)


def seeded_draws(key: Column, seed: int = 1) -> Column:
    """Four unsigned 32-bit numbers from the SHA-256 of the seed, a colon and the key; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))


def rearrange_texts(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", into: str = "infilling",
    seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
) -> DataFrame:
    """Add a struct with each text's fill-in-the-middle form.

    It holds ``tokens``, ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars`` (null
    if plain) and ``output``. The id and the seed alone draw cuts and form, so a rerun gives the same.
    ``plain_percent`` of the texts stay as they are, as do empty and null texts (output empty) and those
    that hold a mark; ``spm_percent`` of the others put the suffix first. Equal ids draw alike.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("struct<tokens: long, form: string, prefix_chars: long, middle_chars: long, output: string>")
    def rearrange(texts: pa.Array, draws: pa.Array) -> pa.Array:
        drawn = draws.flatten().to_numpy().reshape(-1, 4)
        names = ["tokens", "form", "prefix_chars", "middle_chars", "output"]
        made = [
            pa.StructArray.from_arrays(_rearrange(part, list(drawn[part.first_row :][: part.rows].T), plain_percent, spm_percent), names)
            for part in text_slices(texts)
        ]
        return pa.concat_arrays(made)

    return documents.withColumn(into, rearrange(F.col(text_column).cast("string"), seeded_draws(F.col(id_column), seed)))


def restored_text(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from; null gives an empty text."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        told = np.array(forms.to_pylist(), object)
        return pa.concat_arrays([_restore(part, told[part.first_row :][: part.rows]) for part in text_slices(outputs)])

    return restore(output, form)


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with digests of the output and of the text restored from it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    made = rearrange_texts(documents).select("doc_id", "infilling.*")
    return made.select(
        "doc_id", F.col("tokens").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
