"""All features of a transcript in one array column, and sums of products over such rows.

A thousand feature columns make slow plans, so models on the wide presets read rows with one
``features`` array in the order of ``FEATURES``. What they need of the data are sums of products
of features. Tasks build these matrices from their rows and pass them on cut into strips, so that
adding them up never needs more than one strip of a few tasks at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riboframe.functions import sequence as seq
from riboframe.functions.constants import KMER_REGIONS, KMER_SIZES
from riboframe.functions.counting import region_letters, region_word_shares
from riboframe.operators import features as feat
from riboframe.operators.folding import with_energies
from riboframe.operators.presets import GROUPS, PRESET_GROUPS, preset_features

FEATURES = preset_features("full_model")
POSITION = {name: i for i, name in enumerate(FEATURES)}
# Groups of features that are more than shares of letters, codons or words.
FEW = ["min_dg", "dicodon", "kozak", "lengths"]
FEW_ENDS = np.cumsum([len(GROUPS[g]) for g in FEW])[:-1]
STRIP = 64      # matrix rows handed on together
NEARBY = 64     # tasks whose strips are added first
ROWS = 1024     # rows multiplied at a time
OPEN_CELLS = 5  # matrices that a task adds to
SUMS = "cell long, strip int, values binary"


def positions(names: list[str]) -> np.ndarray:
    return np.array([POSITION[n] for n in names])


def _few_features(base: DataFrame, energies: bool) -> tuple[DataFrame, dict[str, Column]]:
    """A sheet with region bounds and dicodons, and the features that are no shares of letters, codons or words.

    Energies are joined while rows are still narrow; without them their two entries are null.
    Dicodon features are null where the 5'UTR leaves nothing to scan.
    """
    if energies:
        base = with_energies(base)
    else:
        base = base.withColumns({n: F.lit(None).cast("double") for n in GROUPS["min_dg"]})
    scanned = F.col("u") < F.length("tx_sequence")
    found = {
        "min_dg": [F.col(n) for n in GROUPS["min_dg"]],
        "dicodon": [F.when(scanned, x) for x in feat.dicodon_columns()],
        "kozak": seq.kozak_flags(F.col("tx_sequence"), F.col("u")),
        "lengths": feat.length_columns(*[F.col(c) for c in ("tx_length", "utr5_length", "cds_length", "utr3_length")])}
    return feat.with_dicodons(base), {n: c.cast("double") for g in FEW for n, c in zip(GROUPS[g], found[g], strict=True)}


def _all_features(few: pa.Array, strings: pa.Array, u: pa.Array, c: pa.Array, v: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per string with its region lengths and its ``few`` other features."""
    parts = dict(zip(FEW, np.split(few.flatten().to_numpy(zero_copy_only=False).reshape(len(strings), -1), FEW_ENDS, axis=1)))
    letters = region_letters(strings, u, c, v)
    for group, region in (("wobble", "wobble"), *[(f"{r}_nt", r) for r in feat.COMPOSITION_REGIONS]):
        parts[group] = letters[region][:, :4] / np.maximum(letters[region][:, 4:], 1)
    parts["codon"], parts["aa"] = feat.codon_shares(strings, u, c)
    parts["kmer"] = region_word_shares(strings, u, c, tuple(KMER_SIZES), list(range(len(KMER_REGIONS))))
    return np.hstack([parts[g] for g in PRESET_GROUPS["full_model"]])


def packed_features(base: DataFrame, keep: list[Column | str], energies: bool = True) -> DataFrame:
    """``keep`` and ``features`` for every row of ``base``, a sheet with region bounds.

    One function counts letters, codons and words and orders all features, so that no plan handles
    a thousand of them one by one.
    """

    def _kernel(few: pa.Array, strings: pa.Array, u: pa.Array, c: pa.Array, v: pa.Array) -> pa.Array:
        # A few rows at a time: their counts and shares are held besides the result.
        rows = [range(at, min(at + ROWS, len(strings))) for at in range(0, len(strings), ROWS)]
        values = np.empty((len(strings), len(FEATURES)))
        for r in rows:
            values[r.start:r.stop] = _all_features(*[x.slice(r.start, len(r)) for x in (few, strings, u, c, v)])
        ends = np.arange(len(strings) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(ends, pa.array(values.ravel(), from_pandas=True))

    base, few = _few_features(base, energies)
    features = F.arrow_udf(_kernel, "array<double>")(F.array(*few.values()), *[F.col(x) for x in ("tx_sequence", "u", "c", "v")])
    return base.select(*keep, features.alias("features"))


def named_features(base: DataFrame, keep: list[Column | str], names: list[str]) -> DataFrame:
    """``keep`` and a column for each of ``names``, which are no word frequencies."""
    base, columns = _few_features(base, energies=True)
    base = feat.with_letter_counts(feat.with_codon_counts(base))
    shares = [*feat.wobble_columns(), *feat.composition_columns(),
              *feat.codon_shares_columns(F.col("codon_counts"), F.col("triplets"))]
    groups = ("wobble", "utr5_nt", "cds_nt", "utr3_nt", "tx_nt", "codon", "aa")
    columns |= dict(zip([n for g in groups for n in GROUPS[g]], shares, strict=True))
    return base.select(*keep, *[columns[n].alias(n) for n in names])


def features_as_bytes(rows: DataFrame) -> DataFrame:
    """``rows`` with ``features`` as the bytes of their doubles, which are read many times faster than
    arrays. Missing and infinite values become NaN."""

    def _kernel(features: pa.Array) -> pa.Array:
        values = matrix(features, len(FEATURES))
        ends = np.arange(len(values) + 1, dtype=np.int32) * (8 * len(FEATURES))
        return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(values)])

    return rows.withColumn("features", F.arrow_udf(_kernel, "binary")(F.col("features")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of arrays, or of the bytes of doubles, as a matrix; nulls and infinities become NaN.

    Bytes are read in place: ``features_as_bytes`` left no infinities in them.
    """
    if pa.types.is_binary(column.type):
        _, ends, values = column.buffers()
        first = np.frombuffer(ends, np.int32)[column.offset] if len(column) else 0
        return np.frombuffer(values or b"", count=len(column) * width, offset=first).reshape(-1, width)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(-1, width)
    return np.where(np.isfinite(values), values, np.nan)


def feature_means(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the finite values of each feature (0 without any), and their number."""

    def sums(batch: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray]]:
        x = matrix(batch.column("features"), len(FEATURES))
        yield 0, np.vstack([np.nansum(x, 0), np.isfinite(x).sum(0)])

    parts = [np.frombuffer(r["values"]).reshape(2, -1) for r in summed_products(rows.select("features"), sums).collect()]
    if not parts:
        return np.zeros(len(FEATURES)), np.zeros(len(FEATURES))
    return parts[0][0] / np.maximum(parts[0][1], 1), parts[0][1]


def add_strips(strips: pa.Table) -> pa.Table:
    total = 0.0
    for values in strips.column("values"):
        total = total + np.frombuffer(values.as_buffer())
    return pa.table({"cell": strips.column("cell")[:1], "strip": strips.column("strip")[:1], "values": [total.tobytes()]},
                    schema=pa.schema([("cell", pa.int64()), ("strip", pa.int32()), ("values", pa.binary())]))


def summed_products(rows: DataFrame, products: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]) -> DataFrame:
    """Sums per cell of the matrices that ``products`` makes of a few rows, as ``(cell, strip, values)``.

    A task holds the sums of ``OPEN_CELLS`` cells, or of those in ``ROWS`` rows if they are more, and hands
    on others as soon as it needs the room. Rows need not be sorted, but are best stored by cell.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_cells: dict[int, np.ndarray] = {}

        def strips(cell: int) -> pa.RecordBatch:
            total = np.ascontiguousarray(open_cells.pop(cell))
            cuts = range(0, len(total), STRIP)
            return pa.RecordBatch.from_pydict({
                "cell": pa.array([cell] * len(cuts), pa.int64()), "strip": pa.array(range(len(cuts)), pa.int32()),
                "values": [total[at:at + STRIP].tobytes() for at in cuts]})

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                seen = set()
                for cell, product in products(batch.slice(at, ROWS)):
                    seen.add(cell)
                    if cell in open_cells:
                        open_cells[cell] += product
                    else:
                        open_cells[cell] = product
                for cell in [c for c in open_cells if c not in seen][:max(len(open_cells) - OPEN_CELLS, 0)]:
                    yield strips(cell)
        for cell in list(open_cells):
            yield strips(cell)

    partials = rows.mapInArrow(partial, SUMS).withColumn("_tasks", F.floor(F.spark_partition_id() / NEARBY))
    nearby = partials.groupBy("cell", "strip", "_tasks").applyInArrow(lambda t: add_strips(t), SUMS)
    return nearby.groupBy("cell", "strip").applyInArrow(lambda t: add_strips(t), SUMS)
