"""Find keys and dependencies of a table instead of testing proposed ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from relata.sources.sinks import write_staged

#: Rows whose pairs are compared to rule out column sets before the table is asked.
SAMPLE = 500
#: Parts of a column set's values, of which one is compared before the whole table.
PARTS = 64
#: Rows of a block, in which groups of equal rows are counted at once.
BLOCK_ROWS = 1 << 18
#: Columns of what is counted in a block.
FOUND = ["pair", "h0", "h1", "value", "rows", "left_out"]


def _bits(columns: frozenset[int]) -> list[int]:
    return sorted(columns)


def _smallest_hitting(differences: list[frozenset[int]], columns: list[int]) -> list[frozenset[int]]:
    """The minimal column sets that have a column of every difference."""
    found = [frozenset()]
    for difference in differences:
        hit = [x for x in found if x & difference]
        for x in found:
            if not x & difference:
                hit += [x | {c} for c in difference if not any(y <= x | {c} for y in hit)]
        found = [x for x in set(hit) if not any(y < x for y in hit)]
    return sorted((x for x in found if x), key=_bits) or [frozenset([c]) for c in columns if not found[0]]


def minimal_keys(df: DataFrame, staging_root: str) -> list[list[str]]:
    """Every minimal set of columns that identifies a row, identical rows counting as one.

    Two rows rule out every column set in which they agree.  A bounded sample of rows rules
    out most sets.  Of the smallest ones left, most that fail do so in any part of their
    values, so one part is compared first; only sets that hold there are tested on all rows.
    Each that fails gives rows that rule out more.  Columns with a NULL are in no key.
    """
    names, nulls = df.columns, Observation()
    rows = write_staged(df.observe(nulls, *(F.count_if(F.col(f"`{c}`").isNull()).alias(str(i)) for i, c in enumerate(names))),
                        staging_root, "rows")
    usable = [i for i in range(len(names)) if not nulls.get[str(i)]]
    sample = {r[-1]: r for r in rows.select("*", _hashes(names)[0]).limit(SAMPLE).collect()}.values()
    different = {frozenset(i for i in usable if a[i] != b[i]) for a, b in combinations(sample, 2)}
    likely: set[frozenset[int]] = set()  # sets that hold in the part compared first
    known: set[frozenset[int]] = set()
    while frozenset() not in different:
        least = [d for d in different if not any(e < d for e in different)]
        keys = _smallest_hitting(sorted(least, key=lambda d: (len(d), _bits(d))), usable)
        if new := [k for k in keys if k not in likely]:
            different |= _differences(rows, new, usable, F.pmod("h1", F.lit(PARTS)) == 0)
            likely |= {k for k in new if all(k & d for d in different)}
        elif new := [k for k in keys if k not in known]:
            if shared := _shared_values(rows, new):
                different |= _differences(rows, new, usable, F.col("h1").isin(shared))
            known |= {k for k in new if all(k & d for d in different)}
        else:
            return [[names[i] for i in _bits(k)] for k in keys]
    return []


def _shared(rows: DataFrame, sets: list[frozenset[int]], row: Column, part: Column) -> DataFrame:
    """The values of each column set, as hashes, in which rows with different ``row`` agree, and two of these.

    Only rows in ``part``, a condition on the hash ``h1`` of their values in the set, are compared.
    """
    values = F.array(*(F.struct(F.lit(n).alias("number"), *_hashes([rows.columns[i] for i in _bits(s)]))
                       for n, s in enumerate(sets)))
    return rows.select(row.alias("row"), F.inline(values)).where(part).groupBy("number", "h1", "h2").agg(
        F.min("row").alias("a"), F.max("row").alias("b")).where("a != b")


def _shared_values(rows: DataFrame, sets: list[frozenset[int]]) -> list[int]:
    """Hashes of values in which two different rows agree: some for each column set that has any."""
    return [r["h1"] for r in _shared(rows, sets, _hashes(rows.columns)[0], F.lit(True)).groupBy(
        "number", F.pmod("h1", F.lit(PARTS))).agg(F.min("h1").alias("h1")).collect()]


def _differences(rows: DataFrame, sets: list[frozenset[int]], usable: list[int], part: Column) -> set[frozenset[int]]:
    """The columns in which rows differ that agree in a column set: for each set one difference of each width."""
    differ = F.array_compact(F.array(*(F.when(F.col(f"a.`{rows.columns[i]}`") != F.col(f"b.`{rows.columns[i]}`"), F.lit(i))
                                       for i in usable)))
    return {frozenset(r["differ"]) for r in _shared(rows, sets, F.struct("*"), part).select(
        "number", differ.alias("differ")).groupBy("number", F.size("differ")).agg(F.min("differ").alias("differ")).collect()}


def _hashes(columns: list[str]) -> list[Column]:
    """128 bits that stand for the values of columns; NULL is a value of its own."""
    values = [x for c in columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (1, 2)]


def minimal_dependencies(df: DataFrame, staging_root: str, share: float = 0.01) -> list[tuple[list[str], str, int]]:
    """Which columns determine which, but for up to ``share`` of the rows.

    Returns each minimal determinant, the column that it determines, and the number of rows
    to leave out.  Within rows equal in the determinant, all but those with the commonest
    value must go.  NULL equals NULL.

    Determinants are tried by width, and none that contains a smaller one of the same column.
    Rows lie in blocks that keep equal values of one column together, so the groups of every
    column set with that column are counted inside the blocks, without moving rows again.
    """
    names, seen = df.columns, Observation()
    rows = write_staged(df.select(F.monotonically_increasing_id().alias("place"), *(
        F.xxhash64(F.lit(i), f"`{c}`", F.col(f"`{c}`").isNull()).alias(f"v{i}") for i, c in enumerate(names))).observe(
        seen, F.count("*").alias("rows"), *(F.approx_count_distinct(f"v{i}").alias(str(i)) for i in range(len(names)))),
        staging_root, "hashed-rows")
    total, distinct = seen.get["rows"], [seen.get[str(i)] for i in range(len(names))]
    number, blocks = 1 + total // BLOCK_ROWS, {}
    # Values that every block has often don't need their own blocks.
    many = [i for i in range(len(names)) if number > 1 and distinct[i] > BLOCK_ROWS / 16]
    widest = max(many, key=distinct.__getitem__, default=None)
    large = _large_values(rows, many, number)
    found: list[tuple[frozenset[int], int, int]] = []
    least: dict[tuple[frozenset[int], int], int] = {}  # rows that must be left out at least

    def inherited(x: frozenset[int], a: int) -> int:
        """What follows from a smaller set: a column that it determines helps only in the rows left out for that."""
        return max((least.get((x - {b}, a), 0) - n for y, b, n in found if b in x and y <= x - {b}), default=0)

    def home(x: frozenset[int]) -> int | None:
        """The column by whose blocks a set is counted: its own with most values, or any if it has only few."""
        column = max(x, key=distinct.__getitem__)
        column = column if column in many else widest
        if column not in blocks:
            blocks[column] = _blocks(rows, column, number, large.get(column, []), column == widest, staging_root)
        return column

    def whole(x: frozenset[int]) -> bool:
        """Whether every group of equal rows lies in one block."""
        return number == 1 or (home(x) in x and not large[home(x)])

    for width in range(1, len(names) if total else 0):
        pairs = [(frozenset(x), a) for x in combinations(range(len(names)), width) for a in range(len(names))
                 if a not in x and not any(y <= set(x) and b == a for y, b, _ in found)]
        least |= {(x, a): inherited(x, a) for x, a in pairs}
        # Blocks apart never need more rows left out than the whole table does.
        for across in (False, True):
            pairs = [pair for pair in pairs if least[pair] <= share * total]
            least |= _exceptions([(x, a) for x, a in pairs if not (across and whole(x))], home, blocks, across)
        found += [(x, a, least[x, a]) for x, a in pairs if least[x, a] <= share * total]
    return [([names[i] for i in _bits(x)], names[a], n) for x, a, n in found]


def _large_values(rows: DataFrame, columns: list[int], number: int) -> dict[int, list[int]]:
    """The values of each column that have more rows than a block; at most one for each of ``number`` blocks.

    A sketch finds them in one pass.  It may overrate a value a little, which does no harm.
    """
    if not columns:
        return {}
    tracked = min(16 * number + 100, 1_000_000)
    top = rows.agg(*(F.expr(f"approx_top_k(v{i}, {min(number, tracked)}, {tracked})") for i in columns)).first()
    return {i: [v["item"] for v in values if v["count"] > BLOCK_ROWS] for i, values in zip(columns, top)}


def _blocks(rows: DataFrame, column: int | None, number: int, large: list[int], hashed: bool, staging_root: str) -> DataFrame:
    """Rows packed in blocks, equal values of ``column`` together.

    Each block has the columns' values as small numbers.  Rows are ``open`` if others of their
    group may be in other blocks: those of ``large`` values, which are spread.  Blocks with
    such rows also keep the hashes, and so do all if ``hashed``, for sets without the column.
    """
    spread = F.pmod("place", F.lit(number))
    if column is None:
        dealt = rows.select("*", F.lit(number > 1).alias("open"), spread.alias("block"))
    else:
        value = F.col(f"v{column}")
        dealt = rows.withColumn("open", value.isin(large)).withColumn(
            "block", F.when(F.col("open"), spread).otherwise(F.pmod(value, F.lit(number))))
    columns, keep = [c for c in rows.columns if c != "place"], hashed and number > 1

    def pack(block: pa.Table) -> pa.Table:
        opened = block["open"].to_numpy()
        codes, values = [], []
        for c in columns:
            known, code = np.unique(block[c].to_numpy(), return_inverse=True)
            codes.append(code.astype(np.min_scalar_type(len(known))).tobytes())
            values.append(known.tobytes() if keep or opened.any() else b"")
        return pa.table({"open": [opened.tobytes()], "codes": [codes], "hashes": [values]}, pa.schema(
            {"open": pa.binary(), "codes": pa.list_(pa.binary()), "hashes": pa.list_(pa.binary())}))

    packed = dealt.select("block", "open", *columns).groupBy("block").applyInArrow(
        pack, "open binary, codes array<binary>, hashes array<binary>")
    return write_staged(packed, staging_root, f"blocks-{column}")


def _exceptions(pairs: list[tuple[frozenset[int], int]], home: Callable, blocks: dict, across: bool) -> dict[tuple, int]:
    """The rows to leave out for each pair of a column set and a column that it may determine.

    Without ``across``, each block is taken as a table of its own.
    """
    if not pairs:
        return {}
    tasks: dict[int | None, list[int]] = {}
    for n, (x, _) in enumerate(pairs):
        tasks.setdefault(home(x), []).append(n)

    def counted(column: int | None, numbers: list[int]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(batch.num_rows)):
                opened = np.frombuffer(block["open"], bool)
                codes = [np.frombuffer(c, f"u{len(c) // len(opened)}").astype(np.int64) for c in block["codes"]]
                hashes = [np.frombuffer(h, np.int64) for h in block["hashes"]]
                last = None
                for n in numbers:
                    x, a = pairs[n]
                    if x != last:
                        last, groups = x, _numbered([codes[i] for i in x])
                        parted = (opened if column is None or column in x else np.ones_like(opened)) & across
                    values = int(codes[a].max()) + 1
                    cells = groups * values + codes[a]
                    yield _found(n, left_out=[_left_out(cells[~parted], values)])
                    if parted.any():
                        _, first, times = np.unique(cells[parted], return_index=True, return_counts=True)
                        first = np.flatnonzero(parted)[first]
                        of = np.array([hashes[i][codes[i][first]] for i in x])
                        yield _found(n, np.bitwise_xor.reduce(of), of.sum(axis=0), hashes[a][codes[a][first]], times)
        return run

    parts = reduce(DataFrame.unionAll, (blocks[column].mapInArrow(
        counted(column, numbers), ", ".join(f"{c} bigint" for c in FOUND)) for column, numbers in tasks.items()))
    sums = (parts.groupBy("pair", "h0", "h1", "value").agg(F.sum("rows").alias("rows"), F.sum("left_out").alias("left_out"))
            .groupBy("pair", "h0", "h1").agg((F.sum("rows") - F.max("rows") + F.sum("left_out")).alias("left_out"))
            .groupBy("pair").agg(F.sum("left_out").alias("left_out")))
    return {pairs[r["pair"]]: r["left_out"] for r in sums.collect()}


def _found(pair: int, h0=(0,), h1=(0,), value=(0,), rows=(0,), left_out=None) -> pa.RecordBatch:
    """Rows of a pair by group (128 bits) and value, or the sum to leave out of whole groups."""
    zeros = np.zeros(len(rows), np.int64)
    columns = zeros + pair, h0, h1, value, rows, zeros if left_out is None else left_out
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], FOUND)


def _numbered(columns: list[np.ndarray]) -> np.ndarray:
    """A number for each row, equal for rows equal in all columns."""
    result, size = columns[0], int(columns[0].max()) + 1
    for column in columns[1:]:
        if size > 1 << 31:
            result = np.unique(result, return_inverse=True)[1]
            size = int(result.max()) + 1
        values = int(column.max()) + 1
        result, size = result * values + column, size * values
    return result if size <= 1 << 31 else np.unique(result, return_inverse=True)[1]


def _left_out(cells: np.ndarray, values: int) -> int:
    """The rows without the commonest value of their group; a cell is group * values + value."""
    if not len(cells):
        return 0
    cells = np.sort(cells)
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    groups = np.flatnonzero(np.diff(cells[starts] // values, prepend=-1))
    return len(cells) - int(np.maximum.reduceat(np.diff(starts, append=len(cells)), groups).sum())
