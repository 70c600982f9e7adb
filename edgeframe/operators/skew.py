"""Joins that stay balanced when one key holds a large share of the rows.

A lookup join of a big table against a table with one row per key sends every
row of a key to one task. When a hub key holds a third of the rows that task
does a third of the work. These helpers split the rows of each hot key into
``n_salts`` pieces by a hash of another column, and repeat the lookup row once
per piece, so no piece holds more than ``piece_rows`` rows.

The hot-key table is broadcast. Its size is proven, not hoped for: a key is hot
only when it holds more than ``piece_rows`` rows, and ``piece_rows`` is raised
to at least ``total / max_hot_keys``, so at most ``max_hot_keys`` keys qualify.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_ROWS = 1_000_000
PARTITION_ROWS = 4_000_000  # most rows a partition of a stored link table should hold
MAX_HOT_KEYS = 100_000
_PIECES = "_n_pieces"


@dataclass
class HotKeys:
    """Keys with more than ``piece_rows`` rows and the number of pieces for each."""

    table: DataFrame  # key columns + _n_pieces (int); at most max_hot_keys rows
    keys: list[str]
    piece_rows: int

    def salts_for(self, count: Column) -> Column:
        """Pieces for a key with ``count`` rows, computed without a join."""
        return F.when(count > self.piece_rows, F.ceil(count / F.lit(self.piece_rows))).otherwise(1).cast("int")


def find_hot_keys(
    counts: DataFrame,
    keys: list[str],
    count_col: str = "count",
    piece_rows: int = PIECE_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> HotKeys:
    """Pick the hot keys from a table of per-key row counts (one row per key)."""
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    piece = max(int(piece_rows), -(-int(total) // int(max_hot_keys)), 1)
    c = F.col(count_col)
    # when all rows together are too few for a hot key, the joins with the empty table are optimised away
    table = counts.where(c > piece if total > piece else F.lit(False)).select(*keys, F.ceil(c / F.lit(piece)).cast("int").alias(_PIECES))
    return HotKeys(table, list(keys), piece)


def hot_keys_of(
    df: DataFrame, keys: list[str], piece_rows: int = PIECE_ROWS, max_hot_keys: int = MAX_HOT_KEYS
) -> HotKeys:
    """Count the rows per key of ``df`` (a partial aggregate) and pick the hot keys."""
    return find_hot_keys(df.groupBy(*keys).count(), keys, "count", piece_rows, max_hot_keys)


def add_salt(big: DataFrame, hot: HotKeys, spread: list[Column | str], salt_col: str = "salt") -> DataFrame:
    """Tag each row of ``big`` with its piece: 0 for ordinary keys, hash(spread) mod n_salts for hot ones."""
    spread_cols = [F.col(c) if isinstance(c, str) else c for c in spread]
    joined = big.join(F.broadcast(hot.table), hot.keys, "left")
    n = F.col(_PIECES)
    salted = joined.withColumn(
        salt_col, F.when(n.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*spread_cols), n)).cast("int")
    )
    return salted.select(*big.columns, salt_col)


def fan_out(small: DataFrame, hot: HotKeys, salt_col: str = "salt") -> DataFrame:
    """Repeat each row of the one-row-per-key table once per piece of its key."""
    joined = small.join(F.broadcast(hot.table), hot.keys, "left")
    last = F.coalesce(F.col(_PIECES), F.lit(1)) - 1
    return joined.select(*small.columns, F.explode(F.sequence(F.lit(0), last)).alias(salt_col))


def balanced_lookup_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "inner",
    spread: list[Column | str] | None = None,
    piece_rows: int = PIECE_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` (one row per key) with hot keys split into pieces.

    ``how`` is 'inner' or 'left' (rows of ``big`` are kept). ``spread`` names the
    columns whose hash picks a row's piece; by default all columns of ``big``.
    ``hot`` saves counting the keys of ``big`` when the hot ones are known.
    """
    hot = hot or hot_keys_of(big, keys, piece_rows, max_hot_keys)
    spread = spread if spread is not None else [c for c in big.columns]
    salted = add_salt(big, hot, spread, "_piece")
    fanned = fan_out(small, hot, "_piece")
    joined = salted.join(fanned, keys + ["_piece"], how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined.select(*big.columns)
    return joined.select(*big.columns, *[c for c in small.columns if c not in keys])
