"""Row hashing for comparing datasets without collecting their rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64
from pyspark.sql.types import DecimalType


def summable_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit row hash, cast to a decimal so it can be summed without overflow.

    The sum is independent of row order, sensitive to duplicates and additive across tasks.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    return xxhash64(lit(seed), *columns, *map(isnull, columns)).cast(DecimalType(28, 0))
