"""Join helpers: star joins, match flags, and outer joins with many NULL keys.

Spark chooses how to run each join from the sizes in bytes that it knows or measures, and
splits hot keys at run time.  One case it leaves uneven: in an outer join every row whose key
is NULL hashes to the same task, though it can never match.  Those rows are spread by a salt
computed from their own values, so a repeated task sends every row where it went before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.session import new_dir

# Number of shuffle partitions that rows with NULL join keys are spread over.
DEFAULT_NULL_SALT_BUCKETS = 64

SALT = "__null_salt"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared work folder, read it back, and so cut its lineage.

    Used for derived tables (distinct keys, per-block statistics) that are read several
    times.  A lost executor does not lose the files, and their size tells Spark whether a
    join may broadcast the table.
    """
    path = new_dir(df.sparkSession, "derived")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def any_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def all_not_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def left_join_spread_nulls(
    left: DataFrame, right: DataFrame, keys: list[str], buckets: int = DEFAULT_NULL_SALT_BUCKETS
) -> DataFrame:
    """Left outer equi-join on ``keys`` that never sends all NULL-key rows to one task.

    Left rows whose key is NULL are spread over ``buckets`` values of a salt column; all
    other rows have salt 0.  The result has the left columns in their order, then the
    right non-key columns.
    """
    right_cols = [c for c in right.columns if c not in keys]
    hashable = [f.name for f in left.schema.fields if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    spread = F.pmod(F.xxhash64(*hashable), F.lit(buckets)).cast("int")
    salted = left.withColumn(SALT, F.when(any_null(keys), spread).otherwise(F.lit(0)))
    matchable = right.where(all_not_null(keys)).withColumn(SALT, F.lit(0))
    return salted.join(matchable, keys + [SALT], "left").select(*left.columns, *right_cols)


def star_join(fact: DataFrame, dimensions: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Inner-join a fact table to each dimension on its key columns, in the order given.

    Rows whose key is NULL or missing from a dimension drop out; a key listed twice in a
    dimension yields one row per match.
    """
    return reduce(lambda out, dim: out.join(dim[0], dim[1], "inner"), dimensions, fact)


def flag_unmatched(df: DataFrame, dimension: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: True when no ``dimension`` row has the same non-NULL ``keys``.

    Dimension keys are de-duplicated first, so repeated keys neither matter nor fan out.
    """
    hits = dimension.select(*keys).where(all_not_null(keys)).distinct().withColumn("__hit", F.lit(True))
    joined = left_join_spread_nulls(df, hits, keys)
    return joined.withColumn(flag, F.col("__hit").isNull()).drop("__hit")
