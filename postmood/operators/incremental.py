"""Key comparisons between a source table and the table a job writes to.

Both incremental jobs decide "is this row new?" by its ``id``: a source row is
new when no target row has an equal id, NULL counting as equal to NULL.  Every
new row passes, repeated ids included, and a changed text under a known id is
ignored.

Texts are long and new rows few, so only ids are compared: the distinct source
ids without a target id come first, and the rows are then fetched by them.  NULL
ids never enter a join on the key, where they would all meet in one task.  No
side is broadcast by hint, since both tables keep growing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY_PARTS = 64


def new_rows(source: DataFrame, target: DataFrame, key: str = "id",
             stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Rows of ``source`` whose ``key`` has no equal in ``target`` (NULL == NULL).

    ``stage`` may write the new keys and read them back.  Spark then knows how
    many there are before it reads the rows, and needn't shuffle those if the
    keys are few."""
    target_keys = target.select(key)
    keys = source.select(key).where(F.col(key).isNotNull()).distinct().join(target_keys, key, "left_anti")
    if stage is not None:
        keys = stage(keys)
    known = source.join(keys, key, "left_semi")
    target_has_null = target_keys.where(F.col(key).isNull()).exists()
    unknown_nulls = source.where(F.col(key).isNull() & ~target_has_null)
    return known.select(*source.columns).unionByName(unknown_nulls.select(*source.columns))


def match_status_join(left: DataFrame, right: DataFrame, key: str = "id",
                      suffix: str = "_y", indicator: str = "merge_status") -> DataFrame:
    """Left outer join on ``key`` (NULL == NULL) with a match flag.

    Every left row appears once per equal right row, or once with NULLs when
    there is none.  Right columns that clash with left ones get ``suffix``;
    ``indicator`` is 'both' for matched rows and 'left_only' otherwise.

    Non-NULL keys go through an ordinary equi-join.  Left rows with a NULL key
    are dealt out over ``NULL_KEY_PARTS`` groups, each of which gets its own copy
    of the right rows with a NULL key, so that no task holds all of them.
    """
    marker = "__right_present"
    rk = "__right_key"
    r = right.select(
        F.col(key).alias(rk),
        *[F.col(c).alias(c + suffix if c in left.columns else c) for c in right.columns if c != key],
        F.lit(True).alias(marker),
    )
    right_cols = [c for c in r.columns if c not in (rk, marker)]

    def finish(joined: DataFrame) -> DataFrame:
        return joined.select(
            *[F.col(c) for c in left.columns],
            *[F.col(c) for c in right_cols],
            F.when(F.col(marker), F.lit("both")).otherwise(F.lit("left_only")).alias(indicator),
        )

    known = left.where(F.col(key).isNotNull())
    matched = known.join(r.where(F.col(rk).isNotNull()), known[key] == F.col(rk), "left")
    nulls = left.where(F.col(key).isNull()).withColumn("__part", F.monotonically_increasing_id() % NULL_KEY_PARTS)
    parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(NULL_KEY_PARTS - 1).cast("bigint")))
    right_nulls = r.where(F.col(rk).isNull()).withColumn("__part", parts)
    null_part = nulls.join(right_nulls, "__part", "left")
    return finish(matched).unionByName(finish(null_part))
