"""Change hashes for type-2 dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def change_hash(df: DataFrame, tracked: Sequence[str]) -> Column:
    """SHA-256 hex of the tracked columns, equal exactly when their values are equal.

    The digest covers a JSON object of the columns with nulls written out, so a null's
    position counts and no separator inside a value can make two tuples collide.
    Adding 0.0 turns -0.0 into 0.0, so equal doubles always hash alike.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for c in tracked:
        col = F.col(c)
        if isinstance(types.get(c), (DoubleType, FloatType)):
            col = col + F.lit(0.0)
        fields.append(col.alias(c))
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.sha2(text, 256)
