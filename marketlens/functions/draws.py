"""Repeatable pseudo-random draws that do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def draw(seed: int, name: str, source: Column, product_name: Column) -> Column:
    """u in [0, 1): the first 8 hex digits of md5('seed|name|source|product') over 2^32.

    Each estimate uses its own draw name, so draws are independent of each other, and
    rows equal in (source, name) get equal draws.
    """
    text = F.concat(
        F.lit(f"{int(seed)}|{name}|"),
        F.coalesce(source, F.lit("")),
        F.lit("|"),
        F.coalesce(product_name, F.lit("")),
    )
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(_TWO_POW_32)
