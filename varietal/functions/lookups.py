"""Lookups against small Python mappings embedded as literals in the query plan."""

import json
import zlib
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import crc32, from_json, get, lit, try_element_at


def lookup_values(
    key: Column, mapping: Mapping[str, Collection], element_type: str = "string"
) -> Column:
    """Return the array mapped to the key, or null if absent. Named tuples become structs.

    Spark map lookups are linear scans, so the entries are hash-bucketed into very small maps.
    """
    buckets: list[dict] = [{} for _ in range(1 + len(mapping) // 4)]
    for map_key, items in mapping.items():
        json_items = [
            item._asdict() if isinstance(item, tuple) else item for item in items
        ]
        buckets[zlib.crc32(map_key.encode()) % len(buckets)][map_key] = json_items
    hash_table = from_json(
        lit(json.dumps(buckets)), f"array<map<string, array<{element_type}>>>"
    )
    return try_element_at(get(hash_table, (crc32(key) % len(buckets)).cast("int")), key)
