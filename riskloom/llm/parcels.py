"""Multi-level shuffle of many small items in serialised blocks ("parcels") that stay large at any corpus size.

Every item has a 64-bit key, and buckets are equal-width key ranges. If each input slice wrote a parcel for every
bucket, parcels would shrink to single items as the bucket count grows. The number of parcels per split is therefore
capped at a fixed fan-out: with more buckets, items are first shuffled to coarse ranges, merged there in bucket-sized
groups, and then repartitioned more finely. With a fan-out of 256, three levels support 16 million buckets.
"""

import pickle
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.llm.tasks import Columns
from riskloom.operators.frames import with_columns

PARCEL_SCHEMA = "bucket long, parcel binary"

_CODEC = "zstd"

# (bucket id, serialised parcel) pairs.
Parcels = Iterable[tuple[int, bytes]]


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition 64-bit keys into ``buckets`` equal-width ranges and return each key's bucket id."""
    return ((keys.view(np.uint64) >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative numbers to the smallest dtype that holds them."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def pack(*arrays: np.ndarray) -> bytes:
    """Serialise flat arrays into one parcel, compressing each separately."""
    return pickle.dumps(
        [
            (
                array.dtype.str,
                array.nbytes,
                pa.compress(array.tobytes(), _CODEC, asbytes=True),
            )
            for array in arrays
        ]
    )


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Deserialise a parcel into its arrays."""
    return [
        np.frombuffer(pa.decompress(data, size, _CODEC), dtype)
        for dtype, size, data in pickle.loads(parcel)
    ]


def bucket_counts_per_level(buckets: int, max_fan_out: int) -> list[int]:
    """Return the bucket count per level: successive powers of one fan-out, ending at or slightly above ``buckets``."""
    num_levels = next(depth for depth in count(1) if max_fan_out**depth >= buckets)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**num_levels >= buckets)
    return [fan_out**level for level in range(1, num_levels + 1)]


@dataclass(frozen=True)
class Exchange[Items]:
    """A multi-level shuffle that groups items by bucket, with ``levels`` from :func:`bucket_counts_per_level`.

    ``cut`` partitions a batch of items into parcels for a given bucket count; ``merge`` combines parcels into a batch.
    """

    levels: Sequence[int]
    cut: Callable[[Items, int], Parcels]
    merge: Callable[[Sequence[bytes]], Items]

    def send(self, items: Items, level: int = 0) -> list[pa.Array]:
        """Partition and serialise items into ``PARCEL_SCHEMA`` columns. Called within a task."""
        parcels_by_bucket = dict(self.cut(items, self.levels[level]))
        return [
            pa.array(parcels_by_bucket.keys(), pa.int64()),
            pa.array(parcels_by_bucket.values(), pa.binary()),
        ]

    def deliver(
        self, parcels_df: DataFrame, finish: Callable[[Items], Columns], schema: str
    ) -> DataFrame:
        """Shuffle parcels into one batch per bucket, then apply ``finish`` to each to produce rows of ``schema``."""
        column_names = StructType.fromDDL(schema).names

        def make_repartitioner(level: int) -> Callable[[pa.Table], pa.Table]:
            def repartition_group(group: pa.Table) -> pa.Table:
                bucket, parcel = self.send(
                    self.merge(group["parcel"].to_pylist()), level
                )
                salt = pa.repeat(group["lane"][0], len(parcel))
                return pa.table({"bucket": bucket, "parcel": parcel, "lane": salt})

            return repartition_group

        def finalize_bucket(group: pa.Table) -> pa.Table:
            return pa.table(
                list(finish(self.merge(group["parcel"].to_pylist()))), column_names
            )

        # Salt coarse buckets with "lane". It derives from the partition id, so a retried task gets the same salt.
        salted_df = with_columns(parcels_df, lane="spark_partition_id()")
        for level, parent_buckets in enumerate(self.levels[:-1], start=1):
            grouped = with_columns(
                salted_df, lane=f"lane % {self.levels[-1] // parent_buckets}"
            ).groupBy("bucket", "lane")
            salted_df = grouped.applyInArrow(
                make_repartitioner(level), f"{PARCEL_SCHEMA}, lane int"
            )
        return (
            salted_df.drop("lane")
            .groupBy("bucket")
            .applyInArrow(finalize_bucket, schema)
        )
