"""Checksums for change detection that are independent of row order and partitioning."""

from collections.abc import Sequence

from riskloom.functions.literals import quoted


def row_hash(columns: Sequence[str]) -> str:
    """Hash the given columns. Spark's ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    return f"xxhash64({', '.join(f'{name}, isnull({name})' for name in map(quoted, columns))})"


def checksum(hash_expr: str) -> str:
    """Aggregate row hashes into a checksum that changes when a row is inserted, duplicated, updated or deleted."""
    # The sum detects duplicates that cancel out under XOR. Summing only the top 20 bits avoids overflow.
    return f"xxhash64(count(*), bit_xor({hash_expr}), sum(shiftright({hash_expr}, 44)))"


def combined_checksum(row_count: str, hash_xor: str, hash_sum: str) -> str:
    """Combine per-group row counts, hash XORs and hash sums into the :func:`checksum` of all rows."""
    return (
        f"xxhash64(coalesce(sum({row_count}), 0), bit_xor({hash_xor}), sum({hash_sum}))"
    )
