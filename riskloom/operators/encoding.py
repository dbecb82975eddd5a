"""Ordinal encoding of categorical columns, with codes assigned in sorted order."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, expr

from riskloom.functions.literals import quoted, recode_values, text
from riskloom.operators.frames import aggregate, with_columns, project, stack
from riskloom.operators.joins import NULL_KEY_HASH, lookup_join
from riskloom.operators.ranking import with_running_totals
from riskloom.storage.files import read_json, replacing, write_json
from riskloom.storage.workspace import checkpointed

MAX_INLINE_VALUES = 1_024
# Spark scans map literals linearly, so columns with more values use a broadcast hash join instead.
MAX_LITERAL_VALUES = 64


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns into ``column_name`` and ``value``, so that one aggregation covers them all."""
    return stack(
        df, id_cols, "column_name", {name: {"value": quoted(name)} for name in columns}
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``row_count`` for each distinct non-null value of the string columns."""
    values_df = unpivot_categories(df, columns).where("value IS NOT NULL")
    return aggregate(values_df, ["column_name", "value"], row_count="count(*)")


def compute_modes(counts: DataFrame) -> DataFrame:
    """Return the most frequent ``value`` per ``column_name`` from :func:`value_counts`; ties go to the smallest."""
    return aggregate(
        counts, ["column_name"], value="min(struct(-row_count, value)).value"
    )


def vocabulary(counts: DataFrame) -> DataFrame:
    """Add ``code`` (the value's index in code point order) and ``is_mode`` to the output of :func:`value_counts`."""
    ranked_df = with_running_totals(counts, ["column_name"], ["value"], values="1")
    flagged_df = ranked_df.join(
        with_columns(compute_modes(ranked_df), is_mode="true"),
        ["column_name", "value"],
        "left",
    )
    return project(
        flagged_df,
        ["column_name", "value"],
        code="int(values_before)",
        row_count="row_count",
        is_mode="is_mode IS NOT NULL",
    )


def _lookup_key(value_expr: str) -> str:
    """Build a bounded-length key expression: the string itself if under 64 bytes, otherwise its SHA-256."""
    return f"IF(octet_length({value_expr}) < 64, {value_expr}, sha2({value_expr}, 256))"


def _with_lookup_key(vocab_df: DataFrame) -> DataFrame:
    return project(
        vocab_df, ["column_name", "code", "row_count"], key=_lookup_key("value")
    )


@dataclass(frozen=True)
class ColumnCodes:
    """In-memory encoder state for one column."""

    size: int
    mode: int
    inline: dict[str, int]

    @classmethod
    def of(
        cls, name: str, entries: Sequence[Row], size: int | None = None
    ) -> "ColumnCodes":
        """Build a column's codes from its entries, most frequent first because Spark scans maps linearly."""
        column_entries = sorted(
            (e for e in entries if e.column_name == name),
            key=lambda e: (-e.row_count, e.code),
        )
        inline = {entry.key: entry.code for entry in column_entries}
        return cls(
            size=size or len(inline),
            mode=column_entries[0].code if column_entries else 0,
            inline=inline,
        )


@dataclass(frozen=True)
class CategoryEncoder:
    """Imputes missing categories with the mode and encodes them as 0 to k - 1; unseen values map to k.

    The encoder is fitted once and saved with the model, so codes are consistent between training and scoring.
    Free-text vocabularies grow with the data, so only the ``MAX_INLINE_VALUES`` most frequent
    values and the modes are kept in memory and inlined in the query. The rest are looked up in the
    ``overflow`` table, which is joined only for the columns that need it.
    """

    columns: dict[str, ColumnCodes]
    overflow: DataFrame | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_inline: int = MAX_INLINE_VALUES
    ) -> "CategoryEncoder":
        """Learn the modes and codes of the string columns in a single pass over the data."""
        counts_df = checkpointed(value_counts(df, columns))
        code_expr = "row_number() OVER (PARTITION BY column_name ORDER BY value) - 1"
        entries = _with_lookup_key(
            with_columns(counts_df.limit(max_inline + 1), code=code_expr)
        ).collect()
        if len(entries) <= max_inline:
            return cls({name: ColumnCodes.of(name, entries) for name in columns})

        vocab_df = checkpointed(vocabulary(counts_df))
        vocab_sizes = dict(vocab_df.groupBy("column_name").count().collect())
        frequent_df = (
            _with_lookup_key(vocab_df)
            .orderBy(desc("row_count"), "column_name", "code")
            .limit(max_inline)
        )
        entries = frequent_df.unionByName(
            _with_lookup_key(vocab_df.where("is_mode"))
        ).collect()
        codes = {
            name: ColumnCodes.of(name, entries, vocab_sizes.get(name))
            for name in columns
        }
        return cls(codes, _with_lookup_key(vocab_df).drop("row_count"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its integer codes."""
        column_order, encoded_exprs = df.columns, {}
        for i, (name, codes) in enumerate(self.columns.items()):
            key_expr = _lookup_key(quoted(name))
            if len(codes.inline) <= MAX_LITERAL_VALUES:
                code_expr = recode_values(key_expr, codes.inline)
            else:
                code_expr = f"_held_{i}"
                values_sql = ", ".join(
                    f"({text(value)}, {code})" for value, code in codes.inline.items()
                )
                inline_df = df.sparkSession.sql(
                    f"VALUES {values_sql} AS held(_value_{i}, {code_expr})"
                )
                df = df.join(
                    inline_df.hint("broadcast"),
                    expr(f"{key_expr} = _value_{i}"),
                    "left",
                )
            if len(codes.inline) < codes.size:
                overflow_df = self.overflow.where(f"column_name = {text(name)}")
                overflow_df = project(
                    overflow_df, [], **{f"_key_{i}": "key", f"_code_{i}": "code"}
                )
                # Frequent values are already encoded and get a null join key, so the hot key is known without sampling.
                keyed_df = with_columns(
                    df, **{f"_key_{i}": f"IF({code_expr} IS NULL, {key_expr}, NULL)"}
                )
                df = lookup_join(
                    keyed_df, overflow_df, [f"_key_{i}"], hot_keys=[NULL_KEY_HASH]
                )
                code_expr = f"coalesce({code_expr}, _code_{i})"
            encoded_exprs[name] = (
                f"IF({quoted(name)} IS NULL, {codes.mode}, coalesce({code_expr}, {codes.size}))"
            )
        return project(
            df,
            [],
            **{name: encoded_exprs.get(name, quoted(name)) for name in column_order},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder, overwriting any existing one at ``path``."""
        columns = {name: asdict(codes) for name, codes in self.columns.items()}
        with replacing(spark, path) as staging_dir:
            if self.overflow is not None:
                self.overflow.write.parquet(f"{staging_dir}/overflow")
            write_json(
                spark,
                f"{staging_dir}/codes.json",
                {"columns": columns, "overflow": self.overflow is not None},
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryEncoder":
        """Load an encoder written by :meth:`save`."""
        metadata = read_json(spark, f"{path}/codes.json")
        columns = {
            name: ColumnCodes(**codes) for name, codes in metadata["columns"].items()
        }
        return cls(
            columns,
            spark.read.parquet(f"{path}/overflow") if metadata["overflow"] else None,
        )
