"""Read CSV files with multiline fields at the same parallelism as any other file.

Spark's built-in reader uses one task per multiline file, because a line alone does not show whether it starts inside
quotes. However, each line defines a state transition: it preserves the quote state, toggles it, or resets it to a fixed
value. The state after a line is therefore that of the last reset, toggled by a prefix sum over the lines since. This is
computed within each input split and then across splits, and lines belonging to the same record are concatenated for
Spark's parser. Only splits that contain part of a multiline record are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.literals import text
from riskloom.operators.frames import aggregate, with_columns, project, union_all
from riskloom.storage.files import FILE_PATH, FILE_STAMP
from riskloom.storage.workspace import checkpoint_rows

# Fields follow RFC 4180, except that a quote inside an unquoted field is a literal character, as in: 5" disk
_OPEN_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?:[^",\r][^,\r]*+)?)'
_ENDS_OUTSIDE_QUOTES = text(rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\r?\z")
_ENDS_INSIDE_QUOTES = text(rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z")

HAS_QUOTES = """contains(value, '"')"""
_HAS_ODD_QUOTES = (
    """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
)

# True for at least one line of every file that has a multiline field.
MAY_HAVE_MULTILINE_FIELD = f"""{HAS_QUOTES} AND NOT value RLIKE {_ENDS_OUTSIDE_QUOTES}
    AND ({_HAS_ODD_QUOTES} OR value RLIKE {_ENDS_INSIDE_QUOTES})"""

_SPLIT_KEY = ["file", "split"]


def _end_quote_state_expr(line: str) -> str:
    """Return SQL for the quote state after a line starting outside quotes: 0 outside, 1 inside, null if malformed."""
    return f"CASE WHEN {line} RLIKE {_ENDS_OUTSIDE_QUOTES} THEN 0 WHEN {line} RLIKE {_ENDS_INSIDE_QUOTES} THEN 1 END"


def _with_quote_states(
    transitions_df: DataFrame,
    partition_by: str,
    order_by: str,
    initial_state: str = "0",
) -> DataFrame:
    """Add the quote state ``before`` and ``after`` each transition.

    ``flips`` is 1 to toggle the state and 0 to preserve it; a non-null ``settles`` resets it to that value.
    """
    window_spec = f"PARTITION BY {partition_by} ORDER BY {order_by}"
    prefix_sum_df = with_columns(
        transitions_df,
        flipped=f"sum(flips) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
    )
    last_reset_expr = (
        f"last(settles + flipped, true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    )
    end_states_df = with_columns(
        prefix_sum_df,
        after=f"(coalesce({last_reset_expr}, {initial_state}) + flipped) % 2",
    )
    return with_columns(
        end_states_df,
        before=f"coalesce(lag(after) OVER ({window_spec}), {initial_state})",
    )


class RecordSplitter:
    """Groups the physical lines of CSV files into logical records.

    Record boundaries are ambiguous when a quoted field is unterminated or contains an unescaped quote.
    Such files are listed in ``irregular`` and must be read sequentially from the start.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        metadata_exprs = {
            "file": FILE_PATH,
            "stamp": FILE_STAMP,
            "split": "_metadata.file_block_start",
        }
        # Split boundaries can differ between scans, so each line is checkpointed with its split offset.
        lines_df = project(
            spark.read.text(list(paths), lineSep="\n"),
            ["value"],
            **metadata_exprs,
            line="monotonically_increasing_id()",
            from_outside=_end_quote_state_expr("value"),
            from_inside=_end_quote_state_expr("""concat('"', value)"""),
        )
        # A line that is well formed in only one state is assumed to start in that state; this is validated later.
        self._lines = with_columns(
            checkpoint_rows(lines_df),
            flips="int(from_outside <=> 1 AND from_inside <=> 0)",
            settles="IF(from_outside != from_inside, NULL, coalesce(from_outside, from_inside))",
        )
        transitions_df = self._lines.drop("value", "stamp").where(
            "NOT (from_outside <=> 0 AND from_inside <=> 1)"
        )
        self._splits = checkpoint_rows(
            self._checked(self._entered(transitions_df), transitions_df)
        )
        self.irregular = sorted(
            name
            for [name] in self._splits.where("misfit")
            .select("file")
            .distinct()
            .collect()
        )

    def _entered(self, transitions_df: DataFrame) -> DataFrame:
        """Return one row per split with its file's ``header`` and its ``entry`` and ``exit`` quote states."""
        reset_expr = "IF(count(settles) > 0, max_by(after, line), NULL)"
        net_transitions_df = aggregate(
            _with_quote_states(transitions_df, "file, split", "line"),
            _SPLIT_KEY,
            flips="sum(flips)",
            settles=reset_expr,
        )
        splits_df = (
            self._lines.select(*_SPLIT_KEY)
            .distinct()
            .join(net_transitions_df, _SPLIT_KEY, "left")
            .fillna(0, ["flips"])
        )
        headers_df = aggregate(
            self._lines.where("split = 0"),
            ["file"],
            header="min_by(struct(line, value), line)",
        )
        states_df = project(
            _with_quote_states(splits_df, "file", "split"),
            _SPLIT_KEY,
            entry="before",
            exit="after",
        )
        return checkpoint_rows(states_df.join(headers_df, "file"))

    @staticmethod
    def _checked(splits_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
        """Count the multiline records ``opened`` in and before each split, and flag malformed quoting as ``misfit``."""
        lines_df = _with_quote_states(
            transitions_df.join(splits_df.drop("header"), _SPLIT_KEY),
            "file, split",
            "line",
            "entry",
        )
        malformed_expr = "bool_or(IF(before = 1, from_inside, from_outside) IS NULL)"
        split_stats_df = aggregate(
            lines_df,
            _SPLIT_KEY,
            opened="count_if(after > before)",
            misfit=malformed_expr,
        )
        over_clause = "OVER (PARTITION BY file ORDER BY split)"
        return with_columns(
            splits_df.join(split_stats_df, _SPLIT_KEY, "left").fillna(
                {"opened": 0, "misfit": False}
            ),
            opened_before=f"sum(opened) {over_clause} - opened",
            misfit=f"misfit OR (exit = 1 AND lead(split) {over_clause} IS NULL)",
        )

    def headers(self) -> list[str]:
        """Return the distinct header lines."""
        return [
            line for [line] in self._splits.select("header.value").distinct().collect()
        ]

    def records(self) -> DataFrame:
        """Return each non-header ``record`` of the well-formed files, with its file's ``stamp``.

        Line breaks within a record are normalized to LF.
        """
        strip_cr_expr = r"IF(endswith(header.value, '\r') AND endswith(value, '\r'), left(value, length(value) - 1), value)"
        joined_df = self._lines.join(
            self._splits.where(~self._splits.file.isin(self.irregular)), _SPLIT_KEY
        )
        lines_df = with_columns(
            joined_df,
            record=strip_cr_expr,
            is_header="line = header.line",
            is_plain="entry = 0 AND opened = 0",
        )

        opened_count_expr = "count_if(after > before) OVER (PARTITION BY file, split ORDER BY line ROWS UNBOUNDED PRECEDING)"
        states_df = _with_quote_states(
            lines_df.where("NOT is_plain"), "file, split", "line", "entry"
        )
        numbered_df = with_columns(
            states_df,
            number=f"opened_before + {opened_count_expr}",
            is_whole="before = 0 AND after = 0",
        )
        concat_expr = r"array_join(sort_array(collect_list(struct(split, line, record))).record, '\n')"
        multiline_df = aggregate(
            numbered_df.where("NOT is_whole"), ["stamp", "number"], record=concat_expr
        )

        single_line_dfs = (lines_df.where("is_plain"), numbered_df.where("is_whole"))
        record_dfs = [
            *(df.where("NOT is_header AND record != ''") for df in single_line_dfs),
            multiline_df,
        ]
        return union_all(df.select("record", "stamp") for df in record_dfs)
