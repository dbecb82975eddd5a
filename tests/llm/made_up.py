"""Documents for the tests. All text here, the corrupted text included, is made up."""

from collections import Counter
from random import Random

import duckdb
import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame

from riskloom.llm.ragged import Ragged

# Bits of text at which tokenizers and word splitters are known to differ.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "b",
        "A",
        "the",
        "ing",
        "aaaa",
        "1",
        "23",
        "!",
        ".",
        ",",
        "---",
        "<",
        "^",
        " ^",
        "#",
        "|",
    ),
    *(
        "'",
        "s",
        "re",
        "ll",
        "'t",
        " ",
        " ",
        "  ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\x00",
        "\x1c",
    ),
    *("\u0085", " ", " ", "é", "é", "́", "Σ", "İ", "٣", "世界"),
    *("\U0001f600", "<|endoftext|>", "<|startoftext|>"),
]
edge_case_texts = strategies.lists(
    strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
        "".join
    )
    | strategies.text(max_size=12),
    min_size=1,
    max_size=12,
)

# Names that the operators use for columns of their own.
CONFLICTING_COLUMNS = "row_key result row size digit keeper node rank start ids kept part length untouched _whole_text a.b".split()


def generate_text(seed: int, words: int, line: int = 0) -> str:
    """Sentences of invented words, with a line feed after every ``line`` words if that is given."""
    source = Random(seed)
    syllables = [
        first + second
        for first in "bdfgklmnprstvz"
        for second in ("a", "e", "i", "o", "u", "é")
    ]
    parts = []
    for number in range(1, words + 1):
        word = "".join(source.choices(syllables, k=source.randint(2, 4)))
        ends_line = line and number % line == 0
        parts.append(
            word
            + (
                "."
                if number == words
                else ".\n" if ends_line else ". " if number % 9 == 0 else " "
            )
        )
    return "".join(parts)


def replace_random_words(text: str, seed: int, changes: int) -> str:
    """The text with some words replaced."""
    source, words = Random(seed), text.split(" ")
    for place in source.sample(range(len(words)), changes):
        words[place] = f"other{source.randrange(10**9)}"
    return " ".join(words)


def odd_documents() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and very long texts, ties, repeated rows and ids, copies and near copies."""
    source = Random(1)
    story = generate_text(1, 120, line=30)
    long = generate_text(2, 30_000, line=50)
    rows = [
        (None, None),
        (None, story),
        (None, generate_text(3, 60)),
        (None, generate_text(3, 60)),
        (1, None),
        (2, ""),
        (3, " \n\t"),
    ]
    rows += [
        (4, story),
        (4, story),
        (4, generate_text(4, 70)),
        (5, story.upper()),
        (-6, replace_random_words(story, 1, 1)),
    ]
    rows += [
        (7, "One"),
        (8, "oNE"),
        (9, "one "),
        (10, "É"),
        (11, "é"),
        (2**62, generate_text(5, 40)),
    ]
    rows += [
        (12, long),
        (13, long),
        (13, long),
        (14, long[:-1] + "!"),
        (15, "b" + "a" * 20_001),
        (16, "echo " * 900),
    ]
    rows += [
        (
            17,
            f"{generate_text(6, 30)}\nReleased under the MIT License. CC BY-NC, cc by nc",
        ),
        (18, "cc by nc"),
    ]
    rows += [
        (
            100 + number,
            "".join(source.choices(EDGE_CASE_FRAGMENTS, k=source.randrange(80))),
        )
        for number in range(40)
    ]
    return source.sample(rows, len(rows))


def texts_of(strings: list[str]) -> Ragged:
    """A batch of texts as the tasks hold it."""
    return Ragged.from_binary(pa.array(strings, pa.string()))


def lower(text: str | None) -> str:
    """The text with A to Z in lower case."""
    return (text or "").encode().lower().decode()


def collect_multiset(rows: DataFrame, columns: str = "*") -> Counter:
    """Some columns of a small result, as a multiset of tuples."""
    return Counter(map(tuple, rows.select(columns.split()).collect()))


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a statement in DuckDB on a folder's documents."""
    with duckdb.connect() as database:
        database.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        return database.sql(statement).to_arrow_table()
