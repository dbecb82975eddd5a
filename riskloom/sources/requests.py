"""Parse score requests, each of which has a scoring mode and a list of applicant ids as strings."""

from pyspark.sql import DataFrame

from riskloom.functions.literals import text
from riskloom.operators.frames import with_columns

# Maps each scoring mode to the population used for applicant lookup.
MODE_POPULATIONS = {"train": "train", "test": "test", "actual": "test"}

# Up to 18 digits always fit in a bigint.
_IS_VALID_ID = r"coalesce(trim(entry) RLIKE r'\A[0-9]{1,18}\z', false)"


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id`` and add three parsed columns.

    ``population`` is null for an unknown mode, ``ids`` holds the distinct valid applicant ids, and
    ``bad_entries`` holds the entries that are not valid ids.
    """
    map_entries = ", ".join(
        f"{text(mode)}, {text(population)}"
        for mode, population in MODE_POPULATIONS.items()
    )
    return with_columns(
        requests_df.dropDuplicates(["request_id"]),
        population=f"try_element_at(map({map_entries}), score_type)",
        ids=f"array_distinct(transform(filter(applicant_ids, entry -> {_IS_VALID_ID}), entry -> bigint(trim(entry))))",
        bad_entries=f"filter(applicant_ids, entry -> NOT {_IS_VALID_ID})",
    )
