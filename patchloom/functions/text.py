"""Column expressions for an entry's free-text fields."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)

# Entry fields that contain free text.
TEXT_FIELDS = ("Title", "Notes.Value")


def concat_entry_text() -> Column:
    """Concatenate an entry's title and the full text of all its notes, separated by spaces."""
    return concat_ws(" ", "Title.Value", "Notes.Value")


def normalized(text: Column | str) -> Column:
    """Lowercase a string and trim leading and trailing spaces."""
    return lower(trim(text))


def lower_without_spaces(text: Column | str) -> Column:
    """Lowercase a string and remove all spaces."""
    return replace(lower(text), lit(" "))


def parse_yes_no_flag(flag: str, has_token: Callable[[str], Column]) -> Column:
    """Return true if ``<flag>:yes`` is present, otherwise false if ``<flag>:no`` is present, otherwise null."""
    return when(has_token(f"{flag}:yes"), True).when(has_token(f"{flag}:no"), False)


def distinct_words(text: Column) -> Column:
    """Strip markup tags and tokenize the full text into distinct lowercase words, in any Unicode script."""
    plain_text = lower(regexp_replace(text, "</?[A-Za-z][^<>]*>", " "))
    return array_distinct(regexp_extract_all(plain_text, lit(r"[\p{L}\p{N}]+"), 0))
