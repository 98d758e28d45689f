"""String helpers for names, labels and other plain text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property. By default, Spark's `trim` removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Return null for null input."""
    return text.rlike(r"\P{IsWhite_Space}")


def blank_to_null(text: Column) -> Column:
    """Replace empty or whitespace-only text with null. Other text is not trimmed."""
    return F.when(has_text(text), text)


def empty_to_null(text: Column) -> Column:
    """Replace the empty string with null."""
    return F.when(text != "", text)


def normalize_for_comparison(text: Column) -> Column:
    """Trim and lowercase the text so that comparisons ignore case and surrounding whitespace."""
    return F.lower(strip(text))


def normalize_name(name: Column) -> Column:
    """Normalize a feedback name for use in target columns: `QA Check` and `qa-check` both become `qa_check`."""
    return F.translate(F.lower(name), " -", "__")
