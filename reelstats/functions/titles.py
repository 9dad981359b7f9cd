"""Production year read from a catalogue title by position."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional leading whitespace, an optional sign, then ASCII digits only.
YEAR_TEXT = r"^\s*([+-]?[0-9]+)\z"


def title_year(title) -> Column:
    """Year from characters n-4 to n-1 of the title (1-based, start clipped at 1).

    There is no search for parentheses: 'Room 12345' gives 1234 and a title ending in a
    blank gives null. Text that is not an optional sign and digits gives null.
    """
    title = F.col(title) if isinstance(title, str) else title
    n = F.char_length(title)
    start = F.greatest(n - 4, F.lit(1))
    text = title.substr(start, F.greatest(n - start, F.lit(0)))
    digits = F.regexp_extract(text, YEAR_TEXT, 1)
    return F.when(text.rlike(YEAR_TEXT), digits.try_cast("int"))
