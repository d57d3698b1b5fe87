"""Parse item descriptions of the form ``SUBJECT - MEASURE, MEASURED IN UNIT``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    endswith,
    lit,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from furrow.functions.text import (
    WORD_DELIMITERS,
    character_set,
    find_text,
    nth_token,
    trim_to_null,
)

DOLLAR = "Dollar"
NO_UNIT = "Missing"

_WORD = f"[^{character_set(WORD_DELIMITERS)}]++"
_WORD_SEPARATOR = f"[{character_set(c for c in WORD_DELIMITERS if c not in ',-')}]*+"
# Match the words from "IN" to the end and capture the last one. Only trailing commas and hyphens
# are allowed, since any text after one would put the phrase outside the qualifier.
_LAST_UNIT_WORD = rf"MEASURED (?=IN)(?:({_WORD}){_WORD_SEPARATOR})++,*+ *+-*+ *+\z"


def extract_subject(item: Column | str) -> Column:
    """Extract the item's subject, which is its first hyphen-delimited token."""
    return trim_to_null(nth_token(trim(item), 1, "-"))


def extract_unit(item: Column | str) -> Column:
    """Extract the last word of a ``MEASURED IN`` qualifier, or ``Missing`` if there is none.

    ``$`` is a word delimiter, so a dollar item ends in the word ``IN``, which maps to ``Dollar``,
    whereas ``MEASURED IN $ / OPERATION`` has the unit ``OPERATION``. The two most common cases
    skip the regex because this runs on every census row.
    """
    last_word = regexp_extract(item, _LAST_UNIT_WORD, 1)
    # Unlike a conditional, regexp_replace references last_word once, so its regex runs only once.
    unit = regexp_replace(regexp_replace(last_word, r"^IN\z", DOLLAR), r"^\z", NO_UNIT)
    return (
        when(endswith(item, lit("MEASURED IN $")), DOLLAR)
        .when(find_text(item, "MEASURED IN") > 0, unit)
        .otherwise(NO_UNIT)
    )


def parse_descriptor(item: Column | str) -> dict[str, Column]:
    """Parse an item into ``subject``, ``measure``, ``qualifier`` and ``unit`` for ``withColumns``.

    The measure is the last hyphen-delimited token. The qualifier is the measure's last
    comma-delimited token.
    """
    measure = nth_token(trim(item), -1, "-")
    return {
        "subject": extract_subject(item),
        "measure": trim_to_null(measure),
        "qualifier": trim_to_null(nth_token(trim(measure), -1, ",")),
        "unit": extract_unit(item),
    }
