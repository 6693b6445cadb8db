"""Column expressions for personal names."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    instr,
    lit,
    overlay,
    regexp_replace,
    substr,
    translate,
    trim,
    upper,
    when,
)

from musterroll.functions.text import full_match

_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]"
# Unicode digraphs in title case, as returned by ``initcap``, and their upper-case equivalents.
_TITLE_DIGRAPHS = "ǅǈǋǲ"
_UPPER_DIGRAPHS = "ǄǇǊǱ"


def proper_case(name: Column) -> Column:
    """Trim and capitalise each alphanumeric run, e.g. ``d'arcy-lee`` to ``D'Arcy-Lee``. Blank names become null.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted after each separator.
    Most names are already correctly cased and skip this step.
    """
    with_spaces = regexp_replace(trim(name), _NON_ALPHANUMERIC_PATTERN, "$0 ")
    capitalized = regexp_replace(
        initcap(with_spaces), f"({_NON_ALPHANUMERIC_PATTERN}) ", "$1"
    )
    capitalized = translate(capitalized, _TITLE_DIGRAPHS, _UPPER_DIGRAPHS)
    return when(full_match(name, "[A-Z][a-z]*"), name).when(
        trim(name) != "", capitalized
    )


def strip_spaces_around_punctuation(name: Column) -> Column:
    """Remove whitespace around hyphens and apostrophes."""
    return regexp_replace(name, r"\s*([-'])\s*", "$1")


def capitalize_after_prefix(name: Column, exceptions: Collection[str] = ()) -> Column:
    """Capitalise the letter after Mc or Mac, as in ``McDonald``. List names like ``Mack`` in ``exceptions`` to skip them."""
    has_prefix = name.rlike("^(Mc|Mac)[a-z]")
    letter_pos = instr(name, "c") + 1
    capitalized = overlay(name, upper(substr(name, letter_pos, lit(1))), letter_pos)
    return when(has_prefix & ~name.isin(list(exceptions)), capitalized).otherwise(name)
