"""Text cleaning as Spark column expressions.

All helpers stay inside the JVM (regular expressions and higher-order
functions), so they compile into whole-stage code and never call Python.
Regular expressions use Java syntax; ``(?U)`` makes ``\\s`` and ``\\w`` match
any Unicode white space and word character, as Python's ``str`` methods do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs and no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def lower_strip(c: Column) -> Column:
    return F.lower(strip(c))


def remove_whitespace(c: Column) -> Column:
    """Delete every white-space character."""
    return F.regexp_replace(c, r"(?U)\s+", "")


def remove_special(c: Column) -> Column:
    """Keep only ASCII letters, digits and white space (other letters are deleted too)."""
    return F.regexp_replace(c, r"(?U)[^a-zA-Z0-9\s]", "")


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def digits_only(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def title_case(c: Column) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter; lower-case the rest.

    ``initcap`` only splits on spaces; this keeps ``Rostov-On-Don`` and works
    for Cyrillic.  Done with a higher-order function over the characters.
    """
    chars = F.split(c, "")
    cased = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.get(chars, i - 1).rlike(r"^\p{L}$"), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(c.isNull(), None).when(c == "", F.lit("")).otherwise(F.array_join(cased, ""))


def russian_phone(c: Column) -> Column:
    """Normalise a phone number to ``+7`` and ten digits where possible.

    Digits only; none left gives null.  Eleven digits with a trunk ``8`` become
    ``7...``; then eleven digits starting with ``7`` get a ``+``, anything else
    gets ``+7`` in front.
    """
    d = digits_only(c)
    d = F.when((F.length(d) == 11) & d.startswith("8"), F.concat(F.lit("7"), F.substring(d, 2, 10))).otherwise(d)
    return (
        F.when(c.isNull() | (d == ""), F.lit(None).cast("string"))
        .when((F.length(d) == 11) & d.startswith("7"), F.concat(F.lit("+"), d))
        .otherwise(F.concat(F.lit("+7"), d))
    )


# Whole-value gender spellings mapped to the standard labels.
GENDER_MAP = {
    "М": "male", "м": "male", "M": "male", "Male": "male",
    "Ж": "female", "ж": "female", "F": "female", "Female": "female",
}


def map_values(c: Column, mapping: dict) -> Column:
    """Whole-value replacement; unmapped values (and null) pass through."""
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def clock_time(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, with a space or a ``T`` in the middle, as a timestamp; other text gives null."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"), c.try_cast("timestamp_ntz"))
