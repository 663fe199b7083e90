"""Column expressions for normalizing and matching free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Phrases that indicate gunfire.
_GUNFIRE_PATTERN = r"(?i)shooting|shots?\p{IsWhite_Space}+fired"

_SURROGATE_KEY_DIGITS = 16


def is_missing(text: Column) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings do not count as missing."""
    return text.isNull() | (text == "")


def trimmed(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, converting null to an empty string.

    Most values start and end with visible ASCII; checking that is ten times cheaper than trimming.
    """
    text = F.coalesce(text, F.lit(""))
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalize_text(text: Column) -> Column:
    """Trim and uppercase a string so that codes and names compare consistently."""
    return F.upper(trimmed(text))


def mentions_gunfire(text: Column) -> Column:
    """Check whether the text mentions a shooting or shots fired. Returns false for null."""
    return F.coalesce(text.rlike(_GUNFIRE_PATTERN), F.lit(False))


def surrogate_key(*columns: str) -> Column:
    """Hash the given non-null columns into a short, deterministic key that needs no lookup."""
    return F.substring(F.md5(F.concat_ws("|", *columns)), 1, _SURROGATE_KEY_DIGITS)


def street_block(address: Column) -> Column:
    """The police form of an address: '1234 Name St' becomes '12XX BLOCK OF NAME ST'."""
    return F.regexp_replace(F.upper(address), "^([0-9]*)[0-9]{2} ", "$1XX BLOCK OF ")
