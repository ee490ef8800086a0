"""Column expressions for part numbers, catalogue attributes and group lists.

Every function returns a native ``Column`` so it stays inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partgraph.schemas import SENTINEL

# ASCII white space as the catalogue and group formats define it:
# space, tab, line feed, vertical tab, form feed, carriage return.
_ASCII_SPACE = r" \t\n\x0B\f\r"

# Group member lists separate their tokens with BEL (U+0007).
MEMBER_SEPARATOR = "\x07"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_key(c: Column | str) -> Column:
    """Strict part key: ASCII letters and digits only, upper-cased.

    A NULL spelling is read as empty text, and a spelling of punctuation
    only yields the empty key, which stays an ordinary value.
    """
    return F.upper(F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^A-Za-z0-9]", ""))


def catalog_part_key(c: Column | str) -> Column:
    """Catalogue part number, cleaned in this order: drop ASCII white space and
    hyphens, drop markup tags, drop double quotes, upper-case, then trim every
    leading and trailing character at or below U+0020.

    It keeps ``/``, ``.``, ``#`` and ``+``, so it can differ from the strict key.
    """
    value = F.regexp_replace(_col(c), f"[{_ASCII_SPACE}-]", "")
    value = F.regexp_replace(value, "</?[^>]+>", "")
    value = F.regexp_replace(value, '"', "")
    value = F.upper(value)
    return F.regexp_replace(value, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def strip_quotes(c: Column | str) -> Column:
    """Remove every double quote; no trimming, no case change."""
    return F.regexp_replace(_col(c), '"', "")


def blank_to_sentinel(c: Column | str) -> Column:
    """An empty (or missing) value becomes the ``#####`` placeholder; spaces are not empty."""
    value = _col(c)
    return F.when(value.isNull() | (value == F.lit("")), F.lit(SENTINEL)).otherwise(value)


def clean_attribute(c: Column | str) -> Column:
    """Catalogue attribute: quotes removed, then blank becomes ``#####``."""
    return blank_to_sentinel(strip_quotes(c))


def first_token(c: Column | str) -> Column:
    """The first run of non-white-space characters; empty text when there is none."""
    return F.regexp_extract(F.coalesce(_col(c), F.lit("")), f"[^{_ASCII_SPACE}]+", 0)


def split_fields(c: Column | str, separator: str = "\t") -> Column:
    """Split on a literal separator, keeping empty fields, trailing ones too."""
    return F.split(_col(c), separator, -1)


def odd_tokens(tokens: Column) -> Column:
    """Tokens at 0-based odd positions of an array (the parts of a member list)."""
    return F.filter(tokens, lambda _x, i: i % 2 == 1)


def weight_pair(w1: Column | str, w2: Column | str) -> Column:
    """Render two weights as ``w1:w2``; a NULL weight is empty text."""
    return F.concat(
        F.coalesce(_col(w1).cast("string"), F.lit("")),
        F.lit(":"),
        F.coalesce(_col(w2).cast("string"), F.lit("")),
    )


def user_identity(address: Column | str = "ct_remote_address", agent: Column | str = "ct_user_agent") -> Column:
    """A searcher is the exact (address, agent) pair, NULLs read as empty text.

    A struct keeps the two fields apart, so address ``1`` with agent ``23``
    stays different from address ``12`` with agent ``3``.
    """
    return F.struct(
        F.coalesce(_col(address), F.lit("")).alias("address"),
        F.coalesce(_col(agent), F.lit("")).alias("agent"),
    )


def parse_weight(c: Column | str) -> Column:
    """Parse a weight as a 32-bit integer; text that is not one gives NULL."""
    return _col(c).try_cast("int")
