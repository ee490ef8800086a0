"""Native column expressions shared by the jobs."""

from partgraph.functions.keys import (
    MEMBER_SEPARATOR,
    blank_to_sentinel,
    catalog_part_key,
    clean_attribute,
    first_token,
    odd_tokens,
    parse_weight,
    split_fields,
    strict_key,
    strip_quotes,
    user_identity,
    weight_pair,
)

__all__ = [
    "MEMBER_SEPARATOR",
    "blank_to_sentinel",
    "catalog_part_key",
    "clean_attribute",
    "first_token",
    "odd_tokens",
    "parse_weight",
    "split_fields",
    "strict_key",
    "strip_quotes",
    "user_identity",
    "weight_pair",
]
