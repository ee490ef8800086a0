"""Pseudonyms for personal numbers, dates and addresses that keep their format.

Card numbers, phone numbers, social security numbers, IPv4 addresses, e-mail
addresses and dates are found by pattern and validated (check digit, ranges,
calendar). Each is then permuted by a keyed Feistel network within the set of
valid values of its format: digits stay digits, a card number keeps a valid
check digit, a date stays a date. The permutation depends on the key and the
kind of value alone, so equal values get equal pseudonyms in every document
and different ones stay different, while the key is needed to go back.

Layout plays no part: blanks, hyphens and brackets, a country code and the zero
in front of an area code stay where they are, and only the digits between them
are permuted. One card, phone number or day thus has one pseudonym however it is
written. Days are read as year-month-day or day-month-year, and as
month-day-year only where no day comes first. Left as they are: dates with
written months or short years, and phone numbers in three groups of three
without a country code, which look like large amounts.

The network works on a list of symbols, each with its own radix (10 for a
digit, 26 for a letter, 256 for an octet). In each round one half is shifted,
symbol by symbol, by amounts that a keyed hash derives from the other half.

Defined results: a null text stays null; text outside valid values is never
touched; repeated rows get equal results; other columns are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partgraph.llm.text import computed_once
from partgraph.sources.tables import read_table

ROUNDS = 8
DEFAULT_KEY = "replace this key"

# Country codes have one, two or three digits; the first ones tell which.
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
MORE_DIGITS = r"(?:(?:[ ./-]|\) ?| ?\()?\d){7,12}(?!\d)"
APART = r"(?<![\w.,/-])"
# Phone numbers as grouped in North America, France, Germany and Spain.
HOME_PHONES = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    APART + r"0[1-9](?:[ .-]?\d{2}){4}(?!\d)",
    APART + r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ /-])\d{5,8}(?!\d)",
    APART + r"[6-9]\d{2}(?:[ .-]\d{2}){3}(?!\d)",
)
# Phone numbers with a country code. Behind 00, four groups of four digits are a card number.
ABROAD_PHONES = (
    rf"\+{COUNTRY}{MORE_DIGITS}",
    rf"{APART}00{COUNTRY}(?=[ ./(-])(?!(?:[ -]\d{{4}}){{3}}){MORE_DIGITS}",
)
PHONE_HEAD = rf"^(?:(?:\+|00){COUNTRY}[ .-]?)?(?:\(?0\)? ?)?"
DATES = (
    r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])",
    r"(?<![\w/])\d{4}/\d{2}/\d{2}(?![\w/])",
    *(rf"(?<![\w{mark}])\d{{1,2}}[{mark}]\d{{1,2}}[{mark}]\d{{4}}(?![{mark}]?\w)" for mark in "./-"),
)

# The kinds of values, by how they look. The first that matches counts.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": "|".join(DATES),
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": "|".join(HOME_PHONES + ABROAD_PHONES),
}
# A card number ends where another value begins after a blank.
OTHER_NUMBER = "|".join((PATTERNS["ip"], PATTERNS["date"], PATTERNS["ssn"], *HOME_PHONES))
PATTERNS["card"] = rf"(?<![\d-])\d(?:(?:[ -](?!{OTHER_NUMBER}))?\d){{12,18}}(?![\d-])"
SHORTEST_CARD = 13
ANY_VALUE = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
# A cheap look for texts that may hold a value at all.
HINT = "[0-9@]"

# Dates are permuted within blocks of 65,536 days, which two octets number.
DAYS = 65536
FIRST_DAY = "1900-01-01"
# The blocks that lie within the years 1 to 9999 as a whole.
FIRST_BLOCK, LAST_BLOCK = -10, 45


def _noise(key: Column, turn: Column, place: Column, other: Column) -> Column:
    """A keyed number for one symbol, derived from the other half."""
    seen = F.array_join(F.transform(other, lambda symbol: symbol["v"].cast("string")), ",")
    digest = F.sha2(F.concat_ws("|", key, turn.cast("string"), place.cast("string"), seen), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def _permuted(symbols: Column, kind: Column, key: str) -> Column:
    """The Feistel network over [(v, r)]: values v with their radices r."""
    keyed = F.concat_ws("|", F.lit(key), kind)
    half = F.floor(F.size(symbols) / 2).cast("int")
    start = F.struct(
        F.slice(symbols, F.lit(1), half).alias("a"),
        F.slice(symbols, half + 1, F.size(symbols) - half).alias("b"),
    )

    def turned(halves: Column, turn: Column) -> Column:
        shifted = F.transform(halves["a"], lambda symbol, place: F.struct(
            F.pmod(symbol["v"] + _noise(keyed, turn, place, halves["b"]), symbol["r"]).cast("int").alias("v"),
            symbol["r"].alias("r"),
        ))
        return F.struct(halves["b"].alias("a"), shifted.alias("b"))

    # An even number of rounds brings both halves back to their own side.
    turns = F.array(*[F.lit(turn) for turn in range(ROUNDS)])
    return F.aggregate(turns, start, turned, lambda halves: F.concat(halves["a"], halves["b"]))


def _symbol(value: Column, radix: int | Column) -> Column:
    radix = F.lit(radix) if isinstance(radix, int) else radix
    return F.struct(value.cast("int").alias("v"), radix.cast("int").alias("r"))


def _class_start(code: Column) -> Column:
    """The first character code of a letter's or digit's class; else the code itself."""
    return (
        F.when(code.between(48, 57), 48).when(code.between(65, 90), 65).when(code.between(97, 122), 97).otherwise(code)
    )


def _codes(text: Column) -> Column:
    return F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.ascii(c))


def _digits(text: Column) -> Column:
    return F.filter(_codes(text), lambda code: code.between(48, 57))


def _check_digit(digits: Column) -> Column:
    """The Luhn digit, as a string, that completes a list of digit codes."""
    weighted = F.transform(F.reverse(digits), lambda code, place: F.when(
        place % 2 == 0, F.when(code >= 53, 2 * code - 105).otherwise(2 * code - 96)
    ).otherwise(code - 48))
    return F.pmod(-F.aggregate(weighted, F.lit(0), lambda total, digit: total + digit), F.lit(10)).cast("string")


def _with_kind(value: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name in reversed(PATTERNS):
        kind = F.when(F.rlike(value, F.lit(f"^(?:{PATTERNS[name]})$")), F.lit(name)).otherwise(kind)
    return F.struct(value.alias("value"), kind.alias("kind"))


def _card_end(value: Column) -> Column:
    """Where a card number ends, without the short number behind it, such as an
    expiry date or a security code: the longest part from the start to a
    separator, or to the end, whose check digit is right. Null if none is."""
    ends = F.filter(
        F.sequence(F.length(value), F.lit(SHORTEST_CARD), F.lit(-1)), lambda end: F.substr(value, end + 1, F.lit(1)).isin("", " ", "-")
    )

    def valid(end: Column) -> Column:
        digits = _digits(F.left(value, end))
        known = F.slice(digits, F.lit(1), F.size(digits) - 1)
        return (F.size(digits) >= SHORTEST_CARD) & (_check_digit(known) == F.substr(value, end, F.lit(1)))

    return F.get(F.filter(ends, valid), F.lit(0))


def _parted(found: Column) -> Column:
    """A value cut into what stays in front, what is permuted and what stands
    behind; the middle is null if a card number isn't valid."""
    value, kind = found["value"], found["kind"]
    head = F.when(kind == "phone", F.regexp_extract(value, PHONE_HEAD, 0)).otherwise("")
    end = F.when(kind == "card", _card_end(value)).when(kind == "email", F.instr(value, "@") - 1).otherwise(F.length(value))
    return F.struct(
        value.alias("value"), kind.alias("kind"), head.alias("head"),
        F.substr(value, F.length(head) + 1, end - F.length(head)).alias("body"), F.substr(value, end + 1).alias("tail"),
    )


def _date_fields(text: Column) -> tuple[Column, Column, Column, Column]:
    """The three fields of a date as written, and their order."""
    first, second, third = (F.get(F.split(text, "[./-]"), F.lit(place)) for place in range(3))
    order = F.when(F.length(first) == 4, "ymd").when(second.cast("int") > 12, "mdy").otherwise("dmy")
    return first, second, third, order


def _day(text: Column) -> Column:
    first, second, third, order = _date_fields(text)
    two = lambda field: F.lpad(field, 2, "0")
    year_first = (
        F.when(order == "ymd", F.concat_ws("-", first, second, third))
        .when(order == "mdy", F.concat_ws("-", third, two(first), two(second)))
        .otherwise(F.concat_ws("-", third, two(second), two(first)))
    )
    return F.datediff(F.try_to_date(year_first, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))


def _number_symbols(digits: Column) -> Column:
    """Digits as symbols. A first digit other than zero stays so: it has nine values."""
    return F.transform(digits, lambda code, place: F.when(place > 0, _symbol(code - 48, 10)).when(
        code == 48, _symbol(F.lit(0), 1)
    ).otherwise(_symbol(code - 49, 9)))


def _symbols(part: Column) -> Column:
    """The symbols to permute; null if the value isn't valid."""
    body = part["body"]
    number = lambda place: F.get(F.split(body, "-"), F.lit(place)).try_cast("int")
    issued = number(0).between(1, 899) & (number(0) != 666) & (number(1) > 0) & (number(2) > 0)
    octets = F.transform(F.split(body, r"\."), lambda octet: _symbol(octet.try_cast("int"), 256))
    digits = _digits(body)
    return (
        F.when(part["kind"] == "ip", F.when(F.forall(octets, lambda octet: octet["v"] < 256), octets))
        .when(part["kind"] == "date", F.when(_day(body).between(FIRST_BLOCK * DAYS, LAST_BLOCK * DAYS - 1), F.array(
            _symbol(F.floor(F.pmod(_day(body), F.lit(DAYS)) / 256), 256), _symbol(F.pmod(_day(body), F.lit(256)), 256)
        )))
        .when(part["kind"] == "ssn", F.when(issued, F.array(
            _symbol(number(0) - F.when(number(0) > 666, 2).otherwise(1), 898), _symbol(number(1) - 1, 99), _symbol(number(2) - 1, 9999)
        )))
        .when(part["kind"] == "phone", _number_symbols(digits))
        # The last digit follows from the others.
        .when(part["kind"] == "card", _number_symbols(F.slice(digits, F.lit(1), F.size(digits) - 1)))
        .otherwise(F.transform(_codes(body), lambda code: _symbol(
            code - _class_start(code),
            F.when(code.between(48, 57), 10).when(code.between(65, 90) | code.between(97, 122), 26).otherwise(1),
        )))
    )


def _rendered(part: Column, symbols: Column) -> Column:
    """The permuted symbols as a value: a day with its year first, card and
    phone numbers as mere digits."""
    number = lambda place: F.get(symbols, F.lit(place))["v"]
    day = _day(part["body"])
    characters = F.array_join(F.zip_with(_codes(part["body"]), symbols, lambda code, symbol: F.char(_class_start(code) + symbol["v"])), "")
    digits = F.array_join(F.transform(symbols, lambda symbol: (symbol["v"] + F.when(symbol["r"] == 9, 1).otherwise(0)).cast("string")), "")
    return (
        F.when(part["kind"] == "ip", F.array_join(F.transform(symbols, lambda symbol: symbol["v"].cast("string")), "."))
        .when(part["kind"] == "date", F.date_format(F.date_add(
            F.lit(FIRST_DAY).cast("date"), (day - F.pmod(day, F.lit(DAYS)) + number(0) * 256 + number(1)).cast("int")
        ), "yyyy-MM-dd"))
        # Area 666 is skipped: the areas from it on are numbered one lower.
        .when(part["kind"] == "ssn", F.when(symbols.isNotNull(), F.format_string(
            "%03d-%02d-%04d", number(0) + F.when(number(0) >= 665, 2).otherwise(1), number(1) + 1, number(2) + 1
        )))
        .when(part["kind"].isin("phone", "card"), digits)
        .otherwise(characters)
    )


def _laid_out(part: Column, rendered: Column) -> Column:
    """The whole pseudonym in the layout of the value, a card number with its own check digit."""
    body = part["body"]
    digits = F.concat(rendered, F.when(part["kind"] == "card", _check_digit(_digits(rendered))).otherwise(""))
    between = F.split(body, r"\d")
    number = F.array_join(F.transform(
        between, lambda marks, place: F.concat(marks, F.substr(digits, place + 1, F.lit(1)))
    ), "")
    first, second, _, order = _date_fields(body)
    short = (F.length(first) == 1) | (F.length(second) == 1)
    year = F.left(rendered, F.lit(4))
    month, day = (F.when(short, F.ltrim(field, F.lit("0"))).otherwise(field) for field in (F.substring(rendered, 6, 2), F.substring(rendered, 9, 2)))
    mark = F.regexp_extract(body, "[./-]", 0)
    date = (
        F.when(order == "ymd", F.concat(year, mark, month, mark, day))
        .when(order == "mdy", F.concat(month, mark, day, mark, year))
        .otherwise(F.concat(day, mark, month, mark, year))
    )
    laid_out = F.when(part["kind"].isin("phone", "card"), number).when(part["kind"] == "date", date).otherwise(rendered)
    return F.concat(part["head"], laid_out, part["tail"])


def with_pseudonyms(frame: DataFrame, values: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Add ``_pseudonyms`` to a frame with an array column of values. A value
    that isn't valid is its own pseudonym. Each step is computed once and
    read by the next, which keeps the expressions small."""
    named = computed_once(frame, F.transform(values, _with_kind).alias("_found"))
    parted = computed_once(named, F.transform("_found", _parted).alias("_parts")).drop("_found")
    coded = computed_once(parted, F.transform("_parts", _symbols).alias("_symbols"))
    permuted = computed_once(coded, F.zip_with(
        "_parts", "_symbols", lambda part, symbols: F.when(symbols.isNotNull(), _permuted(symbols, part["kind"], key))
    ).alias("_permuted"))
    rendered = computed_once(permuted, F.zip_with("_parts", "_permuted", _rendered).alias("_rendered"))
    return computed_once(rendered, F.zip_with(
        "_parts", "_rendered", lambda part, text: F.coalesce(_laid_out(part, text), part["value"])
    ).alias("_pseudonyms")).drop("_parts", "_symbols", "_permuted", "_rendered")


def _with_hidden(documents: DataFrame, key: str) -> DataFrame:
    """The columns, numbered as ``_column0`` and so on so that no name clashes,
    with ``_hidden``, the text with pseudonyms, and ``_changed``, how many."""
    columns = [F.col(name).alias(f"_column{i}") for i, name in enumerate(documents.columns)]
    matched = computed_once(
        documents.select(*columns, F.col("text").alias("_text")),
        F.when(F.rlike("_text", F.lit(HINT)), F.regexp_extract_all("_text", F.lit(ANY_VALUE), F.lit(0))).alias("_values"),
    )
    hidden = with_pseudonyms(matched, "_values", key)
    spliced = F.array_join(F.zip_with(
        F.split("_text", ANY_VALUE), "_pseudonyms", lambda between, value: F.concat(between, F.coalesce(value, F.lit("")))
    ), "")
    changed = F.zip_with("_values", "_pseudonyms", lambda before, after: F.when(before != after, 1).otherwise(0))
    return hidden.select(
        *[f"_column{i}" for i in range(len(columns))],
        F.when(F.size("_values") > 0, spliced).otherwise(F.col("_text")).alias("_hidden"),
        F.coalesce(F.aggregate(changed, F.lit(0), lambda total, one: total + one), F.lit(0)).alias("_changed"),
    )


def pseudonymize(documents: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """The documents with pseudonyms in ``text`` and all else unchanged."""
    hidden = _with_hidden(documents, key)
    return hidden.select(*[
        F.col("_hidden" if name == "text" else f"_column{i}").alias(name) for i, name in enumerate(documents.columns)
    ])


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal values replaced, and how many there were."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return _with_hidden(documents, DEFAULT_KEY).select(
        F.col("_column0").alias("doc_id"), F.col("_hidden").alias("text"), F.col("_changed").alias("n_pseudonyms")
    )
