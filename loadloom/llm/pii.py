"""Format-preserving pseudonyms for personal data, in built-in column functions only.

Each value is found by its shape, validated, and replaced by its image under a keyed permutation of
all valid values of that shape. A card number stays a valid card number, and a date a real date.
Equal values get equal pseudonyms in every document, and different ones never collide, so there is
no table of values and no shuffle. Whoever has the secret can restore the text.

This hides values from readers of a corpus. It is not a certified cipher, and a hash of the secret
is part of the query plan, so plans and event logs need the same care as the secret.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    floor,
    format_string,
    inline,
    instr,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from loadloom.llm.expressions import characters, let, total
from loadloom.llm.feistel import (
    ALPHANUMERIC,
    DIGITS,
    HEXADECIMAL,
    FeistelCipher,
    replace_matches,
    replace_symbols,
)

# Dates are permuted among the 17 * 4297 days of the years 1900 to 2099.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADIXES = (17, 4297)
_YEAR = "(?:19|20)[0-9]{2}"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_SECRET_NAME = r"""(?i:token|secret|password|api[_-]?key)["']? ?[=:] ?["']?"""


class PiiType(NamedTuple):
    """One kind of value: its shape, and its pseudonym, which is null if it is not valid."""

    name: str
    shape: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def pseudonymise(docs: DataFrame, secret: str, inverse: bool = False) -> DataFrame:
    """Replace the personal data in ``text``, or with ``inverse`` bring it back.

    Adds ``pseudonyms``, the ``kind`` and new ``value`` of each replacement in order. Texts keep
    their length in characters. Every row gives one row, whatever its id. A null or empty text stays
    as it is, with no pseudonyms. Other columns are kept, but one named ``pseudonyms`` is replaced.
    """
    kept = [name for name in docs.columns if name.lower() != "pseudonyms"]
    result = pseudonymise_text(col("text"), FeistelCipher(secret, inverse))
    # A generator is evaluated once per row, however many of its fields are used.
    rows = docs.select(struct("*").alias("row"), inline(array(result)))
    columns = (
        col("text") if n.lower() == "text" else col("row")[n].alias(n) for n in kept
    )
    return rows.select(*columns, "pseudonyms")


def pseudonymise_text(text: Column, cipher: FeistelCipher) -> Column:
    """A struct of the new ``text`` and its ``pseudonyms``."""

    def replacement(value: Column) -> Column:
        attempts = (
            when(
                value.rlike(f"^(?:{kind.shape})$"),
                struct(
                    lit(kind.name).alias("kind"),
                    kind.pseudonym(value, cipher).alias("value"),
                ),
            )
            for kind in PII_TYPES
        )
        return coalesce(*attempts)

    def outcome(found: Column, new: Column) -> Column:
        values = zip_with(new, found, lambda one, old: coalesce(one["value"], old))
        valid = F.filter(new, lambda one: one["value"].isNotNull())
        changed = when(
            size(found) > 0, replace_matches(text, _PII_PATTERN, values)
        ).otherwise(text)
        return struct(changed.alias("text"), valid.alias("pseudonyms"))

    return let(
        regexp_extract_all(coalesce(text, lit("")), lit(_PII_PATTERN), 0),
        lambda found: let(
            transform(found, replacement), lambda new: outcome(found, new)
        ),
    )


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """The mailbox changes and the domain stays."""
    mailbox = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat(cipher.text(mailbox, ALPHANUMERIC, lower(domain)), lit("@"), domain)


def _pseudonymise_secret(value: Column, cipher: FeistelCipher) -> Column:
    name = regexp_extract(value, f"^{_SECRET_NAME}", 0)
    body = regexp_replace(value, f"^{_SECRET_NAME}", "")
    return concat(name, cipher.text(body, HEXADECIMAL, lit("secret")))


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """All digits but the last are permuted, and that is set so that the Luhn check holds."""

    def check_digit(body: Column) -> Column:
        def weighted(digit: Column, place: Column) -> Column:
            product = digit.cast("int") * (2 - place % 2)
            return when(product > 9, product - 9).otherwise(product)

        return pmod(-total(transform(characters(reverse(body)), weighted)), 10).cast(
            "string"
        )

    body = regexp_replace(value, "[^0-9]|[0-9]$", "")
    digits = let(
        cipher.text(body, DIGITS, lit("card")), lambda b: concat(b, check_digit(b))
    )
    return when(
        value.endswith(check_digit(body)), replace_symbols(value, "[0-9]", digits)
    )


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """The country stays, the account is permuted, and the modulo-97 check digits follow."""
    country = substring(value, 1, 2)

    def check_digits(account: Column) -> Column:
        def step(rest: Column, symbol: Column) -> Column:
            number = conv(symbol, 36, 10).cast("int")
            return (rest * when(number > 9, 100).otherwise(10) + number) % 97

        rest = aggregate(characters(concat(account, country, lit("00"))), lit(0), step)
        return lpad((98 - rest).cast("string"), 2, "0")

    account = regexp_replace(value, "^.{4}| ", "")
    symbols = let(
        cipher.text(account, ALPHANUMERIC, country),
        lambda new: concat(country, check_digits(new), new),
    )
    is_valid = substring(value, 3, 2) == check_digits(account)
    return when(is_valid, replace_symbols(value, "[A-Z0-9]", symbols))


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """The last ten digits change, so a number is the same with and without its country code."""
    digits = regexp_replace(value, "[^0-9]", "")
    prefix = left(digits, length(digits) - 10)
    number = right(digits, lit(10))
    return replace_symbols(
        value, "[0-9]", concat(prefix, cipher.text(number, DIGITS, lit("phone")))
    )


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Areas run from 1 to 899 without 666; group and serial start at 1."""
    area, group, serial = (split(value, "-")[place].cast("int") for place in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def written(new: Column) -> Column:
        new_area = new[0] + 1 + (new[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, new[1] + 1, new[2] + 1)

    permuted = cipher.numbers(digits, lit([898, 99, 9999]), lit("social_security"))
    return when(is_valid, let(permuted, written))


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Each octet keeps its number of digits."""
    octets = split(value, r"\.")
    least = transform(octets, lambda octet: lit([0, 10, 100])[length(octet) - 1])
    radixes = transform(octets, lambda octet: lit([10, 90, 156])[length(octet) - 1])
    digits = zip_with(octets, least, lambda octet, low: octet.cast("int") - low)
    new = cipher.numbers(digits, radixes, lit("ip_address"))
    return array_join(zip_with(new, least, lambda a, b: (a + b).cast("string")), ".")


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    """Year first with hyphens, day first with dots, and with slashes month first if it can be."""

    def moved(day: Column) -> Column:
        number = datediff(day, lit(_FIRST_DAY))
        low = _DAY_RADIXES[1]
        digits = array(floor(number / low), number % low)
        new = cipher.numbers(digits, lit(list(_DAY_RADIXES)), lit("date"))
        return let(
            new, lambda n: date_add(lit(_FIRST_DAY), (n[0] * low + n[1]).cast("int"))
        )

    def written(layout: Column, day: Column) -> Column:
        # A day-first date with slashes must stay recognisable, so it is moved until its day is
        # above 12 again. That fails to happen within so many moves with odds of 1 in 10**25.
        is_walking = layout == "dd/MM/yyyy"
        new = aggregate(
            sequence(lit(1), when(is_walking, 64).otherwise(1)),
            day,
            lambda at, move: when((move > 1) & (dayofmonth(at) > 12), at).otherwise(
                moved(at)
            ),
        )
        return when(day.isNotNull(), call_function("date_format", new, layout))

    layout = (
        when(value.contains("-"), "yyyy-MM-dd")
        .when(value.contains("."), "dd.MM.yyyy")
        .when(substring(value, 1, 2) > "12", "dd/MM/yyyy")
        .otherwise("MM/dd/yyyy")
    )

    def parsed(layout: Column) -> Column:
        fields = (
            substr(value, instr(layout, f), lit(len(f))) for f in ("yyyy", "MM", "dd")
        )
        return concat_ws("-", *fields).try_cast("date")

    return let(
        layout, lambda chosen: let(parsed(chosen), lambda day: written(chosen, day))
    )


# The first shape that fits decides. All repetitions are bounded, so a search takes linear time.
PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}0-9._%+-]{1,64}+@[\p{L}0-9-]{1,63}(?:\.[\p{L}0-9-]{1,63}){1,8}",
        _pseudonymise_email,
    ),
    PiiType("secret", _SECRET_NAME + "[0-9a-fA-F]{16,512}", _pseudonymise_secret),
    PiiType(
        "iban",
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [0-9]{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiType(
        "card",
        "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _pseudonymise_card,
    ),
    PiiType(
        "ip_address",
        rf"(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.[0-9])",
        _pseudonymise_ip_address,
    ),
    PiiType("social_security", "[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymise_ssn),
    PiiType(
        "date",
        rf"{_YEAR}-\d\d-\d\d|\d\d\.\d\d\.{_YEAR}|\d\d/\d\d/{_YEAR}",
        _pseudonymise_date,
    ),
    PiiType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|\+[0-9](?:[ .()-]{0,2}[0-9]){7,14}",
        _pseudonymise_phone,
    ),
)
# A value is no part of a longer word or number; but a date may go on with a time.
_PII_PATTERN = rf"(?<![\p{{L}}0-9])(?:{'|'.join(kind.shape for kind in PII_TYPES)})(?:(?![\p{{L}}0-9])|(?=T\d\d:))"
