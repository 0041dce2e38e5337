"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses a Feistel network that alternates between the digits at even and odd indices. Each round shifts
every digit in one half, modulo its radix, by a keyed hash of the other half. The permutation is
therefore format-preserving, and running the rounds in reverse inverts it.
"""

from __future__ import annotations

import hashlib
import string
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    length,
    lit,
    pmod,
    position,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loadloom.llm.expressions import characters, let

ROUNDS = 10


def _letters_in_range(first: str, last: str) -> str:
    return "".join(filter(str.isalpha, map(chr, range(ord(first), ord(last) + 1))))


DIGITS = (string.digits,)
HEXADECIMAL = (string.digits, "abcdef", "ABCDEF")
# Latin, accented Latin, Greek and Cyrillic letters. ALPHANUMERIC includes both cases.
_LOWERCASE_ALPHABETS = (
    string.ascii_lowercase,
    _letters_in_range("à", "þ"),
    _letters_in_range("α", "ω").replace("ς", ""),
    _letters_in_range("а", "я"),
)
ALPHANUMERIC = (
    string.digits,
    *_LOWERCASE_ALPHABETS,
    *map(str.upper, _LOWERCASE_ALPHABETS),
)


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher keyed by ``secret``. Set ``inverse`` to decrypt."""

    secret: str = field(repr=False)
    inverse: bool = False

    def numbers(self, digits: Column, radixes: Column, tweak: Column) -> Column:
        """Permute an array of digits, each below its radix. Each tweak has its own permutation."""
        key = lit(hashlib.sha256(self.secret.encode()).hexdigest())
        first_round, last_round, sign = (
            (ROUNDS - 1, 0, -1) if self.inverse else (0, ROUNDS - 1, 1)
        )

        def run_round(state: Column, round_idx: Column, radix: Column) -> Column:
            fixed_half = F.filter(state, lambda _, idx: idx % 2 != round_idx % 2)
            message = concat_ws(
                "|",
                key,
                tweak,
                round_idx,
                *(c.cast("string") for c in (radix, fixed_half)),
            )

            def shift_digits(digest: Column) -> Column:
                def shift_digit(digit: Column, idx: Column) -> Column:
                    shift = sign * pmod(xxhash64(digest, idx), radix[idx])
                    return pmod(
                        digit + shift * (idx % 2 == round_idx % 2).cast("int"),
                        radix[idx],
                    )

                return transform(state, shift_digit)

            return let(sha2(message, 256), shift_digits)

        return let(
            radixes,
            lambda radix: aggregate(
                sequence(lit(first_round), lit(last_round)),
                digits.cast("array<long>"),
                lambda state, round_idx: run_round(state, round_idx, radix),
            ),
        )

    def text(self, text: Column, alphabets: tuple[str, ...], tweak: Column) -> Column:
        """Permute each character within its alphabet, preserving characters outside ``alphabets``.

        Preserved characters do not affect the permutation, so a number maps to the same digits
        regardless of punctuation.
        """

        def get_alphabet(symbol: Column) -> Column:
            def add_branch(fallback: Column, alphabet: str) -> Column:
                return when(lit(alphabet).contains(symbol), alphabet).otherwise(
                    fallback
                )

            return reduce(add_branch, alphabets[1:], lit(alphabets[0]))

        def permute_symbols(symbols: Column) -> Column:
            digits = transform(symbols, lambda s: position(s, get_alphabet(s)) - 1)
            radixes = transform(symbols, lambda s: length(get_alphabet(s)))
            return zip_with(
                symbols,
                self.numbers(digits, radixes, tweak),
                lambda symbol, digit: substr(get_alphabet(symbol), digit + 1, lit(1)),
            )

        pattern = f"[{''.join(alphabets)}]"
        return replace_matches(
            text,
            pattern,
            let(regexp_extract_all(text, lit(pattern), 0), permute_symbols),
        )


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern``, in order, with the strings in ``replacements``."""
    segments = zip_with(
        split(text, pattern), replacements, lambda a, b: concat_ws("", a, b)
    )
    return array_join(segments, "")


def replace_symbols(template: Column, pattern: str, symbols: Column) -> Column:
    """Replace the characters in ``template`` that match ``pattern`` with those of ``symbols``."""
    return replace_matches(template, pattern, characters(symbols))
