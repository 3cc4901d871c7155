"""Column expressions that generate a surrogate for an entity and format it to match the original mention."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    format_string,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    reverse,
    sha2,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from eventweir.functions.columns import evaluate_once, nested_literal
from eventweir.llm.pii_entities import GIVEN_NAMES, NAME_KIND

# Each character is replaced by one from the same range: digits, Latin, Greek, Cyrillic, Hebrew, Arabic,
# Devanagari, Hiragana, Katakana, Han and Hangul. Other letters fall back to Latin.
_CHARACTER_RANGES = (
    "09",
    "az",
    "αω",
    "ая",
    "את",
    "اغ",
    "कह",
    "ぁん",
    "ァン",
    "一龥",
    "가힣",
)
_RANGE_CHOICES = 64
# Components of synthetic family names: consonants, vowels, female suffixes and male suffixes.
_FAMILY_NAME_PARTS = {
    "latin": (
        "bdfgklmnprstv",
        "aeiou",
        *[("ley", "man", "ner", "rez", "son", "ton")] * 2,
    ),
    "cyrillic": (
        "бвгдзклмнпрст",
        "аеиоу",
        ("лова", "нова", "рина"),
        ("лов", "нов", "рин"),
    ),
    "greek": ("βγδζκλμνπρστ", "αειο", ("λάκη", "νίδου"), ("λάκης", "νίδης")),
}
# Number of collisions after which the value space expands by a digit, a syllable or another given name.
_ATTEMPTS_PER_WIDTH = 3


def generate_surrogate(
    kind: Column,
    identity: Column,
    prefix: Column,
    gender: Column,
    key: bytes,
    attempt: int,
) -> Column:
    """Generate an identity of the same kind and format. Without the key, it reveals nothing else about the original."""
    extra_width = attempt // _ATTEMPTS_PER_WIDTH

    def generate_from_seed(seed: Column) -> Column:
        is_hex = (kind == "ipv6") | (kind == "secret") & identity.rlike(
            r"\A[0-9a-f]+\z"
        )
        randomized = evaluate_once(
            is_hex,
            lambda use_hex: _randomize_characters(
                concat(lit("0" * extra_width), identity), seed, use_hex
            ),
        )
        by_kind = when(
            kind == NAME_KIND, _generate_name(identity, gender, seed, extra_width)
        )
        return by_kind.when(
            kind == "ipv4", _generate_ipv4(identity, seed, extra_width)
        ).otherwise(
            evaluate_once(
                randomized,
                lambda candidate: _with_check_digits(kind, identity, prefix, candidate),
            )
        )

    return evaluate_once(
        hmac_sha256(key, concat_ws(":", kind, lit(str(attempt)), identity)),
        generate_from_seed,
    )


def apply_original_format(
    surrogate: Column, kind: Column, value: Column, separators: Column
) -> Column:
    """Format a surrogate with the separators and letter case of the original `value`."""

    def count_non_separators(text: Column) -> Column:
        return length(call_function("translate", text, separators, lit("")))

    def replace_character(character: Column, index: Column) -> Column:
        replacement = substr(
            surrogate, count_non_separators(left(value, index + 1)), lit(1)
        )
        return when(contains(separators, character), character).otherwise(replacement)

    def match_case(replacement: Column, original: Column) -> Column:
        return when(original != lower(original), upper(replacement)).otherwise(
            replacement
        )

    with_separators = concat(
        _concat_parts(transform(split(value, ""), replace_character)),
        substr(surrogate, count_non_separators(value) + 1),
    )
    formatted = when(separators == "", surrogate).otherwise(with_separators)
    capitalised = array_join(
        transform(split(surrogate, "-"), lambda part: initcap(part)), "-"
    )
    return when(kind == NAME_KIND, capitalised).otherwise(
        _concat_parts(zip_with(split(formatted, ""), split(value, ""), match_case))
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of `message`, keyed by the SHA-256 digest of `key`."""
    padded_key = hashlib.sha256(key).digest().ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in padded_key)), digest), 256)
        )
    return digest


def _concat_parts(parts: Column) -> Column:
    return array_join(parts, "")


def _random_int(limit: Column | int, seed: Column, index: Column | int) -> Column:
    return pmod(xxhash64(seed, lit(index)), lit(limit)).cast("int")


def _random_choice(choices: Sequence[str], seed: Column, index: Column | int) -> Column:
    return nested_literal(list(choices), "array<string>")[
        _random_int(len(choices), seed, index)
    ]


def _randomize_characters(identity: Column, seed: Column, is_hex: Column) -> Column:
    def randomize_character(character: Column, index: Column) -> Column:
        replacement = when(
            is_hex & character.between("a", "f"), _random_choice("abcdef", seed, index)
        )
        for first, last in _CHARACTER_RANGES:
            # Exclude letters that change after a round trip through upper case, such as the Greek final sigma.
            letters = [
                c
                for c in map(chr, range(ord(first), ord(last) + 1))
                if c.upper().lower() == c
            ]
            replacement = replacement.when(
                character.between(first, last),
                _random_choice(letters[:_RANGE_CHOICES], seed, index),
            )
        return replacement.when(
            character.rlike(r"\p{L}"), _random_choice("aeiou", seed, index)
        ).otherwise(character)

    return _concat_parts(transform(split(identity, ""), randomize_character))


def _generate_ipv4(identity: Column, seed: Column, extra_width: int) -> Column:
    """Randomize each octet, preserving its digit count. Raising `extra_width` first allows any octet, then values above 255."""

    def randomize_octet(octet: Column, index: Column) -> Column:
        lower_bound = (
            when(length(octet) == 1, 0).when(length(octet) == 2, 10).otherwise(100)
        )
        range_size = (
            when(length(octet) == 1, 10).when(length(octet) == 2, 100).otherwise(256)
            - lower_bound
        )
        replacement = (
            _random_int(256 << extra_width // 4, seed, index)
            if extra_width
            else lower_bound + _random_int(range_size, seed, index)
        )
        return replacement.cast("string")

    return array_join(transform(split(identity, r"\."), randomize_octet), ".")


def _with_check_digits(
    kind: Column, identity: Column, prefix: Column, candidate: Column
) -> Column:
    """Recompute check digits. Cards keep their network digit and pass the Luhn check if the original did; IBANs are valid."""
    card_payload = concat(
        left(identity, lit(1)), substr(candidate, lit(2), length(candidate) - 2)
    )
    check_digit = pmod(
        _luhn_sum(identity) - _luhn_sum(concat(card_payload, lit("0"))), lit(10)
    )
    account = substr(candidate, lit(3))
    iban = format_string(
        "%02d%s", 98 - _modulo_97(concat(account, prefix, lit("00"))), account
    )
    return (
        when(kind == "card", concat(card_payload, check_digit.cast("string")))
        .when(kind == "iban", iban)
        .otherwise(candidate)
    )


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(split(reverse(number), ""), weight_digit),
        lit(0),
        lambda total, n: total + n,
    )


def _modulo_97(text: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10)
        return concat(remainder.cast("string"), number).cast("int") % 97

    return aggregate(split(text, ""), lit(0), update_remainder)


def _generate_name(
    identity: Column, title_gender: Column, seed: Column, extra_width: int
) -> Column:
    """Generate a given name matching the original's script and gender, falling back to a matching family name."""
    gender_by_name = {
        name.lower(): gender
        for (_, gender), names in GIVEN_NAMES.items()
        for name in names
    }
    resolved_gender = coalesce(
        try_element_at(nested_literal(gender_by_name, "map<string, string>"), identity),
        title_gender,
    )
    candidates = []
    for (script, gender), names in GIVEN_NAMES.items():
        name_pool = [name.lower() for name in names]
        given_name = concat_ws(
            "-", *(_random_choice(name_pool, seed, i) for i in range(1 + extra_width))
        )
        candidates.append(
            when(
                (resolved_gender == gender) & identity.rlike(rf"\p{{Is{script}}}"),
                given_name,
            )
        )
    for script, (consonants, vowels, female_suffixes, male_suffixes) in reversed(
        _FAMILY_NAME_PARTS.items()
    ):
        syllables = [consonant + vowel for consonant in consonants for vowel in vowels]
        suffix = when(
            identity.rlike("(?:[аяαάηή]|ο[υύ])$"),
            _random_choice(female_suffixes, seed, -1),
        ).otherwise(_random_choice(male_suffixes, seed, -1))
        family_name = concat(
            *(_random_choice(syllables, seed, i) for i in range(2 + extra_width)),
            suffix,
        )
        candidates.append(
            family_name
            if script == "latin"
            else when(identity.rlike(rf"\p{{Is{script}}}"), family_name)
        )
    return coalesce(*candidates)
