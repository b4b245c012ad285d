"""Column expressions that generate keyed, format-preserving surrogate values.

A surrogate is determined by the key, the entity and the attempt number. An HMAC of these provides the random seed.
"""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchperf.llm.documents import evaluate_once
from searchperf.llm.entities import GIVEN_NAMES, KEY_PREFIX

# After this many collisions, assume the format's value space is nearly exhausted and allow longer surrogates.
EXACT_FORMAT_ATTEMPTS = 6

# Maps each character class to the first and last character of its replacement range.
_ALPHABETS = {
    r"\p{Nd}": "09",
    r"[\p{IsLatin}&&\p{Lu}]": "AZ",
    r"\p{IsCyrillic}": "ая",
    r"\p{IsGreek}": "αρ",
    r"\p{IsArabic}": "اغ",
    r"\p{IsHebrew}": "את",
    r"\p{IsDevanagari}": "कह",
    r"\p{IsHiragana}": "あん",
    r"\p{IsKatakana}": "アン",
    r"\p{IsHan}": "一僿",
    r"\p{IsHangul}": "가곿",
    r"\p{L}": "az",
}

# Components of synthetic names, by script: consonants, vowels, and a pattern for the gendered suffixes to preserve.
_SYLLABLES = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу", "[ое]ва?|ина?|ская|ский|вна|вич|[ая]"),
    "Greek": ("βγδζκλμνπρτφ", "αειο", "ου|[οόηήαά]ς|[ηήαά]"),
    "Latin": ("bdfgklmnprstvz", "aeiou", "sk[ia]|ova?|son|d[oó]ttir|[ao]"),
}


def generate_surrogate(
    kind: Column, value: Column, attempt: Column, key: bytes
) -> Column:
    """Generate a surrogate for an entity's `value`.

    A known given name maps to another of the same gender and script. Any other name maps to a synthetic one with
    the same script and gendered suffix. Cards and IBANs get valid check digits, and IPv4 addresses get valid octets.
    The first digit of a card or international phone number, the IBAN country code, the top-level domain and the
    API key prefix are preserved. Email addresses that share a domain also share a surrogate domain.
    """
    extra_length = F.greatest(attempt - EXACT_FORMAT_ATTEMPTS + 1, F.lit(0))
    padded = F.concat(value, F.repeat(F.lit("0"), extra_length))

    def generate_for_kind(seed: Column) -> Column:
        return (
            F.when(kind == "given_name", _build_given_name_map(key)[value])
            .when(kind == "name", _generate_name(value, seed, extra_length))
            .when(kind == "email", _generate_email(value, seed, extra_length, key))
            .when(kind == "ipv4", _generate_ipv4(value, seed, extra_length))
            .when(kind == "ipv6", _scramble_hex(padded, seed))
            .when(
                kind == "card",
                evaluate_once(
                    _scramble_after_prefix(padded, r"\d", seed), _with_luhn_digit
                ),
            )
            .when(
                kind == "iban",
                evaluate_once(
                    _scramble_after_prefix(padded, "..", seed), _with_iban_digits
                ),
            )
            .when(
                kind.isin("phone", "ssn"), _scramble_after_prefix(padded, r"\+\d", seed)
            )
            .when(value.rlike("^[0-9a-f]+$"), _scramble_hex(padded, seed))
            .when(value.rlike("^[0-9A-F]+$"), F.upper(_scramble_hex(padded, seed)))
            .otherwise(_scramble_after_prefix(padded, KEY_PREFIX, seed))
        )

    return evaluate_once(
        hmac_sha256(F.concat_ws(":", kind, attempt, value), key), generate_for_kind
    )


def apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate to match the separators and letter case of the mention it replaces."""

    def count_significant_chars(text: Column) -> Column:
        return F.length(F.regexp_replace(text, "[^0-9A-Z+]", ""))

    def replace_char(char: Column, index: Column) -> Column:
        replacement = surrogate.substr(
            count_significant_chars(F.left(mention, index + 1)), F.lit(1)
        )
        return F.when(count_significant_chars(char) > 0, replacement).otherwise(char)

    formatted = F.concat(
        _map_characters(mention, replace_char),
        F.substr(surrogate, count_significant_chars(mention) + 1),
    )
    capitalized = F.concat(
        F.upper(F.left(surrogate, F.lit(1))), F.substr(surrogate, F.lit(2))
    )
    return (
        F.when(kind.isin("card", "ssn", "phone", "iban"), formatted)
        .when(kind == "secret", surrogate)
        .when(
            (mention == F.upper(mention)) & (mention != F.lower(mention)),
            F.upper(surrogate),
        )
        .when(kind.isin("given_name", "name"), capitalized)
        .otherwise(surrogate)
    )


def hmac_sha256(message: Column, key: bytes) -> Column:
    """Compute the HMAC-SHA-256 of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(
                F.concat(F.lit(bytes(byte ^ pad for byte in padded_key)), digest), 256
            )
        )
    return digest


def _build_given_name_map(key: bytes) -> Column:
    """Map each given name to the next in its list in HMAC order, giving a permutation with no fixed points."""
    successors = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        successors.update(zip(cycle, cycle[1:] + cycle[:1]))
    return F.str_to_map(F.lit(",".join(map(":".join, successors.items()))))


def _pick_character(alphabet: str, seed: Column, index: Column) -> Column:
    return F.lit(alphabet).substr(
        F.pmod(F.xxhash64(seed, index), len(alphabet)).cast("int") + 1, F.lit(1)
    )


def _map_characters(text: Column, func) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _case_when(cases: list[tuple[Column, Column]], default: Column) -> Column:
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0])
    ).otherwise(default)


def _scramble(text: Column, seed: Column) -> Column:
    """Replace each letter and digit with a pseudorandom character of the same class."""

    def replace_char(char: Column, index: Column) -> Column:
        cases = [
            (
                char.rlike(pattern),
                _pick_character(
                    "".join(map(chr, range(ord(first), ord(last) + 1))), seed, index
                ),
            )
            for pattern, (first, last) in _ALPHABETS.items()
        ]
        return _case_when(cases, char)

    return _map_characters(text, replace_char)


def _scramble_after_prefix(text: Column, prefix_pattern: str, seed: Column) -> Column:
    prefix = F.regexp_extract(text, f"^(?:{prefix_pattern})", 0)
    return F.concat(prefix, _scramble(F.substr(text, F.length(prefix) + 1), seed))


def _scramble_hex(text: Column, seed: Column) -> Column:
    return _map_characters(
        text,
        lambda char, i: F.when(char == ":", char).otherwise(
            _pick_character("0123456789abcdef", seed, i)
        ),
    )


def _generate_name(name: Column, seed: Column, extra_length: Column) -> Column:
    def build_name(consonants: str, vowels: str, suffix_pattern: str) -> Column:
        suffix = F.regexp_extract(name, f"(?:{suffix_pattern})$", 0)
        stem_length = (
            F.greatest(F.length(name) - F.length(suffix), F.lit(3)) + extra_length
        )
        stem = _map_characters(
            F.repeat(F.lit("."), stem_length),
            lambda _, i: F.when(
                i % 2 == 0, _pick_character(consonants, seed, i)
            ).otherwise(_pick_character(vowels, seed, i)),
        )
        return F.concat(stem, suffix)

    cases = [
        (name.rlike(rf"^\p{{Is{script}}}"), build_name(*parts))
        for script, parts in _SYLLABLES.items()
    ]
    return _case_when(cases, cases[-1][1])


def _generate_email(
    address: Column, seed: Column, extra_length: Column, key: bytes
) -> Column:
    local_part = F.concat(
        F.substring_index(address, "@", 1), F.repeat(F.lit("a"), extra_length)
    )
    domain = F.regexp_extract(address, r"@.*\.", 0)
    tld = F.substring_index(address, ".", -1)
    new_domain = evaluate_once(
        hmac_sha256(domain, key), lambda domain_seed: _scramble(domain, domain_seed)
    )
    return F.concat(_scramble(local_part, seed), new_domain, tld)


def _generate_ipv4(address: Column, seed: Column, extra_length: Column) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        hashed = F.xxhash64(seed, index)
        num_digits = F.length(octet)
        same_width = F.when(num_digits == 1, F.pmod(hashed, 10)).when(
            num_digits == 2, 10 + F.pmod(hashed, 90)
        )
        return F.when(extra_length > 0, F.pmod(hashed, 256)).otherwise(
            same_width.otherwise(100 + F.pmod(hashed, 156))
        )

    return F.array_join(
        F.transform(F.split(address, r"\."), replace_octet).cast("array<string>"), "."
    )


def _with_luhn_digit(number: Column) -> Column:
    """Replace the number's last digit with the Luhn check digit of the preceding digits."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (2 - index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    payload = F.left(number, F.length(number) - 1)
    total = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(payload, F.pmod(-total, 10).cast("string"))


def _with_iban_digits(iban: Column) -> Column:
    """Return the IBAN with its two mod-97 check digits recomputed."""

    def update_mod97(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    check_digits = 98 - F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)
