"""Generate candidate PII spans and extract format and context features for each.

Generators favour recall. Their matches overlap and include many false positives, such as order
numbers and versions. Every pattern has a bounded length, which limits backtracking.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    concat,
    conv,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    lpad,
    nullifzero,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from reelkin.functions.text import fully_matches
from reelkin.llm.boosting import N_LEVELS
from reelkin.llm.corpus import let
from reelkin.llm.spans import find_spans

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birthdate")

_CONTEXT_CHARS = 40


class _CandidateGenerator(NamedTuple):
    kind: str
    needs: str
    pattern: str


# Cheap prefilters: a generator only runs on texts that match its prefilter.
_DIGIT_PREFILTER = "[0-9]"
_EMAIL_PREFILTER = r"[@\[(]| dot "
_IPV6_PREFILTER = ":[0-9A-Fa-f]{0,4}:"

_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}_%+.-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_OPEN = "(?<![0-9A-Za-z])"
_CLOSE = "(?![0-9A-Za-z])"

_CANDIDATE_GENERATORS = (
    _CandidateGenerator(
        "email",
        _EMAIL_PREFILTER,
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}{{1,64}}+(?: ?@ ?| ?[\[(]at[\])] ?| at ){_DOMAIN_LABEL}"
        rf"(?:(?:\.| ?[\[(]dot[\])] ?| dot ){_DOMAIN_LABEL}){{1,6}}",
    ),
    _CandidateGenerator(
        "ip",
        _DIGIT_PREFILTER,
        r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])",
    ),
    _CandidateGenerator(
        "ip",
        _IPV6_PREFILTER,
        rf"{_OPEN}[0-9A-Fa-f]{{1,4}}(?:::?[0-9A-Fa-f]{{1,4}}){{2,7}}{_CLOSE}",
    ),
    _CandidateGenerator("card", _DIGIT_PREFILTER, rf"{_OPEN}[0-9]{{13,19}}{_CLOSE}"),
    _CandidateGenerator(
        "card",
        _DIGIT_PREFILTER,
        rf"{_OPEN}[0-9]{{4}}([ .-])(?:[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}|[0-9]{{6}}\1[0-9]{{5}})"
        + _CLOSE,
    ),
    _CandidateGenerator(
        "phone",
        _DIGIT_PREFILTER,
        rf"{_OPEN}(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-]?)[0-9]{{3}}[ .-]?[0-9]{{4}}{_CLOSE}",
    ),
    _CandidateGenerator(
        "phone",
        _DIGIT_PREFILTER,
        rf"{_OPEN}[+(]?[0-9](?:[ ()./-]{{0,2}}[0-9]){{6,14}}{_CLOSE}",
    ),
    _CandidateGenerator(
        "ssn",
        _DIGIT_PREFILTER,
        rf"{_OPEN}[0-9]{{3}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}{_CLOSE}",
    ),
    _CandidateGenerator(
        "iban",
        _DIGIT_PREFILTER,
        rf"{_OPEN}[A-Z]{{2}}[0-9]{{2}}(?: ?[0-9A-Z]{{4}}){{2,7}}(?: ?[0-9]{{1,3}})?{_CLOSE}",
    ),
    _CandidateGenerator(
        "birthdate",
        _DIGIT_PREFILTER,
        rf"{_OPEN}[0-9]{{1,4}}([./-])[0-9]{{1,2}}\1[0-9]{{1,4}}{_CLOSE}",
    ),
)

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers, in
# English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": (
        "email",
        "e-mail",
        "mail",
        "contact",
        "write to",
        "kontakt",
        "courriel",
        "correo",
    ),
    "ip": ("ip", "address", "host", "client", "login from", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer", "seguro social"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "birthdate": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "ticket",
        "ref",
        "isbn",
        "sku",
        "part",
        "total",
    ),
    *("version", "build", "release", "section", "updated", "published", "timestamp"),
    *("bestellung", "rechnung", "commande", "facture", "pedido", "factura"),
)


def candidates(text: Column) -> Column:
    """Return a text's candidate spans: kind (an index into ``PII_KINDS``), start, end, features."""

    def run_generator(generator: _CandidateGenerator) -> Column:
        kind = lit(PII_KINDS.index(generator.kind))
        matches = find_spans(text, generator.pattern, _CONTEXT_CHARS)
        return transform(matches, lambda match: match.withField("kind", kind))

    def run_with_prefilter(prefilter: str) -> Column:
        matches = concat(
            *(run_generator(g) for g in _CANDIDATE_GENERATORS if g.needs == prefilter)
        )
        return when(text.rlike(prefilter), matches).otherwise(array())

    def to_candidate(match: Column) -> Column:
        span_fields = (match[name].alias(name) for name in ("kind", "start", "end"))
        return struct(*span_fields, _extract_features(match).alias("features"))

    return transform(
        concat(
            *map(
                run_with_prefilter,
                (_DIGIT_PREFILTER, _EMAIL_PREFILTER, _IPV6_PREFILTER),
            )
        ),
        to_candidate,
    )


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def luhn_value(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    values = transform(split(reverse(digits), ""), luhn_value)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def has_only_octets(value: Column) -> Column:
    """Check whether every number in a string is at most 255, ignoring leading zeros."""
    numbers = regexp_extract_all(value, lit("[1-9][0-9]*"), 0)
    return forall(numbers, lambda n: (length(n) <= 3) & (lpad(n, 3, "0") <= "255"))


def _passes_mod_97(value: Column) -> Column:
    """Validate an IBAN checksum (ISO 13616), moving the country code and check digits last."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_well_formed(kind: Column, value: Column, digits: Column) -> Column:
    """Check whether a value passes the checksum or range checks for its kind."""
    day = "(?:0?[1-9]|[12][0-9]|3[01])"
    year = "(?:19|20)[0-9]{2}"
    checks = {
        "email": value.rlike(r"\P{L}\p{L}{2,12}\z")
        & ~value.rlike(r"\.(png|jpg|gif|js|css)\z"),
        "ip": when(value.contains(":"), value.rlike("::|(.+:){7}")).otherwise(
            has_only_octets(value)
        ),
        "card": passes_luhn(digits),
        "phone": fully_matches(digits, "1?[2-9][0-9]{2}[2-9][0-9]{6}|0[0-9]{8,13}"),
        "ssn": ~digits.rlike(r"\A(000|666|9|...00)|0000\z"),
        "iban": _passes_mod_97(value),
        "birthdate": fully_matches(
            value, rf"{day}\D{day}\D{year}|{year}\D{day}\D{day}"
        ),
    }
    return coalesce(
        *(when(kind == PII_KINDS.index(name), check) for name, check in checks.items())
    )


def _keyword_distance(before: Column, keywords: tuple[str, ...]) -> Column:
    """Count the characters between the last keyword and the span; ``N_LEVELS - 1`` if none."""
    last_keyword_pattern = rf"(?isu)\A.*(?<!\p{{L}})(?:{'|'.join(keywords)})(\P{{L}}.*)"
    after_keyword = regexp_extract(before, last_keyword_pattern, 1)
    return coalesce(nullifzero(length(after_keyword)), lit(N_LEVELS - 1))


def _extract_features(match: Column) -> Column:
    value = match.value
    before = match.before
    after = match.after

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def build_features(digits: Column, run_lengths: Column) -> Column:
        keyword_distances = (
            when(
                match.kind == kind_index,
                _keyword_distance(before, CONTEXT_KEYWORDS[kind]),
            )
            for kind_index, kind in enumerate(PII_KINDS)
        )
        format_features = [
            *(match.kind == kind_index for kind_index in range(len(PII_KINDS))),
            _is_well_formed(match.kind, value, digits),
            length(value),
            length(digits),
            size(array_distinct(split(digits, ""))),
            F.ascii(digits) - ord("0"),
            size(run_lengths),
            get(run_lengths, 0),
            try_element_at(run_lengths, lit(-1)),
            array_min(run_lengths),
            array_max(run_lengths),
            *map(
                count_matches,
                (r"\p{L}", " ", r"\.", "-", "/", ":", r"[(\[]", r"\+", "@"),
            ),
        ]
        context_features = [
            coalesce(*keyword_distances),
            _keyword_distance(before, NON_PII_KEYWORDS),
            before.rlike(r"[0-9][ ().,:/-]{1,2}\z"),
            before.rlike(r"[#$€£=/_.-]\z"),
            after.rlike(r"\A[.,:/-][0-9]"),
            after.rlike(r"\A [0-9]"),
            after.rlike(r"\A ?(€|(EUR|USD|km|kg|ms|bytes)\b)"),
        ]
        raw_features = array(
            *(feature.cast("int") for feature in format_features + context_features)
        )
        return transform(
            raw_features, lambda x: least(greatest(x, lit(0)), lit(N_LEVELS - 1))
        )

    digit_run_lengths = transform(regexp_extract_all(value, lit("[0-9]+"), 0), length)
    return let(
        extract_digits(value),
        lambda digits: let(
            digit_run_lengths, lambda lengths: build_features(digits, lengths)
        ),
    )
