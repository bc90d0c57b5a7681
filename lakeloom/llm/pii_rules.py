"""PII detection rules: patterns for deterministic types, and labellers that vote on ambiguous types.

Quantifiers in the patterns are bounded or possessive, and a match starts only at the beginning of its run of
characters, so a text of any length is searched in linear time and without recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DeterministicPiiType:
    """A PII type reported for every match of ``pattern`` that passes ``check``. Texts without ``hint`` are skipped."""

    name: str
    hint: str
    pattern: str
    check: Callable[[Column], Column]


@dataclass(frozen=True)
class SpanLabeller:
    """A labelling function that votes 1 (PII), -1 (non-PII) or 0 (abstain) from a span's value and context."""

    family: str
    vote: Callable[[Column], Column]


@dataclass(frozen=True)
class AmbiguousPiiType:
    """A PII type whose candidates match ``pattern`` between word boundaries and are voted on by ``labellers``."""

    name: str
    pattern: str
    labellers: tuple[SpanLabeller, ...]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    terms = F.transform(digits, lambda digit, i: digit * (1 + i % 2))
    return (
        F.aggregate(
            terms, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
        )
        % 10
        == 0
    )


def _passes_mod_97(iban: Column) -> Column:
    characters = F.split(
        F.regexp_replace(F.replace(iban, F.lit(" ")), "(.{4})(.*)", "$2$1"), ""
    )
    numbers = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
        )
        == 1
    )


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    return F.when(F.length(_extract_digits(value)).between(16, 19), passes_luhn(value))


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

DETERMINISTIC_PII_TYPES = (
    DeterministicPiiType("email", "@", _EMAIL_PATTERN, F.isnotnull),
    DeterministicPiiType(
        "ip", ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
    ),
    DeterministicPiiType("card", "", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    DeterministicPiiType("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)

# Gazetteers: common English, French, German and Spanish names, and keywords that indicate other entity types.
GIVEN_NAMES = """
    Alice Ana Andrew Anna Anne Antonio Barbara Camille Carlos Carmen Catherine Charles Claire Daniel David Elena
    Elizabeth Emily Emma Francisco François George Hans Isabel Jacques James Jane Javier Jean Jennifer John José
    Joseph Juan Julia Karl Klaus Laura Linda Louis Lucas Luis Manuel Maria Marie Mary María Michael Michel Monika
    Nathalie Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William
    Wolfgang"""
SURNAMES = """
    Anderson Becker Bernard Brown Chen Clark Davis Dubois Dupont Durand Fernández Fischer Garcia García González Harris
    Hoffmann Jackson Johnson Jones Kim Laurent Lee Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen
    Patel Petit Pérez Rodríguez Schmidt Schneider Schulz Singh Smith Sánchez Taylor Thompson Wagner Wang Weber Williams
    Wilson"""
NON_NAME_WORDS = """
    And Bank City College Company Corporation County For Foundation General Hospital Inc Institute International Lake
    License Ltd National New North Of Public Republic River School South States The This United University"""
STREET_WORDS = "Allee Ave Avenida Avenue Blvd Boulevard Calle Court Drive Lane Place Platz Rd Road Rue St Street Way"
MONTHS = "January February March April May June July August September October November December"
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton yahoo"
IBAN_COUNTRIES = "AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IT LT LU LV MT NL NO PL PT RO SE SI SK"
SHORT_CARD_PREFIXES = "30 34 36 37 38 4"
TOLL_FREE_CODES = "0800 800 833 844 855 866 877 888"
KEY_PREFIXES = "AIza AKIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra"
NAME_CONTEXT_WORDS = "Ask Call Contact Dear Hello Hi Patient Thanks"
NON_PII_NUMBER_KEYWORDS = (
    "article barcode invoice isbn item order part serial sku ticket tracking version"
)


def _alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _whole_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}}){_alternation_pattern(words)}(?!\p{{L}})"


def _context_pattern(words: str) -> str:
    """Build a case-insensitive regex for any of ``words`` within three words of the end, in the same sentence."""
    return rf"(?iu){_whole_word_pattern(words)}\.?(?:[^\p{{L}}\p{{N}}.!?\n]++\p{{L}}++){{0,3}}[^\p{{L}}\p{{N}}.!?\n]*+\z"


def _make_pattern_labeller(
    family: str, field: str, pii_pattern: str = "(?!)", harmless: str = "(?!)"
) -> SpanLabeller:
    """Build a labeller that matches regexes against one span field. If both match, ``harmless`` takes precedence."""
    return SpanLabeller(
        family,
        lambda span: F.when(span[field].rlike(harmless), -1)
        .when(span[field].rlike(pii_pattern), 1)
        .otherwise(0),
    )


def _make_checksum_labeller(is_valid: Callable[[Column], Column]) -> SpanLabeller:
    return SpanLabeller(
        "regex", lambda span: F.when(is_valid(span["value"]), 1).otherwise(-1)
    )


def _make_context_labeller(
    pii_words: str, non_pii_words: str = NON_PII_NUMBER_KEYWORDS
) -> SpanLabeller:
    return _make_pattern_labeller(
        "context",
        "before",
        _context_pattern(pii_words),
        _context_pattern(non_pii_words),
    )


def _standalone_number_pattern(pattern: str) -> str:
    """Wrap ``pattern`` so that it only matches digits and separators that are not part of a longer number."""
    return rf"(?=[0-9(])(?<![0-9+][ ().-]{{0,2}})(?:{pattern})(?![ ().-]{{0,2}}[0-9])"


_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,30}+"
_AT, _DOT = (rf" ?[\[(]{word}[\])] ?" for word in ("at", "dot"))

# Order matters: a span gets the first type whose pattern fully matches it, falling back to the last type.
AMBIGUOUS_PII_TYPES = (
    AmbiguousPiiType(
        "national_id",
        _standalone_number_pattern("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        (
            _make_pattern_labeller(
                "regex", "value", r"\A[0-8]", r"\A(?:000|666|9)|-00-|0000\z"
            ),
            _make_context_labeller("identity insurance security ssn taxpayer"),
        ),
    ),
    AmbiguousPiiType(
        "birth_date",
        _standalone_number_pattern(
            "[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
        ),
        (
            _make_pattern_labeller(
                "regex", "value", harmless=r"\A(?!.*(?:19|20)[0-9]{2})"
            ),
            _make_context_labeller(
                "birth birthday born dob geboren nacida nacido né née",
                "due posted published updated",
            ),
        ),
    ),
    AmbiguousPiiType(
        "short_card",
        _standalone_number_pattern("[0-9](?:[ -]?[0-9]){12,14}"),
        (
            _make_checksum_labeller(passes_luhn),
            _make_pattern_labeller(
                "gazetteer",
                "value",
                rf"\A{_alternation_pattern(SHORT_CARD_PREFIXES)}",
                rf"\A(?!{_alternation_pattern(SHORT_CARD_PREFIXES)})",
            ),
            _make_context_labeller("amex card carte diners kreditkarte tarjeta visa"),
        ),
    ),
    AmbiguousPiiType(
        "local_phone",
        _standalone_number_pattern(
            r"(?:\([0-9]{2,5}\)|[0-9]{2})(?:[ -]?[0-9]){6,10}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}"
        ),
        (
            _make_pattern_labeller(
                "regex",
                "value",
                r"\A(?:\(|0[1-9][0-9]* |[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}\z)",
                "000 ?000",
            ),
            _make_pattern_labeller(
                "gazetteer",
                "value",
                harmless=rf"\A\(?{_alternation_pattern(TOLL_FREE_CODES)}[^0-9]",
            ),
            _make_context_labeller(
                "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone whatsapp"
            ),
        ),
    ),
    AmbiguousPiiType(
        "street_address",
        rf"[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}",
        (
            _make_pattern_labeller(
                "regex", "after", r"\A[^\n0-9]{0,30}[0-9]{5}(?![0-9])"
            ),
            _make_pattern_labeller(
                "gazetteer",
                "value",
                _whole_word_pattern(STREET_WORDS),
                _whole_word_pattern(MONTHS),
            ),
            _make_context_labeller(
                "address adresse deliver dirección habite live lives resides ship wohnt",
                "chapter page top",
            ),
        ),
    ),
    AmbiguousPiiType(
        "iban",
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        (
            _make_checksum_labeller(_passes_mod_97),
            _make_pattern_labeller(
                "gazetteer", "value", rf"\A{_alternation_pattern(IBAN_COUNTRIES)}"
            ),
            _make_context_labeller("account compte cuenta iban konto transfer"),
        ),
    ),
    AmbiguousPiiType(
        "secret",
        "(?=[A-Za-z0-9_-]{20})(?=[A-Za-z_-]{0,199}+[0-9])(?=[0-9_-]{0,199}+[A-Za-z])[A-Za-z0-9_-]{20,200}+",
        (
            _make_pattern_labeller(
                "regex",
                "value",
                r"(?:[a-z][A-Z].*?){4}",
                r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-",
            ),
            _make_pattern_labeller(
                "gazetteer", "value", rf"\A{_alternation_pattern(KEY_PREFIXES)}"
            ),
            _make_context_labeller(
                "bearer key password passwort secret token",
                "checksum commit digest hash md sha",
            ),
        ),
    ),
    AmbiguousPiiType(
        "spelled_email",
        rf"{_EMAIL_LOCAL_CHAR}{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}+(?:(?:{_DOT}|\.)[A-Za-z0-9-]{{1,63}}+){{1,5}}",
        (
            _make_pattern_labeller("regex", "value", r"[. \])][a-z]{2,4}\z"),
            _make_pattern_labeller(
                "gazetteer", "value", _whole_word_pattern(MAIL_PROVIDERS)
            ),
            _make_context_labeller("contact correo courriel email mail reach write"),
        ),
    ),
    AmbiguousPiiType(
        "person",
        rf"(?=\p{{Lu}})(?!{_whole_word_pattern(f'{TITLES} {NAME_CONTEXT_WORDS}')})"
        rf"(?:{_CAPITALISED_WORD_PATTERN}(?: \p{{Lu}}\.)?(?:[ -]{_CAPITALISED_WORD_PATTERN}){{1,2}}|(?<={_alternation_pattern(TITLES)}\.? ){_CAPITALISED_WORD_PATTERN})",
        (
            _make_pattern_labeller(
                "regex", "value", r" \p{Lu}\. ", r"\A(\p{L}+) \1(?!\p{L})"
            ),
            _make_pattern_labeller(
                "gazetteer",
                "value",
                _whole_word_pattern(GIVEN_NAMES),
                _whole_word_pattern(f"{NON_NAME_WORDS} {STREET_WORDS}"),
            ),
            _make_pattern_labeller(
                "gazetteer", "value", rf"{_whole_word_pattern(SURNAMES)}\z"
            ),
            _make_pattern_labeller(
                "context",
                "before",
                rf"(?:{_whole_word_pattern(TITLES)}\.?|(?i:\b(?:dear|name is|name:|regards,|signed)))\s\z",
            ),
            _make_pattern_labeller(
                "context",
                "after",
                r"\A,? (?:aged|born|lives|said|says|was born|wrote)\b",
            ),
        ),
    ),
)
