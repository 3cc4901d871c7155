"""Detect PII and secrets in text with regular expressions that run in the JVM."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from eventweir.functions.columns import ColumnOrName, to_column, alias_columns

# Common given names by script and gender, used both for detection and as surrogates.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amanda Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary
        Monika Nicole Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Alejandro Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans
        Jacques James Javier John Joseph José Juan Klaus Lukas Matthew Michael Miguel Mohammed Paul Pedro Peter
        Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}
# Honorifics. A capitalised word that follows one is treated as a name.
GENDERED_TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra".split(),
    "male": "Herr Monsieur Mr Señor Sr".split(),
}
TITLES = ["Dr", "Prof", *GENDERED_TITLES["female"], *GENDERED_TITLES["male"]]
# Particles that can precede a family name, as in "van der Berg". They are not replaced.
NAME_PARTICLES = "da de del della den der di dos du la van von".split()

NAME_KIND = "name"

_START = r"(?<![\p{Ll}\p{Lu}\d])"
_END = r"(?![\p{Ll}\p{Lu}\d])"
_NAME_WORD_PATTERN = r"(?:[OD]['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_TITLE_PATTERN = rf"(?:(?:{'|'.join(TITLES)})\.? )"
_PARTICLES_PATTERN = rf"(?:(?:{'|'.join(NAME_PARTICLES)}) ){{0,2}}"
_FAMILY_NAME_PATTERN = rf"(?:\p{{Lu}}\. ){{0,2}}{_PARTICLES_PATTERN}(?!{_TITLE_PATTERN}\p{{Lu}}){_NAME_WORD_PATTERN}"
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? {_PARTICLES_PATTERN}\p{{Lu}})"
    rf"(?:{_TITLE_PATTERN}{{1,3}}(?:{_NAME_WORD_PATTERN} ){{0,2}}"
    rf"|(?:(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)}) ){{1,3}})"
    rf"{_FAMILY_NAME_PATTERN}"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}"
_IPV6_GROUP_PATTERN = rf"{_HEX}{{1,4}}"
_COMPRESSED_IPV6_PATTERN = rf"(?=[A-Fa-f]*+\d){_HEX}{{4}}:(?:{_IPV6_GROUP_PATTERN}:){{0,5}}(?::{_IPV6_GROUP_PATTERN}){{1,6}}"
# Trailing punctuation is treated as part of the sentence, not the password.
_PASSWORD_PATTERN = r"""[^\s"']{5,}[\p{L}\d]"""
_SECRET_KEYWORD_PATTERN = r"(?i:(?:access|api|auth|client|private|secret)[_-]?(?:key|secret|token)|token|secret|passw(?:or)?d)"


@dataclass(frozen=True)
class EntityFormat:
    """One format of an entity `kind`: a `value` between a preserved prefix (`lead`) and suffix (`tail`).

    Case and `separators` are ignored when comparing values. The patterns must not contain capturing groups.
    """

    kind: str
    value: str
    lead: str = ""
    tail: str = ""
    separators: str = ""


# Order matters: the first matching format takes precedence.
ENTITY_FORMATS = (
    EntityFormat(
        "secret", r"[A-Za-z0-9+/=\s]{16,}+", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    ),
    EntityFormat(
        "secret",
        _PASSWORD_PATTERN,
        rf"""{_SECRET_KEYWORD_PATTERN}["']? {{0,3}}(?:= {{0,3}}["']?|: {{0,3}}["'])""",
    ),
    EntityFormat(
        "secret",
        rf"(?=[^\s\d]{{0,64}}\d){_PASSWORD_PATTERN}",
        rf"{_SECRET_KEYWORD_PATTERN}: {{0,3}}|Bearer ",
    ),
    EntityFormat(
        "secret",
        r"[\w-]{16,}+(?:\.[\w-]{10,}+){0,2}",
        r"A[KS]IA|AIza|eyJ|gh[oprsu]_|sk-|sk_live_|xox[abprs]-",
    ),
    EntityFormat(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}",
        tail=r"\p{L}{2,24}",
    ),
    EntityFormat(
        "secret", rf"(?=[A-Fa-f]{{0,31}}\d)(?=\d{{0,31}}[A-Fa-f]){_HEX}{{32,}}+"
    ),
    EntityFormat(
        "iban",
        r"\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
        "[A-Z]{2}",
        separators=" ",
    ),
    EntityFormat(
        "card",
        r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,16}|[3-6]\d{12,18}",
        separators=" -",
    ),
    EntityFormat("ssn", r"\d{3}-\d\d-\d{4}", separators="-"),
    EntityFormat("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityFormat(
        "ipv6",
        rf"(?:{_IPV6_GROUP_PATTERN}:){{7}}{_IPV6_GROUP_PATTERN}|{_COMPRESSED_IPV6_PATTERN}",
    ),
    EntityFormat(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        r"(?:\+1[ .-]?|1[.-])?",
        separators=" .-()",
    ),
    EntityFormat(
        "phone",
        r"\(?\d(?:[ .()-]{0,2}\d){6,11}",
        r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
        separators=" .-()",
    ),
)
_FORMATS_PATTERN = "|".join(
    f"(?:{fmt.lead})(?:{fmt.value})(?:{fmt.tail})" for fmt in ENTITY_FORMATS
)
# Almost all words are plain letters up to the next space, so one lookahead skips them without trying every format.
_NOT_PLAIN_WORD_PATTERN = r"(?!\p{Lu}?+\p{Ll}++[.,]?\s(?![ :=])(?<!Bearer ))"
_ENTITY_PATTERN = f"{_NOT_PLAIN_WORD_PATTERN}(?:{_FORMATS_PATTERN})"


def has_entities(text: ColumnOrName) -> Column:
    return coalesce(
        to_column(text).rlike(f"{_START}(?:{_ENTITY_PATTERN}|{_PERSON_PATTERN}){_END}"),
        lit(False),
    )


def extract_person_names(text: ColumnOrName) -> Column:
    """Extract the distinct words of names that follow a title or start with a known given name."""
    full_names = array_join(
        regexp_extract_all(to_column(text), lit(f"{_START}{_PERSON_PATTERN}{_END}"), 0),
        " ",
    )
    return array_except(
        regexp_extract_all(full_names, lit(_NAME_WORD_PATTERN), 0), lit(TITLES)
    )


def extract_titled_given_names(text: ColumnOrName, gender: str) -> Column:
    """Extract the distinct given names that appear between a title for `gender` and another name part."""
    titles_pattern = (
        rf"(?:{'|'.join(GENDERED_TITLES[gender])})\.? {_TITLE_PATTERN}{{0,2}}+"
    )
    pattern = rf"(?=\p{{Lu}}){_START}{titles_pattern}({_NAME_WORD_PATTERN}) {_FAMILY_NAME_PATTERN}{_END}"
    return array_distinct(regexp_extract_all(to_column(text), lit(pattern), 1))


def build_mention_pattern(names: ColumnOrName) -> Column:
    """Build a per-row regex that matches every entity format and the row's `names`, including standalone occurrences."""
    return concat(
        lit(f"{_START}(?:"),
        concat_ws("|", lit(_ENTITY_PATTERN), to_column(names)),
        lit(f"){_END}"),
    )


def parse_mentions(mentions: DataFrame) -> DataFrame:
    """Replace `mention` with its parsed `kind`, `separators`, `lead`, `value`, `tail` and normalised `identity`.

    Mentions with the same kind and identity refer to the same entity.
    """

    def try_parse(fmt: EntityFormat) -> Column:
        pattern = rf"\A({fmt.lead})({fmt.value})({fmt.tail})\z"
        prefix, value, suffix = (
            regexp_extract("mention", pattern, group) for group in (1, 2, 3)
        )
        fields = alias_columns(
            kind=lit(fmt.kind),
            separators=lit(fmt.separators),
            lead=prefix,
            value=value,
            tail=suffix,
        )
        return when(col("mention").rlike(pattern), struct(*fields))

    first_match = coalesce(
        *map(try_parse, (*ENTITY_FORMATS, EntityFormat(NAME_KIND, r"(?s).+")))
    )
    identity = lower(expr("translate(value, separators, '')"))
    return (
        mentions.select("*", inline(array(first_match)))
        .drop("mention")
        .withColumn("identity", identity)
    )
