"""Regex patterns and word lists that `surrogates` uses to detect personally identifiable information (PII)."""

from __future__ import annotations

from typing import NamedTuple


class EntityType(NamedTuple):
    """Java regexes for an entity type and for the prefix (`head`) and suffix (`tail`) of a mention to preserve."""

    pattern: str
    head: str = ""
    tail: str = ""


# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Barbara Carmen Claudia Elena Emily Emma Hannah Isabel Jennifer Jessica Julia "
    "Laura Linda Lisa Maria Marie Mary Olivia Patricia Sarah Sophie Susan",
    (
        "latin",
        "male",
    ): "Antonio Carlos Daniel David Hans Jacques James Javier John Joseph Juan Klaus Lucas Michael "
    "Miguel Paul Peter Philippe Richard Robert Stefan Thomas William Wolfgang",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Пётр Сергей",
    ("greek", "female"): "Αικατερίνη Άννα Βασιλική Δήμητρα Ελένη Μαρία",
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
    ("arabic", "female"): "خديجة زينب عائشة فاطمة مريم",
    ("arabic", "male"): "إبراهيم أحمد محمد مصطفى يوسف",
    ("devanagari", "female"): "अनीता दीपिका प्रियंका सुनीता",
    ("devanagari", "male"): "रमेश राजेश राहुल सुरेश",
}

# Honorifics that precede a surname.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Gendered surname suffixes in Slavic languages and Greek.
_GENDERED_ENDINGS = (
    "ová ova ov eva ev ska ski ова ов ева ев ина ин ская ский ος ου ης ας".split()
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Entity types identifiable by format alone. The first match takes precedence.
STRUCTURED_ENTITY_TYPES = {
    "email": EntityType(
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        tail=r"\.\p{L}+",
    ),
    "ip": EntityType(rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    "card": EntityType(
        r"\d{15,19}|[2-6]\d{12,13}|\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
    ),
    "ssn": EntityType(r"\d{3}-\d{2}-\d{4}"),
    "phone": EntityType(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]?\(?\d\)?){6,11}\d"
        r"|[2-9]\d{2}-\d{4}",
        head=r"\+(?:\d{1,3}(?=\D)|[17]|\d{2})",
    ),
    "secret": EntityType(
        r"(?:AKIA|ghp_|sk-)[A-Za-z\d]{16,128}+|\p{XDigit}{32,128}+",
        head="AKIA|ghp_|sk-",
    ),
}

# A capitalized word is treated as a surname only after a title or a given name.
SURNAME = EntityType(
    r"(?:\p{Lu}['’])?\p{Lu}\p{L}{1,40}+(?:-\p{Lu}\p{L}{1,40}+)?",
    tail=rf"(?<=\p{{L}}{{3}})(?iu:{'|'.join(_GENDERED_ENDINGS)})",
)


def _char_range(start: str, count: int) -> str:
    return "".join(chr(ord(start) + offset) for offset in range(count))


# Maps each lower-case character class to its replacement characters. The first match takes precedence.
ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": _char_range("ت", 17),
    r"\p{IsHebrew}": _char_range("א", 10),
    r"\p{IsDevanagari}": _char_range("क", 20),
    r"\p{IsHiragana}": _char_range("か", 24),
    r"\p{IsKatakana}": _char_range("カ", 24),
    r"\p{IsHangul}": _char_range("가", 200),
    r"\p{IsHan}": _char_range("一", 200),
    r"\p{L}": "bcdfghjklmnprstvwz",
}
