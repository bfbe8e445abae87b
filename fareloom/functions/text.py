"""Text cleaning and normalization for feed fields."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Titles that reservation systems append to a passenger's name.
TITLES = ("MR", "MRS", "MS", "MISS", "MSTR")

# Maps accented Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if not unicodedata.is_normalized("NFD", letter)
}

# Passport transliteration of Russian letters (ICAO Doc 9303).
_CYRILLIC_TO_LATIN = dict(
    zip(
        "АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
        "A,B,V,G,D,E,E,ZH,Z,I,I,K,L,M,N,O,P,R,S,T,U,F,KH,TS,CH,SH,SHCH,IE,Y,,E,IU,IA".split(
            ","
        ),
        strict=True,
    )
)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def null_if_marker(text: Column) -> Column:
    """Replace the string ``null`` (case-insensitive) with null."""
    return F.when(~text.rlike(r"(?i)\Anull\z"), text)


def clean_text(text: Column) -> Column:
    """Collapse repeated spaces, trim and uppercase the text. Return null if the result is empty or ``NULL``."""
    collapsed = F.when(
        text.contains("  "), F.regexp_replace(text, " {2,}", " ")
    ).otherwise(text)
    return F.nullif(F.nullif(F.upper(F.trim(collapsed)), F.lit("")), F.lit("NULL"))


def without_title(name: Column) -> Column:
    """Strip one trailing title from a cleaned name."""
    return F.regexp_replace(name, rf" (?:{'|'.join(TITLES)})\z", "")


def name_key(name: Column) -> Column:
    """Build a cross-system match key from a cleaned name: letters only, romanized and without accents."""
    transliterations = _UNACCENTED_LETTERS | _CYRILLIC_TO_LATIN
    single_char_map = {
        letter: replacement
        for letter, replacement in transliterations.items()
        if len(replacement) == 1
    }
    letters = F.regexp_replace(name, r"\P{L}", "")
    for letter in sorted(transliterations.keys() - single_char_map.keys()):
        letters = F.replace(letters, F.lit(letter), F.lit(transliterations[letter]))
    return F.translate(
        letters, "".join(single_char_map), "".join(single_char_map.values())
    )


def percent_encode(text: Column) -> Column:
    """Percent-encode text for use as a single path segment."""
    return F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
