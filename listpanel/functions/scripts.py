"""Transliteration and normalisation for comparing names across scripts and spellings."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, translate

from listpanel.functions.text import normalise_text

# The Russian alphabet in order, and its passport romanisation (ICAO Doc 9303), with both the hard
# and the soft sign dropped.
_CYRILLIC = "а,б,в,г,д,е,ё,ж,з,и,й,к,л,м,н,о,п,р,с,т,у,ф,х,ц,ч,ш,щ,ъ,ы,ь,э,ю,я"
_ROMANISED = "a,b,v,g,d,e,e,zh,z,i,i,k,l,m,n,o,p,r,s,t,u,f,kh,ts,ch,sh,shch,,y,,e,iu,ia"

_ACCENTED_LATIN = map(chr, range(0x00C0, 0x0250))

_TRANSLITERATIONS = {
    **{
        letter: base
        for letter in _ACCENTED_LATIN
        if letter.islower()
        and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
    },
    **dict(zip(_CYRILLIC.split(","), _ROMANISED.split(","), strict=True)),
}


def transliterate_to_latin(name_col: Column | str) -> Column:
    """Normalise a name, strip its accents and romanise Cyrillic letters."""
    text = normalise_text(regexp_replace(name_col, r"\p{M}", ""))
    single_char_map = {
        letter: latin for letter, latin in _TRANSLITERATIONS.items() if len(latin) == 1
    }
    for letter, latin in _TRANSLITERATIONS.items():
        if letter not in single_char_map:
            text = replace(text, lit(letter), lit(latin))
    return translate(text, "".join(single_char_map), "".join(single_char_map.values()))
