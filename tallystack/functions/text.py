"""Text expressions with Python string semantics.

Spark's ``trim`` removes only the space character by default and
``initcap`` treats only spaces as word breaks, so the cleaning rules use an
explicit Unicode white-space set and Unicode regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that have case (upper, lower or title case): the title-case rule
# starts a new word after any character outside this class.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD_BREAK = rf"(?<=[^{_CASED}])"
# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_NON_DIGIT = r"(?U)\D"
_WORD = r"(?U)\S+"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space: any Unicode space, tab or line break.

    ``btrim`` with the explicit character set scans only the ends of the
    text, unlike an anchored regular expression.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def title_case(c: Column) -> Column:
    """Upper-case a cased letter that starts the text or follows a non-cased
    character; lower-case every other cased letter.

    ``o'brien anne-marie`` becomes ``O'Brien Anne-Marie``; uncased scripts are
    left alone. The text is cut after every non-cased character, each piece
    gets an upper-case first character and a lower-case rest, and the pieces
    are joined again.
    """
    pieces = F.split(c, _WORD_BREAK)
    fixed = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def digits_only(c: Column) -> Column:
    """Keep only the digit characters, in order; country codes and leading zeros stay."""
    return F.regexp_replace(c, _NON_DIGIT, "")


def word_count(c: Column) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for ''."""
    return F.regexp_count(c, F.lit(_WORD)).cast("int")


def char_length(c: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(c).cast("int")


def blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
