"""String expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space for symbols, trade ids and timestamp
# text: the Unicode white space set (tab, line feed, vertical tab, form feed,
# carriage return, file/group/record/unit separators, space, next line,
# no-break space, ogham space mark, en quad through hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space).
UNICODE_SPACE_CODES = ([0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
                       + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
UNICODE_SPACE = "".join(chr(c) for c in UNICODE_SPACE_CODES)


def strip_unicode_space(col: Column) -> Column:
    """Remove Unicode white space from both ends of a string (one pass, no regex)."""
    return F.btrim(col, F.lit(UNICODE_SPACE))


def strip_control(col: Column) -> Column:
    """Remove characters at or below U+0020 from both ends of a string."""
    return F.regexp_replace(col, "^[\\x{00}-\\x{20}]+|[\\x{00}-\\x{20}]+$", "")
