"""Text clean-up expressions: markup stripping, entities, white space, charsets.

All of these are built-in Spark column expressions, so they run inside
whole-stage code generation on the executors.
"""

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character references: decimal or hexadecimal ones, and named ones.
_NUMBERED = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6});"
_NAME = r"&[A-Za-z][A-Za-z0-9]*;"
# Every named reference of HTML 5 with its numbers, as `name;=numbers` entries.  A look-up goes through them in order, so
# the short names, which pages use most, come first.
_NUMBERS = "\x01".join(f"{n}\x02" + "".join(f"&#{ord(x)};" for x in html5[n]) for n in sorted(html5, key=len) if n.endswith(";"))

_TAG = r"(?s)<[^>]*>"
# Every character that Unicode counts as white space, such as U+00A0.
_SPACES = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"


def let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` (an expression-level binding)."""
    return F.get(F.transform(F.array(value), body), 0)


def strip_tags(c: Column) -> Column:
    """Drop every markup tag, keeping the text between tags."""
    return F.regexp_replace(c, F.lit(_TAG), F.lit(""))


def _referenced(ref: Column) -> Column:
    """The character that a numeric reference stands for."""
    digits = F.regexp_extract(ref, "^&#[xX]?([0-9a-fA-F]+);", 1)
    code = F.when(F.lower(F.substring(ref, 3, 1)) == "x", F.conv(digits, 16, 10)).otherwise(digits).cast("int")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise("\ufffd")


def _replace_each(c: Column, pattern: str, text_of) -> Column:
    """Replace every match of `pattern`, each once, by what `text_of` makes of it."""
    def replaced(c):
        plain, found = F.split(c, pattern, -1), F.regexp_extract_all(c, F.lit(pattern), 0)
        texts = F.zip_with(plain, found, lambda text, x: F.concat(text, F.when(x.isNull(), "").otherwise(text_of(x))))
        # Most texts hold no `&`, which takes no regular expression to see.
        return F.when(F.contains(c, F.lit("&")) & F.regexp_like(c, F.lit(pattern)), F.array_join(texts, "")).otherwise(c)
    # Bound as a lambda's variable, the long expression of a cell stands in the plan once and runs once.
    return let(c, replaced)


def number_references(c: Column) -> Column:
    """Write named character references as numbers: `&lt;` becomes `&#60;`, which is no markup either.

    A text has few different names, however many references, so each name is
    replaced everywhere at once.
    """
    numbers = F.str_to_map(F.lit(_NUMBERS), F.lit("\x01"), F.lit("\x02"))

    def numbered(page):
        names = F.array_distinct(F.regexp_extract_all(page, F.lit(_NAME), 0))
        known = F.filter(F.transform(names, lambda n: F.struct(n.alias("name"), numbers[F.substring(n, 2, 64)].alias("number"))),
                         lambda n: n["number"].isNotNull())
        return F.when(F.contains(page, F.lit("&")), F.aggregate(
            known, page, lambda text, n: F.replace(text, n["name"], n["number"]))).otherwise(page)
    return let(c, numbered)


def _decode_numbers(c: Column) -> Column:
    return _replace_each(c, _NUMBERED, _referenced)


def decode_entities(c: Column) -> Column:
    """Replace every named and numeric character reference, each once: `&amp;lt;` reads `&lt;`."""
    return _decode_numbers(number_references(c))


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, NBSP...)."""
    # Trimming looks through the whole list of spaces for the characters at both ends.  Most texts end in visible ASCII ones.
    # Texts compare by their bytes, which is far quicker than taking characters out of them.
    last = F.substring(c.cast("binary"), -1, 1)
    visible = (c >= "!") & (c < "\x7f") & (last >= F.lit(b"!")) & (last < F.lit(b"\x7f"))
    return F.when(visible, c).otherwise(F.btrim(c, F.lit(_SPACES)))


def cell_text(c: Column) -> Column:
    """Visible text of an element's inner markup: no tags, entities decoded, trimmed."""
    return let(decode_entities(strip_tags(c)), trim_unicode)


def found_text(c: Column) -> Column:
    """The same for a column or lambda variable `c`, quick for the many cells without markup or references.

    The expression holds the long table of reference names, so use it in few places.
    """
    # Names are numbered before tags go, so that no reference is made up of text on both sides of a tag.
    marked = let(_decode_numbers(strip_tags(number_references(c))), trim_unicode)
    return F.when(F.contains(c, F.lit("<")) | F.contains(c, F.lit("&")), marked).otherwise(trim_unicode(c))


def utf8_text(body: Column) -> Column:
    """Decode a binary body as UTF-8; malformed bytes become U+FFFD."""
    return F.call_function("make_valid_utf8", body.cast("string"))


def _cp1251_table() -> tuple[str, str]:
    """Latin-1 stand-ins for bytes 0x80-0xFF and the Windows-1251 characters they mean.

    Built from Python's own cp1251 codec; the one byte it leaves unassigned
    (0x98) maps to U+FFFD.  Bytes below 0x80 are ASCII in both charsets.
    """
    latin, cyrillic = [], []
    for b in range(0x80, 0x100):
        latin.append(chr(b))
        try:
            cyrillic.append(bytes([b]).decode("cp1251"))
        except UnicodeDecodeError:
            cyrillic.append("�")
    return "".join(latin), "".join(cyrillic)


_CP1251_FROM, _CP1251_TO = _cp1251_table()


def cp1251_text(body: Column) -> Column:
    """Decode a binary body as Windows-1251 on a default session.

    Spark's `decode` only knows a few charsets, but ISO-8859-1 maps every byte
    to the code point of the same value, so a character translation finishes
    the job.  No byte is dropped and line ends are kept.
    """
    return F.translate(F.decode(body, "ISO-8859-1"), _CP1251_FROM, _CP1251_TO)


def body_text(body: Column, charset: Column) -> Column:
    """Decode a body by the charset its source declares."""
    return F.when(F.lower(charset) == "cp1251", cp1251_text(body)).otherwise(utf8_text(body))


def rate_text_to_number(raw: Column, decimal_mark: Column, grouping_mark: Column) -> Column:
    """Parse a published rate text into decimal(20,8); anything else becomes null.

    The separators are the source's, never guessed: a comma is a decimal point
    when `decimal_mark` is ',' and a thousands separator when `grouping_mark`
    is ','.
    """
    # Trimmed without a look at the ends: the steps below repeat this expression, so it has to stay short.
    t = F.btrim(F.replace(raw, F.lit("&nbsp;"), F.lit(" ")), F.lit(_SPACES))
    t = F.when(grouping_mark == ",", strip_grouping(t)).otherwise(t)
    t = F.when(decimal_mark == ",", decimal_comma(t)).otherwise(t)
    return coerce_rate(t)


def decimal_comma(c: Column) -> Column:
    """Read every comma as a decimal point."""
    return F.translate(c, ",", ".")


def strip_grouping(c: Column) -> Column:
    """Drop every comma used to group thousands."""
    return F.replace(c, F.lit(","), F.lit(""))


def coerce_rate(c: Column) -> Column:
    """Text to decimal(20,8); anything that is not a number becomes null (never NaN)."""
    return c.try_cast("decimal(20,8)")


def non_empty(c: Column) -> Column:
    """True when a text is present and not blank."""
    return c.isNotNull() & (trim_unicode(c) != "")
