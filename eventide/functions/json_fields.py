"""Column expressions that read event documents.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage code
generation. A document is parsed once into a ``VARIANT`` and fields are read from it
with ``try_variant_get``; a missing path, a JSON null or a parent that is not an
object gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A NUL character in JSON text is the six characters backslash, u, 0, 0, 0, 0. An escaped
#: backslash followed by ``u0000`` is literal text, so the pattern takes escaped backslashes
#: first and puts them back. An escape whose string is followed by a colon is in a key.
NUL_IN_VALUE_PATTERN = r'(\\\\)|\\u0000(?![^"\\]*+(?:\\.[^"\\]*+)*+"\s*:)'

#: Closes the array that a line is wrapped in to tell whether it is exactly one value.
END_OF_LINE = "end of line"

#: ``from_json`` allows single quotes and ``NaN`` unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: How a floating-point number looks in the text of a document.
FLOATING_POINT = r"[0-9](\.0(?![0-9])|E-?[0-9])"
#: A string, a number, or what stands between them.
JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.E-]*|[^"0-9-]+'

#: A complete ISO-8601 date-time with seconds and an explicit zone.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

#: Hour file names: ``YYYY-MM-DD-H.json.gz`` with the hour not zero-padded.
ARCHIVE_FILE_PATTERN = r"^(\d{4}-\d{2}-\d{2}-\d{1,2})\.json\.gz$"

_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def blank(line: Column) -> Column:
    """True when the line holds nothing but spaces, tabs, CR and LF."""
    return F.coalesce(~line.rlike(r"[^ \t\r\n]"), F.lit(True))


def parse_document(line: Column) -> Column:
    """The document as a variant, or NULL when the line is not exactly one JSON object.

    The parser stops after the first value and ignores the rest of its text. Wrapped in an
    array with a closing mark, a line that is one value gives two elements and the mark in
    second place. White space around the object is allowed. The elements are variants of their
    own from the start; taking one out of a variant would build the document a second time."""
    wrapped = F.concat(F.lit("["), line, F.lit(f',"{END_OF_LINE}"]'))
    values = F.from_json(wrapped, "array<variant>", STRICT_JSON)
    whole = (F.size(values) == 2) & (_get(values[1], "$", "string") == END_OF_LINE)
    return F.when(line.rlike(r"^\s*\{") & whole, values[0])


def comparable_text(doc: Column) -> Column:
    """Text that is the same for documents with equal values.

    ``to_json`` sorts keys, drops spacing and writes whole and decimal numbers alike. Numbers given
    with an exponent are floating-point values, which it writes in a form of their own; they
    are put like the others unless they have too many digits for that."""
    text = F.to_json(doc)

    def plain(token: Column) -> Column:
        number = token.try_cast("decimal(38,18)")
        exact = number.cast("double") == token.try_cast("double")
        return F.when(token.rlike(FLOATING_POINT) & ~token.startswith('"') & exact, F.regexp_replace(number.cast("decimal(38,18)").cast("string"), r"\.?0+$", "")).otherwise(token)

    tokens = F.transform(F.regexp_extract_all(text, F.lit(JSON_TOKEN), F.lit(0)), plain)
    return F.when(text.rlike(FLOATING_POINT), F.array_join(tokens, "")).otherwise(text)


def content_digest(doc: Column) -> Column:
    """SHA-256 of :func:`comparable_text`, to compare documents without moving them."""
    return F.unhex(F.sha2(comparable_text(doc), 256))


def values_with_nul(line: Column, doc: Column) -> Column:
    """JSON text of the document where the line may hold NUL characters, else NULL. Keys that
    the line repeats are gone from it, and with them the values they had before."""
    return F.when(line.contains("\\u0000"), F.to_json(doc))


def scrub_nul(text: Column) -> Column:
    """Remove NUL characters from string values of JSON text; keys keep theirs."""
    return F.regexp_replace(text, NUL_IN_VALUE_PATTERN, "$1")


def nul_count(text: Column, scrubbed: Column) -> Column:
    """Number of NUL characters a scrub removed (each escape is six characters)."""
    return F.coalesce(((F.length(text) - F.length(scrubbed)) / 6).cast("bigint"), F.lit(0).cast("bigint"))


def field(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant (NULL if absent)."""
    return _get(v, path, "variant")


def fields(v: Column, columns: str) -> Column:
    """Several fields at once, as a struct of the given ``columns``. Each has the value that it has when
    read alone, but the keys of the document are looked through only once."""
    return _get(v, "$", f"struct<{columns}>")


def _get(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, path, type_name)


def kind(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, OBJECT<...>, VOID for JSON null."""
    return F.schema_of_variant(value)


def text(v: Column, path: str) -> Column:
    """A string field; numbers and booleans are rendered as text, nulls stay NULL."""
    return _get(v, path, "string")


def string_only(v: Column, path: str) -> Column:
    """A field that counts only when it is a JSON string."""
    value = field(v, path)
    return F.when(kind(value) == "STRING", _get(value, "$", "string"))


def lenient_long(v: Column, path: str) -> Column:
    """Lenient integer: integral numbers and digit strings give their value, fractions
    are truncated toward zero, ``true`` is 1 and ``false`` 0, other text is NULL."""
    return _get(v, path, "bigint")


def lenient_int(v: Column, path: str) -> Column:
    """As :func:`lenient_long`, NULL when the value does not fit 32 bits."""
    return lenient_long(v, path).try_cast("int")


def json_boolean(v: Column, path: str) -> Column:
    value = field(v, path)
    return F.when(kind(value) == "BOOLEAN", _get(value, "$", "boolean"))


def iso_instant(value: Column) -> Column:
    """A complete ISO-8601 date-time with a zone, as an instant; otherwise NULL."""
    return F.when(value.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(value))


def event_id(v: Column) -> Column:
    """The event id: a decimal-digit string or an integral JSON number."""
    value = field(v, "$.id")
    t = kind(value)
    as_text = _get(value, "$", "string")
    as_double = _get(value, "$", "double")
    as_long = _get(value, "$", "bigint")
    return (
        F.when(t == "STRING", F.when(as_text.rlike(r"^[0-9]+$"), as_text.try_cast("bigint")))
        .when(t.isin(*_INTEGRAL_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$"), as_long)
        .when(t.rlike(r"^(DECIMAL|DOUBLE|FLOAT)") & (as_double == F.floor(as_double)), as_long)
    )


def created_at(v: Column) -> Column:
    return iso_instant(string_only(v, "$.created_at"))


def archive_hour(archive_file: Column) -> Column:
    """The UTC hour named by an hour file name."""
    stem = F.regexp_extract(archive_file, ARCHIVE_FILE_PATTERN, 1)
    return F.when(stem != "", F.try_to_timestamp(stem, F.lit("yyyy-MM-dd-H")))


def archive_file(hour: Column) -> Column:
    """The hour file name of an hour, the hour not zero-padded."""
    return F.concat(F.date_format(hour, "yyyy-MM-dd-H"), F.lit(".json.gz"))


def commit_shas(v: Column) -> Column:
    """SHAs of ``payload.commits`` elements that are objects with a non-empty string
    ``sha``, in order, repeats kept; ``[]`` when ``commits`` is not an array."""
    commits = F.coalesce(
        _get(v, "$.payload.commits", "array<variant>"), F.array().cast("array<variant>")
    )
    shas = F.transform(commits, lambda c: F.try_variant_get(c, "$.sha", "variant"))
    keep = F.filter(
        shas, lambda s: (F.schema_of_variant(s) == "STRING") & (F.try_variant_get(s, "$", "string") != "")
    )
    return F.transform(keep, lambda s: F.try_variant_get(s, "$", "string"))


def first_commit_id(v: Column) -> Column:
    """SHA of the first commit when it is a non-empty string, else NULL."""
    sha = string_only(v, "$.payload.commits[0].sha")
    return F.when(sha != "", sha)


def array_length_or_zero(v: Column, path: str) -> Column:
    return F.coalesce(F.size(_get(v, path, "array<variant>")), F.lit(0)).cast("int")


def json_text_or_empty_array(v: Column, path: str) -> Column:
    """JSON text of a value; any falsy value (absent, null, false, 0, "", {}, []) is '[]'."""
    value = field(v, path)
    rendered = F.to_json(value)
    t = kind(value)
    numeric = t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)")
    falsy = (
        value.isNull()
        | F.is_variant_null(value)
        | rendered.isin("false", '""', "{}", "[]")
        | (numeric & (_get(value, "$", "double") == 0))
    )
    return F.when(falsy, F.lit("[]")).otherwise(rendered)
