"""Column expressions for parsing the raw zone's CSV dialect.

Fields are comma-separated and quoted as in RFC 4180; only a quote at the start of a field opens a quoted field. Lines
end in LF or CRLF, and empty lines are skipped. Spark's CSV reader requires the same header and encoding across files
and silently accepts unclosed quotes; these expressions let one job read files with different headers and encodings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    split,
    substr,
    substring,
    when,
    zip_with,
)

UTF_8 = "utf-8"
LATIN_1 = "latin1"

# All repetition uses possessive quantifiers, so matching takes linear time and constant stack space on any input.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))(?:[^,\r\n]++|\r(?!\n|\z))*+'
_LINE_END = r"\r?(?:\n|\z)"
_CLOSED_RECORD = rf"{_FIELD}(?:,{_FIELD})*+(?={_LINE_END})"
_NEXT_RECORD = rf"(?:\r?\n)*+(?!\r?\z)({_CLOSED_RECORD}|(?s:.++))"
_PLAIN_FIELD = r'(?:"(?:[^"\r\x00]++|"")*+"|[^",\r\x00]*+)'


def get_encoding_name(is_utf8: Column) -> Column:
    """Return the encoding to read a file with: UTF-8 if all its bytes are valid UTF-8, otherwise Latin-1."""
    return when(is_utf8, UTF_8).otherwise(LATIN_1)


def decode(content: Column, encoding: Column) -> Column:
    """Decode bytes to a string using the given encoding."""
    return when(encoding.isin(UTF_8), content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def strip_bom(content: Column) -> Column:
    """A file's bytes after the UTF-8 byte-order mark, if it starts with one."""
    return when(
        substring(content, 1, 3) == lit(b"\xef\xbb\xbf"), substr(content, lit(4))
    ).otherwise(content)


def split_blocks(text: Column, records_per_block: int) -> Column:
    """Split a file's text into blocks of ``records_per_block`` whole records; the last block may have fewer."""
    return regexp_extract_all(
        text, lit(rf"\G(?:{_NEXT_RECORD}){{1,{records_per_block}}}+"), 0
    )


def split_records(text: Column) -> Column:
    """Split text into records without line terminators. A record with an unclosed quote consumes the remainder."""
    return regexp_extract_all(text, lit(rf"\G{_NEXT_RECORD}"), 1)


def is_closed(record: Column) -> Column:
    """Return false if a record or line ends inside a quoted field."""
    return ~record.contains('"') | record.rlike(rf"\A{_CLOSED_RECORD}")


def _build_record_pattern(
    prefix: str, field_pattern: str, max_fields: Column, suffix: str
) -> Column:
    max_repeats = coalesce((max_fields - 1).cast("string"), lit(""))
    return concat(
        lit(f"{prefix}{field_pattern}(?:,{field_pattern}){{0,"),
        max_repeats,
        lit(f"}}+{suffix}"),
    )


def fits_width(text: Column, max_fields: Column) -> Column:
    """Return true if every record has no unclosed quotes and at most ``max_fields`` fields (unlimited if null)."""
    return rlike(
        text, _build_record_pattern(r"\A(?:", _FIELD, max_fields, rf"{_LINE_END})*+\z")
    )


def is_plain_line(line: Column, max_fields: Column) -> Column:
    """Return true for lines that Spark's CSV reader parses the same way as this dialect.

    These are empty lines, and records with at most ``max_fields`` well-formed fields that are not whitespace-only.
    """
    return rlike(
        line,
        _build_record_pattern(
            r"\A(?:(?![\x00-\x20]*+\z)", _PLAIN_FIELD, max_fields, r")?\r?\z"
        ),
    )


def split_fields(record: Column, unquoted_empty_as_null: bool = False) -> Column:
    """Split a record into unquoted field values. The record must have no unclosed quotes.

    Empty fields become empty strings. With ``unquoted_empty_as_null``, unquoted empty fields become null instead.
    """

    def unquote(quoted: Column, rest: Column) -> Column:
        content = substring(quoted, 2, length(quoted) - 2)
        value = concat(replace(content, lit('""'), lit('"')), rest)
        return (
            when((quoted != "") | (rest != ""), value)
            if unquoted_empty_as_null
            else value
        )

    prefixed = concat(lit(","), record)
    pattern = lit(rf",({_QUOTED})?+([^,]*+)")
    fields = zip_with(
        regexp_extract_all(prefixed, pattern, 1),
        regexp_extract_all(prefixed, pattern, 2),
        unquote,
    )
    return (
        fields
        if unquoted_empty_as_null
        else when(record.contains('"'), fields).otherwise(split(record, ","))
    )


def parse_header(text: Column) -> Column:
    """Return the fields of the first record, or null if it is missing or has an unclosed quote."""
    record = regexp_substr(text, lit(rf"\A(?:\r?\n)*+(?!\r?\z){_CLOSED_RECORD}"))
    return split_fields(regexp_replace(record, r"\A(?:\r?\n)++", ""))
