"""Column expressions that type and normalise raw extract text.

Every function takes and returns a ``Column`` so it can be used inside a
single ``select`` and stay inside whole-stage code generation.  Casts are
strict (ANSI): a malformed value fails the job, as the warehouse expects
bad extracts to stop a load rather than silently become NULL.  Pass
``strict=False`` where a best-effort parse is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading ISO date, e.g. 2020-05-10 or 2020-05-10 04:31:07.
ISO_DATE_PREFIX = r"^(\d{4})-(\d{2})-(\d{2})"
# A leading day-first date: 1-2 digit day, 1-2 digit month, 2-4 digit year.
DAY_FIRST_PREFIX = r"^(\d{1,2})/(\d{1,2})/(\d{2,4})"


def _cast(col: Column, type_name: str, strict: bool) -> Column:
    return col.cast(type_name) if strict else col.try_cast(type_name)


def parse_id(col: Column | str, type_name: str = "bigint", strict: bool = True) -> Column:
    """Trim blanks, turn the empty string into NULL and cast to an integer type."""
    c = F.col(col) if isinstance(col, str) else col
    return _cast(F.nullif(F.trim(c), F.lit("")), type_name, strict)


def parse_mixed_date(col: Column | str, strict: bool = True) -> Column:
    """Parse a date written either ISO-first or day-first; anything else is NULL.

    Only the start of the text is looked at (no trimming), so trailing time
    parts are ignored.  A two-digit year is kept literally (year 20), and an
    impossible calendar date fails under strict parsing.  Each value costs
    one pattern test and one extraction; the parts are cut with plain
    substring and split operations.
    """
    c = F.col(col) if isinstance(col, str) else col
    make = F.make_date if strict else _lenient_date
    iso = make(F.substring(c, 1, 4).cast("int"), F.substring(c, 6, 2).cast("int"),
               F.substring(c, 9, 2).cast("int"))
    day_first = F.split(F.regexp_extract(c, DAY_FIRST_PREFIX, 0), "/")
    dmy = make(day_first.getItem(2).cast("int"), day_first.getItem(1).cast("int"),
               day_first.getItem(0).cast("int"))
    return (F.when(c.rlike(ISO_DATE_PREFIX), iso)
            .when(F.regexp_extract(c, DAY_FIRST_PREFIX, 0) != F.lit(""), dmy))


def _lenient_date(year: Column, month: Column, day: Column) -> Column:
    """make_date that yields NULL instead of failing on an impossible date."""
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def clean_text(col: Column | str) -> Column:
    """Trim blanks and map the exact marker 'NaN' to NULL; empty text survives."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(c), F.lit("NaN"))


def parse_int(col: Column | str, strict: bool = True) -> Column:
    """Map the untrimmed marker 'NaN' to NULL, then cast to int ('95.0' fails)."""
    c = F.col(col) if isinstance(col, str) else col
    return _cast(F.nullif(c, F.lit("NaN")), "int", strict)


def parse_money(col: Column | str, strict: bool = True) -> Column:
    """Keep only digits and dots of a price like '$1,200.00' and cast to decimal(10,2).

    A minus sign is dropped with the other symbols, so '-50' becomes 50.00.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.nullif(F.regexp_replace(c, r"[^0-9.]+", ""), F.lit(""))
    return _cast(digits, "decimal(10,2)", strict)


def parse_flag(col: Column | str) -> Column:
    """True only for 't' or 'T'; 'true', other text and NULL are false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c) == F.lit("t"), F.lit(False))


def normalize_name(col: Column | str) -> Column:
    """Join key for place names: trim, collapse whitespace runs, upper-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(F.trim(c), r"\s+", " "))


def digits_code(col: Column | str) -> Column:
    """Keep the digits of a code ('LGA10050' -> 10050); no digits gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_replace(c, r"[^0-9]", ""), F.lit("")).cast("int")


def property_key(property_type: Column | str, room_type: Column | str,
                 accommodates: Column | str) -> Column:
    """Natural key of a property configuration: MD5 of type|room|capacity.

    NULL parts are replaced by the defaults 'UNK', 'UNK' and '0'.
    """
    pt = F.col(property_type) if isinstance(property_type, str) else property_type
    rt = F.col(room_type) if isinstance(room_type, str) else room_type
    acc = F.col(accommodates) if isinstance(accommodates, str) else accommodates
    return F.md5(F.concat(
        F.coalesce(pt, F.lit("UNK")), F.lit("|"),
        F.coalesce(rt, F.lit("UNK")), F.lit("|"),
        F.coalesce(acc.cast("string"), F.lit("0")),
    ))


def neighbourhood_key(name: Column | str) -> Column:
    """Natural key of a neighbourhood: MD5 of its upper-cased trimmed name.

    Inner whitespace is kept, so 'A  B' and 'A B' are different keys.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.md5(F.upper(F.trim(c)))


def version_key(key: Column | str, valid_from: Column | str) -> Column:
    """Surrogate id of a dimension version: MD5 of key, '|' and the start time."""
    k = F.col(key) if isinstance(key, str) else key
    ts = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.md5(F.concat(k.cast("string"), F.lit("|"),
                          F.date_format(ts, "yyyy-MM-dd HH:mm:ss")))
