"""Parsers for the text cells found in listings, surveys and price reports.

Every function takes and returns a :class:`pyspark.sql.Column`, so the work
stays inside Spark's generated code.  Input that cannot be parsed gives
NULL rather than an error, which keeps ANSI mode on without failing a job
over one damaged cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations in calendar order; a month's number is its position.
MONTH_ABBREVIATIONS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def currency_to_int(c: Column | str) -> Column:
    """Money text such as ``$1,250.75`` to a 32-bit int, truncating cents.

    Every ``$``, comma and white-space character is removed, the rest is read
    as a decimal and truncated toward zero.  Text that is not a number, or a
    value beyond the int range, gives NULL.  Going through a decimal keeps
    ``150.75`` readable where a direct int cast would reject it.
    """
    cleaned = F.regexp_replace(_col(c), r"[$,\s]", "")
    return cleaned.try_cast("decimal(38,10)").try_cast("int")


def grouped_number_to_double(c: Column | str) -> Column:
    """Number text with thousands commas (``2,211``) to double; else NULL."""
    return F.regexp_replace(_col(c), ",", "").try_cast("double")


def lenient_double(c: Column | str) -> Column:
    """Text read as a double with no clean-up; ``1,204`` gives NULL."""
    return _col(c).try_cast("double")


def percent_to_ratio(c: Column | str, scale: int = 3) -> Column:
    """Percent text (``-0.8 %``) to a ratio rounded half up (``-0.008``).

    ``%`` and white space are removed anywhere in the cell, so OCR spacing
    such as ``47 .`` still reads as 47.  The division and rounding are done
    in decimal arithmetic, so a written ``1.45 %`` rounds up to 0.015 exactly
    as written, whatever its nearest binary double is.
    """
    value = F.regexp_replace(_col(c), r"[%\s]", "").try_cast("decimal(38,10)")
    return F.round(value / F.lit(100), scale).cast("double")


def base_name(c: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def file_folder(c: Column | str) -> Column:
    """The whole path before the last ``/`` (empty when there is none)."""
    return F.regexp_extract(_col(c), r"^(.*)/[^/]*$", 1)


def parent_folder(c: Column | str) -> Column:
    """The name of the directory that directly holds the file."""
    return F.regexp_extract(_col(c), r"([^/]*)/[^/]*$", 1)


def month_from_file_name(c: Column | str) -> Column:
    """First day of the month named by a file ending ``-<Mon><yyyy>.csv``.

    Only the base name is looked at, so hyphens in folder names do no harm,
    and only the first three letters of the month count, so ``Sept`` works.
    A name without a recognisable month gives NULL.
    """
    name = base_name(c)
    pattern = r"-([A-Za-z]{3})[A-Za-z]*([0-9]{4})\.csv$"
    letters = F.initcap(F.lower(F.regexp_extract(name, pattern, 1)))
    year = F.regexp_extract(name, pattern, 2)
    pos = F.instr(F.lit(MONTH_ABBREVIATIONS), letters)
    month = F.when((F.length(letters) == 3) & (pos % 3 == 1), (pos + 2) / 3)
    return F.make_date(year.try_cast("int"), month.cast("int"), F.lit(1))


def survey_year(c: Column | str) -> Column:
    """The four digits after ``oct-`` in a survey release name, as int."""
    return F.regexp_extract(_col(c), r"oct-([0-9]{4})", 1).try_cast("int")


def split_aliases(c: Column | str, sep: str = ";") -> Column:
    """Split a crosswalk list without trimming; NULL stays NULL."""
    return F.split(_col(c), sep, -1)
