"""Filing periods from file names, and quarter dates.

Two naming rules exist. Lineage names of ledger members give the quarter from
the first digit followed by an upper-case ``T`` and the year from the first four
consecutive digits. Listed archive names are read lower-cased, as
``<q>t<yy..yyyy>`` or ``<yyyy>_<q>_trim``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINEAGE_QUARTER_PATTERN = r"(\d)T"
LINEAGE_YEAR_PATTERN = r"(\d{4})"
ARCHIVE_QUARTER_YEAR_PATTERN = r"(\d)t(\d{2,4})"
ARCHIVE_YEAR_QUARTER_PATTERN = r"(\d{4})_(\d)_trim"


def _int_or_zero(digits: Column) -> Column:
    """A few digits as a number; none and null give 0.

    A leading zero makes every text readable, as each failed cast costs more than
    the rest of a ledger line.
    """
    return F.coalesce(F.concat(F.lit("0"), digits).cast("int"), F.lit(0))


def lineage_quarter(member: Column) -> Column:
    """Quarter of a member name: first digit followed by upper-case 'T', else 0."""
    return _int_or_zero(F.regexp_extract(member, LINEAGE_QUARTER_PATTERN, 1))


def lineage_year(member: Column) -> Column:
    """Year of a member name: its first four consecutive digits, else 0."""
    return _int_or_zero(F.regexp_extract(member, LINEAGE_YEAR_PATTERN, 1))


def _archive_parts(name: Column):
    lowered = F.lower(name)
    q1 = F.regexp_extract(lowered, ARCHIVE_QUARTER_YEAR_PATTERN, 1)
    y1 = F.regexp_extract(lowered, ARCHIVE_QUARTER_YEAR_PATTERN, 2)
    y2 = F.regexp_extract(lowered, ARCHIVE_YEAR_QUARTER_PATTERN, 1)
    q2 = F.regexp_extract(lowered, ARCHIVE_YEAR_QUARTER_PATTERN, 2)
    return q1, y1, y2, q2


def listed_archive_year(name: Column) -> Column:
    """Year of a listed archive name, or null when no pattern matches.

    ``3T24.zip`` gives 2024 (two or three digits get the prefix ``20``),
    ``2008_1_trimestre.zip`` gives 2008.
    """
    q1, y1, y2, _ = _archive_parts(name)
    short_year = F.when(F.length(y1) == 4, y1).otherwise(F.concat(F.lit("20"), y1))
    return (
        F.when(q1 != "", short_year)
        .when(y2 != "", y2)
        .otherwise(F.lit(None))
        .cast("int")
    )


def listed_archive_quarter(name: Column) -> Column:
    """Quarter of a listed archive name (not range-checked), or null."""
    q1, _, y2, q2 = _archive_parts(name)
    return F.when(q1 != "", q1).when(y2 != "", q2).otherwise(F.lit(None)).cast("int")


def quarter_start_date(year: Column, quarter: Column) -> Column:
    """First day of the quarter; a quarter outside 1-4 gives January 1.

    Year 0 is a valid proleptic year here.
    """
    month = F.when(quarter.between(1, 4), quarter * 3 - 2).otherwise(F.lit(1))
    return F.make_date(year, month, F.lit(1))
