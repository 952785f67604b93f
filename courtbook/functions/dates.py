"""Date parsing and decade bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_MONTH_DAY = r"\A *(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} *\z"

# The first and last decades are partial, so they fall into open-ended buckets.
EARLY_ERA = "1940s-1950s"
FIRST_FULL_DECADE = 1960
LAST_DECADE = 2010


def parse_slash_date_sql(column: str) -> str:
    """Build SQL to parse year/month/day with optional padding. Invalid dates become null."""
    cast_sql = f"try_cast(replace({column}, '/', '-') AS date)"
    return f"CASE WHEN regexp_like({column}, r'{_YEAR_MONTH_DAY}') THEN {cast_sql} END"


def parse_slash_date(column: str) -> Column:
    return F.expr(parse_slash_date_sql(column))


def decade_label(year: Column) -> Column:
    """Bucket a year into '1940s-1950s', '1960s' and so on, with '2010s' for 2010 onwards."""
    decade = F.least(year - year % 10, F.lit(LAST_DECADE))
    return F.when(year < FIRST_FULL_DECADE, EARLY_ERA).otherwise(
        F.concat(decade, F.lit("s"))
    )
