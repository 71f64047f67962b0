"""Trial file names: which are accepted and what they say."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwatch.schema import TRIAL_NAME_PATTERN


def is_trial_name(name: Column) -> Column:
    """True when the whole name matches d<digit>p<digits><M|F>, exactly as stored."""
    return F.coalesce(name.rlike(TRIAL_NAME_PATTERN), F.lit(False))


def is_accepted_name(name: Column) -> Column:
    """The landing folder accepts a file when its name ends in upper-case M or F."""
    return F.coalesce(name.endswith("M") | name.endswith("F"), F.lit(False))


def name_room(name: Column) -> Column:
    return F.when(is_trial_name(name), F.regexp_extract(name, TRIAL_NAME_PATTERN, 1).cast("int"))


def name_trial_no(name: Column) -> Column:
    return F.when(
        is_trial_name(name), F.regexp_extract(name, TRIAL_NAME_PATTERN, 2).try_cast("bigint")
    )


def name_gender(name: Column) -> Column:
    return F.when(is_trial_name(name), F.regexp_extract(name, TRIAL_NAME_PATTERN, 3))
