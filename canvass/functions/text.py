"""Address and phone rules of the staging layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Street descriptors that sometimes stand where the area belongs in an
# address; when the fourth part from the right is exactly one of these
# (case-sensitive), the area is taken one part further left.
STREET_DESCRIPTORS = ("Line", "Road", "Lane", "Main", "Cross", "Street", "Extension")

# Phone prefixes of toll-free lines that a sales team cannot call back.
TOLL_FREE_PREFIXES = ("1800", "1860")
COUNTRY_CODE = "+91"


def address_part(address: Column, k: int) -> Column:
    """The k-th comma-separated part counted from the right ('' when out of range)."""
    return F.split_part(address, F.lit(","), F.lit(-k))


def trim_spaces(c: Column) -> Column:
    """Remove U+0020 spaces at both ends (other white space stays)."""
    return F.trim(c)


def area_of(address: Column, descriptors=STREET_DESCRIPTORS) -> Column:
    raw = trim_spaces(address_part(address, 4))
    return F.when(raw.isin(*descriptors), trim_spaces(address_part(address, 5))).otherwise(raw)


def city_of(address: Column) -> Column:
    return trim_spaces(address_part(address, 3))


def state_of(address: Column) -> Column:
    """First single-space token of the untrimmed second part from the right.

    A normal address has a space after the comma, so this is usually ''.
    """
    return trim_spaces(F.split_part(address_part(address, 2), F.lit(" "), F.lit(1)))


def full_state_of(address: Column) -> Column:
    """Whole state name: the trimmed second part with a trailing ' dddddd' removed."""
    part = trim_spaces(address_part(address, 2))
    return trim_spaces(F.regexp_replace(part, r" [0-9]{6}\z", ""))


def pincode_of(address: Column) -> Column:
    """Leftmost run of six ASCII digits anywhere in the text, else NULL."""
    return F.regexp_substr(address, F.lit("[0-9]{6}"))


def clean_phone(phone: Column) -> Column:
    """Remove spaces only; hyphens and other characters stay."""
    return F.replace(phone, F.lit(" "), F.lit(""))


def callable_phone(phone_clean: Column, country_code: str = COUNTRY_CODE,
                   blocked_prefixes=TOLL_FREE_PREFIXES) -> Column:
    """True when a cleaned phone exists and is not a toll-free line. Never NULL."""
    local = F.replace(phone_clean, F.lit(country_code), F.lit(""))
    blocked = F.lit(False)
    for prefix in blocked_prefixes:
        blocked = blocked | local.startswith(prefix)
    return F.coalesce(phone_clean.isNotNull() & ~blocked, F.lit(False))


def well_formed_phone(phone_clean: Column) -> Column:
    """'+91' followed by exactly ten ASCII digits and nothing else."""
    return phone_clean.rlike(r"^\+91[0-9]{10}\z")
