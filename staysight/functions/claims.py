"""Column helpers for claims: care-date parsing and cancer type from ICD-10 codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Haematological cancer types and their ICD-10 codes (without dot), tested in
# this order: lymphomas, acute lymphoblastic leukaemias, myelomas.
CANCER_CODES: dict[str, tuple[str, ...]] = {
    "lymphome": (
        "C810", "C811", "C819", "C820", "C821", "C822", "C823", "C824", "C825", "C827",
        "C829", "C830", "C831", "C833", "C835", "C837", "C838", "C839", "C840", "C841",
        "C842", "C843", "C844", "C845", "C846", "C847", "C848", "C849", "C851", "C852",
        "C857", "C859", "C880", "C884",
    ),
    "lal": ("C910", "C911", "C920"),
    "myelome": ("C900", "C901", "C902"),
}

_CARE_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})"


def parse_claim_date(raw: Column) -> Column:
    """The year-month-day date written at the very start of ``raw``; NULL when unreadable.

    Text after the date (a time, say) is ignored. Impossible days, other
    layouts and leading spaces give NULL.
    """
    year = F.regexp_extract(raw, _CARE_DATE, 1)
    month = F.regexp_extract(raw, _CARE_DATE, 2)
    day = F.regexp_extract(raw, _CARE_DATE, 3)
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    parsed = F.call_function("try_to_date", text, F.lit("yyyy-MM-dd"))
    return F.when(raw.isNotNull() & raw.rlike(_CARE_DATE), parsed)


def cancer_type(code: Column) -> Column:
    """Cancer type of one diagnosis code, matching the whole code exactly; else NULL."""
    result = None
    for label, codes in CANCER_CODES.items():
        test = code.isin(list(codes))
        result = F.when(test, F.lit(label)) if result is None else result.when(test, F.lit(label))
    return result


def classify_diagnosis(main: Column, related: Column) -> Column:
    """Cancer type from the main diagnosis, else from the related one, else NULL."""
    return F.coalesce(cancer_type(main), cancer_type(related))
