"""Column expressions for deriving salary and seniority from a posting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.functions.text import as_column

_AMOUNT_PATTERN = r"(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)"
_ANNUAL_SALARY_PATTERN = rf"^({_AMOUNT_PATTERN})(?:~{_AMOUNT_PATTERN}만원|만원 이상)\z"


def yearly_pay(salary_name: Column | str) -> Column:
    """The lower end, in 만원, of ``3,000~3,200만원`` or ``3,000만원 이상``; else null."""
    amount = F.regexp_extract(salary_name, _ANNUAL_SALARY_PATTERN, 1)
    return F.nullif(F.translate(amount, ",", ""), F.lit("")).cast("double")


def classify_seniority(min_years: Column | str) -> Column:
    """Return ``entry`` for null or under one year, ``junior`` for up to three years, otherwise ``senior``."""
    min_years = as_column(min_years)
    return (
        F.when(min_years > 3, "senior")
        .when(min_years >= 1, "junior")
        .otherwise("entry")
    )
