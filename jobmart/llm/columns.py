"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^ \t-\r]+"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs.select(named(id_col).alias("id"), text_or_empty(text_col).alias("text"))


def text_or_empty(text_col: str) -> Column:
    """Cast the column to string and replace nulls with an empty string."""
    return F.coalesce(named(text_col).cast("string"), F.lit(""))


def get_id_type(docs: DataFrame, id_col: str) -> str:
    """Return the SQL type of the id column."""
    return docs.select(named(id_col)).schema[0].dataType.simpleString()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` or a nested lambda references it repeatedly."""
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into downstream filters or projections."""
    return F.explode(F.array(value))


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array column."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
