"""The text-only customer target with real types, and the values that don't convert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstar.functions.csv_text import null_if_missing


def _age(text: Column) -> Column:
    return F.when(text.rlike(r"^-?[0-9]+(\.0)?\z"), F.regexp_replace(text, r"\.0$", "").try_cast("int"))


def _active(text: Column) -> Column:
    lower = F.lower(text)
    return F.when(lower.isin("true", "1"), True).when(lower.isin("false", "0"), False)


def _joined(text: Column) -> Column:
    german = F.regexp_replace(text, r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1")
    return F.when(german.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), german.try_cast("date"))


#: How each typed column reads its text, in the order in which faults are listed.
CONVERSIONS = {"age": _age, "active": _active, "joined": _joined}


def customers_typed(customers: DataFrame) -> DataFrame:
    """Customers with age, active and joined as real types, and ``bad_columns``, those whose text doesn't convert.

    Spaces around a value are ignored.  Missing values and tokens are NULL and no fault.
    The other columns stay as stored, and no row is dropped.
    """
    texts = {c: null_if_missing(F.trim(c)) for c in CONVERSIONS}
    values = {c: convert(texts[c]) for c, convert in CONVERSIONS.items()}
    bad = F.array_compact(F.array(*[F.when(texts[c].isNotNull() & values[c].isNull(), F.lit(c)) for c in CONVERSIONS]))
    return customers.select(*[values[c].alias(c) if c in values else F.col(c) for c in customers.columns], bad.alias("bad_columns"))


def unconverted_values(customers: DataFrame) -> DataFrame:
    """(id, column_name, value) of every value that ``customers_typed`` can't convert, as stored."""
    bad = customers_typed(customers.select("*", *[F.col(c).alias(f"_{c}") for c in CONVERSIONS]))
    stored = F.create_map(*[item for c in CONVERSIONS for item in (F.lit(c), F.col(f"_{c}"))])
    return bad.select("id", F.explode("bad_columns").alias("column_name"), stored.alias("_stored")).select(
        "id", "column_name", F.col("_stored")[F.col("column_name")].alias("value"))


# Reference SQL (DuckDB) stating what customers_typed returns.
_MISSING = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA',
              'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""
CUSTOMERS_TYPED_SQL = f"""
WITH t AS (SELECT *, CASE WHEN trim(age) NOT IN {_MISSING} THEN trim(age) END AS a,
                  CASE WHEN trim(active) NOT IN {_MISSING} THEN lower(trim(active)) END AS b,
                  CASE WHEN trim(joined) NOT IN {_MISSING} THEN trim(joined) END AS c FROM target_customers),
v AS (SELECT id, name, zip, email, a, b, c,
             CASE WHEN regexp_full_match(a, '-?[0-9]+(\\.0)?') THEN TRY_CAST(regexp_replace(a, '\\.0$', '') AS INTEGER) END AS age,
             CASE WHEN b IN ('true', '1') THEN true WHEN b IN ('false', '0') THEN false END AS active,
             CASE WHEN regexp_full_match(c, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND c NOT LIKE '0000%' THEN TRY_CAST(c AS DATE)
                  WHEN regexp_full_match(c, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') AND c NOT LIKE '%0000'
                  THEN TRY_CAST(c[7:10] || '-' || c[4:5] || '-' || c[1:2] AS DATE) END AS joined FROM t)
SELECT id, name, age, zip, active, joined, email,
       list_filter([CASE WHEN a IS NOT NULL AND age IS NULL THEN 'age' END, CASE WHEN b IS NOT NULL AND active IS NULL THEN 'active' END,
                    CASE WHEN c IS NOT NULL AND joined IS NULL THEN 'joined' END], lambda x: x IS NOT NULL) AS bad_columns
FROM v
"""
