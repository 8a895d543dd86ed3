"""Cleaning profiles for raw listings.

Raw listings carry rating, cost and votes as text.  The app reads them in
several ways, and the same aggregate can differ between them, so each
profile is kept as its own operator:

* ``clean_strict``: the dashboard's profile.  Parse the numbers and drop a
  listing with any missing value, in any column.
* ``clean_lenient``: drop listings without a raw rating, then parse rating
  and cost, keeping rows whose numbers fail to parse.
* ``clean_regex_numeric``: the SQL report's digits-only rule.
* ``clean_training``: label, votes and cost for the boosted-tree model.

None of them removes repeated rows, trims text or folds case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.functions.columns import evaluate_once
from platewise.functions.numbers import (
    decimal_value,
    digits_only_text,
    digits_text_to,
    finite,
    parse_number,
    whole,
)
from platewise.operators.sql_fragments import STRICT_LISTINGS_CTE, number_sql

LISTING_TEXT_COLUMNS = ["name", "city", "locality", "address", "cuisines", "currency"]


def blank_to_null(col: Column) -> Column:
    """Empty text counts as missing."""
    return F.when(col != "", col)


def coerce_numeric(listings: DataFrame) -> DataFrame:
    """Parse rating, cost and votes text to doubles; unparsable text becomes null, no row is dropped."""
    return listings.select(
        "restaurant_id",
        parse_number(F.col("rating")).alias("rating"),
        parse_number(F.col("cost")).alias("cost"),
        parse_number(F.col("votes")).alias("votes"),
    )


def _present(field: T.StructField) -> Column:
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return col.isNotNull() & (col != "")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows missing a value in any of ``columns`` (default: all); empty text and NaN count as missing."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    if not fields:
        return df
    return df.where(reduce(lambda a, b: a & b, (_present(f) for f in fields)))


def clean_strict(listings: DataFrame) -> DataFrame:
    """The dashboard's profile: parsed numbers (votes whole) and no missing value in any column.

    Every column takes part in the check, used or not; repeated rows stay and
    a rating of 0 is kept.
    """
    raw = evaluate_once(listings, {c: decimal_value(F.col(c)) for c in ["rating", "cost", "votes"]})
    parsed = raw.withColumns(
        {"rating": finite(F.col("rating")), "cost": finite(F.col("cost")), "votes": whole(finite(F.col("votes")))}
    )
    return drop_incomplete(parsed)


def clean_lenient(listings: DataFrame) -> DataFrame:
    """Keep listings with a raw rating, then parse rating and cost; failed parses stay as null."""
    return listings.where(F.col("rating").isNotNull() & (F.col("rating") != "")).withColumns(
        {"rating": parse_number(F.col("rating")), "cost": parse_number(F.col("cost"))}
    )


def clean_regex_numeric(listings: DataFrame) -> DataFrame:
    """Digits-only rule: add avg_rating and avg_cost and keep rows where both parse.

    Raw columns are returned unchanged beside the two new ones.
    """
    kept = evaluate_once(
        listings, {"avg_rating": digits_only_text(F.col("rating")), "avg_cost": digits_only_text(F.col("cost"))}
    )
    return kept.withColumns(
        {
            "avg_rating": finite(digits_text_to(F.col("avg_rating"), "double")),
            "avg_cost": finite(digits_text_to(F.col("avg_cost"), "double")),
        }
    ).where(F.col("avg_rating").isNotNull() & F.col("avg_cost").isNotNull())


def clean_training(listings: DataFrame) -> DataFrame:
    """Training rows: label, votes and avg_cost (commas removed) as doubles, incomplete rows dropped."""
    raw = evaluate_once(
        listings.select("restaurant_id", "rating", "votes", "cost"),
        {
            "label": decimal_value(F.col("rating")),
            "votes": decimal_value(F.col("votes")),
            "avg_cost": decimal_value(F.replace(F.col("cost"), F.lit(","), F.lit(""))),
        },
    )
    return raw.select(
        "restaurant_id", *[finite(F.col(c)).alias(c) for c in ["label", "votes", "avg_cost"]]
    ).where(F.col("label").isNotNull() & F.col("votes").isNotNull() & F.col("avg_cost").isNotNull())


def listing_features(strict: DataFrame) -> DataFrame:
    """Add cost_per_vote = cost / (votes + 1) (null when votes + 1 is 0) and rating_weighted = rating * votes."""
    return strict.withColumns(
        {
            "cost_per_vote": F.try_divide(F.col("cost"), (F.col("votes") + 1).cast("double")),
            "rating_weighted": F.col("rating") * F.col("votes"),
        }
    )


def split_cuisines(cuisines: Column) -> Column:
    """Cuisine list split on exactly ', '; pieces are not trimmed and repeats stay."""
    return F.split(cuisines, ", ", -1)


def explode_cuisines(listings: DataFrame) -> DataFrame:
    """One row per cuisine piece with its 1-based position; a null or empty list gives one null piece."""
    pieces = F.when(F.col("cuisines").isNull() | (F.col("cuisines") == ""), F.array(F.lit(None).cast("string"))).otherwise(
        split_cuisines(F.col("cuisines"))
    )
    return listings.select("restaurant_id", F.posexplode(pieces).alias("pos", "cuisine")).select(
        "restaurant_id", (F.col("pos") + 1).cast("int").alias("position"), "cuisine"
    )


# -- What each profile returns, as DuckDB SQL over the ``listings`` table. ----


_WHOLE_VOTES = f"""CASE WHEN votes_d = round(votes_d) AND abs(votes_d) < 9.2e18 THEN CAST(votes_d AS BIGINT) END"""

COERCE_NUMERIC_SQL = f"""
SELECT restaurant_id,
       CASE WHEN isfinite(r) THEN r END AS rating,
       CASE WHEN isfinite(c) THEN c END AS cost,
       CASE WHEN isfinite(v) THEN v END AS votes
FROM (SELECT restaurant_id, {number_sql('rating')} AS r, {number_sql('cost')} AS c, {number_sql('votes')} AS v
      FROM listings)
"""

CLEAN_STRICT_SQL = f"WITH {STRICT_LISTINGS_CTE.strip()} SELECT * FROM strict"

CLEAN_LENIENT_SQL = f"""
SELECT restaurant_id, name, city, locality, address, cuisines,
       CASE WHEN isfinite(c) THEN c END AS cost, currency,
       CASE WHEN isfinite(r) THEN r END AS rating, votes, latitude, longitude
FROM (SELECT *, {number_sql('rating')} AS r, {number_sql('cost')} AS c FROM listings
      WHERE rating IS NOT NULL AND rating <> '')
"""

CLEAN_REGEX_NUMERIC_SQL = """
SELECT restaurant_id, name, city, locality, address, cuisines, cost, currency, rating, votes, latitude, longitude,
       CAST(r_dec AS DOUBLE) AS avg_rating, CAST(c_dec AS DOUBLE) AS avg_cost
FROM (SELECT *,
             CASE WHEN r_txt <> '' AND length(r_txt) - length(replace(r_txt, '.', '')) <= 1
                  THEN TRY_CAST(r_txt AS DOUBLE) END AS r_dec,
             CASE WHEN c_txt <> '' AND length(c_txt) - length(replace(c_txt, '.', '')) <= 1
                  THEN TRY_CAST(c_txt AS DOUBLE) END AS c_dec
      FROM (SELECT *, regexp_replace(rating, '[^0-9.]', '', 'g') AS r_txt,
                   regexp_replace(cost, '[^0-9.]', '', 'g') AS c_txt FROM listings))
WHERE r_dec IS NOT NULL AND c_dec IS NOT NULL
"""

CLEAN_TRAINING_SQL = f"""
SELECT restaurant_id, label, votes, avg_cost FROM (
  SELECT restaurant_id,
         CASE WHEN isfinite(l) THEN l END AS label,
         CASE WHEN isfinite(v) THEN v END AS votes,
         CASE WHEN isfinite(c) THEN c END AS avg_cost
  FROM (SELECT restaurant_id, {number_sql('rating')} AS l, {number_sql('votes')} AS v,
               {number_sql("replace(cost, ',', '')")} AS c FROM listings))
WHERE label IS NOT NULL AND votes IS NOT NULL AND avg_cost IS NOT NULL
"""

LISTING_FEATURES_SQL = f"""
WITH {STRICT_LISTINGS_CTE.strip()}
SELECT restaurant_id,
       CASE WHEN votes + 1 <> 0 THEN cost / CAST(votes + 1 AS DOUBLE) END AS cost_per_vote,
       rating * votes AS rating_weighted
FROM strict
"""

EXPLODE_CUISINES_SQL = """
SELECT restaurant_id, CAST(1 AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS cuisine
FROM listings WHERE cuisines IS NULL OR cuisines = ''
UNION ALL
SELECT restaurant_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position, unnest(parts) AS cuisine
FROM (SELECT restaurant_id, string_split(cuisines, ', ') AS parts FROM listings WHERE cuisines <> '')
"""
