"""DuckDB statements of the cleaning rules, shared by the SQL statements
that state what each query returns.

Each query module keeps a ``*_SQL`` constant: plain SQL over tables
registered under their own names (``listings``, ``rec_requests`` ...).  The
tests run them in DuckDB and compare with the Spark result.
"""

from platewise.functions.numbers import DECIMAL_TEXT, DIGITS_SCALE

# Trimmed finite decimal text, as a DuckDB expression template over {c}.
_NUM = "TRY_CAST(NULLIF(regexp_extract({c}, '" + DECIMAL_TEXT + "', 1), '') AS DOUBLE)"


def number_sql(column: str) -> str:
    return _NUM.format(c=column)


# Strictly cleaned listings: parsed numbers (votes whole), no missing value in any column.
STRICT_LISTINGS_CTE = f"""
strict_raw AS (
  SELECT restaurant_id, name, city, locality, address, cuisines, currency, latitude, longitude,
         {number_sql('rating')} AS rating_d,
         {number_sql('cost')} AS cost_d,
         {number_sql('votes')} AS votes_d
  FROM listings),
strict AS (
  SELECT restaurant_id, name, city, locality, address, cuisines, cost_d AS cost, currency,
         rating_d AS rating, CAST(votes_d AS BIGINT) AS votes, latitude, longitude
  FROM strict_raw
  WHERE isfinite(rating_d) AND isfinite(cost_d) AND isfinite(votes_d)
    AND votes_d = round(votes_d) AND abs(votes_d) < 9.2e18
    AND restaurant_id IS NOT NULL AND name <> '' AND city <> '' AND locality <> ''
    AND address <> '' AND cuisines <> '' AND currency <> ''
    AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude))
"""

# Digits-only rule for rating and cost; rows where either fails are dropped.
REGEX_LISTINGS_CTE = """
digits AS (
  SELECT *, regexp_replace(rating, '[^0-9.]', '', 'g') AS r_txt, regexp_replace(cost, '[^0-9.]', '', 'g') AS c_txt
  FROM listings),
regex_clean AS (
  SELECT *,
         CASE WHEN r_txt <> '' AND length(r_txt) - length(replace(r_txt, '.', '')) <= 1
              THEN TRY_CAST(r_txt AS DECIMAL(38,{scale})) END AS r_dec,
         CASE WHEN c_txt <> '' AND length(c_txt) - length(replace(c_txt, '.', '')) <= 1
              THEN TRY_CAST(c_txt AS DECIMAL(38,{scale})) END AS c_dec
  FROM digits),
regex_rows AS (SELECT * FROM regex_clean WHERE r_dec IS NOT NULL AND c_dec IS NOT NULL)
""".replace("{scale}", str(DIGITS_SCALE))

# Rows of the exploded profile: rating and votes parse; one row per cuisine piece;
# null or empty city or piece left out.
EXPLODED_CTE = f"""
exploded_src AS (
  SELECT city, cuisines, {number_sql('rating')} AS rating, {number_sql('votes')} AS votes FROM listings),
exploded AS (
  SELECT city, piece AS cuisine, rating
  FROM (SELECT city, rating, unnest(string_split(cuisines, ', ')) AS piece
        FROM exploded_src WHERE isfinite(rating) AND isfinite(votes))
  WHERE city <> '' AND piece <> '')
"""


def exact_mean_key_sql(column: str, scale: int = 10) -> str:
    """floor(mean * 10^(scale+4)) as an exact integer: equal means stay equal, whatever the row order."""
    return (
        f"(CAST(SUM(CAST({column} AS DECIMAL(38,{scale}))) * 1e{scale} AS HUGEINT) * 10000 // COUNT({column}))"
    )


def exact_mean_sql(column: str, scale: int = 10) -> str:
    return f"(CAST({exact_mean_key_sql(column, scale)} AS DOUBLE) / 1e{scale + 4})"
