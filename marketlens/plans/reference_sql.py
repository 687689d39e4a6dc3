"""Reference SQL (DuckDB dialect) for the advertising and catalogue jobs.

Each constant states one job's result over the store's tables, registered
as views of the same names. The statements are written independently of the
Spark plans (brute-force LIKE search, window ranking) and the tests compare
the jobs with them. Settlement jobs have none: their Japanese text repair
needs a GBK round trip that DuckDB cannot express.
"""

from __future__ import annotations

_AD_TARGETS = ("sku", "asin", "impressions", "clicks", "spend", "sales", "orders", "units",
               "sku_sales", "sku_units", "other_sku_sales", "other_sku_units")
_AD_COUNTS = ("impressions", "clicks", "orders", "units", "sku_units", "other_sku_units")
_AD_MONEY = ("spend", "sales", "sku_sales", "other_sku_sales")


def _ad_typed(c: str) -> str:
    t = f"trim(r.{c})"
    if c in _AD_COUNTS:
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END AS {c}"
    if c in _AD_MONEY:
        return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"THEN TRY_CAST({t} AS DECIMAL(18,4)) END AS {c}")
    return f"r.{c}"


# Shared CTEs: the typed ad fact and the first catalogue row per SKU.
AD_FACT_CTES = f"""
hm AS (
  SELECT org_column_name, new_column_name FROM (
    SELECT *, row_number() OVER (PARTITION BY org_column_name ORDER BY ord DESC) AS rn
    FROM header_map WHERE org_column_name IS NOT NULL) WHERE rn = 1),
ad_src AS (
  SELECT DISTINCT file_name, line_no, cells FROM ad_lines
  WHERE substr(file_name, 1, 1) IN ('A', 'D', 'V', 'H')
    AND (contains(file_name, '.xlsx') OR contains(file_name, '.csv') OR contains(file_name, '.txt'))),
ad_hdr_cells AS (
  SELECT file_name, pos, regexp_replace(cells[pos], '^\\x{{FEFF}}', '') AS raw FROM (
    SELECT file_name, cells, unnest(generate_series(1, len(cells))) AS pos
    FROM (SELECT DISTINCT file_name, cells FROM ad_src WHERE line_no = 1))),
ad_hdr AS (
  SELECT h.file_name, h.pos,
         CASE WHEN substr(h.file_name, 1, 1) IN ('A', 'D') AND h.raw = 'Advertised SKU' THEN 'sku'
              WHEN substr(h.file_name, 1, 1) IN ('V', 'H') AND h.raw = 'Campaign Name' THEN 'sku'
              WHEN h.raw = 'Spend' THEN 'spend'
              ELSE m.new_column_name END AS col
  FROM ad_hdr_cells h LEFT JOIN hm m ON m.org_column_name = h.raw),
ad_layout AS (
  SELECT f.file_name, {", ".join(f"min(h.pos) FILTER (WHERE h.col = '{c}') AS p_{c}" for c in _AD_TARGETS)}
  FROM (SELECT DISTINCT file_name FROM ad_src) f LEFT JOIN ad_hdr h USING (file_name)
  GROUP BY f.file_name),
ad_raw AS (
  SELECT s.file_name, s.line_no, {", ".join(f"nullif(s.cells[l.p_{c}], '') AS {c}" for c in _AD_TARGETS)}
  FROM ad_src s JOIN ad_layout l USING (file_name) WHERE s.line_no > 1),
ad_fact AS (
  SELECT r.file_name, r.line_no, substr(r.file_name, 1, 1) AS kind,
         substr(r.file_name, 2, 2) AS country,
         CASE WHEN len(string_split(r.file_name, '-')) >= 2
              THEN string_split(r.file_name, '-')[2] END AS account,
         {", ".join(_ad_typed(c) for c in _AD_TARGETS)}
  FROM ad_raw r),
cat_sku AS (
  SELECT ord, sku, asin, model_no FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY ord) AS rn FROM product_codes)
  WHERE rn = 1)"""

LOAD_AD_REPORTS = f"WITH {AD_FACT_CTES}\nSELECT * FROM ad_fact"

CATALOGUE_BY_SKU = f"WITH {AD_FACT_CTES}\nSELECT * FROM cat_sku"


def _product_kpis(kind: str, sums) -> str:
    agg = ", ".join(f"coalesce(sum(f.{c}), 0) AS {c}" for c in sums)
    return f"""WITH {AD_FACT_CTES},
g AS (
  SELECT f.country, f.account, c.model_no, f.asin, {agg}
  FROM ad_fact f LEFT JOIN cat_sku c ON c.sku = f.sku
  WHERE f.kind = '{kind}' AND (f.spend IS NULL OR f.spend <> 0)
    AND c.model_no IS NOT NULL AND f.asin IS NOT NULL
  GROUP BY f.country, f.account, c.model_no, f.asin)
SELECT *,
  CASE WHEN clicks <> 0 THEN units::DOUBLE / clicks::DOUBLE END AS cr,
  CASE WHEN impressions <> 0 THEN clicks::DOUBLE / impressions::DOUBLE END AS ctr,
  CASE WHEN clicks <> 0 THEN spend::DOUBLE / clicks::DOUBLE END AS cpc
FROM g"""


PRODUCT_AD_KPIS = _product_kpis("A", ("sales", "units", "sku_sales", "sku_units",
                                      "other_sku_sales", "other_sku_units", "clicks",
                                      "impressions", "spend", "orders"))
DISPLAY_AD_KPIS = _product_kpis("D", ("sales", "units", "clicks", "impressions", "spend", "orders"))

# Campaign names: literals, noise, cut, family expansion; then tokens.
_CLEAN = r"""
cleaned_1 AS (
  SELECT DISTINCT sku AS raw,
    regexp_replace(replace(replace(replace(replace(sku, ' new(1)', ''), '-EAN', ''), 'AMS_Ads_', ''),
                           '-ASIN', ''), '[Brand \-]{6}|Video[ \-]|-201217', '', 'g') AS t
  FROM ad_fact WHERE sku IS NOT NULL),
cleaned_2 AS (
  SELECT raw, CASE WHEN regexp_matches(t, '[;,；=，]|[+_ ]?[\-VIDEvideSB]{3,4}|[ ][A-Z\-]')
                   THEN regexp_extract(t, '^(.*?)(?:[;,；=，]|[+_ ]?[\-VIDEvideSB]{3,4}|[ ][A-Z\-])', 1)
                   ELSE t END AS t
  FROM cleaned_1),
cleaned AS (
  SELECT raw, CASE WHEN contains(t, ' ') AND NOT contains(t, ' new')
                        AND regexp_matches(t, '[A-Z\-]{2,10}')
                   THEN array_to_string(list_transform(regexp_extract_all(t, '[0-9]{3}'),
                                        lambda n: regexp_extract(t, '[A-Z\-]{2,10}') || n), '+')
                   ELSE t END AS cleaned
  FROM cleaned_2),
tokens AS (
  SELECT f.*, unnest(generate_series(1, len(parts))) AS token_no, len(parts) AS n_tokens, parts
  FROM (SELECT f.*, string_split(coalesce(c.cleaned, ''), '+') AS parts
        FROM ad_fact f LEFT JOIN cleaned c ON c.raw = f.sku) f),
token_rows AS (SELECT * EXCLUDE (parts), parts[token_no] AS token FROM tokens)"""

CLEAN_CAMPAIGN_NAMES = f"WITH {AD_FACT_CTES},{_CLEAN}\nSELECT raw, cleaned FROM cleaned"

CAMPAIGN_TOKENS = (f"WITH {AD_FACT_CTES},{_CLEAN}\n"
                   "SELECT file_name, line_no, token_no::INT AS token_no, n_tokens::INT AS n_tokens,"
                   " token FROM token_rows")

_RESOLVE = r"""
models AS (SELECT DISTINCT model_no FROM cat_sku WHERE model_no IS NOT NULL),
distinct_tokens AS (SELECT DISTINCT token FROM token_rows),
tier12 AS (
  SELECT t.token, c.model_no AS sku_model, m.model_no AS model_model
  FROM distinct_tokens t
  LEFT JOIN cat_sku c ON c.sku = t.token AND c.model_no IS NOT NULL
  LEFT JOIN models m ON m.model_no = t.token),
patterns AS (
  SELECT token,
    CASE WHEN token = '' THEN NULL
         WHEN substr(token, 1, 1) IN ('A', 'B', 'U', 'F') OR starts_with(token, 'SW') THEN
           CASE WHEN regexp_matches(token, '[0-9]')
                THEN substr(token, 1, 1) || '%' || regexp_extract(token, '[0-9]+') || '%' END
         WHEN starts_with(token, 'S') THEN
           CASE WHEN regexp_matches(token, '[0-9]')
                THEN '%S' || regexp_extract(token, '[0-9]+') || '%' END
         WHEN contains(token, '-') THEN '%' || string_split(token, '-')[-1] || '%'
         ELSE '%' || token || '%' END AS pattern
  FROM tier12 WHERE sku_model IS NULL AND model_model IS NULL),
liked AS (
  SELECT p.token, arg_min(c.model_no, c.ord) AS like_model
  FROM patterns p JOIN product_codes c
    ON p.pattern IS NOT NULL AND c.model_no IS NOT NULL AND lower(c.sku) LIKE lower(p.pattern)
  GROUP BY p.token),
resolved AS (
  SELECT t.token,
    CASE WHEN sku_model IS NOT NULL THEN 'sku' WHEN model_model IS NOT NULL THEN 'model'
         WHEN like_model IS NOT NULL THEN 'like' ELSE 'none' END AS tier,
    coalesce(sku_model, model_model, like_model, '') AS model_no
  FROM tier12 t LEFT JOIN liked l USING (token))"""

LIKE_PATTERNS = f"WITH {AD_FACT_CTES},{_CLEAN},{_RESOLVE}\nSELECT token, pattern FROM patterns"

RESOLVE_CAMPAIGN_TOKENS = f"WITH {AD_FACT_CTES},{_CLEAN},{_RESOLVE}\nSELECT * FROM resolved"


def _share(c: str, literal: bool = False) -> str:
    """Token share of measure c in exact integer millionths, as DECIMAL(38,6)."""
    micro = f"(f.{c}::DECIMAL(38,4) * 1000000)::HUGEINT"
    if literal:
        power = ("list_reduce(list_transform(range(f.n_tokens), lambda x: f.n_tokens::HUGEINT),"
                 " lambda a, b: a * b)")
        q = f"CASE WHEN f.n_tokens > 20 THEN 0 ELSE {micro} // {power} END"
        # HUGEINT '//' truncates toward zero; n**n is an exact HUGEINT product.
        return f"CASE WHEN f.{c} IS NULL THEN NULL ELSE ({q})::DECIMAL(38,6) * 0.000001 END"
    share = f"({micro} // f.n_tokens)"
    first = f"({micro} - {share} * (f.n_tokens - 1))"
    return (f"CASE WHEN f.{c} IS NULL THEN NULL WHEN f.token_no = 1 "
            f"THEN ({first})::DECIMAL(38,6) * 0.000001 "
            f"ELSE ({share})::DECIMAL(38,6) * 0.000001 END")


def _split(measures, literal: bool = False) -> str:
    cols = ", ".join(f"({_share(c, literal)})::DECIMAL(38,6) AS {c}" for c in measures)
    return f"""
shares AS (
  SELECT f.file_name, f.line_no, f.kind, f.country, f.account, f.token_no, f.token, {cols}
  FROM token_rows f)"""


_SPLIT_MEASURES = ("spend", "sales", "impressions", "clicks", "units", "orders")

SPLIT_CAMPAIGN_MEASURES = (
    f"WITH {AD_FACT_CTES},{_CLEAN},{_split(_SPLIT_MEASURES)}\n"
    "SELECT file_name, line_no, token_no::INT AS token_no, token, "
    + ", ".join(_SPLIT_MEASURES) + " FROM shares")


def _campaign_kpis(kind: str, literal: bool = False) -> str:
    sums = ("sales", "units", "clicks", "impressions", "spend", "orders")
    agg = ", ".join(f"coalesce(sum(s.{c}), 0)::DECIMAL(38,6) AS {c}" for c in sums)
    return f"""WITH {AD_FACT_CTES},{_CLEAN},{_RESOLVE},{_split(_SPLIT_MEASURES, literal)},
g AS (
  SELECT s.country, s.account, r.model_no, {agg}
  FROM shares s JOIN resolved r USING (token)
  WHERE s.kind = '{kind}' AND (s.spend IS NULL OR s.spend <> 0)
  GROUP BY s.country, s.account, r.model_no)
SELECT *,
  CASE WHEN clicks <> 0 THEN units::DOUBLE / clicks::DOUBLE END AS cr,
  CASE WHEN impressions <> 0 THEN clicks::DOUBLE / impressions::DOUBLE END AS ctr,
  CASE WHEN clicks <> 0 THEN spend::DOUBLE / clicks::DOUBLE END AS cpc
FROM g"""


CAMPAIGN_AD_KPIS = _campaign_kpis("V")
HEADLINE_AD_KPIS = _campaign_kpis("H")
CAMPAIGN_AD_KPIS_LITERAL = _campaign_kpis("V", literal=True)

AD_SPEND_BY_MODEL = f"""WITH {AD_FACT_CTES},{_CLEAN},{_RESOLVE},{_split(("spend",))}
SELECT s.account, s.country, replace(replace(r.model_no, chr(9), ''), '-New', '') AS model_no,
       coalesce(sum(s.spend), 0)::DECIMAL(38,6) AS spend
FROM shares s JOIN resolved r USING (token)
GROUP BY 1, 2, 3"""

UNMATCHED_AD_SKUS = f"""WITH {AD_FACT_CTES}
SELECT country, account, kind, sku, count(*) AS ad_rows,
       coalesce(sum(spend), 0)::DECIMAL(28,4) AS spend
FROM ad_fact f
WHERE kind IN ('A', 'D')
  AND (sku IS NULL OR NOT EXISTS (SELECT 1 FROM product_codes c WHERE c.sku = f.sku))
GROUP BY 1, 2, 3, 4"""

TOP_MODELS_BY_SPEND = f"""WITH s AS ({AD_SPEND_BY_MODEL}),
r AS (SELECT *, row_number() OVER (PARTITION BY country, account
                                    ORDER BY spend DESC, model_no COLLATE "C") AS rank
      FROM s WHERE model_no <> '')
SELECT country, account, rank::INT AS rank, model_no, spend FROM r WHERE rank <= 10"""

CATALOGUE_KEY_CONFLICTS = """
WITH firsts AS (
  SELECT sku, model_no AS first_model_no FROM (
    SELECT sku, model_no, row_number() OVER (PARTITION BY sku ORDER BY ord) AS rn
    FROM product_codes) WHERE rn = 1),
g AS (
  SELECT sku, count(*) AS rows,
         count(DISTINCT model_no) + max(CASE WHEN model_no IS NULL THEN 1 ELSE 0 END) AS models,
         count(DISTINCT asin) + max(CASE WHEN asin IS NULL THEN 1 ELSE 0 END) AS asins
  FROM product_codes GROUP BY sku)
SELECT g.sku, g.rows, g.models, g.asins, f.first_model_no
FROM g JOIN firsts f ON f.sku IS NOT DISTINCT FROM g.sku
WHERE g.models > 1 OR g.asins > 1"""

FILE_NAME_FIELDS = """
SELECT file_name, substr(file_name, 1, 1) AS kind, substr(file_name, 2, 2) AS country,
       CASE WHEN len(string_split(file_name, '-')) >= 2 THEN string_split(file_name, '-')[2] END
         AS account,
       CASE WHEN regexp_full_match(string_split(string_split(file_name, '-')[3], '.')[1], '[0-9]+W')
            THEN regexp_extract(string_split(file_name, '-')[3], '^([0-9]+)', 1)::INT END AS week
FROM report_files"""

DUPLICATE_LINES_REPORT = """
SELECT 'settlement_lines' AS table_name, file_name, line_no, count(*) AS copies
FROM settlement_lines GROUP BY file_name, line_no HAVING count(*) > 1
UNION ALL
SELECT 'ad_lines', file_name, line_no, count(*) FROM ad_lines
GROUP BY file_name, line_no HAVING count(*) > 1"""

REFERENCE_SQL = {
    "catalogue_by_sku": CATALOGUE_BY_SKU,
    "product_ad_kpis": PRODUCT_AD_KPIS,
    "display_ad_kpis": DISPLAY_AD_KPIS,
    "clean_campaign_names": CLEAN_CAMPAIGN_NAMES,
    "campaign_tokens": CAMPAIGN_TOKENS,
    "like_patterns": LIKE_PATTERNS,
    "resolve_campaign_tokens": RESOLVE_CAMPAIGN_TOKENS,
    "split_campaign_measures": SPLIT_CAMPAIGN_MEASURES,
    "campaign_ad_kpis": CAMPAIGN_AD_KPIS,
    "headline_ad_kpis": HEADLINE_AD_KPIS,
    "campaign_ad_kpis_literal": CAMPAIGN_AD_KPIS_LITERAL,
    "ad_spend_by_model": AD_SPEND_BY_MODEL,
    "unmatched_ad_skus": UNMATCHED_AD_SKUS,
    "top_models_by_spend": TOP_MODELS_BY_SPEND,
    "catalogue_key_conflicts": CATALOGUE_KEY_CONFLICTS,
}
