"""Text cleaning of campaign names, SKUs, model numbers and descriptions.

All but the Japanese repair are native expressions, so they stay inside
whole-stage codegen. The repair needs Python codecs (Spark's own charset
functions reject GBK), so it is an Arrow-batched pandas UDF.
"""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.schemas import (CAMPAIGN_CUT, CAMPAIGN_LITERALS, CAMPAIGN_NOISE,
                                CAMPAIGN_NUMBER, CAMPAIGN_PREFIX)


def clean_campaign_name(text: Column, literals=CAMPAIGN_LITERALS,
                        noise: str = CAMPAIGN_NOISE, cut: str = CAMPAIGN_CUT,
                        prefix: str = CAMPAIGN_PREFIX,
                        number: str = CAMPAIGN_NUMBER) -> Column:
    """Reduce a campaign name (or SKU) to product tokens joined by '+'.

    1. remove each literal in turn; 2. remove every ``noise`` match;
    3. keep the text before the first ``cut`` match; 4. if the text has a
    space, no ' new' and a ``prefix`` match, rebuild it as that prefix
    followed by each ``number`` match, joined by '+' ('' without numbers).
    """
    t = text
    for lit in literals:
        t = F.replace(t, F.lit(lit), F.lit(""))
    t = F.regexp_replace(t, noise, "")
    t = F.element_at(F.split(t, cut, 2), 1)
    head = F.regexp_extract(t, prefix, 0)
    numbers = F.regexp_extract_all(t, F.lit(number), F.lit(0))
    rebuilt = F.array_join(F.transform(numbers, lambda n: F.concat(head, n)), "+")
    expand = t.contains(" ") & ~t.contains(" new") & (head != "")
    return F.when(expand, rebuilt).otherwise(t)


def split_tokens(cleaned: Column) -> Column:
    """Split cleaned text on '+', keeping empty and repeated pieces."""
    return F.split(F.coalesce(cleaned, F.lit("")), r"\+", -1)


def like_pattern(token: Column) -> Column:
    """Fuzzy catalogue search pattern for a token; null when none applies.

    Starts with A, B, U, F or SW: first character, '%', first digit run, '%'.
    Otherwise starts with S: '%S', digits, '%'. Otherwise contains '-':
    '%' + text after the last '-' + '%'. Otherwise '%' + token + '%'.
    Branches needing digits give null when there are none; so does ''.
    """
    digits = F.regexp_extract(token, r"[0-9]+", 0)
    first = F.substring(token, 1, 1)
    starts_family = first.isin("A", "B", "U", "F") | token.startswith("SW")
    after_hyphen = F.substring_index(token, "-", -1)
    return (
        F.when(token.isNull() | (token == ""), F.lit(None).cast("string"))
        .when(starts_family, F.when(digits != "", F.concat(first, F.lit("%"), digits, F.lit("%"))))
        .when(token.startswith("S"), F.when(digits != "", F.concat(F.lit("%S"), digits, F.lit("%"))))
        .when(token.contains("-"), F.concat(F.lit("%"), after_hyphen, F.lit("%")))
        .otherwise(F.concat(F.lit("%"), token, F.lit("%")))
    )


def char_grams(text: Column, k: int) -> Column:
    """All substrings of length k of ``text`` in order (empty when shorter)."""
    n = F.length(text) - k + 1
    return F.when(n >= 1, F.transform(F.sequence(F.lit(1), n), lambda i: text.substr(i, F.lit(k)))) \
        .otherwise(F.array().cast("array<string>"))


def like_matches(text: Column, pattern: Column) -> Column:
    """Case-insensitive LIKE where every character but '%' and '_' is literal."""
    escaped = F.replace(F.lower(pattern), F.lit("\\"), F.lit("\\\\"))
    return F.like(F.lower(text), escaped)


def clean_model_no(model_no: Column) -> Column:
    """Model number without TAB characters and without any '-New'."""
    return F.replace(F.replace(model_no, F.lit("\t"), F.lit("")), F.lit("-New"), F.lit(""))


def strip_trailing_space(text: Column) -> Column:
    """Remove trailing Unicode white space (TAB, U+00A0, U+3000 included)."""
    return F.regexp_replace(text, r"(?U)\s+$", "")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def repair_japanese(text: Column) -> Column:
    """Japanese text that was read as GBK, restored by GBK-encode, Shift_JIS-decode.

    Text that fails either step stays as it is; null stays null.
    """
    return _repair_udf()(text)


def _repair_udf():
    def repair(values: pd.Series) -> pd.Series:
        def fix(t):
            if t is None or not isinstance(t, str) or t.isascii():
                return t
            try:
                return t.encode("gbk").decode("shift_jis")
            except UnicodeError:
                return t
        return pd.Series([fix(t) for t in values], index=values.index, dtype=object)

    return F.pandas_udf(repair, "string")
