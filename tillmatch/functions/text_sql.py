"""The text rules of ``functions.text`` and ``functions.tokens`` written as DuckDB SQL.

These expressions let the reference SQL of a job state, in another engine and
another regex dialect (RE2), what the Spark job computes.  They are spelled
out by hand rather than generated from the Spark rule lists, so that a
mistake in either one shows up as a difference.
"""

from __future__ import annotations

# Python's white-space characters, as an RE2 class.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NUM = r"\p{Nd}+\.?,?\p{Nd}*"
SEP = r"[×x+,. |\-]+"


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def _sub(expr: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({expr}, {q(pattern)}, {q(replacement)}, 'g')"


def clean_sql(expr: str) -> str:
    """Fine cleaning of a text expression."""
    s = f"lower({expr})"
    s = _sub(s, r"""([@\-"'])""", r" \1 ")
    s = _sub(s, r"[()]", "")
    s = _sub(s, r"([^a-zA-Z0-9.,+\- ]+)", r" \1 ")
    s = _sub(s, r"([+,])", r" \1 ")
    s = _sub(s, r"([a-z]+)(\.)", r"\1 \2")
    s = _sub(s, r"([a-zA-Z]+)([0-9]+)", r"\1 \2")
    s = _sub(s, r"(\p{Nd}+)([a-zA-Z]+)", r"\1 \2")
    s = _sub(s, f"({NUM}){SEP}({NUM}){SEP}({NUM})", r"\1x\2x\3")
    return _sub(s, WS + "+", " ")


def clean_coarse_sql(expr: str) -> str:
    """Coarse cleaning of a text expression."""
    s = f"lower({expr})"
    s = _sub(s, r"([^\p{Nd}.,\-]+)", r" \1 ")
    s = _sub(s, WS + "+", " ")
    s = _sub(s, r"(\p{Nd}+)([a-zA-Z]+)", r"\1 \2")
    s = _sub(s, f"({NUM}){SEP}({NUM}){SEP}({NUM})", r"\1x\2x\3")
    return _sub(s, WS + "+", " ")


def blank_null_sql(expr: str) -> str:
    return f"CASE WHEN trim({expr}) = '' THEN NULL ELSE {expr} END"


def alnum_sql(clean: str) -> str:
    return blank_null_sql(f"regexp_replace({clean}, '[^a-zA-Z0-9 ]', '', 'g')")


def prefix_sql(clean: str) -> str:
    head = f"regexp_extract({clean}, '^[^\\p{{Nd}}]+')"
    return f"nullif(trim(regexp_replace({head}, '[^a-zA-Z0-9 ]', '', 'g')), '')"


def formula_sql(clean: str) -> str:
    return f"nullif(regexp_extract({clean}, {q(f'{NUM}x{NUM}x+{NUM}')}), '')"


def only_alnum_sql(raw: str) -> str:
    return f"NOT regexp_matches({raw}, '[^a-zA-Z0-9 ]')"


def only_alpha_sql(raw: str) -> str:
    return f"NOT regexp_matches({raw}, '[^a-zA-Z ]')"


def brand_sql(expr: str) -> str:
    return f"replace(lower({expr}), '/', ' ')"


def word_tokens_sql(expr: str) -> str:
    return f"list_filter(regexp_split_to_array({expr}, {q(WS + '+')}), lambda t: t <> '')"


def significant_tokens_sql(expr: str) -> str:
    return (f"list_filter({word_tokens_sql(expr)}, "
            f"lambda t: (length(t) >= 3 OR t = 'za') AND t <> 'plus')")


def token_hit_sql(name: str, text: str) -> str:
    return (f"CASE WHEN {name} IS NULL OR {text} IS NULL THEN NULL "
            f"ELSE list_has_any({significant_tokens_sql(name)}, {word_tokens_sql(text)}) END")


def common_tokens_sql(a: str, b: str) -> str:
    return (f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL "
            f"ELSE length(list_intersect(string_split({a}, ' '), string_split({b}, ' '))) END")


def prepared_names_sql(table: str = "pos_names", id_col: str = "line_id") -> str:
    """SELECT of the nine-column prepared name table."""
    return f"""
    SELECT f.*, (
        SELECT max(p.brand) FROM brand_aliases p
        WHERE p.pattern IS NOT NULL
          AND p.brand IN (SELECT {brand_sql('brand')} FROM catalog_skus WHERE brand IS NOT NULL)
          AND regexp_matches(replace(f.clean_name, ' ', ''), p.pattern)
    ) AS possible_brand
    FROM (
        SELECT product_id, product_name,
               {only_alnum_sql('product_name')} AS is_name_only_alphanum,
               {only_alpha_sql('product_name')} AS is_name_only_alphabet,
               clean_name,
               {alnum_sql('clean_name')} AS clean_name_alphanum,
               {prefix_sql('clean_name')} AS clean_name_non_formula,
               {formula_sql('clean_name')} AS clean_name_formula
        FROM (
            SELECT CAST({id_col} AS BIGINT) AS product_id, product_name, {clean_sql('product_name')} AS clean_name
            FROM {table} WHERE product_name IS NOT NULL
        )
    ) f
    """


def prepared_catalog_sql() -> str:
    """SELECT of the eleven-column prepared catalog."""
    return f"""
    SELECT sku_id, product_sku, brand, type, formula,
           {only_alnum_sql('product_sku')} AS is_sku_only_alphanum,
           {only_alpha_sql('product_sku')} AS is_sku_only_alphabet,
           clean_sku,
           {alnum_sql('clean_sku')} AS clean_sku_alphanum,
           {prefix_sql('clean_sku')} AS clean_sku_non_formula,
           {formula_sql('clean_sku')} AS clean_sku_formula
    FROM (
        SELECT CAST(sku_id AS BIGINT) AS sku_id, product_sku, {brand_sql('brand')} AS brand,
               lower(sku_type) AS type, formula, {clean_sql('product_sku')} AS clean_sku
        FROM catalog_skus
    )
    """
