"""DuckDB SQL fragments shared by the ``*_sql`` modules, independent of the library's Spark code."""

AGE = "CAST(2026 - year(userbirthdate) AS INT)"
COST = "(0.7 * CAST(unitprice AS DECIMAL(24,4)) * amount)"
IS_PROFIT = f"(CASE WHEN totalprice > {COST} THEN 1 ELSE 0 END)"
REVENUE = "CAST(coalesce(sum(totalprice), 0) AS DECIMAL(28,4))"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def sanitize_sql(expr: str) -> str:
    single_line = rf"replace(regexp_replace({expr}, '[\r\n\t]', ' ', 'g'), chr(0), '')"
    collapsed_quotes = f"""regexp_replace({single_line}, '"+', '"', 'g')"""
    return f"nullif({trim_sql(collapsed_quotes)}, '')"


def parse_number_sql(expr: str, decimal_type: str = "DECIMAL(18,4)") -> str:
    without_thousands_sep = (
        f"CASE WHEN contains({expr}, ',') THEN replace({expr}, '.', '') ELSE {expr} END"
    )
    normalized = f"replace(regexp_replace({without_thousands_sep}, '{_WHITESPACE_PATTERN}', '', 'g'), ',', '.')"
    pattern = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
    return f"TRY_CAST(regexp_extract({normalized}, '{pattern}') AS {decimal_type})"


def date(expr: str) -> str:
    def extract_part(pattern: str, group: int) -> str:
        return f"TRY_CAST(regexp_extract({trim_sql(expr)}, '^{pattern}([ T]|$)', {group}) AS INT)"

    def build_date(year: str, month: str, day: str) -> str:
        return f"if({year} BETWEEN 1678 AND 2261, try(make_date({year}, {month}, {day})), NULL)"

    iso = r"(\d{4})-(\d\d)-(\d\d)"
    candidates = [
        build_date(extract_part(iso, 1), extract_part(iso, 2), extract_part(iso, 3))
    ]
    for sep in ("/", r"\."):
        long_dmy, short_dmy = (
            rf"(\d\d?){sep}(\d\d?){sep}(\d{{{digits}}})" for digits in (4, 2)
        )
        full_year = f"(({extract_part(short_dmy, 3)} + 73) % 100 + 1927)"
        candidates.append(
            build_date(
                extract_part(long_dmy, 3),
                extract_part(long_dmy, 2),
                extract_part(long_dmy, 1),
            )
        )
        candidates.append(
            build_date(
                full_year, extract_part(short_dmy, 2), extract_part(short_dmy, 1)
            )
        )
    return f"coalesce({', '.join(candidates)})"


def exact_quantile_sql(expr: str, probability: float) -> str:
    """Build an exact quantile, widening the scale because DuckDB interpolates in the input type."""
    return f"quantile_cont(CAST({expr} AS DECIMAL(38,8)), {probability})"
