"""Helpers that write exact unit-to-decimal conversions for the reference SQL.

DuckDB scales a parsed mantissa before applying an exponent, so ``'<units>e-18'``
overflows for large amounts; these helpers build the decimal text from integer
division instead.  Units must be non-negative integers (HUGEINT or narrower).
"""


def units_to_decimal(units: str, places: int, precision: int, scale: int, try_cast: bool = False) -> str:
    cast = "TRY_CAST" if try_cast else "CAST"
    p = 10 ** places
    text = (f"CAST(CAST({units} AS HUGEINT) // {p} AS VARCHAR) || '.' || "
            f"lpad(CAST(CAST({units} AS HUGEINT) % {p} AS VARCHAR), {places}, '0')")
    return f"{cast}({cast}({text} AS DECIMAL(38,{places})) AS DECIMAL({precision},{scale}))"


def decimal_units(value: str) -> str:
    """A non-negative decimal value as its integer units (all fractional digits kept)."""
    return f"CAST(replace(CAST({value} AS VARCHAR), '.', '') AS HUGEINT)"
