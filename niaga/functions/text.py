"""Text column expressions used for display values and matching.

All are built-in Spark expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with UNICODE_CHARACTER_CLASS so that \s covers Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Maximal runs of letters, or of anything else.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"
# A letter after something that is neither a letter nor a space, and text that is not plain ASCII.
_INNER_START = r"(?<=[^A-Za-z ])(?=[A-Za-z])"
_NOT_ASCII = r"[^\x01-\x7F]"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")


def title_case(c: Column | str) -> Column:
    """In each maximal run of letters, upper-case the first and lower-case the
    rest; other characters unchanged (``Kab.bogor`` -> ``Kab.Bogor``, whereas
    ``initcap`` on the whole text only splits at spaces). Each letter run is
    title-cased with ``initcap``, whose one-character title-case mapping keeps
    the rule idempotent even for letters that upper-case to two (``ß``).

    Most texts are plain ASCII. In these one ``initcap`` does it, as a mark and a space, removed
    again afterwards, begin a word at each run inside one."""
    text, mark = as_col(c), "\0 "
    runs = F.regexp_extract_all(text, F.lit(_LETTER_RUNS), 1)
    cased = F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"), F.initcap(r)).otherwise(r))
    marked = F.initcap(F.regexp_replace(text, _INNER_START, mark))
    return F.when(text.rlike(_NOT_ASCII), F.array_join(cased, "")).otherwise(F.replace(marked, F.lit(mark), F.lit("")))


def before_first(c: Column | str, delimiter: str) -> Column:
    """Text before the first occurrence of ``delimiter`` (all of it when absent)."""
    return F.substring_index(as_col(c), delimiter, 1)


def display_city(city: Column | str) -> Column:
    """Chart city: the text before the first comma, title-cased and trimmed."""
    return unicode_trim(title_case(before_first(city, ",")))


def display_province(province: Column | str) -> Column:
    """Chart province: 'Unknown' for null or the text NaN, else title-cased and trimmed."""
    t = title_case(province)
    return F.when(as_col(province).isNull() | (t == "Nan"), F.lit("Unknown")).otherwise(unicode_trim(t))


def display_sku(sku: Column | str) -> Column:
    return unicode_trim(title_case(sku))


def web_company(channel: Column | str, name: Column | str) -> Column:
    """Company shown on web charts: direct names cut at '(', chain names at '-('."""
    name = as_col(name)
    return unicode_trim(
        F.when(as_col(channel) == "chain", before_first(name, "-(")).otherwise(before_first(name, "("))
    )


def mobile_company(channel: Column | str, name: Column | str) -> Column:
    """Company shown on mobile charts: chain names cut at '-(', then every name at '('."""
    name = as_col(name)
    cut = F.when(as_col(channel) == "chain", before_first(name, "-(")).otherwise(name)
    return unicode_trim(before_first(cut, "("))


def rfm_name(name: Column | str) -> Column:
    """Customer name used for segmentation: cut at '(' and trimmed."""
    return unicode_trim(before_first(name, "("))


def product_label(sku_display: Column, series_num: Column | str) -> Column:
    """'<Sku>; Series <n>' from the display SKU and the series number."""
    return F.concat(sku_display, F.lit("; Series "), as_col(series_num))


def series_label(series_num: Column | str) -> Column:
    return F.concat(F.lit("series "), as_col(series_num))


def first_digit(c: Column | str) -> Column:
    """First decimal digit character 0-9 of the text, null when there is none."""
    return F.nullif(F.regexp_extract(as_col(c), r"([0-9])", 1), F.lit(""))


def dropped_float_suffix(c: Column | str) -> Column:
    """Ids typed into a spreadsheet can read '101.0': drop a trailing '.0'."""
    return F.regexp_replace(as_col(c), r"\.0$", "")
